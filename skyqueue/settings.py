"""Shared job configuration: the run clock, observatories and other parameters."""

from __future__ import annotations

import math
from dataclasses import dataclass
from datetime import date, datetime, timezone

from skyqueue.errors import ConfigurationError

UNIX_EPOCH_MJD = 40587

INSTRUMENTS = ("BOSS", "APOGEE")
BRIGHTNESS_CLASSES = ("bright", "dark")
BRIGHTNESS_MODES = (*BRIGHTNESS_CLASSES, "either")

OLD_VERSIONS = (21, 25)
CURRENT_VERSION = 31
VERSIONS = (*OLD_VERSIONS, CURRENT_VERSION)
CATALOG_EPOCH = 2016.0

# The high bits of a catalogue ID encode the cross-match run that assigned it.
RUN_ID_SHIFT = 53
FIRST_IDENTITY_ID = 300_000_000

FIELD_PLAN = "theta-1"
OPTICAL_PROVENANCE = "opportunity"


@dataclass(frozen=True)
class Observatory:
    """An observing site, with its field radius in degrees and the offset in days from MJD to observing night."""

    name: str
    field_radius: float
    night_rollover: float


APO = Observatory("APO", field_radius=1.5, night_rollover=0.3)
LCO = Observatory("LCO", field_radius=1.1, night_rollover=0.4)
OBSERVATORIES = (APO, LCO)


def find_observatory(name: str) -> Observatory:
    """Look up an observatory by name (case-insensitive)."""
    for site in OBSERVATORIES:
        if site.name == name.upper():
            return site
    valid_names = ", ".join(site.name for site in OBSERVATORIES)
    raise ConfigurationError(
        f"Unknown observatory {name!r}; expected one of {valid_names}"
    )


@dataclass(frozen=True)
class Clock:
    """A job's run timestamp, passed explicitly so that reruns are reproducible."""

    now: datetime

    def __post_init__(self) -> None:
        if self.now.tzinfo is None:
            raise ConfigurationError("The clock needs an instant with a time zone")

    @classmethod
    def at_present(cls) -> Clock:
        return cls(datetime.now(timezone.utc))

    @property
    def today(self) -> date:
        """The UTC date."""
        return self.now.astimezone(timezone.utc).date()

    def night_at(self, site: Observatory) -> int:
        """Return the current observing night at a site."""
        return math.floor(
            UNIX_EPOCH_MJD + self.now.timestamp() / 86400 + site.night_rollover
        )

    @property
    def tonight(self) -> int:
        """The current observing night at APO, used for site-independent values such as a request's default start."""
        return self.night_at(APO)

    @property
    def year(self) -> float:
        """The decimal year rounded to two places, used as the target epoch for proper motion propagation."""
        start = datetime(self.today.year, 1, 1, tzinfo=timezone.utc)
        end = start.replace(year=start.year + 1)
        return round(start.year + (self.now - start) / (end - start), 2)


@dataclass(frozen=True)
class MatchPlan:
    """Settings for cross-matching targets to the master catalogue, including the ID range for new objects.

    If ``use_motion`` is set, target positions are propagated to the catalogue epoch before positional matching.
    """

    name: str = "1.2.0"
    run_id: int = 10
    radius_arcsec: float = 1.0
    use_motion: bool = False

    @property
    def first_id(self) -> int:
        return self.run_id << RUN_ID_SHIFT

    @property
    def last_id(self) -> int:
        return ((self.run_id + 1) << RUN_ID_SHIFT) - 1


@dataclass(frozen=True)
class Carton:
    """A named, versioned list of published targets."""

    name: str = "opportunity"
    plan_name: str = "1.1.0"
