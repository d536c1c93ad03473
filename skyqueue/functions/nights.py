"""Date and observing-night conversions, all independent of the session time zone."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, floor, when

from skyqueue.functions.values import map_values
from skyqueue.settings import OBSERVATORIES, UNIX_EPOCH_MJD, Observatory

MICROSECONDS_PER_DAY = 86_400_000_000
MAX_VALID_MJD = 100_000


def timestamp_to_mjd(timestamp: str) -> Column:
    """Convert a timestamp to a fractional modified Julian date (MJD)."""
    return expr(f"{UNIX_EPOCH_MJD} + unix_micros({timestamp}) / {MICROSECONDS_PER_DAY}")


def utc_date(timestamp: str) -> Column:
    """Return the UTC date of a timestamp."""
    return expr(
        f"date_from_unix_date(int(floor(unix_micros({timestamp}) / {MICROSECONDS_PER_DAY})))"
    )


def mjd_to_night(mjd: Column, sites: Sequence[Observatory] = OBSERVATORIES) -> Column:
    """Convert an MJD to the observing night at the row's ``observatory``, or null if the observatory is unknown."""
    return floor(
        mjd
        + map_values("observatory", {site.name: site.night_rollover for site in sites})
    ).cast("int")


def exposure_night(sites: Sequence[Observatory] = OBSERVATORIES) -> Column:
    """Return the observing night of an exposure log row, or null if its ``epoch`` is missing or out of range."""
    epoch = col("epoch")
    return when(epoch.between(0, MAX_VALID_MJD), mjd_to_night(epoch, sites))
