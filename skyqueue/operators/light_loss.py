"""Compute the fibre offset needed to attenuate a star's light by a given number of magnitudes."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from itertools import pairwise
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, coalesce, col, expr, lit, when

from skyqueue.frames import create_literal_df
from skyqueue.functions.values import case_when, is_finite
from skyqueue.settings import BRIGHTNESS_CLASSES, INSTRUMENTS

OFFSET_APPLIED = 0
OFFSET_NOT_NEEDED = 1
NO_USABLE_MAGNITUDE = 2
OFFSET_NOT_ALLOWED = 4
BEYOND_CURVE = 8

_CURVE_SCHEMA = {
    "excesses": "array<double>",
    "heights": "array<double>",
    "endless": "boolean",
}
_OPTICS_COLUMNS = ("fiber_diameter", "seeing_fwhm", "beta", "margin_mag")


@dataclass(frozen=True)
class LightLossCurve:
    """Piecewise linear mapping from a magnitude excess, starting at 0, to the offset in arcsec that removes it.

    An ``endless`` curve interpolates in ``log(1 + offset ** 2)``, in which light loss is linear in both the core
    and the far wings of a star's profile, and extrapolates its last segment. Other curves end at their last point.
    """

    excesses: tuple[float, ...]
    offsets: tuple[float, ...]
    endless: bool = False

    def __post_init__(self) -> None:
        is_increasing = all(low < high for low, high in pairwise(self.excesses))
        if not (
            len(self.excesses) == len(self.offsets) > 1
            and self.excesses[0] <= 0
            and is_increasing
        ):
            raise ValueError(
                "A curve needs at least two points whose excess rises from 0 or less"
            )

    def as_row(self) -> tuple[list[float], list[float], bool]:
        offsets = np.array(self.offsets, float)
        y_values = np.log1p(offsets**2) if self.endless else offsets
        return list(map(float, self.excesses)), y_values.tolist(), self.endless


class ObservingSetup(NamedTuple):
    """Lookup key for a light-loss curve."""

    observatory: str
    fiber_type: str
    brightness_class: str


@dataclass(frozen=True)
class OffsetCurves:
    """Light-loss curves by observing setup, with an optional default. Rows without a curve cannot be offset.

    If ``max_offset`` is set, targets that require a larger offset (in arcsec) are not offset either.
    """

    default: LightLossCurve | None = None
    by_setup: Mapping[ObservingSetup, LightLossCurve] = field(default_factory=dict)
    max_offset: float | None = None


STANDARD_CURVES = OffsetCurves(LightLossCurve(excesses=(0, 1, 4), offsets=(0, 1.5, 3)))


@dataclass(frozen=True)
class MoffatModel:
    """Model of a star with a Moffat profile observed through a circular fibre. Lengths are in arcsec.

    ``margin`` is additional attenuation in magnitudes beyond the excess, as a safety margin for poor seeing.
    """

    fiber_diameter: float
    fwhm: float
    beta: float = 3.0
    margin: float = 0.0

    def loss(self, offsets: np.ndarray) -> np.ndarray:
        """Return the light loss in magnitudes at each offset, relative to a centred fibre.

        By Green's theorem, the fibre flux is a line integral of the profile's encircled energy along the fibre
        boundary. The integrand is smooth and periodic, so the midpoint rule converges quickly. When the star is well
        outside the fibre, the energy beyond the boundary gives the same integral without catastrophic cancellation.
        """
        radius = self.fiber_diameter / 2
        alpha_sq = (self.fwhm / 2) ** 2 / (2 ** (1 / self.beta) - 1)
        offset_grid = np.append(offsets, 0.0)[:, np.newaxis]
        cross_term = offset_grid * radius * np.cos((np.arange(256) + 0.5) * np.pi / 256)
        distance_sq = offset_grid**2 + radius**2 + 2 * cross_term
        log_tail_energy = (1 - self.beta) * np.log1p(distance_sq / alpha_sq)
        is_far = offset_grid > 1.2 * radius
        log_scale = np.where(is_far, log_tail_energy[:, -1:], 0)
        scaled_flux = np.mean(
            -np.expm1(log_tail_energy - log_scale)
            * (radius**2 + cross_term)
            / distance_sq,
            axis=1,
        )
        log_flux = (
            np.log(np.maximum(scaled_flux, np.finfo(float).tiny)) + log_scale[:, 0]
        )
        return 2.5 / np.log(10) * (log_flux[-1] - log_flux[:-1])

    def curve(self, n_points: int = 600) -> LightLossCurve:
        """Invert the model to get the offset for any excess, sampling densely near the star where curvature peaks."""
        offsets = (
            (self.fiber_diameter + self.fwhm)
            / 2
            * np.sqrt(np.expm1(np.linspace(0, 4, n_points) ** 2))
        )
        excesses, first_indices = np.unique(
            np.maximum.accumulate(self.loss(offsets)) - self.margin, return_index=True
        )
        return LightLossCurve(
            tuple(excesses), tuple(offsets[first_indices]), endless=True
        )


def build_curves_from_optics(
    optics: DataFrame, max_offset: float | None = None
) -> OffsetCurves:
    """Build a light-loss curve for each setup in the ``fiber_optics`` table.

    Setups with missing or unphysical values get no curve, so none of their targets receives a waiver.
    """
    is_physical = expr(
        "fiber_diameter > 0 AND seeing_fwhm > 0 AND beta > 1 AND margin_mag >= 0"
    )
    valid_optics = optics.filter(
        f"fiber_type IN {INSTRUMENTS} AND lunation IN {BRIGHTNESS_CLASSES}"
    ).filter(is_physical & is_finite(" + ".join(_OPTICS_COLUMNS)))
    rows = valid_optics.select(
        "observatory", "fiber_type", "lunation", *_OPTICS_COLUMNS
    ).collect()
    return OffsetCurves(
        None,
        {ObservingSetup(*row[:3]): MoffatModel(*row[3:]).curve() for row in rows},
        max_offset,
    )


def _with_curve(df: DataFrame, curves: OffsetCurves, needs_offset: Column) -> DataFrame:
    """Add curve points to rows that need an offset. Other rows get nulls to keep them small."""
    default = (
        curves.default.as_row() if curves.default else (None,) * len(_CURVE_SCHEMA)
    )
    default_columns = {
        name: when(needs_offset, lit(value).cast(dtype))
        for (name, dtype), value in zip(_CURVE_SCHEMA.items(), default)
    }
    if not curves.by_setup:
        return df.withColumns(default_columns)
    key_schema = {
        **dict.fromkeys(ObservingSetup._fields, "string"),
        "wanted": "boolean",
    }
    curve_rows = [
        (*setup, True, *curve.as_row()) for setup, curve in curves.by_setup.items()
    ]
    curve_lookup = broadcast(
        create_literal_df(df.sparkSession, curve_rows, key_schema | _CURVE_SCHEMA)
    )
    joined = (
        df.withColumn("wanted", needs_offset)
        .join(curve_lookup, list(key_schema), "left")
        .drop("wanted")
    )
    return joined.withColumns(
        {name: coalesce(name, fallback) for name, fallback in default_columns.items()}
    )


def with_offsets(df: DataFrame, curves: OffsetCurves) -> DataFrame:
    """Add ``offset_flag`` and ``offset_arcsec`` based on ``excess``. The offset is 0 unless it is applied."""
    segment_sql = "least(greatest(size(filter(excesses, x -> x < excess)), 1), size(excesses) - 1)"
    fraction_sql = (
        "(excess - excesses[segment - 1]) / (excesses[segment] - excesses[segment - 1])"
    )
    is_in_range = is_finite("needed")
    if curves.max_offset is not None:
        is_in_range &= col("needed") <= curves.max_offset
    flag = case_when(
        [
            (NO_USABLE_MAGNITUDE, "excess IS NULL"),
            (OFFSET_NOT_NEEDED, "excess < 0"),
            (OFFSET_NOT_ALLOWED, "can_offset IS NOT TRUE"),
            (OFFSET_APPLIED, is_in_range),
        ],
        otherwise=BEYOND_CURVE,
    )
    return (
        _with_curve(df, curves, expr("excess >= 0 AND can_offset"))
        .withColumn(
            "segment",
            expr(
                f"if(endless OR excess <= element_at(excesses, -1), {segment_sql}, NULL)"
            ),
        )
        .withColumn(
            "height",
            expr(
                f"heights[segment - 1] + {fraction_sql} * (heights[segment] - heights[segment - 1])"
            ),
        )
        .withColumn(
            "needed",
            expr("if(endless, exp(height / 2) * sqrt(abs(expm1(-height))), height)"),
        )
        .withColumn("offset_flag", flag)
        .withColumn(
            "offset_arcsec", expr(f"if(offset_flag = {OFFSET_APPLIED}, needed, 0)")
        )
        .drop(*_CURVE_SCHEMA, "segment", "height", "needed")
    )
