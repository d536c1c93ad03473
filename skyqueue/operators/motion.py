"""Apply fixed offsets and proper motion to sky positions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, when

from skyqueue.functions.sphere import offset_position, valid_position
from skyqueue.functions.values import is_finite
from skyqueue.operators.links import filter_current_objects
from skyqueue.settings import CATALOG_EPOCH

MAS_PER_ARCSEC = 1000.0


def has_proper_motion() -> Column:
    """True if both proper motion components are finite."""
    return is_finite("pmra") & is_finite("pmdec")


def apply_offsets(
    df: DataFrame, east_arcsec: Column, north_arcsec: Column
) -> DataFrame:
    """Offset ``ra`` and ``decl`` by true angles on the tangent plane."""
    ra, decl = offset_position("ra", "decl", "_east", "_north")
    offset_columns = {
        "_east": east_arcsec.cast("double"),
        "_north": north_arcsec.cast("double"),
    }
    return (
        df.withColumns(offset_columns)
        .withColumns({"ra": ra, "decl": decl})
        .drop(*offset_columns)
    )


def propagate_positions(
    df: DataFrame, to_year: float, honor_inertial: bool = False
) -> DataFrame:
    """Propagate ``ra`` and ``decl`` from each row's ``epoch`` to a decimal year.

    Rows missing either proper motion component keep their position, as do ``inertial`` rows if
    ``honor_inertial`` is set. Rows without an epoch, such as catalogue rows, default to the catalogue epoch.
    """
    epoch = lit(CATALOG_EPOCH)
    if "epoch" in df.columns:
        epoch = when(is_finite("epoch"), col("epoch").cast("double")).otherwise(epoch)
    should_propagate = (
        has_proper_motion() & expr("inertial IS NOT TRUE")
        if honor_inertial
        else has_proper_motion()
    )
    east, north = (
        when(
            should_propagate,
            col(pm_column).cast("double") * (to_year - epoch) / MAS_PER_ARCSEC,
        ).otherwise(0.0)
        for pm_column in ("pmra", "pmdec")
    )
    return apply_offsets(df, east, north)


def compute_fiber_positions(requests: DataFrame, year: float) -> DataFrame:
    """Compute each request's fibre position by applying the submitted offset, then proper motion."""
    east, north = (
        when(is_finite(name), col(name)).otherwise(0.0)
        for name in ("delta_ra", "delta_dec")
    )
    offset_requests = apply_offsets(requests.filter(valid_position()), east, north)
    propagated = propagate_positions(offset_requests, year, honor_inertial=True)
    return propagated.selectExpr("target_id", "ra AS fiber_ra", "decl AS fiber_decl")


def propagate_catalog_to_year(catalog: DataFrame, year: float) -> DataFrame:
    """Propagate current catalogue objects to the given year and flag those with a known proper motion."""
    current_objects = filter_current_objects(catalog).filter(valid_position())
    return propagate_positions(current_objects, year).select(
        "catalogid",
        col("ra").alias("ra_now"),
        col("decl").alias("decl_now"),
        has_proper_motion().alias("has_motion"),
    )
