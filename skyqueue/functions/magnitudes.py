"""Magnitude expressions, photometric bands and sentinel values for missing magnitudes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr

# Sentinel values that catalogues and submitters use for a missing magnitude.
SENTINEL_MAGNITUDES = (-9999, -999, 0, 99.9, 999)
NO_BOUND = -999

# Maps each band in a design mode's limit arrays, in array order, to the submission column it constrains.
LIMIT_BANDS = {
    "g": "g_mag",
    "r": "r_mag",
    "i": "i_mag",
    "z": "z_mag",
    "bp": "gaia_bp_mag",
    "gaia_g": "gaia_g_mag",
    "rp": "gaia_rp_mag",
    "j": None,
    "h": "h_mag",
    "k": None,
}


def clean_magnitude_sql(magnitude: str) -> str:
    """Return SQL that replaces NaN and sentinel magnitudes with null. Sentinels are compared in single precision."""
    sentinels = ", ".join(f"{value}F" for value in SENTINEL_MAGNITUDES)
    return f"if(isnan({magnitude}) OR {magnitude} IN ({sentinels}), NULL, {magnitude})"


def magnitude_array() -> Column:
    """Return a request's cleaned magnitudes as an array in ``LIMIT_BANDS`` order."""
    columns = ", ".join(column or "NULL" for column in LIMIT_BANDS.values())
    return expr(
        f"transform(array({columns}), magnitude -> double({clean_magnitude_sql('magnitude')}))"
    )


def clean_limits(limits: str) -> Column:
    """Replace NaN and ``NO_BOUND`` entries in a limit array with null."""
    return expr(
        f"transform({limits}, entry -> if(isnan(entry) OR entry = {NO_BOUND}, NULL, entry))"
    )
