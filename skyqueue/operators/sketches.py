"""Single-pass approximate aggregations using mergeable sketches whose size does not grow with the input."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    lit,
    percentile_approx,
    trunc,
)

from skyqueue.functions.magnitudes import clean_magnitude_sql
from skyqueue.functions.nights import utc_date
from skyqueue.functions.values import is_finite
from skyqueue.schemas import SURVEY_BANDS
from skyqueue.settings import OBSERVATORIES

PERCENTILES = (1, 10, 50, 90, 99)


def estimate_objects_per_month(
    exposure_log: DataFrame, precision_bits: int = 14
) -> DataFrame:
    """Estimate distinct objects per observatory and month, with totals labelled 'all' (default standard error: 0.8%).

    HyperLogLog sketches are built once at the finest grain and merged to compute the totals.
    """
    exposures = exposure_log.filter(
        col("catalogid").isNotNull()
        & col("observatory").isin([site.name for site in OBSERVATORIES])
    )
    monthly_sketches = exposures.groupBy(
        "observatory", trunc(utc_date("logged_at"), "month").alias("month")
    ).agg(
        count("*").alias("n_rows"),
        hll_sketch_agg("catalogid", precision_bits).alias("sketch"),
    )
    return (
        monthly_sketches.cube("observatory", "month")
        .agg(
            expr("sum(n_rows) AS n_rows"),
            expr("hll_sketch_estimate(hll_union_agg(sketch)) AS approx_objects"),
        )
        .selectExpr(
            "coalesce(observatory, 'all') AS observatory",
            "coalesce(date_format(month, 'yyyy-MM'), 'all') AS log_month",
            "n_rows",
            "approx_objects",
        )
    )


def estimate_magnitude_quantiles(
    sources: DataFrame,
    percentiles: Sequence[int] = PERCENTILES,
    rank_error: float = 0.0005,
) -> DataFrame:
    """Estimate percentiles of valid magnitudes per survey band, with a relative rank error of up to ``rank_error``."""
    magnitudes = sources.unpivot([], list(SURVEY_BANDS), "band", "magnitude")
    probabilities = [percentile / 100 for percentile in percentiles]
    return (
        magnitudes.filter(
            is_finite("magnitude") & expr(clean_magnitude_sql("magnitude")).isNotNull()
        )
        .groupBy("band")
        .agg(
            count("*").alias("n_values"),
            percentile_approx(
                "magnitude", probabilities, math.ceil(1 / rank_error)
            ).alias("magnitude"),
        )
        .withColumn("percent_point", lit(list(percentiles)))
        .selectExpr("band", "n_values", "inline(arrays_zip(percent_point, magnitude))")
        .select("band", "percent_point", "n_values", "magnitude")
    )


def find_heavy_hitters(
    exposure_log: DataFrame, min_fraction: float = 0.001
) -> DataFrame:
    """Find objects with at least ``min_fraction`` of an observatory's fibres, excluding any with under half of that.

    A frequent-items sketch with ``20 / min_fraction`` counters has an error below ``min_fraction / 5``,
    so a threshold of ``0.75 * min_fraction`` safely separates the two groups.
    """
    threshold = 0.75 * min_fraction
    top_k_sql = f"approx_top_k(catalogid, {math.ceil(2 / min_fraction)}, {math.ceil(20 / min_fraction)})"
    return (
        exposure_log.filter("catalogid IS NOT NULL")
        .groupBy("observatory")
        .agg(expr("count(*) AS n_total"), expr(f"{top_k_sql} AS top"))
        .selectExpr("observatory", "inline(top) AS (catalogid, approx_rows)", "n_total")
        .filter(f"approx_rows >= {threshold!r}D * n_total")
    )
