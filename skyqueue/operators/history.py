"""Observing log reports: observation history, logging delays, backlog, completion and coverage."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, explode, expr, lit, when

from skyqueue.frames import union_by_name
from skyqueue.functions.healpix import pixel_count, with_pixel
from skyqueue.functions.nights import exposure_night, timestamp_to_mjd, mjd_to_night
from skyqueue.functions.sphere import valid_position
from skyqueue.functions.values import is_finite
from skyqueue.operators.identities import explode_catalog_ids
from skyqueue.operators.numbering import rank_within
from skyqueue.operators.observing import OBJECT_SITE_KEY
from skyqueue.operators.skew import join_skewed
from skyqueue.runtime import materialize, materialize_with_size
from skyqueue.settings import CURRENT_VERSION, OBSERVATORIES, Observatory

_SITE_NAMES = [site.name for site in OBSERVATORIES]


def history_by_night(pairs: DataFrame, exposures: DataFrame) -> DataFrame:
    """Return one row per request-object pair, site and night on which the object was observed."""
    request_pairs = materialize_with_size(
        pairs.select("target_id", "catalogid", "observe_from_mjd")
    )
    daily_stats = (
        request_pairs.narrow_down(exposures, "catalogid")
        .withColumn("night", exposure_night())
        .filter("night IS NOT NULL")
        .groupBy(*OBJECT_SITE_KEY, "night", "day")
        .agg(
            expr("count(*) AS n"),
            expr("min(epoch) AS first_epoch"),
            expr("max(epoch) AS last_epoch"),
        )
    )
    return (
        join_skewed(request_pairs.rows, daily_stats, "catalogid")
        .groupBy("target_id", *OBJECT_SITE_KEY, "night")
        .agg(
            expr("sum(n) AS n_epochs"),
            expr("min(first_epoch) AS first_epoch"),
            expr("max(last_epoch) AS last_epoch"),
            expr("sum(if(day > observe_from_mjd, n, 0)) AS n_done"),
        )
    )


def observation_history(pairs: DataFrame, exposures: DataFrame) -> DataFrame:
    """Collect all epochs into a sorted array for each request-object pair and site.

    Daily arrays are sorted in parallel and then concatenated, but the final array still grows with the object's
    number of log rows. Use :func:`history_by_night` if a frequently observed object would not fit in one row.
    """
    request_pairs = materialize_with_size(
        pairs.select("target_id", "catalogid", "observe_from_mjd")
    )
    object_ids = request_pairs.lookup.select("catalogid").distinct()
    epochs_by_day = (
        join_skewed(
            request_pairs.narrow_down(exposures, "catalogid"),
            object_ids,
            "catalogid",
            "left_semi",
        )
        .groupBy(*OBJECT_SITE_KEY, "day")
        .agg(expr("sort_array(collect_list(epoch)) AS epochs"))
        .groupBy(*OBJECT_SITE_KEY)
        .agg(expr("sort_array(collect_list(struct(day, epochs))) AS days"))
    )
    pairs_by_site = request_pairs.rows.withColumn(
        "observatory", explode(lit(_SITE_NAMES))
    )
    n_done_sql = "aggregate(days, 0L, (n, entry) -> n + if(entry.day > observe_from_mjd, size(entry.epochs), 0))"
    return (
        join_skewed(pairs_by_site, epochs_by_day, OBJECT_SITE_KEY, "left")
        .withColumn("epochs", expr("coalesce(flatten(days.epochs), array())"))
        .selectExpr(
            "target_id",
            *OBJECT_SITE_KEY,
            "epochs",
            "bigint(size(epochs)) AS n_epochs",
            "try_element_at(epochs, -1) AS last_epoch",
            f"coalesce({n_done_sql}, 0) AS n_done",
        )
    )


def logging_delays(
    log_with_nights: DataFrame, sites: Sequence[Observatory] = OBSERVATORIES
) -> DataFrame:
    """Summarize log volume and late-arriving rows per observatory and night."""
    return (
        log_with_nights.withColumn(
            "delay", mjd_to_night(timestamp_to_mjd("logged_at"), sites) - col("night")
        )
        .groupBy("observatory", "night")
        .agg(
            expr("count(*) AS n_rows"),
            expr("count(DISTINCT configuration_id) AS n_configurations"),
            expr("count_if(delay > 0) AS n_late"),
            expr("max(delay) AS max_delay_nights"),
        )
    )


def nightly_backlog(
    pairs: DataFrame, exposures: DataFrame, first_night: int, last_night: int
) -> DataFrame:
    """Count pending active pairs and their remaining exposures per assigned observatory and night.

    To avoid exploding pairs into one row per night, each pair emits a delta when its observing window opens,
    on each night with new exposures and when the window closes. The backlog is the running sum of these deltas.
    """
    group_keys = [
        *OBJECT_SITE_KEY,
        "observe_from_mjd",
        "n_exposures",
        "opens",
        "closes",
    ]
    requests = materialize_with_size(
        pairs.filter("active AND observe_from_mjd IS NOT NULL AND n_exposures > 0")
        .withColumn("opens", expr(f"greatest(observe_from_mjd, {first_night})"))
        .withColumn("closes", expr(f"least(observe_until_mjd, {last_night})"))
        .filter(col("observatory").isin(_SITE_NAMES) & expr("opens <= closes"))
        .groupBy(*group_keys)
        .agg(count("*").alias("n_pairs"))
    )
    daily_counts = (
        requests.narrow_down(exposures.filter(f"epoch < {last_night}"), "catalogid")
        .groupBy(*OBJECT_SITE_KEY, "day", expr("floor(epoch) + 1 AS counts_from"))
        .agg(count("*").alias("n_new"))
    )
    progress_events = (
        join_skewed(daily_counts, requests.lookup, OBJECT_SITE_KEY)
        .filter("day > observe_from_mjd AND counts_from <= closes")
        .withColumn(
            "n_done",
            F.sum("n_new").over(
                Window.partitionBy(*group_keys).orderBy("day", "counts_from")
            ),
        )
        .filter("n_done - n_new < n_exposures")
        .selectExpr(
            "*",
            "greatest(counts_from, opens) AS starts",
            "-int(n_done >= n_exposures) AS waiting",
            "-least(n_new, n_exposures - n_done + n_new) AS wanted",
        )
    )
    open_events = requests.rows.selectExpr(
        "*", "opens AS starts", "1 AS waiting", "n_exposures AS wanted"
    )
    deltas = union_by_name([open_events, progress_events]).selectExpr(
        "observatory",
        "waiting",
        "wanted",
        "stack(2, starts, n_pairs, closes + 1L, -n_pairs) AS (night, weight)",
    )
    calendar = pairs.sparkSession.range(
        first_night, last_night + 1, numPartitions=1
    ).select(explode(lit(_SITE_NAMES)).alias("observatory"), col("id").alias("night"))
    cumulative_window = Window.partitionBy("observatory").orderBy("night")
    return (
        union_by_name([deltas.filter(f"night <= {last_night}"), calendar])
        .groupBy("observatory", "night")
        .agg(
            *(
                expr(f"coalesce(sum({name} * weight), 0) AS {name}")
                for name in ("waiting", "wanted")
            )
        )
        .select(
            "observatory",
            col("night").cast("int"),
            F.sum("waiting").over(cumulative_window).alias("n_waiting"),
            F.sum("wanted").over(cumulative_window).alias("exposures_left"),
        )
    )


def exact_median(
    df: DataFrame, group_col: str, value_col: str, output_col: str
) -> DataFrame:
    """Compute the exact median per group. Spark's built-in would buffer all of a group's values in one task."""
    ranked = rank_within(
        df.select(group_col, value_col).dropna(),
        [group_col],
        [value_col],
        "_rank",
        "_size",
    )
    return (
        ranked.filter("abs(2 * _rank - _size - 1) <= 1")
        .groupBy(group_col)
        .agg(avg(value_col).alias(output_col))
    )


def completion_by_program(
    requests: DataFrame, matches: DataFrame, exposures: DataFrame, tonight: int
) -> DataFrame:
    """Count started, completed and expired incomplete requests per program, and compute the median wait."""
    valid_requests = requests.filter(
        "observe_from_mjd IS NOT NULL AND n_exposures > 0"
    ).selectExpr(
        "target_id",
        "coalesce(program, '') AS program",
        "n_exposures",
        "observe_from_mjd",
        "observe_until_mjd",
    )
    start_keys = ["catalogid", "observe_from_mjd"]
    pairs = materialize_with_size(
        join_skewed(
            matches, valid_requests.select("target_id", "observe_from_mjd"), "target_id"
        )
    )
    daily_stats = (
        pairs.narrow_down(exposures, "catalogid")
        .groupBy("catalogid", "day")
        .agg(expr("count(*) AS n"), expr("min(epoch) AS first_epoch"))
    )
    stats_by_start = (
        join_skewed(
            daily_stats, pairs.lookup.select(*start_keys).distinct(), "catalogid"
        )
        .filter("day > observe_from_mjd")
        .groupBy(*start_keys)
        .agg(expr("sum(n) AS n"), expr("min(first_epoch - observe_from_mjd) AS wait"))
    )
    progress = (
        join_skewed(pairs.rows, stats_by_start, start_keys)
        .groupBy("target_id")
        .agg(expr("sum(n) AS n_done"), expr("min(wait) AS wait"))
    )
    outcomes = materialize(
        valid_requests.join(progress, "target_id", "left").selectExpr(
            "program",
            "wait",
            "coalesce(n_done, 0) >= n_exposures AS complete",
            f"observe_until_mjd < {tonight} AS expired",
        )
    )
    totals = outcomes.groupBy("program").agg(
        expr("count(*) AS n_targets"),
        expr("count(wait) AS n_started"),
        expr("count_if(complete) AS n_complete"),
        expr("count_if(expired AND NOT complete) AS n_expired"),
    )
    return totals.join(
        exact_median(outcomes, "program", "wait", "median_wait_days"), "program", "left"
    )


def summarize_identity_exposures(identities: DataFrame, log: DataFrame) -> DataFrame:
    """Summarize each identity's log rows across all its catalogue ids. The log is pre-aggregated for the join."""
    object_stats = (
        log.filter("catalogid IS NOT NULL")
        .withColumn("epoch", when(is_finite("epoch"), col("epoch")))
        .groupBy(*OBJECT_SITE_KEY)
        .agg(
            expr("count(*) AS n"),
            expr("min(epoch) AS first_epoch"),
            expr("max(epoch) AS last_epoch"),
        )
    )
    return (
        join_skewed(explode_catalog_ids(identities), object_stats, "catalogid")
        .groupBy("identity_id")
        .agg(
            expr("sum(n) AS n_rows"),
            expr("sum(if(catalogid <=> catalogid31, 0, n)) AS n_under_old_ids"),
            expr("int(count(DISTINCT observatory)) AS n_observatories"),
            expr("min(first_epoch) AS first_epoch"),
            expr("max(last_epoch) AS last_epoch"),
        )
    )


def build_coverage_map(
    catalog: DataFrame, targets: DataFrame, log: DataFrame, nside: int
) -> DataFrame:
    """Count objects, targets and exposures per HEALPix pixel, including empty pixels."""
    log_counts = (
        log.filter("catalogid IS NOT NULL")
        .groupBy("catalogid")
        .agg(count("*").alias("n_logged"))
    )
    objects = catalog.filter(valid_position()).join(log_counts, "catalogid", "left")
    return (
        union_by_name(
            [
                with_pixel(objects, nside).select("pixel", "version_id", "n_logged"),
                with_pixel(targets.filter(valid_position()), nside).select(
                    "pixel", "target_id"
                ),
                catalog.sparkSession.range(pixel_count(nside)).toDF("pixel"),
            ]
        )
        .groupBy(col("pixel").cast("int").alias("pixel"))
        .agg(
            expr(f"count_if(version_id = {CURRENT_VERSION}) AS n_objects"),
            expr("count(target_id) AS n_targets"),
            expr("coalesce(sum(n_logged), 0) AS n_exposures"),
            expr("count(n_logged) AS n_observed"),
        )
    )
