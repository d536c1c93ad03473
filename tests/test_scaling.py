"""Tests for the query plan properties needed to scale to large, skewed data."""

from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from skyqueue import runtime
from skyqueue.errors import ConfigurationError
from skyqueue.operators import identities
from skyqueue.operators.skew import broadcast_if_small, join_skewed, join_incremental
from skyqueue.queries import brightness, matching, observing, registry, sky, surveys
from skyqueue.sources.tables import Table
from tests.builders import make_df, collect_sorted_rows, sky_object
from tests.plans import get_query_plan, recorded_plans


def test_skew_join_splits_hot_key_between_aggregations_on_join_key(
    spark, as_on_a_cluster
):
    facts = spark.range(90_000, numPartitions=16).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "xxhash64(id) AS value"
    )
    small_partition_conf = {
        "spark.sql.shuffle.partitions": 64,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    }
    with runtime.session_settings(spark, small_partition_conf):
        joined = join_skewed(facts, facts.groupBy("key").count(), "key")
        result = (
            joined.groupBy("key")
            .agg(F.max("value"), F.max("count").alias("size"))
            .where("size > 1")
        )
        assert [row.size for row in result.collect()] == [30_000]
    assert "skew=true" in get_query_plan(result)


@pytest.mark.parametrize(
    "query",
    [
        brightness.bright_limit_flags,
        matching.blind_match_accuracy,
        matching.cone_match_targets,
        matching.match_radius_sweep,
        matching.match_surveys_by_position,
        observing.eligible_targets,
        sky.field_target_demand,
        surveys.sample_surveys,
    ],
    ids=lambda query: query.__name__,
)
def test_spatial_queries_avoid_nested_loop_joins_sort_aggregates_and_python_udfs(
    spark, small_tables, as_on_a_cluster, query
):
    with recorded_plans(spark) as plans:
        plans.append(get_query_plan(query(spark, small_tables)))
    for node in (
        "Cartesian",
        "NestedLoop",
        "SortAggregate",
        "Python",
        "InArrow",
        "InPandas",
    ):
        assert not any(node in plan for plan in plans), node


def test_nearest_field_avoids_shuffle_and_prunes_columns(
    spark, small_tables, as_on_a_cluster
):
    plan = get_query_plan(sky.nearest_field(spark, small_tables), "formatted")
    assert "hashpartitioning" not in plan
    assert "struct<target_id:bigint,ra:double,decl:double>" in plan


def test_target_versions_are_partially_deduplicated_before_shuffle(spark, small_tables):
    assert "row_number(), 1, Partial" in get_query_plan(
        registry.report_ignored_changes(spark, small_tables)
    )


def test_broadcasts_only_when_measured_size_is_within_threshold(
    spark, as_on_a_cluster, monkeypatch
):
    monkeypatch.setattr(runtime, "MAX_BROADCAST_BYTES", 80)
    for n_rows, expected in ((10, True), (11, False)):
        for lookup in (
            broadcast_if_small(spark.range(n_rows), 10),
            runtime.materialize_with_size(spark.range(n_rows)).lookup,
        ):
            assert (
                "Broadcast" in get_query_plan(spark.range(100).join(lookup, "id"))
            ) == expected


def test_incremental_join_filters_large_table_before_shuffle(spark, as_on_a_cluster):
    joined = join_incremental(
        spark.range(-1, 2), spark.range(10**6).groupBy("id").count(), "id", "left"
    )
    plan = get_query_plan(joined)
    assert collect_sorted_rows(joined) == [(-1, None), (0, 1), (1, 1)]
    assert plan.rindex("Exchange hashpartitioning") < plan.index("BroadcastHashJoin")


@pytest.mark.parametrize("most_keys", [1000, 10], ids=["few_keys", "many_keys"])
def test_key_filter_is_exact_and_broadcasts_only_within_key_limit(
    spark, as_on_a_cluster, monkeypatch, most_keys
):
    monkeypatch.setattr(runtime, "MAX_BROADCAST_KEYS", most_keys)
    keys = runtime.materialize_with_size(
        spark.range(-500, 500).selectExpr("int(id) AS id")
    )
    filtered = keys.narrow_down(spark.range(-50_000, 50_000), "id")
    assert ("Broadcast" in get_query_plan(filtered)) == (most_keys == 1000)
    assert sorted(collect_sorted_rows(filtered)) == [(key,) for key in range(-500, 500)]


def test_key_filter_is_exact_and_uses_broadcast_join_for_many_dense_keys(
    spark, as_on_a_cluster, monkeypatch
):
    monkeypatch.setattr(runtime, "MAX_BROADCAST_KEYS", 10)
    filter_ids = [-(2**63), *range(-100, 100, 3), 2**63 - 1]
    stored_ids = [None, -(2**63), 1 - 2**63, *range(-200, 200), 2, 2**63 - 2, 2**63 - 1]
    keys, table = (
        make_df(spark, {"id": "bigint"}, [{"id": key} for key in ids])
        for ids in ([*filter_ids, 2, None], stored_ids)
    )
    filtered = runtime.materialize_with_size(keys).narrow_down(table, "id")
    assert "BroadcastHashJoin" in get_query_plan(filtered)
    assert collect_sorted_rows(filtered) == [(key,) for key in sorted([*filter_ids, 2])]


def test_incremental_join_shuffles_each_side_once_for_many_sparse_keys(
    spark, as_on_a_cluster, monkeypatch
):
    monkeypatch.setattr(runtime, "MAX_BROADCAST_KEYS", 10)
    joined = join_incremental(spark.range(0, 10_000, 100), spark.range(5000), "id")
    assert get_query_plan(joined).count("Exchange hashpartitioning") == 2
    assert collect_sorted_rows(joined) == [(key,) for key in range(0, 5000, 100)]


def test_append_missing_avoids_shuffle(spark, as_on_a_cluster, tmp_path):
    table = Table(spark, str(tmp_path / "table"), {"id": "bigint"})
    table.append(spark.range(10))
    with recorded_plans(spark) as plans:
        assert table.append_missing(spark.range(8, 15), ["id"]) == 5
    assert not any("hashpartitioning" in plan for plan in plans)
    assert collect_sorted_rows(table.read()) == [(key,) for key in range(15)]


@pytest.mark.parametrize("per_range", [2, 100], ids=["a_popular_id", "no_popular_id"])
def test_identities_are_ranked_in_ranges_only_for_skewed_catalogids(
    spark, as_on_a_cluster, monkeypatch, per_range
):
    monkeypatch.setattr(identities, "_IDENTITIES_PER_RANGE", per_range)
    identities_df = make_df(
        spark,
        "identities",
        [{"identity_id": n, "catalogid31": 7 if n < 5 else 8} for n in range(7)],
    )
    catalog = make_df(
        spark, "sky_catalog", [sky_object(7, ra=1.0), sky_object(8, ra=2.0)]
    )
    all_expected_rows = [
        *((n, 1.0, 5, n + 1) for n in range(5)),
        (5, 2.0, 2, 1),
        (6, 2.0, 2, 2),
    ]
    for subset, expected_rows in (
        (None, all_expected_rows),
        (identities_df.where("identity_id % 3 = 0"), all_expected_rows[::3]),
    ):
        flattened = identities.build_flat_identities(identities_df, catalog, subset)
        assert ("id_range" in get_query_plan(flattened)) == (per_range == 2)
        assert (
            collect_sorted_rows(
                flattened, "identity_id", "ra_catalogid", "n_associated", "id_rank"
            )
            == expected_rows
        )


def test_shared_folder_uses_checkpoint_dir_and_requires_it_on_cluster():
    def make_cluster_session(
        conf: dict, current_checkpoint_dir: str | None = None
    ) -> SimpleNamespace:
        checkpoint_dirs = [current_checkpoint_dir]
        context = SimpleNamespace(
            master="yarn",
            getCheckpointDir=lambda: checkpoint_dirs[-1],
            setCheckpointDir=checkpoint_dirs.append,
        )
        return SimpleNamespace(conf=conf, sparkContext=context)

    checkpoint_conf = {"spark.checkpoint.dir": "hdfs:///shared"}
    assert (
        runtime.get_shared_folder(make_cluster_session(checkpoint_conf))
        == "hdfs:///shared"
    )
    assert (
        runtime.get_shared_folder(
            make_cluster_session(checkpoint_conf, "file:/elsewhere/1")
        )
        == "hdfs:///shared"
    )
    assert (
        runtime.get_shared_folder(
            make_cluster_session(checkpoint_conf, "hdfs://head/shared/1")
        )
        == "hdfs://head/shared/1"
    )
    with pytest.raises(ConfigurationError):
        runtime.get_shared_folder(make_cluster_session({}))
