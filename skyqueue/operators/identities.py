"""Persistent identities that map an object's ids across catalogue versions."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, least, lit, row_number

from skyqueue.frames import select_schema, union_by_name
from skyqueue.operators.components import connected_components
from skyqueue.operators.links import filter_survey_links
from skyqueue.operators.numbering import get_max_value, number_rows
from skyqueue.operators.skew import join_skewed, join_incremental
from skyqueue.runtime import materialize, materialize_with_size
from skyqueue.schemas import FLAT_IDENTITY, IDENTITY
from skyqueue.settings import CURRENT_VERSION, FIRST_IDENTITY_ID, OLD_VERSIONS, VERSIONS

ID_COLUMNS = tuple(f"catalogid{version}" for version in VERSIONS)
_IDENTITIES_PER_RANGE = 2**16


def find_prior_version_ids(objects: DataFrame, links: DataFrame) -> DataFrame:
    """Map current objects to the prior-version ids that share a survey source with them."""
    source_keys = ["source_id", "origin"]
    survey_links = filter_survey_links(links)
    current_links = join_skewed(
        survey_links.filter(f"version_id = {CURRENT_VERSION}"),
        objects,
        "catalogid",
        "left_semi",
    )
    prior_links = survey_links.filter(col("version_id").isin(*OLD_VERSIONS))
    return (
        join_incremental(
            current_links.selectExpr(
                *source_keys, "catalogid AS catalogid31"
            ).distinct(),
            prior_links.selectExpr(
                *source_keys,
                "version_id AS old_version_id",
                "catalogid AS old_catalogid",
            ).distinct(),
            source_keys,
        )
        .groupBy("catalogid31", "old_version_id", "old_catalogid")
        .agg(count("*").alias("n_sources"))
    )


def build_new_identities(
    matched: DataFrame,
    links: DataFrame,
    catalog: DataFrame,
    identities: DataFrame,
    run_date: date,
) -> DataFrame:
    """Create identities for ``matched`` objects that have none, one per combination of prior-version ids."""
    existing_ids = (
        identities.filter("catalogid31 IS NOT NULL")
        .selectExpr("catalogid31 AS catalogid")
        .distinct()
    )
    new_ids = join_incremental(matched, existing_ids, "catalogid", "left_anti")
    objects = materialize_with_size(
        join_incremental(
            new_ids, catalog.select("catalogid", "ra", "decl"), "catalogid"
        )
    )
    prior_ids = materialize(
        find_prior_version_ids(objects.lookup.select("catalogid"), links)
    )
    new_identities = objects.rows.withColumnRenamed("catalogid", "catalogid31")
    object_ids = new_identities.select("catalogid31")
    for version in OLD_VERSIONS:
        version_matches = prior_ids.filter(f"old_version_id = {version}")
        version_matches = version_matches.selectExpr(
            "catalogid31", f"old_catalogid AS catalogid{version}"
        )
        unmatched = object_ids.join(
            version_matches.select("catalogid31").distinct(), "catalogid31", "left_anti"
        )
        # Unlike an outer join, an inner join can split the skewed side when an object has many matches.
        new_identities = join_skewed(
            new_identities, union_by_name([version_matches, unmatched]), "catalogid31"
        )
    start_id = max(
        FIRST_IDENTITY_ID, get_max_value(identities, "identity_id", default=0) + 1
    )
    numbered = number_rows(
        new_identities, ID_COLUMNS[::-1], "identity_id", start=start_id
    ).rows
    return select_schema(numbered.withColumn("last_updated", lit(run_date)), IDENTITY)


def lowest_identity_per_object(identities: DataFrame) -> DataFrame:
    """Return the minimum ``identity_id`` for each current ``catalogid``."""
    return identities.groupBy(col("catalogid31").alias("catalogid")).agg(
        F.min("identity_id").alias("identity_id")
    )


def explode_catalog_ids(identities: DataFrame) -> DataFrame:
    """Explode each identity into one row per distinct non-null ``catalogid``, keeping all its columns."""
    exploded = identities.withColumn(
        "catalogid", expr(f"explode(array_distinct(array({', '.join(ID_COLUMNS)})))")
    )
    return exploded.filter("catalogid IS NOT NULL")


def _rank_identities_per_catalogid(exploded: DataFrame) -> DataFrame:
    """Add each identity's ``id_rank`` among the ``n_associated`` identities that share its ``catalogid``.

    Identity ids are sequential, so rows are ranked within id ranges and offset by the row count of the
    preceding ranges. This keeps the ranking parallel even for a hot key.
    """
    range_keys = ["catalogid", "id_range"]
    catalogid_window = Window.partitionBy("catalogid")
    exploded = exploded.withColumn(
        "id_range", expr(f"identity_id div {_IDENTITIES_PER_RANGE}")
    )
    rank_offset = F.sum("count").over(catalogid_window.orderBy("id_range")) - col(
        "count"
    )
    count_columns = {
        "earlier": rank_offset,
        "n_associated": F.sum("count").over(catalogid_window),
    }
    range_counts = exploded.groupBy(*range_keys).count().withColumns(count_columns)
    rank_in_range = row_number().over(
        Window.partitionBy(*range_keys).orderBy("identity_id")
    )
    return exploded.join(range_counts, range_keys).withColumn(
        "id_rank", col("earlier") + rank_in_range
    )


def _rank_identities_with_positions(
    exploded: DataFrame, positions: DataFrame
) -> DataFrame:
    """Rank identities as in :func:`_rank_identities_per_catalogid` and add the position of each ``catalogid``.

    Except for hot keys, the count, rank and join share a single shuffle.
    """
    hot_keys = materialize_with_size(
        exploded.groupBy("catalogid")
        .count()
        .filter(col("count") > _IDENTITIES_PER_RANGE)
    )
    rank_window = Window.partitionBy("catalogid").orderBy("identity_id")
    count_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    non_skewed = (
        exploded.join(hot_keys.keys("catalogid"), "catalogid", "left_anti")
        .withColumns(
            {
                "id_rank": row_number().over(rank_window),
                "n_associated": count("*").over(count_window),
            }
        )
        .filter("identity_id IS NOT NULL")
        .join(positions, "catalogid", "left")
    )
    if not hot_keys.n_rows:
        return non_skewed
    exploded, positions = (
        hot_keys.narrow_down(df, "catalogid") for df in (exploded, positions)
    )
    return union_by_name(
        [
            non_skewed,
            join_skewed(
                _rank_identities_per_catalogid(exploded), positions, "catalogid", "left"
            ),
        ]
    )


def build_flat_identities(
    identities: DataFrame, catalog: DataFrame, subset: DataFrame | None = None
) -> DataFrame:
    """Build the lookup table from catalogue id to identity, with one row per identity and version that has an id.

    ``subset`` restricts the output to the given identities; counts and ranks still cover all identities.
    ``pk`` is ``3 * identity_id`` plus the version's index, so it is deterministic across tables, deltas, replicas
    and runs. It wraps around at 64 bits, so keys can only collide for ids more than 6 * 10^18 apart.
    """
    versions_sql = ", ".join(
        f"if(catalogid{version} = catalogid, {version}, NULL)" for version in VERSIONS
    )
    exploded = explode_catalog_ids(identities).selectExpr(
        "catalogid", "identity_id", "ra", "decl", f"array({versions_sql}) AS versions"
    )
    positions = catalog.selectExpr(
        "catalogid", "ra AS ra_catalogid", "decl AS decl_catalogid"
    )
    if subset is None:
        ranked = _rank_identities_with_positions(exploded, positions)
    else:
        subset_keys = materialize_with_size(
            explode_catalog_ids(subset).select("catalogid", "identity_id")
        )
        ranked = _rank_identities_with_positions(
            *(subset_keys.prune(df, "catalogid") for df in (exploded, positions))
        )
        ranked = subset_keys.narrow_down(ranked, "identity_id")
    pk_sql = f"pmod(cast(identity_id AS decimal(19)) * {len(VERSIONS)} + slot + {2**63}, {2**64}) - {2**63}"
    flat = (
        ranked.selectExpr("*", "posexplode(versions) AS (slot, version_id)")
        .filter("version_id IS NOT NULL")
        .withColumnsRenamed({"ra": "ra_identity", "decl": "decl_identity"})
        .withColumn("pk", expr(pk_sql))
    )
    return select_schema(flat, FLAT_IDENTITY)


def with_flat_counts(identities: DataFrame, flat: DataFrame) -> DataFrame:
    """Add each identity's flat row count and the number of those rows whose id is shared with another identity."""
    counts = flat.groupBy("identity_id").agg(
        expr("int(count(*)) AS n_flat"),
        expr("int(count_if(n_associated > 1)) AS n_shared"),
    )
    return identities.join(counts, "identity_id", "left").fillna(
        0, ["n_flat", "n_shared"]
    )


def group_connected_ids(links: DataFrame, identities: DataFrame) -> DataFrame:
    """Group catalogue ids into connected components through shared sources and identities.

    Each source or identity links its ids to its minimum id rather than pairwise, which gives the same
    components with only one edge per id.
    """
    source_keys = ["origin", "source_id"]
    survey_links = filter_survey_links(links)
    hubs = survey_links.groupBy(*source_keys).agg(F.min("catalogid").alias("hub"))
    source_edges = join_skewed(survey_links, hubs, source_keys).select(
        "catalogid", "hub"
    )
    identity_edges = explode_catalog_ids(identities).select(
        "catalogid", least(*ID_COLUMNS).alias("hub")
    )
    edges = source_edges.unionByName(identity_edges).toDF("node", "other")
    members = connected_components(edges).toDF("catalogid", "component")
    component_stats = members.groupBy("component").agg(
        F.min("catalogid").alias("family_id"), count("*").alias("family_size")
    )
    return join_skewed(members, component_stats, "component").select(
        "catalogid", "family_id", "family_size"
    )
