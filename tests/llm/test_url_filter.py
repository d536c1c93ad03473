"""Tests for URL rules and the blocked Bloom filter. All URLs are synthetic."""

import pytest
from pyspark.sql.functions import col, lit

from skyqueue.llm.url_filter import (
    ALLOW,
    BLOCK,
    UrlRule,
    build_blocklist,
    canonical_url,
    drop_blocked,
    classify_urls,
)
from tests.builders import collect_sorted_rows
from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    documents,
    with_conflicting_columns,
)


def make_pages_df(spark, urls):
    return documents(spark, enumerate(urls)).toDF("page_id", "url")


def test_url_variants_normalize_to_same_canonical_url(spark):
    cases = {
        "HTTPS://user@WWW.Example.test.:443//a//b/?z=1&utm_source=x&a=2#top": "example.test/a/b?a=2&z=1",
        "http://example.test/a/b?a=2&&z=1&ref=y": "example.test/a/b?a=2&z=1",
        "http://example.test:8080/A?refund=1": "example.test:8080/A?refund=1",
        "http://example.test/?": "example.test",
        "file:///etc": None,
        "example.test/a": None,
        None: None,
    }
    result_df = make_pages_df(spark, cases).select("page_id", canonical_url(col("url")))
    assert collect_sorted_rows(result_df) == list(enumerate(cases.values()))


def test_applies_longest_matching_rule_and_falls_back_to_blocklist(spark):
    rules = [
        UrlRule(ALLOW, "test", "/"),
        UrlRule(BLOCK, "a.test", "/x"),
        UrlRule(ALLOW, "a.test", "/x/ok"),
    ]
    rules += [UrlRule(ALLOW, "b.org"), UrlRule(BLOCK, "b.org")]
    cases = {
        "http://M.A.test/xy?q#f": ("m.a.test", "/xy", "a.test/x", BLOCK, False),
        "http://a.test/x/ok/1": ("a.test", "/x/ok/1", "a.test/x/ok", ALLOW, True),
        "http://aa.test/x": ("aa.test", "/x", "test/", ALLOW, False),
        "http://a.test/X": ("a.test", "/X", "test/", ALLOW, False),
        "http://a.test?u=http://b.org/": ("a.test", "", None, ALLOW, False),
        "http://b.org#/x": ("b.org", "", "b.org", BLOCK, False),
        "https://www.spam.example/win/": (
            "www.spam.example",
            "/win/",
            None,
            BLOCK,
            True,
        ),
        "http://É.Example/a\nb": ("É.example", "/a\nb", None, ALLOW, False),
        "a.test/x": ("", "", None, ALLOW, False),
        "": ("", "", None, ALLOW, False),
        None: ("", "", None, ALLOW, False),
        "http://long.example/"
        + "p/" * 500_000: ("long.example", "/" + "p/" * 500_000, None, ALLOW, False),
    }
    blocklist = build_blocklist(
        make_pages_df(
            spark, ["http://spam.example/win", "http://a.test/x/ok/1", None, ""] * 2
        )
    )
    pages_df = with_conflicting_columns(make_pages_df(spark, cases)).withColumn(
        "host", lit("mine")
    )
    assert collect_sorted_rows(classify_urls(pages_df, blocklist, rules)) == [
        (page_id, *expected) for page_id, expected in enumerate(cases.values())
    ]
    allowed_rows = [
        (page_id, url, *CONFLICTING_COLUMN_NAMES, "mine")
        for page_id, (url, case) in enumerate(cases.items())
        if case[3] == ALLOW
    ]
    assert collect_sorted_rows(drop_blocked(pages_df, blocklist, rules)) == allowed_rows


@pytest.mark.parametrize(
    ("bits_per_url", "max_broadcast_bytes", "false_positives"),
    [(16, 2**26, range(100)), (2, 0, range(5000, 20_001))],
    ids=["roomy_and_broadcast", "overfull_and_joined"],
)
def test_false_positives_are_bounded_and_never_blocked(
    spark, as_on_a_cluster, capsys, bits_per_url, max_broadcast_bytes, false_positives
):
    crawl_df = spark.range(40_000).selectExpr(
        "id AS page_id", "'http://h.example/' || if(id < 30000, id, 7) AS url"
    )
    blocklist = build_blocklist(
        crawl_df.filter("page_id < 10000"), bits_per_url, max_broadcast_bytes
    )
    probed_df = blocklist.probe(
        crawl_df.select(canonical_url(col("url")).alias("canonical"))
    )
    assert probed_df.filter("possible").count() - 20_000 in false_positives
    blocked_df = classify_urls(crawl_df, blocklist).filter(col("verdict") == BLOCK)
    assert collect_sorted_rows(blocked_df, "page_id") == [
        (page_id,) for page_id in (*range(10_000), *range(30_000, 40_000))
    ]
    blocked_df.explain()
    assert (
        "ShuffledHashJoin" in (plan := capsys.readouterr().out) and "Python" not in plan
    )


def test_empty_tables(spark):
    blocklist = build_blocklist(make_pages_df(spark, []))
    assert collect_sorted_rows(
        classify_urls(make_pages_df(spark, ["http://a.test/"]), blocklist), "verdict"
    ) == [(ALLOW,)]
    assert classify_urls(make_pages_df(spark, []), blocklist).count() == 0
