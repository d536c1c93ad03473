"""Allowing and blocking URLs by host-and-path rules and by a list of blocked URLs, in built-in functions only.

The list is summarised in a blocked Bloom filter (Putze et al., 2007): a canonical URL picks one block of eight
64-bit words and sets one bit in each, so a single lookup tests it. URLs that fail the test are certainly not
listed. Only the others enter an exact hash join with the list, which removes the false positives.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    broadcast,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    expr,
    get,
    lit,
    nullif,
    pmod,
    regexp_extract,
    regexp_replace,
    sort_array,
    split,
    struct,
    transform,
    translate,
    xxhash64,
)

from skyqueue.operators.skew import join_skewed
from skyqueue.runtime import materialize_with_metrics

ALLOW, BLOCK = "allow", "block"

_WORDS_PER_BLOCK = 8
_URL_PARTS = r"://([^/?#]*)([^?#]*)(?:\?([^#]*))?"

# Query parameters that say where a visitor came from, not which page they want.
_TRACKING_PARAMETER = r"(?i)^(utm_[a-z]+|fbclid|gclid|msclkid|ref)(=|\z)"


@dataclass(frozen=True)
class UrlRule:
    """Fits a URL on ``host``, given in lower case, or on any of its subdomains, whose path starts with ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = ""


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, with A to Z lower-cased; else, or if null, empty."""
    host = coalesce(regexp_extract(url, _URL_PARTS, 1), lit(""))
    return translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty if the URL is null or has no ``://``."""
    return coalesce(regexp_extract(url, _URL_PARTS, 2), lit(""))


def canonical_url(url: Column) -> Column:
    """One spelling for the URLs of a page, or null if there is no host.

    The scheme, user, ``www.``, default ports, repeated and trailing slashes, tracking parameters and the fragment
    go, and the other parameters are sorted.
    """
    host = regexp_replace(url_host(url), r"(?s)^(.*@)?(www\.)?|\.?(:(80|443)?)?\z", "")
    path = regexp_replace(url_path(url), r"/(?=/|\z)", "")
    parameters = split(regexp_extract(url, _URL_PARTS, 3), "&")
    wanted = F.filter(
        parameters,
        lambda parameter: (parameter != "") & ~parameter.rlike(_TRACKING_PARAMETER),
    )
    query = nullif(array_join(sort_array(wanted), "&"), lit(""))
    return concat(nullif(host, lit("")), concat_ws("?", path, query))


def best_matching_rule(host: Column, path: Column, rules: Sequence[UrlRule]) -> Column:
    """A struct of the ``rule`` that fits with the longest host and path, and its ``verdict``; null if none fits.

    Of equally long rules, a blocking one wins.
    """
    ranked = sorted(
        rules,
        key=lambda rule: (
            -len(rule.host + rule.path),
            rule.verdict != BLOCK,
            rule.host,
        ),
    )
    table = array(
        *(struct(lit(rule.host), lit(rule.path), lit(rule.verdict)) for rule in ranked)
    )
    fitting = F.filter(
        table.cast("array<struct<host: string, path: string, verdict: string>>"),
        lambda rule: ((host == rule.host) | host.endswith(concat(lit("."), rule.host)))
        & path.startswith(rule.path),
    )
    named = transform(
        fitting,
        lambda rule: struct(
            concat(rule.host, rule.path).alias("rule"), rule.verdict.alias("verdict")
        ),
    )
    return get(named, 0)


def _with_bloom_position(urls: DataFrame, n_blocks: int) -> DataFrame:
    """Add the ``block`` of each ``canonical`` URL, and ``bits``, of which six choose its bit in each word."""
    return urls.withColumns(
        {
            "block": pmod(xxhash64("canonical"), lit(n_blocks)),
            "bits": xxhash64(lit(1), "canonical"),
        }
    )


def _mask(word: int) -> str:
    return f"shiftleft(1L, int(shiftright(bits, {6 * word}) & 63))"


@dataclass(frozen=True)
class Blocklist:
    """Distinct ``canonical`` URLs, and the non-empty ones among the ``n_blocks`` blocks of their Bloom filter."""

    urls: DataFrame
    blocks: DataFrame
    n_blocks: int

    def probe(self, urls: DataFrame) -> DataFrame:
        """Add ``possible``, which is true for every ``canonical`` URL on the list and for few others."""
        bits_set = " AND ".join(
            f"(word{word} & {_mask(word)}) <> 0" for word in range(_WORDS_PER_BLOCK)
        )
        with_blocks = join_skewed(
            _with_bloom_position(urls, self.n_blocks), self.blocks, "block", "left"
        )
        return with_blocks.select(
            *urls.columns,
            expr(f"(canonical IS NOT NULL AND {bits_set}) IS TRUE AS possible"),
        )


def build_blocklist(
    listed: DataFrame, bits_per_url: int = 16, max_broadcast_bytes: int = 2**26
) -> Blocklist:
    """Index the column ``url``. Repeats count once, and what is null or has no host is not listed.

    With 16 bits per URL about one unlisted URL in a thousand passes the filter. A filter of at most
    ``max_broadcast_bytes``, by default that of 33 million URLs, is broadcast; a larger one is joined by block.
    """
    canonical = (
        listed.select(canonical_url(col("url")).alias("canonical")).dropna().distinct()
    )
    urls, n_urls = materialize_with_metrics(canonical, count("*"))
    n_blocks = n_urls * bits_per_url // (64 * _WORDS_PER_BLOCK) + 1
    words = [
        expr(f"bit_or({_mask(word)}) AS word{word}") for word in range(_WORDS_PER_BLOCK)
    ]
    blocks = _with_bloom_position(urls, n_blocks).groupBy("block").agg(*words)
    fits = n_blocks * 8 * _WORDS_PER_BLOCK <= max_broadcast_bytes
    return Blocklist(urls, broadcast(blocks) if fits else blocks, n_blocks)


def _with_verdicts(
    pages: DataFrame, carried: Column, blocklist: Blocklist, rules: Sequence[UrlRule]
) -> DataFrame:
    url = col("url")
    parts = {
        "row": carried,
        "host": url_host(url),
        "path": url_path(url),
        "canonical": canonical_url(url),
    }
    probed = blocklist.probe(
        pages.select(*(part.alias(name) for name, part in parts.items()))
    )
    listed = blocklist.urls.withColumn("listed", lit(True)).hint("shuffle_hash")
    confirmed = join_skewed(probed.filter("possible"), listed, "canonical", "left")
    return (
        confirmed.unionByName(probed.filter("NOT possible"), allowMissingColumns=True)
        .withColumn("winner", best_matching_rule(col("host"), col("path"), rules))
        .selectExpr(
            *parts,
            "winner.rule",
            f"coalesce(winner.verdict, if(listed, '{BLOCK}', '{ALLOW}')) AS verdict",
            "listed IS NOT NULL AS listed",
        )
    )


def classify_urls(
    pages: DataFrame, blocklist: Blocklist, rules: Sequence[UrlRule] = ()
) -> DataFrame:
    """Per row of ``page_id`` and ``url``: ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``listed``.

    The verdict is the winning rule's; without one, ``rule`` is null and a listed URL is blocked. A URL that is
    null or has no ``://`` has an empty host and path and is allowed. Rows are judged apart whatever their ids,
    and other columns are ignored.
    """
    judged = _with_verdicts(pages, struct("page_id"), blocklist, rules)
    return judged.select("row.page_id", "host", "path", "rule", "verdict", "listed")


def drop_blocked(
    pages: DataFrame, blocklist: Blocklist, rules: Sequence[UrlRule] = ()
) -> DataFrame:
    """The rows that :func:`judge_urls` allows, with all their columns."""
    return (
        _with_verdicts(pages, struct("*"), blocklist, rules)
        .filter(col("verdict") == ALLOW)
        .select("row.*")
    )
