"""Column expressions and sampling helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    crc32,
    lit,
    make_valid_utf8,
    pmod,
    xxhash64,
)
from pyspark.sql.types import DataType

from skyqueue.llm.arrays import text_slices


def clean_text(column: Column | str = "text") -> Column:
    """Replace nulls with empty strings and invalid UTF-8 bytes with the Unicode replacement character."""
    return coalesce(make_valid_utf8(column), lit(""))


def row_key() -> Column:
    """Hash ``doc_id`` and text to distinguish documents with equal or null ids. Duplicate rows share a key."""
    return xxhash64("doc_id", clean_text())


def in_fold(n_folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of the decimal ``doc_id`` modulo ``n_folds`` is ``fold``. Null ids are in no fold."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def map_texts(
    batch_fn: Callable[[list[str]], pa.Array],
    result_type: DataType | str,
    text: Column | str,
) -> Column:
    """Apply ``batch_fn`` to a text column as an Arrow UDF, limiting the amount of text per call."""

    @arrow_udf(result_type)
    def apply_in_batches(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [batch_fn(texts[row_slice].to_pylist()) for row_slice in text_slices(texts)]
        )

    return apply_in_batches(clean_text(text))


def is_sampled(
    row_hash: Column | str, sample_size: float, population_size: Column | int
) -> Column:
    """Return true for about ``sample_size`` rows. Uses a 64-bit hash to be stable across partitioning and retries."""
    return pmod(row_hash, lit(2**52)) / 2**52 * population_size < sample_size
