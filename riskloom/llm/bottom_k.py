"""Bottom-k document fingerprints: the k smallest hashes of a text's shingles (Broder, 1997; Beyer et al., 2007).

A sketch is an ascending array of distinct 64-bit hashes. A sketch with fewer than k hashes covers every shingle of its
text, so its estimates are exact. Sketches can only be combined if they were built with the same settings.
Only built-in Spark functions are used, so no row leaves the JVM.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_join,
    array_union,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    concat,
    explode_outer,
    get,
    greatest,
    least,
    lit,
    lower,
    lpad,
    regexp_extract_all,
    row_number,
    sequence,
    size,
    sort_array,
    transform,
    try_divide,
    when,
    xxhash64,
)

SKETCH_SIZE = 128
SHINGLE_WORDS = 5

_MAX_HASH = 2**63 - 1


def fingerprint_documents(
    df: DataFrame,
    text_column: str = "text",
    sketch_column: str = "sketch",
    k: int = SKETCH_SIZE,
    shingle_words: int = SHINGLE_WORDS,
) -> DataFrame:
    """Add a column with the sketch of each document's full text. Identical texts have identical sketches.

    Text is lowercased and split on whitespace. A text with too few words forms one shingle, and a null or blank text
    has an empty sketch. All rows are preserved, including duplicates, and no shuffle is needed. An existing column
    named `sketch_column` is replaced.
    """
    return df.withColumn(sketch_column, sketch(col(text_column), k, shingle_words))


def sketch(
    text: Column, k: int = SKETCH_SIZE, shingle_words: int = SHINGLE_WORDS
) -> Column:
    """Compute the bottom-k sketch of a text; see `fingerprint_documents`."""

    def hash_shingles(words: Column) -> Column:
        starts = sequence(lit(1), greatest(size(words) - shingle_words + 1, lit(1)))
        hashes = transform(
            starts, lambda start: xxhash64(F.slice(words, start, shingle_words))
        )
        return when(size(words) > 0, hashes).otherwise(array().cast("array<bigint>"))

    all_words = regexp_extract_all(lower(coalesce(text, lit(""))), lit(r"\S+"), 0)
    return _bottom_k(_evaluate_once(all_words, hash_shingles), k)


def merge(left: Column, right: Column, k: int = SKETCH_SIZE) -> Column:
    """Return the sketch of the union. Chunks that overlap by `shingle_words - 1` words give the full text's sketch."""
    return _bottom_k(concat(left, right), k)


def merge_sketches(
    df: DataFrame, key: str, sketch_column: str = "sketch", k: int = SKETCH_SIZE
) -> DataFrame:
    """Merge sketches by key, including the null key, e.g. chapters into a book or documents into a source.

    Each task emits at most k hashes per key, regardless of the key's row count. A null sketch is treated as empty.
    """
    hashes_df = df.select(
        col(key).alias("key"), explode_outer(sketch_column).alias("hash")
    ).distinct()
    rank = row_number().over(Window.partitionBy("key").orderBy(asc_nulls_last("hash")))
    bottom_k_df = hashes_df.withColumn("place", rank).filter(col("place") <= k)
    return (
        bottom_k_df.groupBy("key")
        .agg(sort_array(collect_list("hash")))
        .toDF(key, sketch_column)
    )


def estimate_jaccard(left: Column, right: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimate the Jaccard similarity of two texts' shingle sets. Two empty texts have a similarity of 1."""
    return _estimate_overlap(array_union(left, right), left, right, k, if_none=lit(1.0))


def estimate_containment(
    query: Column, reference: Column, k: int = SKETCH_SIZE
) -> Column:
    """Estimate the fraction of the shingles in `query` that also occur in `reference`.

    Returns 1 for an empty query, and null if the query is so much smaller that none of its hashes can be compared.
    """
    return _estimate_overlap(
        query, query, reference, k, if_none=when(size(query) == 0, 1.0)
    )


def distinct_shingles(hashes: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimate the number of distinct shingles, with a relative error of about 1 / sqrt(k)."""
    hash_space_fraction = (
        get(hashes, k - 1).cast("decimal(20, 0)") + _MAX_HASH + 2
    ).cast("double") / 2.0**64
    return coalesce((k - 1) / hash_space_fraction, size(hashes).cast("double"))


def to_hex(hashes: Column) -> Column:
    """Encode the sketch as a string with 16 lowercase hex digits per hash."""
    return lower(array_join(transform(hashes, lambda x: lpad(F.hex(x), 16, "0")), ""))


def _estimate_overlap(
    hashes: Column, left: Column, right: Column, k: int, if_none: Column
) -> Column:
    """Estimate overlap up to the smaller k-th hash. Both sketches are complete there, so the sample is unbiased."""
    threshold = least(get(left, k - 1), get(right, k - 1), lit(_MAX_HASH))
    n_sampled = _evaluate_once(
        threshold, lambda limit: size(F.filter(hashes, lambda x: x <= limit))
    )
    return coalesce(try_divide(size(array_intersect(left, right)), n_sampled), if_none)


def _bottom_k(hashes: Column, k: int) -> Column:
    return F.slice(sort_array(array_distinct(hashes)), 1, k)


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once per row. Inside a lambda, Spark would evaluate it per element."""
    return transform(array(value), lambda x: func(x))[0]
