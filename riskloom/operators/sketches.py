"""Approximate statistics from mergeable sketches, whose size is independent of row count and cardinality."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    broadcast,
    col,
    collect_list,
    count,
    desc,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    kll_sketch_agg_double,
    map_from_entries,
    row_number,
    shiftright,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from riskloom.operators.cells import Cells
from riskloom.operators.frames import with_codegen_barrier
from riskloom.schema import TEST, TRAIN
from riskloom.storage import checkpoint

# 2^14 HyperLogLog registers: 8 KiB at most, and a standard error of 0.8%.
_REGISTER_BITS = 14

# A count-min sketch is broadcast in pages of 2^6 counters, at about 9 bytes per counter: under 40 MB in total.
MAX_COUNTERS = 2**22
_PAGE_BITS = 6

# Reading more counters than this in one generated function makes it too large to be compiled.
_COUNTERS_PER_FUNCTION = 8


def fingerprint(*columns: Column) -> Column:
    """Return a 64-bit hash of the columns that, unlike plain `xxhash64`, is sensitive to the position of nulls."""
    return xxhash64(*[expr for column in columns for expr in (column.isNull(), column)])


def estimate_distinct_count(value: Column) -> Column:
    """Return an aggregate that estimates a group's distinct non-null count, or exactly 0 if it has no values."""
    return hll_sketch_estimate(
        hll_sketch_agg(when(value.isNotNull(), xxhash64(value)), _REGISTER_BITS)
    )


def estimate_distinct_per_split(cells: Cells) -> DataFrame:
    """Estimate each column's distinct count in 'train', in 'test' and in their union."""
    hashes_df = cells.each_kind(
        lambda values_df, _: values_df.selectExpr(
            "column_no", "xxhash64(value) AS hash"
        )
    )
    sketches_df = hashes_df.groupBy("column_no").agg(
        count("*").alias("filled"),
        hll_sketch_agg("hash", _REGISTER_BITS).alias("sketch"),
    )

    def estimate_distinct(*splits: str) -> Column:
        split_sketch = when(col("table_name").isin(*splits), col("sketch"))
        return hll_sketch_estimate(hll_union_agg(split_sketch, True))

    return (
        cells.for_every_column(sketches_df)
        .groupBy("column_name")
        .agg(
            zeroifnull(F.sum("filled")).alias("n_filled"),
            estimate_distinct(TRAIN).alias("train_distinct"),
            estimate_distinct(TEST).alias("test_distinct"),
            estimate_distinct(TRAIN, TEST).alias("all_distinct"),
        )
    )


def estimate_bucket_thresholds(
    cells: Cells, n_buckets: int = 8, rank_error: float = 0.001
) -> DataFrame:
    """Estimate equal-frequency bucket thresholds per numeric column, within a normalized rank error of `rank_error`.

    All-null columns are omitted. A KLL sketch (Karnin, Lang and Liberty, 2016) of size k exceeds a rank error of 3 / k
    with 1% probability. That probability decays like a Gaussian tail, so it is negligible at k = 8 / rank_error.
    """
    sketches_df = (
        cells.numbers()
        .groupBy("column_no")
        .agg(
            count("*").alias("n_filled"),
            kll_sketch_agg_double("value", math.ceil(8 / rank_error)).alias("kll"),
        )
    )
    probabilities = ", ".join(f"{i / n_buckets!r}D" for i in range(1, n_buckets))
    thresholds = f"posexplode(kll_sketch_get_quantile_double(kll, array({probabilities}))) AS (place, threshold)"
    return cells.named(
        sketches_df.selectExpr("column_no", "n_filled", thresholds)
    ).selectExpr(
        "table_name",
        "column_name",
        "place + 1 AS threshold_no",
        "n_filled",
        "threshold",
    )


def find_frequent_items(
    cells: Cells, n_rows: int, min_support: float = 0.01
) -> DataFrame:
    """Find all values per column that occur in at least `min_support` of the `n_rows` rows, and none below half that.

    A frequent-items sketch tracking k values has a count error below 3.5 / k of the rows. With k = 16 / min_support
    that is under a quarter of `min_support`, so a threshold of 0.75 * min_support satisfies both bounds.
    """
    top_n = math.ceil(2 / min_support)
    max_items_tracked = math.ceil(16 / min_support)

    def estimate_top_items(values_df: DataFrame, kind: str) -> DataFrame:
        number, text = ("NULL", "item") if kind == "text" else ("item", "NULL")
        top_df = values_df.groupBy("column_no").agg(
            F.expr(f"approx_top_k(value, {top_n}, {max_items_tracked}) AS top")
        )
        return top_df.selectExpr("column_no", "inline(top)").selectExpr(
            "column_no",
            f"double({number}) AS number_value",
            f"string({text}) AS text_value",
            "count AS n_estimate",
        )

    frequent_df = cells.each_kind(estimate_top_items).filter(
        col("n_estimate") >= 0.75 * min_support * n_rows
    )
    window = Window.partitionBy("column_no").orderBy(
        desc("n_estimate"), "number_value", "text_value"
    )
    return cells.named(
        frequent_df.withColumn("place", row_number().over(window))
    ).select(
        "table_name", "column_name", "place", "number_value", "text_value", "n_estimate"
    )


def with_estimated_counts(
    df: DataFrame,
    keys: Mapping[str, Sequence[str]],
    depth: int = 3,
    width_bits: int = 16,
) -> DataFrame:
    """Add a column per entry in `keys` with an upper bound on the number of rows sharing this row's key values.

    The bound comes from a count-min sketch (Cormode and Muthukrishnan, 2005). With the default dimensions it exceeds
    the true count by more than 1/10,000 of all rows with a probability below 0.4%. The sketch has
    len(keys) * depth * 2^width_bits counters, at most `MAX_COUNTERS`, so it is broadcast and no row is shuffled.
    """
    if depth * width_bits > 64:
        raise ValueError(
            "the counters of a key are chosen by disjoint bits of one 64-bit hash"
        )
    if len(keys) * depth * 2**width_bits > MAX_COUNTERS:
        raise ValueError(
            f"a sketch can have at most {MAX_COUNTERS} counters; estimate fewer keys at a time"
        )
    hashes = {
        f"_hash_{key_index}": fingerprint(*map(col, columns))
        for key_index, columns in enumerate(keys.values())
    }
    counters = {
        f"_count_{key_index}_{level}": f"(shiftright({name}, {level * width_bits}) & {2**width_bits - 1})"
        f" + {(key_index * depth + level) << width_bits}L"
        for key_index, name in enumerate(hashes)
        for level in range(depth)
    }
    hashed_df = df.withColumns(hashes)
    counter_ids_df = hashed_df.selectExpr(
        f"explode(array({', '.join(counters.values())})) AS _counter"
    )
    pages_df = broadcast(
        checkpoint(_pack_counter_pages(counter_ids_df.groupBy("_counter").count()))
    )

    for i, (name, counter) in enumerate(counters.items()):
        hashed_df = (
            hashed_df if i % _COUNTERS_PER_FUNCTION else with_codegen_barrier(hashed_df)
        )
        hashed_df = hashed_df.join(
            pages_df, F.expr(f"shiftright({counter}, {_PAGE_BITS}) = _page"), "left"
        )
        hashed_df = hashed_df.selectExpr(
            "* EXCEPT (_page, _counts)",
            f"_counts[({counter}) % {2**_PAGE_BITS}] AS {name}",
        )
    estimates = {
        name: array_min(
            array(*[f"_count_{key_index}_{level}" for level in range(depth)])
        )
        for key_index, name in enumerate(keys)
    }
    return hashed_df.withColumns(estimates).drop(*hashes, *counters)


def _pack_counter_pages(counts_df: DataFrame) -> DataFrame:
    """Pack consecutive counters into one dense `_counts` array per `_page`, filling unused counters with 0."""
    entry = struct(col("_counter") % 2**_PAGE_BITS, "count")
    pages = counts_df.groupBy(shiftright("_counter", _PAGE_BITS).alias("_page"))
    pages = pages.agg(map_from_entries(collect_list(entry)).alias("touched"))
    dense_counts = f"transform(sequence(0L, {2**_PAGE_BITS - 1}), place -> coalesce(touched[place], 0))"
    return pages.selectExpr("_page", f"{dense_counts} AS _counts")
