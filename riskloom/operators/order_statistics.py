"""Exact order statistics per group, computed from value counts so that no group has to fit into one task.

Every function takes a DataFrame with the columns `key`, `value` and `n_rows`, and one row per key and value.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, call_function, col, lit, shiftright, when

from riskloom.operators.running import running_sums


def values_at_positions(
    counts: DataFrame, positions: Callable[[Column], Sequence[Column]]
) -> DataFrame:
    """Return each key's values at `positions(group size)` as the array `picked`.

    Positions are zero-based, with values sorted ascending and nulls last.
    """
    order = [col("value").asc_nulls_last()]
    n_rows = col("n_rows")
    cumulative_df = running_sums(
        counts, ["key"], order, {"end": n_rows}, totals={"size": n_rows}
    )
    start, end = col("end") - n_rows, col("end")
    value_exprs = [
        F.max(when((start <= pos) & (pos < end), col("value")))
        for pos in positions(col("size"))
    ]
    return cumulative_df.groupBy("key").agg(array(*value_exprs).alias("picked"))


def equal_frequency_thresholds(counts: DataFrame, n_buckets: int) -> DataFrame:
    """Return each key's equal-frequency bucket thresholds as the array `result`. Nulls sort last."""
    thresholds_df = values_at_positions(
        counts,
        lambda size: [
            call_function("div", size * i, lit(n_buckets)) for i in range(1, n_buckets)
        ],
    )
    return thresholds_df.withColumnRenamed("picked", "result")


def median(counts: DataFrame) -> DataFrame:
    """Return the median of each key's non-null values as `result`. Keys with only nulls are omitted."""
    middle_values_df = values_at_positions(
        counts.filter(col("value").isNotNull()),
        lambda size: [shiftright(size - 1, 1), shiftright(size, 1)],
    )
    return middle_values_df.selectExpr(
        "key", "(double(picked[0]) + double(picked[1])) / 2 AS result"
    )
