"""Running aggregates over ordered groups of any size.

A window function sorts a whole group in one task. Tables larger than `spark.riskloom.rowsPerTask` are range-partitioned
instead: each partition evaluates its own window, then merges in the carry-over from the group's other partitions.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    least,
    lit,
    spark_partition_id,
    struct,
    zeroifnull,
)

from riskloom.session import rows_per_task, num_shuffle_partitions
from riskloom.storage import checkpoint, checkpoint_with_count

Order = Sequence[Column | str]


class _RunningAggregate(NamedTuple):
    """A cumulative or whole-group aggregate of `value`. `merge` combines a partition's result with its carry-over."""

    value: Column
    aggregate: Callable[[Column], Column]
    merge: Callable[[Column, Column], Column]
    whole_group: bool = False


def running_sums(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Order,
    sums: Mapping[str, Column],
    row_count: int | None = None,
    totals: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add a per-group cumulative sum column, including the current row, for each entry in `sums`.

    `totals` are summed over the whole group. `order_by` must be unique within a group. If `df` is already
    materialized, pass its size as `row_count` to avoid a redundant checkpoint.
    """
    aggregates = {
        name: _RunningAggregate(
            value, F.sum, lambda local, offset: local + zeroifnull(offset)
        )
        for name, value in sums.items()
    }
    for name, value in (totals or {}).items():
        aggregates[name] = _RunningAggregate(
            value, F.sum, lambda local, total: coalesce(total, local), whole_group=True
        )
    return _with_running_aggregates(df, group_by, order_by, aggregates, row_count)


def running_minimum(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Order,
    name: str,
    value: Column,
    row_count: int | None = None,
) -> DataFrame:
    """Add the per-group cumulative minimum of `value`, including the current row and ignoring nulls."""
    return _with_running_aggregates(
        df,
        group_by,
        order_by,
        {name: _RunningAggregate(value, F.min, least)},
        row_count,
    )


def with_row_number(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Order,
    name: str,
    row_count: int | None = None,
) -> DataFrame:
    """Add a consecutive, zero-based row number within each group."""
    numbered_df = running_sums(df, group_by, order_by, {name: lit(1)}, row_count)
    return numbered_df.withColumn(name, col(name) - 1)


def _with_running_aggregates(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Order,
    aggregates: Mapping[str, _RunningAggregate],
    row_count: int | None,
) -> DataFrame:
    spark = df.sparkSession
    if row_count is None:
        df, row_count = checkpoint_with_count(df)

    def apply_window(agg: _RunningAggregate, *partition_by: str) -> Column:
        end = Window.unboundedFollowing if agg.whole_group else Window.currentRow
        window = (
            Window.partitionBy(*partition_by)
            .orderBy(*order_by)
            .rowsBetween(Window.unboundedPreceding, end)
        )
        return agg.aggregate(agg.value).over(window)

    min_partitions = math.ceil(row_count / rows_per_task(spark))
    if min_partitions <= 1:
        return df.withColumns(
            {name: apply_window(agg, *group_by) for name, agg in aggregates.items()}
        )

    # Range boundaries are sampled. Checkpoint so that both consumers below see the same partitions.
    n_partitions = max(min_partitions, num_shuffle_partitions(spark))
    partitioned_df = checkpoint(
        df.repartitionByRange(n_partitions, *group_by, *order_by).withColumn(
            "_range", spark_partition_id()
        )
    )
    carry_df = _carried(partitioned_df, group_by, aggregates)
    merged_columns = {
        name: agg.merge(apply_window(agg, "_range", *group_by), col("_carried")[name])
        for name, agg in aggregates.items()
    }
    # Repartition by ID; otherwise the window would hash-partition the ranges and put several into one task.
    return (
        partitioned_df.repartitionById(n_partitions, "_range")
        .join(broadcast(carry_df), struct("_range", *group_by) == col("_piece"), "left")
        .withColumns(merged_columns)
        .drop("_range", *carry_df.columns)
    )


def _carried(
    partitioned_df: DataFrame,
    group_by: Sequence[str],
    aggregates: Mapping[str, _RunningAggregate],
) -> DataFrame:
    """Compute the carry-over per partition and group (`_piece`) for groups that span multiple partitions.

    Only a partition's first and last groups can cross its boundaries, so there are at most two rows per partition.
    """
    group_window = (
        Window.partitionBy(*group_by)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    carry_exprs = [
        agg.aggregate(col(name))
        .over(group_window if agg.whole_group else preceding_window)
        .alias(name)
        for name, agg in aggregates.items()
    ]
    return (
        partitioned_df.groupBy("_range", *group_by)
        .agg(
            *[agg.aggregate(agg.value).alias(name) for name, agg in aggregates.items()]
        )
        .select(
            struct("_range", *group_by).alias("_piece"),
            struct(*carry_exprs).alias("_carried"),
            count("*").over(group_window).alias("_pieces"),
        )
        .filter(col("_pieces") > 1)
    )
