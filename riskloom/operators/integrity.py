"""Key uniqueness and referential integrity checks to run before a join."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, struct, zeroifnull

from riskloom.operators.frames import union_all


def build_key_integrity_report(
    df: DataFrame, key: Sequence[str], parent_df: DataFrame, fk_column: str
) -> DataFrame:
    """Return a one-row report counting duplicate keys, conflicting keys and foreign key values found in only one table.

    The foreign key `fk_column` must be part of `key`.
    """
    value_columns = [name for name in df.columns if name not in key]
    # Min and max need a sort-based aggregation for a struct, but not for a plain numeric column.
    payload = (
        col(value_columns[0]) if len(value_columns) == 1 else struct(*value_columns)
    )
    is_partly_null = count(payload).between(1, count("*") - 1)
    has_conflict = is_partly_null | (F.min(payload) != F.max(payload))
    keys_df = df.groupBy(*key).agg(
        count("*").alias("copies"), has_conflict.alias("differs")
    )
    metrics = {
        "n_rows": F.sum("copies"),
        "n_keys": count("copies"),
        "n_repeated_keys": count_if(col("copies") > 1),
        "n_conflicting_keys": count_if("differs"),
    }
    fk_stats_df = (
        union_all(
            [
                keys_df.select(fk_column, "copies", "differs"),
                parent_df.select(fk_column, lit(1).alias("in_parent")),
            ]
        )
        .groupBy(fk_column)
        .agg(
            *[metric.alias(name) for name, metric in metrics.items()],
            count("in_parent").alias("in_parent"),
        )
    )
    return fk_stats_df.agg(
        *[zeroifnull(F.sum(name)).alias(name) for name in metrics],
        count_if(col("in_parent") == 0).alias("n_orphan_ids"),
        count_if(col("n_keys") == 0).alias("n_uncovered_ids"),
    )
