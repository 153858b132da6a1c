"""Find columns that are null in exactly the same rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_min, expr, size

from riskloom.operators.pairwise import name_at
from riskloom.schema import quoted

_WORD_BITS = 32


def group_columns_by_null_pattern(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Group columns that are null in the same rows. Return each column's `n_null`, first group member and group size.

    Rows are reduced to distinct null bitmasks, with one bit per column. For each column, a bitmask shows which other
    columns have the same null status, and a bitwise AND across all bitmasks keeps those that always match.
    """
    words = {
        f"word{start // _WORD_BITS}": _null_bitmask_sql(
            columns[start : start + _WORD_BITS]
        )
        for start in range(0, len(columns), _WORD_BITS)
    }
    patterns_df = (
        df.selectExpr(*[f"{bitmask} AS {word}" for word, bitmask in words.items()])
        .groupBy(*words)
        .count()
    )
    # An all-zero bitmask does not affect the grouping, but ensures every column gets a result for empty input.
    zero_mask_df = df.sparkSession.sql(
        f"SELECT {', '.join(['0L'] * len(patterns_df.columns))}"
    )

    def has_bit(index: str) -> str:
        return f"getbit(array({', '.join(words)})[int({index} div {_WORD_BITS})], {index} % {_WORD_BITS}) = 1"

    indices_sql = f"sequence(0, {len(columns) - 1})"
    column_stats_df = (
        patterns_df.union(zero_mask_df)
        .selectExpr("*", f"explode({indices_sql}) AS place")
        .withColumn("is_null", expr(has_bit("place")))
        .groupBy("place")
        .agg(
            expr("sum(if(is_null, count, 0)) AS n_null"),
            *[
                expr(f"bit_and(if(is_null, {word}, ~{word})) AS {word}")
                for word in words
            ],
        )
    )
    groups_df = column_stats_df.withColumn(
        "block", expr(f"filter({indices_sql}, other -> {has_bit('other')})")
    )
    return groups_df.withColumn("leader", array_min("block")).select(
        name_at(columns, "place").alias("column_name"),
        "n_null",
        name_at(columns, "leader").alias("block_leader"),
        size("block").alias("block_size"),
    )


def _null_bitmask_sql(columns: Sequence[str]) -> str:
    return " | ".join(
        f"if({quoted(name)} IS NULL, {1 << bit}L, 0L)"
        for bit, name in enumerate(columns)
    )
