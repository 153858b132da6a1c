"""Exact column profiling for wide tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    coalesce,
    col,
    count_if,
    desc,
    expr,
    inline,
    kurtosis,
    lit,
    row_number,
    skewness,
    struct,
    try_divide,
    var_samp,
    when,
    zeroifnull,
)

from riskloom.operators.cells import KINDS, NUMBER, Cells
from riskloom.schema import TEST, TRAIN


def value_counts(df: DataFrame, column: str) -> DataFrame:
    """Count the occurrences of each non-null value in `column` as `n_rows`."""
    return (
        df.filter(col(column).isNotNull())
        .groupBy(column)
        .agg(F.count("*").alias("n_rows"))
    )


def column_profile(cells: Cells, row_counts: Mapping[str, int]) -> DataFrame:
    """Return each column's type, non-null, null and distinct counts, min and max. `row_counts` is keyed by table."""
    stats_df = (
        cells.counts()
        .groupBy("column_no")
        .agg(
            F.sum("n_rows").alias("filled"),
            F.count("*").alias("different"),
            F.min(expr(NUMBER)).alias("min_number"),
            F.max(expr(NUMBER)).alias("max_number"),
        )
    )
    n_rows = coalesce(
        *[when(col("table_name") == name, n) for name, n in row_counts.items()]
    ).cast("bigint")
    n_non_null = zeroifnull("filled")
    return cells.for_every_column(stats_df).select(
        "table_name",
        "column_name",
        "data_type",
        n_rows.alias("n_rows"),
        n_non_null.alias("n_filled"),
        (n_rows - n_non_null).alias("n_null"),
        zeroifnull("different").alias("n_distinct"),
        try_divide(n_non_null, n_rows).alias("filled_ratio"),
        "min_number",
        "max_number",
    )


def top_values(cells: Cells, top_n: int = 5) -> DataFrame:
    """Return the `top_n` most frequent values of each column, breaking ties by ascending value.

    Spark also applies the limit on `place` before the shuffle, so a column of unique values never ends up in one task.
    """
    rank = row_number().over(
        Window.partitionBy("column_no").orderBy(desc("n_rows"), *KINDS)
    )
    top_df = cells.counts().withColumn("place", rank).filter(col("place") <= top_n)
    return cells.named(top_df).selectExpr(
        "table_name",
        "column_name",
        "place",
        f"{NUMBER} AS number_value",
        "text AS text_value",
        "n_rows",
    )


def compute_moments(df: DataFrame, group_by: Sequence[str], value: Column) -> DataFrame:
    """Compute count, min, max, mean, sample variance, and population skewness and excess kurtosis per group."""
    has_variance = F.min(value) < F.max(value)
    return df.groupBy(*group_by).agg(
        F.count(value).alias("n_filled"),
        F.min(value).alias("min_number"),
        F.max(value).alias("max_number"),
        avg(value).alias("mean"),
        (var_samp(value) * has_variance.cast("int")).alias("variance"),
        when(has_variance, skewness(value)).alias("skewness"),
        when(has_variance, kurtosis(value)).alias("kurtosis"),
    )


def distribution_summary(cells: Cells) -> DataFrame:
    """Summarize each numeric column with `compute_moments`."""
    moments_df = compute_moments(cells.numbers(), ["column_no"], col("value"))
    return (
        cells.for_every_column(moments_df)
        .fillna({"n_filled": 0})
        .drop("column_no", "data_type")
    )


def split_overlap(cells: Cells) -> DataFrame:
    """Report each column's value overlap between 'train' and 'test', and count the test rows with unseen values."""

    def count_split_rows(split: str) -> Column:
        return F.sum(
            when(col("table_name") == split, col("n_rows")).otherwise(0)
        ).alias(split)

    per_value_df = (
        cells.named(cells.counts())
        .groupBy("column_name", *KINDS)
        .agg(count_split_rows(TRAIN), count_split_rows(TEST))
    )
    in_train = col(TRAIN) > 0
    in_test = col(TEST) > 0
    n_unseen_rows = F.sum(when(in_train, 0).otherwise(col(TEST)))
    counts = {
        "n_train_only": count_if(~in_test),
        "n_test_only": count_if(~in_train),
        "n_shared": count_if(in_train & in_test),
        "n_unseen_rows": n_unseen_rows,
    }
    overlap_df = per_value_df.groupBy("column_name").agg(
        *[count.alias(name) for name, count in counts.items()],
        try_divide(n_unseen_rows, F.sum(TEST)).alias("unseen_ratio"),
    )
    columns_df = cells.catalog.filter(col("table_name") == TRAIN).select("column_name")
    return columns_df.join(broadcast(overlap_df), "column_name", "left").fillna(
        0, list(counts)
    )


def non_null_ratios(
    df: DataFrame, column: str, conditions: Mapping[str, Column]
) -> DataFrame:
    """Compute the row count and the non-null count and ratio of `column` for each condition, in a single pass."""
    count_alias = f"cnt_{column}"
    count_structs = [
        struct(
            lit(name).alias("condition_name"),
            count_if(condition).alias("total"),
            count_if(condition & col(column).isNotNull()).alias(count_alias),
        )
        for name, condition in conditions.items()
    ]
    counts_df = df.agg(array(*count_structs).alias("tallies")).select(inline("tallies"))
    return counts_df.withColumn("ratio", try_divide(count_alias, "total"))
