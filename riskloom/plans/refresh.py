"""Incremental monthly updates of persisted encoders. Rerun a job with the same `output_dir` to resume it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from riskloom.features.incremental import (
    CLIENT_STATS_SOURCE_COLUMNS,
    get_client_state_table,
    extend_dictionary,
    get_first_seen_ids,
    merge_client_stats,
    read_client_stats,
)
from riskloom.functions.clock import is_in_month, month_index
from riskloom.plans.encoding import LONG_TAIL_COLUMNS
from riskloom.schema import SECONDS, TEST, TRAIN
from riskloom.sources.steps import StepTable
from riskloom.sources.tables import read_merged_split, read_table
from riskloom.storage import checkpoint, new_scratch_path


def label_dictionary_extend(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Persist the train label codes, then append each test month's new values without changing existing codes."""
    dictionary = StepTable(
        spark, f"{output_dir or new_scratch_path(spark, 'dictionary')}/dictionary"
    )
    train_df = read_merged_split(spark, data_dir, TRAIN, *LONG_TAIL_COLUMNS)
    extend_dictionary(
        dictionary, TRAIN, get_first_seen_ids(train_df, LONG_TAIL_COLUMNS)
    )

    # Identity records have no timestamp, so join them once for all months instead of once per month.
    test_df = read_merged_split(spark, data_dir, TEST, SECONDS, *LONG_TAIL_COLUMNS)
    first_seen_df = checkpoint(
        get_first_seen_ids(
            test_df.withColumn("month", month_index(col(SECONDS))),
            LONG_TAIL_COLUMNS,
            ["month"],
        )
    )
    for month in _distinct_months(first_seen_df, col("month")):
        extend_dictionary(
            dictionary,
            f"month-{month}",
            first_seen_df.filter(col("month") == month),
            added_in=month,
        )
    return dictionary.read()


def client_stats_refresh(
    spark: SparkSession,
    data_dir: str,
    fold_every: int = 12,
    output_dir: str | None = None,
) -> DataFrame:
    """Persist the train client statistics, then merge each test month using only the saved state and that month's rows."""
    state = get_client_state_table(
        StepTable(spark, f"{output_dir or new_scratch_path(spark, 'clients')}/clients"),
        fold_every,
    )
    merge_client_stats(
        state,
        TRAIN,
        read_table(spark, data_dir, "train_transaction", *CLIENT_STATS_SOURCE_COLUMNS),
    )

    test_df = read_table(
        spark, data_dir, "test_transaction", *CLIENT_STATS_SOURCE_COLUMNS
    )
    for month in _distinct_months(test_df, month_index(col(SECONDS))):
        merge_client_stats(
            state, f"month-{month}", test_df.filter(is_in_month(col(SECONDS), month))
        )
    return read_client_stats(state)


def _distinct_months(df: DataFrame, month_expr: Column) -> list[int]:
    return sorted(month for (month,) in df.select(month_expr).distinct().collect())
