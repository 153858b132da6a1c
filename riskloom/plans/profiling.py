"""Column profiling jobs: exact statistics, cheaper approximations and processor column analysis."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from riskloom.functions.keys import CLIENT_SOURCE_COLUMNS, opening_day
from riskloom.operators import profile, sketches
from riskloom.operators.cells import unpivot_tables
from riskloom.operators.null_patterns import group_columns_by_null_pattern
from riskloom.operators.pairwise import name_at, pair_statistics
from riskloom.operators.pruning import prune_columns
from riskloom.schema import (
    AMOUNT,
    ID,
    LABEL,
    PROCESSOR_COLUMNS,
    SECONDS,
    SPLIT,
    SPLITS,
    TEXT_COLUMNS,
    TRAIN,
    TRANSACTION,
    numeric_columns,
)
from riskloom.sources.tables import (
    count_rows,
    read_merged_parts,
    read_table,
    read_transactions,
)
from riskloom.storage import new_scratch_path

CODE_COLUMNS = ("card1", "card2", "card3", "card5", "addr1", "addr2")

# Default SQL predicates under which a column's non-null ratio is computed.
NON_NULL_RATIO_CONDITIONS = {
    "all": "true",
    "label_1": "isfraud = 1",
    "label_0": "isfraud = 0",
    "product_w": "productcd = 'W'",
    "with_d8": "d8 IS NOT NULL",
    "large": "transactionamt >= 500",
    "before_start": "transactiondt < 0",
}


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data type, null count and exact distinct count of each column in the merged train and test tables."""
    row_counts = {
        split: count_rows(spark, data_dir, f"{split}_transaction") for split in SPLITS
    }
    profile_df = profile.column_profile(
        unpivot_tables(read_merged_parts(spark, data_dir)), row_counts
    )
    return _rename_table_to_split(profile_df).drop("min_number", "max_number")


def profile_top_values(spark: SparkSession, data_dir: str, top_n: int = 5) -> DataFrame:
    """Return the `top_n` most frequent values of each column in the merged train and test tables."""
    parts = [(split, df.drop(ID)) for split, df in read_merged_parts(spark, data_dir)]
    return _rename_table_to_split(profile.top_values(unpivot_tables(parts), top_n))


def nonnull_ratio(
    spark: SparkSession,
    data_dir: str,
    column: str = "d9",
    conditions: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Compute the non-null ratio of a train column under each named filter condition."""
    conditions = conditions or {
        name: F.expr(sql) for name, sql in NON_NULL_RATIO_CONDITIONS.items()
    }
    return profile.non_null_ratios(
        read_table(spark, data_dir, "train_transaction"), column, conditions
    )


def amount_value_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the value counts of train amounts as JSON Lines and read them back. Useful for spotting list prices."""
    counts = profile.value_counts(
        read_table(spark, data_dir, "train_transaction", AMOUNT), AMOUNT
    )
    path = f"{output_dir or new_scratch_path(spark, 'amounts')}/amount_counts"
    counts.write.json(path)
    return spark.read.schema(counts.schema).json(path)


def numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the min, max and first four moments of each numeric column in the train transactions."""
    numeric_df = read_table(
        spark, data_dir, "train_transaction", *numeric_columns(TRANSACTION)
    ).drop(ID)
    return profile.distribution_summary(unpivot_tables({TRAIN: numeric_df})).drop(
        "table_name"
    )


def split_value_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report train/test value overlap per categorical column, including the share of test rows with unseen values."""
    parts = read_merged_parts(spark, data_dir, *TEXT_COLUMNS, *CODE_COLUMNS)
    return profile.split_overlap(
        unpivot_tables((split, df.drop(ID)) for split, df in parts)
    )


def v_null_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group processor columns that are null in exactly the same train rows."""
    return group_columns_by_null_pattern(
        _read_processor_columns(spark, data_dir), PROCESSOR_COLUMNS
    )


def v_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation of each pair of processor columns over the train rows where both are non-null."""
    pairs = pair_statistics(
        _read_processor_columns(spark, data_dir), PROCESSOR_COLUMNS
    ).filter("a < b")
    name_exprs = [
        name_at(PROCESSOR_COLUMNS, side).alias(f"column_{side}") for side in "ab"
    ]
    return pairs.select(*name_exprs, "n_rows", "correlation")


def v_prune_correlated(
    spark: SparkSession, data_dir: str, n_keep: int = 120, output_dir: str | None = None
) -> DataFrame:
    """Prune correlated processor columns, write the pruned train table and report why each column was dropped."""
    dropped_columns, report = prune_columns(
        _read_processor_columns(spark, data_dir), PROCESSOR_COLUMNS, n_keep
    )
    pruned_df = read_table(
        spark, data_dir, "train_transaction", *TRANSACTION.keys() - dropped_columns
    )
    pruned_df.write.parquet(
        f"{output_dir or new_scratch_path(spark, 'thinned')}/train_transaction.parquet"
    )
    return report


def approx_column_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of each merged column, per split and across both splits."""
    parts = [
        (split, df.drop(LABEL)) for split, df in read_merged_parts(spark, data_dir)
    ]
    return sketches.estimate_distinct_per_split(unpivot_tables(parts))


def approx_rank_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the thresholds of eight quantile buckets for each numeric transaction column, per split."""
    columns = numeric_columns(TRANSACTION, ID, LABEL)
    tables = {
        split: read_table(spark, data_dir, f"{split}_transaction", *columns).drop(ID)
        for split in SPLITS
    }
    return _rename_table_to_split(
        sketches.estimate_bucket_thresholds(unpivot_tables(tables))
    )


def approx_top_values(
    spark: SparkSession, data_dir: str, min_share: float = 0.01
) -> DataFrame:
    """Find the frequent items of each transaction column across both splits, with approximate counts."""
    n_rows = sum(
        count_rows(spark, data_dir, f"{split}_transaction") for split in SPLITS
    )
    unpivoted = unpivot_tables(
        {"transactions": read_transactions(spark, data_dir).drop(SPLIT, ID, LABEL)}
    )
    return sketches.find_frequent_items(unpivoted, n_rows, min_share).drop("table_name")


def approx_card_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transactions and estimate distinct clients, regions, email domains and amounts per card range."""
    df = read_transactions(
        spark, data_dir, *CLIENT_SOURCE_COLUMNS, "p_emaildomain", AMOUNT
    ).filter("card1 IS NOT NULL")
    value_exprs = {
        "n_clients": sketches.fingerprint(
            col("addr1"), opening_day(col(SECONDS), col("d1"))
        ),
        "n_regions": col("addr1"),
        "n_domains": col("p_emaildomain"),
        "n_amounts": col(AMOUNT),
    }
    estimates = [
        sketches.estimate_distinct_count(expr).alias(name)
        for name, expr in value_exprs.items()
    ]
    return df.groupBy("card1").agg(count("*").alias("n_rows"), *estimates)


def _read_processor_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "train_transaction", *PROCESSOR_COLUMNS)


def _rename_table_to_split(report: DataFrame) -> DataFrame:
    return report.withColumnRenamed("table_name", SPLIT)
