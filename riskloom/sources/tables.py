"""Input table readers. Each table is stored in the data directory as `NAME.parquet`, either a file or a directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from riskloom.operators.frames import union_splits
from riskloom.schema import (
    ID,
    IDENTITY,
    LABEL,
    MERGED,
    ROW_KEY,
    SPLIT,
    SPLITS,
    TABLES,
    TRAIN,
    TRANSACTION,
    to_ddl,
)
from riskloom.storage import exists

_TABLE_KINDS = ("transaction", "identity")

# Above this column count, Spark disables whole-stage codegen and every operator copies the entire row.
_WIDE_TABLE_THRESHOLD = 100


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in `data_dir`."""
    return f"{data_dir}/{name}.parquet"


def table_schema(name: str, *columns: str) -> str:
    """Return a table's DDL schema. If `columns` is given, keep only the ID and those columns, ignoring unknown ones."""
    selected_cols = {ID, *(columns or TABLES[name])}
    return to_ddl(
        {
            column: dtype
            for column, dtype in TABLES[name].items()
            if column in selected_cols
        }
    )


def read_table(
    spark: SparkSession, data_dir: str, name: str, *columns: str
) -> DataFrame:
    """Read a table, optionally selecting a subset of its columns; see `table_schema`."""
    return spark.read.schema(table_schema(name, *columns)).parquet(
        table_path(data_dir, name)
    )


def count_rows(spark: SparkSession, data_dir: str, name: str) -> int:
    """Count the rows in a table without reading any Parquet column data."""
    return read_table(spark, data_dir, name, ID).count()


def read_transactions(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Read the union of train and test transactions with a `split` column. The label is null for test rows."""
    return _read_both_splits(spark, data_dir, "transaction", *columns)


def read_merged(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Read the transactions from both splits, joined with their identity columns and a `had_id` flag."""
    if unknown_cols := [
        name for name in columns if name not in TRANSACTION and name not in IDENTITY
    ]:
        raise ValueError(f"unknown columns {', '.join(unknown_cols)}")
    identities = _read_both_splits(spark, data_dir, "identity", *columns)
    return with_identity(read_transactions(spark, data_dir, *columns), identities)


def merged_path(data_dir: str) -> str:
    """Return the path of the materialized merged table, which may not exist yet."""
    return f"{data_dir}/merged"


def read_or_build_merged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the materialized merged table and upcast it to the declared types, or fall back to `read_merged`."""
    if not exists(spark, f"{merged_path(data_dir)}/_SUCCESS"):
        return read_merged(spark, data_dir)
    column_exprs = {name: name for name in MERGED} | {
        LABEL: f"if({SPLIT} = '{TRAIN}', {LABEL}, NULL)"
    }
    cast_exprs = [
        f"cast({expr} AS {MERGED[name]}) AS {name}"
        for name, expr in column_exprs.items()
    ]
    return spark.read.parquet(merged_path(data_dir)).selectExpr(
        SPLIT, *cast_exprs, "had_id"
    )


def read_merged_split(
    spark: SparkSession, data_dir: str, split: str, *columns: str
) -> DataFrame:
    """Read one split of `read_merged` without scanning the other split's files."""
    transactions, identities = (
        read_table(spark, data_dir, f"{split}_{kind}", *columns)
        for kind in _TABLE_KINDS
    )
    return with_identity(transactions, identities).select(lit(split).alias(SPLIT), "*")


def with_identity(transactions: DataFrame, identities: DataFrame) -> DataFrame:
    """Left join transactions to their identity records and add a `had_id` flag indicating a match.

    The join key is unique on both sides, so the join cannot be skewed. Wide tables always use a sort-merge join, whose
    shuffle distributes expensive downstream work across all tasks even if the input is a single file.
    """
    join_keys = [name for name in ROW_KEY if name in transactions.columns]
    flagged_identities = identities.selectExpr("*", "true AS _found")
    if len(transactions.columns) > _WIDE_TABLE_THRESHOLD:
        flagged_identities = flagged_identities.hint("merge")
    joined = transactions.join(flagged_identities, join_keys, "left")
    return joined.select("*", col("_found").isNotNull().alias("had_id")).drop("_found")


def read_merged_parts(
    spark: SparkSession, data_dir: str, *columns: str
) -> list[tuple[str, DataFrame]]:
    """Return each split's transactions and matching identity records as separate `(split, DataFrame)` pairs.

    These are sufficient to compute column statistics for the merged table without shuffling wide rows.
    """
    parts = []
    for split in SPLITS:
        ids = read_table(spark, data_dir, f"{split}_transaction", ID)
        identities = (
            read_table(spark, data_dir, f"{split}_identity", *columns)
            .join(ids, ID, "left_semi")
            .drop(ID)
        )
        parts += [
            (split, read_table(spark, data_dir, f"{split}_transaction", *columns)),
            (split, identities),
        ]
    return parts


def _read_both_splits(
    spark: SparkSession, data_dir: str, kind: str, *columns: str
) -> DataFrame:
    return union_splits(
        *(read_table(spark, data_dir, f"{split}_{kind}", *columns) for split in SPLITS)
    )
