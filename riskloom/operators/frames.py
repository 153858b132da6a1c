"""Helpers for creating, validating and combining DataFrames."""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Sequence
from functools import reduce
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from riskloom.schema import LABEL, SPLIT, TEST, TRAIN


def require_columns(df: DataFrame, columns: Iterable[str], table_name: str) -> None:
    """Raise a ValueError naming the table if any required column is missing."""
    present = set(df.columns)
    if missing := [name for name in columns if name not in present]:
        raise ValueError(f"{table_name} lacks the columns {', '.join(missing)}")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_splits(train_df: DataFrame, test_df: DataFrame) -> DataFrame:
    """Union train and test using train's columns, and add a `split` column. Only the label may be missing from test."""
    require_columns(
        test_df, [name for name in train_df.columns if name != LABEL], "test"
    )
    test_df = test_df.drop(*set(test_df.columns).difference(train_df.columns))
    return union_all(
        df.select(lit(split).alias(SPLIT), "*")
        for split, df in ((TRAIN, train_df), (TEST, test_df))
    )


def with_codegen_barrier(df: DataFrame) -> DataFrame:
    """Insert a whole-stage codegen boundary without changing the data.

    Spark fuses adjacent operators into one method, but the JVM does not JIT-compile methods over 8,000 bytes.
    `observe` separates the operators on either side without adding a shuffle or losing the partitioning.
    """
    return df.observe(f"rows-{uuid.uuid4().hex}", expr("count(1) AS n_rows"))


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str
) -> DataFrame:
    """Create a DataFrame from a few local rows. Using Arrow gives Spark its exact size and avoids a Python worker."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )
