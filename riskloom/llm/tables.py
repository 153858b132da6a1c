"""Read corpus tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskloom.sources.tables import table_path
from riskloom.storage import stored_bytes

# Spark's minimum file split size per task.
_MIN_SPLIT_BYTES = 4 * 2**20


def read_corpus(
    spark: SparkSession, data_dir: str, name: str, *columns: str
) -> DataFrame:
    """Read columns from a table. Small tables are repartitioned across all cores because per-row work is expensive."""
    path = table_path(data_dir, name)
    n_cores = spark.sparkContext.defaultParallelism
    df = spark.read.parquet(path).select(*(columns or ["*"]))
    return (
        df.repartition(n_cores)
        if stored_bytes(spark, path) < n_cores * _MIN_SPLIT_BYTES
        else df
    )
