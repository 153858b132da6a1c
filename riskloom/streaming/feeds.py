"""Helpers for reading stored tables as streams and running queries until all available data is processed."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from riskloom.schema import to_ddl
from riskloom.sources.tables import table_path, table_schema

# Maximum total size of the input files in one micro-batch when processing a backlog.
MAX_BATCH_BYTES = 256 * 2**30


def stream_folder(
    spark: SparkSession, path: str, schema: Mapping[str, str]
) -> DataFrame:
    """Stream Parquet files from a directory. Each micro-batch reads all files added since the previous one."""
    return spark.readStream.schema(to_ddl(schema)).parquet(path)


def stream_table(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    *columns: str,
    batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Stream a table in place from `data_dir`. If `columns` are given, read only those and the ID column.

    Each micro-batch reads one or more whole files, oldest first. The checkpoint tracks which files have been read.
    """
    reader = spark.readStream.schema(table_schema(table_name, *columns)).option(
        "maxBytesPerTrigger", batch_bytes
    )
    # By default, Spark ignores new files whose timestamp is more than a week older than the latest file's.
    return reader.option("maxFileAge", "36500d").parquet(
        _table_glob(data_dir, table_name)
    )


def build_append_writer(
    df: DataFrame, job_dir: str, table_name: str
) -> DataStreamWriter:
    """Build a writer that appends a stream to a Parquet table under `job_dir` with exactly-once semantics."""
    writer = df.writeStream.format("parquet").option("path", f"{job_dir}/{table_name}")
    return writer.option("checkpointLocation", f"{job_dir}/checkpoints/{table_name}")


def run_available_now(*writers: DataStreamWriter) -> None:
    """Run the streaming queries concurrently until all currently available data is processed."""
    queries = []
    try:
        queries.extend(writer.trigger(availableNow=True).start() for writer in writers)
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()


def _table_glob(data_dir: str, table_name: str) -> str:
    """Return the table path as a glob, the only form in which the streaming file source accepts a single file."""
    return table_path(data_dir, "{" + table_name + "}")
