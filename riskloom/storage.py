"""Utilities for persisting intermediate results and small files to shared storage.

All intermediate data is stored under `spark.checkpoint.dir`, so it survives executor loss.
This module never overwrites files and only deletes the temporary directory it may have created itself.
"""

from __future__ import annotations

import atexit
import json
import shutil
import tempfile
import uuid
from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory. In local mode, default to a temporary directory that is removed on exit."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="riskloom-")
        atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/riskloom/{prefix}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame to shared storage, truncating its lineage."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_with_metrics(
    rows: DataFrame, /, **metrics: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint the DataFrame and evaluate the given SQL aggregates in the same pass."""
    observation = Observation()
    checkpointed_df = checkpoint(
        rows.observe(
            observation, *[expr(sql).alias(name) for name, sql in metrics.items()]
        )
    )
    return checkpointed_df, observation.get


def checkpoint_with_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Checkpoint the DataFrame and count its rows in the same pass."""
    checkpointed_df, metrics = checkpoint_with_metrics(rows, n_rows="count(1)")
    return checkpointed_df, metrics["n_rows"]


def materialize(
    rows: DataFrame, path: str | None = None, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write the DataFrame to a new Parquet path and read it back, enabling column and partition pruning downstream."""
    spark = rows.sparkSession
    path = path or new_scratch_path(spark, "table")
    rows.write.partitionBy(*partition_by).parquet(path)
    materialized_df = spark.read.schema(rows.schema).parquet(path)
    return materialized_df.select(*rows.columns) if partition_by else materialized_df


def write_json(spark: SparkSession, path: str, document: Any) -> None:
    """Write a small document to a single JSON file. Fail if the path already exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(json.dumps(document, indent=1).encode())
    finally:
        stream.close()


def read_json(spark: SparkSession, path: str) -> Any:
    """Read a document written by `write_json`."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def stored_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a directory."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or []
    )


def list_directory(spark: SparkSession, path: str) -> dict[str, bool]:
    """Map the name of each directory entry to whether it is a subdirectory."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return {
        status.getPath().getName(): status.isDirectory()
        for status in fs.listStatus(hadoop_path)
    }


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file or directory. Raise `OSError` if the target exists or the rename fails."""
    (fs, source), (_, target) = _resolve_hadoop_path(spark, path), _resolve_hadoop_path(
        spark, new_path
    )
    if fs.exists(target) or not fs.rename(source, target):
        raise OSError(f"cannot rename {path} to {new_path}")


def _resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop `FileSystem` and `Path` objects for a path string."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
