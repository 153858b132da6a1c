"""Spark session setup, configurable size limits, and concurrent execution of independent Spark actions."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

BROADCAST_BYTES = "spark.riskloom.broadcastBytes"
ROWS_PER_TASK = "spark.riskloom.rowsPerTask"
MAX_MODELS = "spark.riskloom.maxModels"

_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
_MAX_CONCURRENT_ACTIONS = 8

_SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.checkpoint.compress": "true",
    # Use Kryo because tree training shuffles JVM objects rather than SQL rows.
    "spark.serializer": "org.apache.spark.serializer.KryoSerializer",
    # A single feature table generates more classes than the default codegen cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Use RocksDB because streaming state holds one key per line and quickly outgrows the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Recording the Python call site of every expression is slow for tables with hundreds of columns.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, config: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session tuned for this library. `master` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName("riskloom").config(
        map={**_SESSION_DEFAULTS, **(config or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    if (
        spark.sparkContext.master.startswith("local")
        and spark.conf.get(_SHUFFLE_PARTITIONS, None) is None
    ):
        spark.conf.set(_SHUFFLE_PARTITIONS, spark.sparkContext.defaultParallelism)
    return spark


def broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum measured size in bytes at which a lookup table is broadcast rather than shuffled."""
    return int(spark.conf.get(BROADCAST_BYTES, str(64 * 2**20)))


def rows_per_task(spark: SparkSession) -> int:
    """Return the maximum number of rows to sort in a single task."""
    return int(spark.conf.get(ROWS_PER_TASK, "1000000"))


def max_models(spark: SparkSession) -> int:
    """Return the maximum number of models per blend. Each adds a column, and each pair adds a row on the driver."""
    return int(spark.conf.get(MAX_MODELS, "2000"))


def num_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured shuffle partition count or the default parallelism, whichever is larger."""
    return max(
        int(spark.conf.get(_SHUFFLE_PARTITIONS)), spark.sparkContext.defaultParallelism
    )


def run_in_parallel(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run one Spark action per item concurrently in the caller's job group and return the results in input order."""
    items = list(items)
    if len(items) < 2:
        return [action(item) for item in items]
    with ThreadPoolExecutor(min(len(items), _MAX_CONCURRENT_ACTIONS)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]
