"""Incremental Parquet tables written in named steps, such as months or micro-batches, each committed exactly once."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from riskloom.storage import glob_paths

_SNAPSHOT_SUFFIX = "-total"


@dataclass(frozen=True)
class StepTable:
    """An append-only table in which each write attempt creates a new directory, committed by Spark's `_SUCCESS` marker.

    Writes are atomic and idempotent, and never rename, overwrite or delete existing data. A step holds either new rows
    (use `read`) or a full snapshot of the table (use `latest`). Concurrent writers are not supported.
    """

    spark: SparkSession
    path: str

    def steps(self) -> list[str]:
        """Return the committed steps in write order."""
        return list(self.folders())

    def write(self, step: str, df: DataFrame) -> None:
        """Write the rows for a step, unless it is already committed."""
        committed = self.folders()
        if step not in committed:
            step_dir = f"{self.path}/{len(committed):08d}.{step}.{uuid.uuid4().hex}"
            df.write.option(
                "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
            ).parquet(step_dir)

    def read(
        self, steps: Iterable[str] | None = None, schema: str | None = None
    ) -> DataFrame:
        """Read the given steps, or all committed steps by default. Pass `schema` to avoid a schema inference job."""
        committed = self.folders()
        if not committed:
            raise FileNotFoundError(f"no step has been written to {self.path}")
        step_dirs = [
            committed[step] for step in (committed if steps is None else steps)
        ]
        return self.spark.read.load(step_dirs, "parquet", schema)

    def latest(self, schema: str | None = None) -> DataFrame:
        """Read the most recently committed step."""
        return self.read(self.steps()[-1:], schema)

    def folders(self) -> dict[str, str]:
        """Map each committed step to its directory, which is named `SEQUENCE.STEP.ATTEMPT`."""
        step_dirs = [
            marker.rpartition("/")[0]
            for marker in glob_paths(self.spark, f"{self.path}/*/_SUCCESS")
        ]
        return {
            step_dir.rpartition("/")[2].partition(".")[2].rpartition(".")[0]: step_dir
            for step_dir in step_dirs
        }


@dataclass(frozen=True)
class MergeableTable:
    """Incrementally maintained aggregates. `merge` combines partial aggregates into one row per key.

    Each step writes only a delta, so its cost is independent of the table size. Every `fold_every` steps, a compacted
    snapshot is written instead, which bounds the number of partial aggregates to merge on read.
    """

    table: StepTable
    merge: Callable[[DataFrame], DataFrame]
    fold_every: int

    def add(self, step: str, aggregates: DataFrame) -> None:
        """Add the aggregates for a step, unless it is already committed."""
        committed = self.table.steps()
        if step in committed or step + _SNAPSHOT_SUFFIX in committed:
            return
        if len(_steps_since_last_snapshot(committed)) < self.fold_every:
            self.table.write(step, aggregates)
        else:
            self.table.write(
                step + _SNAPSHOT_SUFFIX,
                self.merge(aggregates.unionByName(self.pieces())),
            )

    def pieces(self) -> DataFrame:
        """Read the latest snapshot and subsequent deltas, returning at most `fold_every` rows per key."""
        return self.table.read(_steps_since_last_snapshot(self.table.steps()))


def _steps_since_last_snapshot(steps: list[str]) -> list[str]:
    return steps[
        max(
            (
                index
                for index, step in enumerate(steps)
                if step.endswith(_SNAPSHOT_SUFFIX)
            ),
            default=0,
        ) :
    ]
