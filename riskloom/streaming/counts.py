"""Incremental updates to the value counts used by the frequency encoders."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import DataStreamWriter

from riskloom.sources.steps import MergeableTable, StepTable


@dataclass(frozen=True)
class RunningCounts:
    """Running value counts for the given columns. Each micro-batch writes only its delta; see `MergeableTable`."""

    spark: SparkSession
    folder: str
    columns: Sequence[str]
    fold_every: int = 20

    def start_from(self, history_df: DataFrame) -> None:
        """Backfill the counts from historical transactions, unless already backfilled."""
        self._table.add("history", self._counts(history_df, streamed=False))

    def writer(self, transactions: DataFrame) -> DataStreamWriter:
        """Return a writer that adds each micro-batch to the stored counts."""
        writer = transactions.select(*self.columns).writeStream.foreachBatch(self._add)
        return writer.option("checkpointLocation", f"{self.folder}/checkpoints/counts")

    def counts(self) -> DataFrame:
        """Return the total count, streamed count and share of all rows for each column and non-null value."""
        partial_counts = self._table.pieces()
        # Nulls are counted too, so the counts of any single column sum to the total row count.
        total_rows = (
            partial_counts.filter(col("column_name") == self.columns[0])
            .agg(F.sum("n_rows"))
            .scalar()
        )
        return _merge_counts(partial_counts.dropna()).withColumn(
            "share", col("n_rows") / total_rows
        )

    @property
    def _table(self) -> MergeableTable:
        return MergeableTable(
            StepTable(self.spark, f"{self.folder}/counts"),
            _merge_counts,
            self.fold_every,
        )

    def _add(self, batch_df: DataFrame, batch_id: int) -> None:
        self._table.add(f"batch-{batch_id}", self._counts(batch_df, streamed=True))

    def _counts(self, df: DataFrame, streamed: bool) -> DataFrame:
        string_df = df.select(*[col(name).cast("string") for name in self.columns])
        unpivoted_df = string_df.unpivot(
            [], list(self.columns), "column_name", "text_value"
        )
        return _merge_counts(
            unpivoted_df.withColumns(
                {"n_rows": lit(1), "n_streamed": lit(int(streamed))}
            )
        )


def _merge_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy("column_name", "text_value").agg(
        F.sum("n_rows").alias("n_rows"), F.sum("n_streamed").alias("n_streamed")
    )
