"""Data quality monitoring for the raw transaction feed."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, try_divide
from pyspark.sql.streaming import DataStreamWriter

from riskloom.functions.clock import event_time
from riskloom.schema import SECONDS, TRANSACTION
from riskloom.sources.lines import parse_valid_lines, deduplicate_lines
from riskloom.sources.steps import StepTable


@dataclass(frozen=True)
class DailyCompletenessMonitor:
    """Tracks, per payment date, the number of late lines and the non-null rate of `column` among on-time lines.

    Lateness is based on each line's own timestamps rather than a watermark, so late lines are never dropped and
    the metrics are independent of micro-batch boundaries. See `deduplicate_lines` for `copies_within`.
    """

    spark: SparkSession
    folder: str
    column: str
    late_after: timedelta = timedelta(hours=24)
    copies_within: str | None = None

    def writer(self, lines: DataFrame) -> DataStreamWriter:
        """Return a writer that saves a full snapshot of the daily metrics after each micro-batch."""
        paid_at = event_time(col(SECONDS))
        flagged_df = (
            parse_valid_lines(lines, TRANSACTION, [SECONDS, self.column])
            .withColumns(
                {
                    "payment_date": paid_at.cast("date"),
                    "is_late": col("received_at") > paid_at + self.late_after,
                    "is_filled": col(self.column).isNotNull(),
                }
            )
            .drop(SECONDS, self.column)
        )
        non_null_count_col = f"cnt_{self.column}"
        daily_metrics = (
            deduplicate_lines(flagged_df, self.copies_within)
            .groupBy("payment_date")
            .agg(
                count_if("is_late").alias("n_late"),
                count_if(~col("is_late")).alias("total"),
                count_if(~col("is_late") & col("is_filled")).alias(non_null_count_col),
            )
            .withColumn("ratio", try_divide(non_null_count_col, "total"))
        )
        writer = daily_metrics.writeStream.outputMode("complete").foreachBatch(
            self._store
        )
        return writer.option("checkpointLocation", f"{self.folder}/checkpoints/days")

    def days(self) -> DataFrame:
        """Return the latest daily metrics."""
        return self._table.latest()

    @property
    def _table(self) -> StepTable:
        return StepTable(self.spark, f"{self.folder}/days")

    def _store(self, daily_metrics: DataFrame, batch_id: int) -> None:
        # Rewrite a replayed batch under a new name, because Spark only commits its state when the rows are consumed.
        step = f"batch-{batch_id}-write-{len(self._table.steps())}"
        self._table.write(step, daily_metrics.filter(col("payment_date").isNotNull()))
