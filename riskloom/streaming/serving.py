"""Streaming feature encoding and scoring of transactions with fitted encoders and saved models."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr
from pyspark.sql.streaming import DataStreamWriter

from riskloom.features import FittedFeatures
from riskloom.models.ensemble import FoldModels
from riskloom.operators.frames import with_codegen_barrier
from riskloom.schema import DELIVERED_LINE, ID, LABEL, TRANSACTION, to_ddl
from riskloom.sources.lines import LINE_KEY, parse_lines, deduplicate_lines
from riskloom.sources.steps import StepTable
from riskloom.streaming.feeds import build_append_writer

_SCORED_LINE_SCHEMA = DELIVERED_LINE | {
    ID: "bigint",
    "label": "bigint",
    "score": "double",
    "status": "string",
}


@dataclass(frozen=True)
class StreamEncoder:
    """Appends the features of streamed transactions to a table. The encoders are never refitted on streamed rows."""

    spark: SparkSession
    folder: str
    fitted: FittedFeatures

    def writer(self, transactions: DataFrame) -> DataStreamWriter:
        """Return a writer that encodes each micro-batch as a static DataFrame, so per-batch hot keys are split too."""

        def encode_batch(batch_df: DataFrame, batch_id: int) -> None:
            self._table.write(
                f"batch-{batch_id}", self.fitted.transform(batch_df, row_key=[ID])
            )

        writer = transactions.writeStream.foreachBatch(encode_batch)
        return writer.option(
            "checkpointLocation", f"{self.folder}/checkpoints/features"
        )

    def features(self) -> DataFrame:
        """Return all feature rows written so far."""
        return self._table.read()

    @property
    def _table(self) -> StepTable:
        return StepTable(self.spark, f"{self.folder}/features")


@dataclass(frozen=True)
class StreamScorer:
    """Scores valid transaction lines and quarantines malformed ones. See `deduplicate_lines` for `copies_within`.

    Both go to one table partitioned by `status`, so each line is read once and each micro-batch commits atomically.
    """

    spark: SparkSession
    folder: str
    models: FoldModels
    copies_within: str | None = None

    def writer(self, lines: DataFrame) -> DataStreamWriter:
        """Return a writer that appends each line with its parse status and, if valid, its score."""
        parsed_df = parse_lines(
            lines,
            TRANSACTION,
            [ID, LABEL, *self.models.inputs.features],
            keep_broken=True,
        )
        scored_df = self.models.score(
            with_codegen_barrier(parsed_df), [*DELIVERED_LINE, "status", ID, LABEL]
        )
        output_df = scored_df.withColumns(
            {"label": col(LABEL), "score": expr("if(status = 'ok', score, NULL)")}
        )
        # Deduplicate after scoring, when valid lines are reduced to a few numbers and are cheap to shuffle.
        output_df = deduplicate_lines(
            output_df.select(*_SCORED_LINE_SCHEMA), self.copies_within
        )
        return build_append_writer(output_df, self.folder, "lines").partitionBy(
            "status"
        )

    def scores(self) -> DataFrame:
        """Return one scored row per valid line processed so far."""
        return (
            self._verdicts()
            .filter("status = 'ok'")
            .select(*LINE_KEY, ID, "label", "score")
        )

    def quarantine(self) -> DataFrame:
        """Return each malformed line processed so far in its raw form, with its `status`."""
        return (
            self._verdicts().filter("status != 'ok'").select(*DELIVERED_LINE, "status")
        )

    def _verdicts(self) -> DataFrame:
        return self.spark.read.schema(to_ddl(_SCORED_LINE_SCHEMA)).parquet(
            f"{self.folder}/lines"
        )
