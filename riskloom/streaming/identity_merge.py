"""Streaming join of transaction lines with identity lines, which may arrive up to a day earlier or later.

Spark's stream-stream join is unsuitable: it emits every matching pair for an ID instead of only the first match,
processes all lines of an ID in one task, and cannot flush its remaining state when the feeds end. Instead, pending
lines are kept in a state table, and each micro-batch finalizes the expired ones with an as-of join that avoids fan-out.

Expired lines move to an archive, which is read only when a line arrives out of order. That line's ID is then
reprocessed, so the result is independent of how lines are split across micro-batches or runs.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, max_by, struct, timestamp_diff, when
from pyspark.sql.streaming import DataStreamWriter

from riskloom.operators.frames import union_all
from riskloom.operators.running import running_minimum
from riskloom.schema import AMOUNT, ID, IDENTITY, TRANSACTION
from riskloom.sources.lines import ARRIVAL_ORDER, LINE_KEY, parse_valid_lines
from riskloom.sources.steps import StepTable
from riskloom.storage import checkpoint_with_count, checkpoint_with_metrics

_MICROSECONDS = "timestampdiff(MICROSECOND, timestamp_ntz'1970-01-01', received_at)"
_MICROSECOND = timedelta(microseconds=1)
_MIN_TIMESTAMP = -(2**62)
_SIDES = ("transaction", "identity")
_CORRECTION_SUFFIX = "-correcting"


@dataclass(frozen=True)
class IdentityMerge:
    """Stateful join of the transaction and identity feeds, with its tables stored under `folder`.

    wait:     maximum difference in arrival time between a transaction line and its matching identity line.
    disorder: expected out-of-order delay within a feed. A line delayed by more triggers an archive scan.
    silence:  maximum time one feed may lag behind the other before the watermark advances without it.
    """

    spark: SparkSession
    folder: str
    wait: timedelta = timedelta(hours=24)
    disorder: timedelta = timedelta(0)
    silence: timedelta = timedelta(days=7)
    transaction_columns: Sequence[str] = (AMOUNT,)
    identity_columns: Sequence[str] = ("id_31", "devicetype", "deviceinfo")

    def writer(
        self, transaction_lines: DataFrame, identity_lines: DataFrame
    ) -> DataStreamWriter:
        """Return a writer that joins the two streams of raw lines."""
        sides = {
            "transaction": (transaction_lines, TRANSACTION, self.transaction_columns),
            "identity": (identity_lines, IDENTITY, self.identity_columns),
        }
        lines = union_all(
            parse_valid_lines(feed, schema, [ID, *columns]).select(
                ID, *ARRIVAL_ORDER, struct(*columns).alias(side)
            )
            for side, (feed, schema, columns) in sides.items()
        )
        writer = lines.writeStream.foreachBatch(
            lambda batch_df, batch_id: self._settle(f"batch-{batch_id}", batch_df)
        )
        return writer.option("checkpointLocation", f"{self.folder}/checkpoints/merged")

    def flush(self) -> None:
        """Write provisional results for pending transactions. They remain in state in case the feeds resume."""
        for step in self._table("waiting").steps()[-1:]:
            self._table("provisional").write(
                step, self._with_partners(self.waiting(), None)
            )

    def merged(self) -> DataFrame:
        """Return one joined row per finalized transaction line. After `flush`, also include pending transactions."""
        merged_table = self._table("merged")
        provisional_table = self._table("provisional")
        df = merged_table.read()
        if any(step.endswith(_CORRECTION_SUFFIX) for step in merged_table.steps()):
            df = (
                df.groupBy(*LINE_KEY)
                .agg(max_by(struct("*"), "step_no").alias("last"))
                .select("last.*")
            )
        is_flushed = (
            provisional_table.steps()[-1:] == self._table("waiting").steps()[-1:]
        )
        return (
            df.drop("step_no").unionByName(provisional_table.latest())
            if is_flushed
            else df.drop("step_no")
        )

    def waiting(self) -> DataFrame:
        """Return the pending lines in the state table."""
        return self._table("waiting").latest()

    def _table(self, name: str) -> StepTable:
        return StepTable(self.spark, f"{self.folder}/{name}")

    def _settle(self, step: str, batch_df: DataFrame) -> None:
        """Join expired lines and persist pending ones. The last write commits the step, so retries are idempotent."""
        committed_steps = self._table("waiting").steps()
        if step in committed_steps:
            return
        input_dfs = [
            batch_df.withColumn("is_new", lit(True)),
            *([self.waiting()] if committed_steps else []),
        ]
        lines, metrics = checkpoint_with_metrics(
            union_all(input_dfs)
            .groupBy(*batch_df.columns)
            .agg(expr("count(is_new) = count(1) AS is_new")),
            n_lines="count(1)",
            earliest_new=f"min(if(is_new, {_MICROSECONDS}, NULL))",
            **{
                side: f"max(if({side} IS NULL, NULL, {_MICROSECONDS}))"
                for side in _SIDES
            },
            **{
                f"old_{side}": f"max(if({side} IS NULL OR is_new, NULL, {_MICROSECONDS}))"
                for side in _SIDES
            },
        )
        n_lines = metrics["n_lines"]
        arrival_micros = expr(_MICROSECONDS)
        prev_watermark, watermark = (
            self._complete_until(metrics[prefix + side] for side in _SIDES)
            for prefix in ("old_", "")
        )
        late_ids = lines.filter(
            col("is_new") & (arrival_micros < prev_watermark)
        ).select(ID)
        lines = lines.drop("is_new")
        has_late_data = (
            metrics["earliest_new"] is not None
            and metrics["earliest_new"] < prev_watermark
        )
        if has_late_data:
            archived_lines = (
                self._table("archive").read().join(late_ids.distinct(), ID, "left_semi")
            )
            lines, n_lines = checkpoint_with_count(
                lines.unionByName(archived_lines).distinct()
            )

        wait_micros = self.wait // _MICROSECOND
        is_identity = col("identity").isNotNull()
        is_expired = (
            arrival_micros + when(is_identity, 2 * wait_micros).otherwise(wait_micros)
            < watermark
        )
        finalized_df = self._with_partners(
            lines.filter(is_identity | is_expired), n_lines
        )
        finalized_df = finalized_df.withColumn("step_no", lit(len(committed_steps)))
        self._table("merged").write(
            step + _CORRECTION_SUFFIX if has_late_data else step, finalized_df
        )
        self._table("archive").write(step, lines.filter(is_expired))
        self._table("waiting").write(step, lines.filter(~is_expired))

    def _complete_until(self, latest_arrivals: Iterable[int | None]) -> int:
        """Return the watermark in epoch microseconds. No more lines are expected with an earlier arrival time."""
        lagging, leading = sorted(
            _MIN_TIMESTAMP if latest is None else latest for latest in latest_arrivals
        )
        return (
            max(lagging, leading - self.silence // _MICROSECOND)
            - self.disorder // _MICROSECOND
        )

    def _with_partners(self, lines: DataFrame, n_lines: int | None) -> DataFrame:
        """Left-join each transaction line to the earliest identity line with the same ID within +/- `wait`.

        Each ID's lines are sorted by descending time, with transactions positioned at the start of their join window.
        The running minimum over the identity lines is then the only candidate match.
        """
        is_transaction = col("transaction").isNotNull()
        received_at = col("received_at")
        sort_time = when(is_transaction, received_at - self.wait).otherwise(received_at)
        order_by = [sort_time.desc(), is_transaction, *LINE_KEY]
        candidate = when(~is_transaction, struct(*ARRIVAL_ORDER, "identity"))
        candidates_df = running_minimum(
            lines, [ID], order_by, "candidate", candidate, n_lines
        ).filter(is_transaction)

        matched_identity = when(
            col("candidate.received_at") <= received_at + self.wait, col("candidate")
        )
        return candidates_df.withColumn("partner", matched_identity).select(
            *LINE_KEY,
            ID,
            "transaction.*",
            col("partner").isNotNull().alias("had_id"),
            "partner.identity.*",
            timestamp_diff("SECOND", received_at, col("partner.received_at")).alias(
                "delay_seconds"
            ),
        )
