"""Tests that streaming results match batch results across restarts and crashes before a commit."""

from __future__ import annotations

import shutil
from collections.abc import Iterator
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from riskloom.features import fit_features
from riskloom.plans import streams, streams_sql
from riskloom.schema import DELIVERED_LINE, ID, IDENTITY, TABLES, TRANSACTION
from riskloom.sources.lines import LINE_KEY, deduplicate_lines
from riskloom.sources.tables import read_transactions
from riskloom.streaming.counts import RunningCounts
from riskloom.streaming.feeds import (
    build_append_writer,
    run_available_now,
    stream_folder,
)
from riskloom.streaming.identity_merge import IdentityMerge
from riskloom.streaming.monitoring import DailyCompletenessMonitor
from riskloom.streaming.serving import StreamEncoder
from tests.awkward_tables import csv_line, write_table
from tests.support import assert_matches_sql


def deliver_in_batches(
    input_dir: Path, table: pa.Table, n_batches: int
) -> Iterator[str]:
    """Write the table as `n_batches` Parquet files, yielding the directory path after each one."""
    input_dir.mkdir()
    batch_size = -(-len(table) // n_batches)
    for batch_id in range(n_batches):
        pq.write_table(
            table.slice(batch_id * batch_size, batch_size),
            input_dir / f"{batch_id}.parquet",
        )
        yield str(input_dir)


def delete_last_commits(job_dir: Path) -> None:
    """Delete each checkpoint's latest commit to simulate a crash after a write, so Spark replays that batch."""
    for commits_dir in job_dir.glob("checkpoints/*/commits"):
        last_batch_id = max(int(commit.name) for commit in commits_dir.glob("[0-9]*"))
        (commits_dir / str(last_batch_id)).unlink()
        (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


def run_with_simulated_crash(job_dir: Path, make_writers) -> None:
    run_available_now(*make_writers())
    delete_last_commits(job_dir)
    run_available_now(*make_writers())


def test_identity_merge_handles_feeds_advancing_unevenly(spark, awkward_dir, tmp_path):
    feeds = [
        deliver_in_batches(
            tmp_path / name,
            pq.read_table(f"{awkward_dir}/{name}.parquet").sort_by("received_at"),
            4,
        )
        for name in ("transaction_lines", "identity_lines")
    ]
    merge = IdentityMerge(spark, str(tmp_path / "job"))
    sources = [stream_folder(spark, next(feed), DELIVERED_LINE) for feed in feeds]
    for feeds_to_advance in ([], [0, 0], [1], [1, 1], [0]):
        for feed_index in feeds_to_advance:
            next(feeds[feed_index])
        run_with_simulated_crash(tmp_path / "job", lambda: [merge.writer(*sources)])
    assert merge.merged().count() > 0
    merge.flush()
    merge.flush()
    assert_matches_sql(
        merge.merged(), awkward_dir, streams_sql.LINES_WITH_IDENTITY, LINE_KEY
    )


def test_identity_merge_matches_within_one_day_and_evicts_expired_state(
    spark, tmp_path
):
    def create_stream(name, schema, *arrivals):
        rows = [
            {
                "file_name": name,
                "line_no": line_no,
                "received_at": datetime(2018, 8, 1) + timedelta(seconds=seconds),
                "raw_line": csv_line(schema, {ID: key}),
            }
            for line_no, (key, seconds) in enumerate(arrivals, start=2)
        ]
        return stream_folder(
            spark,
            next(deliver_in_batches(tmp_path / name, pa.Table.from_pylist(rows), 1)),
            DELIVERED_LINE,
        )

    day = 86400
    transactions = create_stream(
        "t", TRANSACTION, (1, 0), (2, 0), (3, 0), (4, 0), (9, 9 * day)
    )
    identities = create_stream(
        "i",
        IDENTITY,
        (1, -day),
        (1, 5),
        (2, day),
        (3, -day - 1),
        (4, day + 1),
        (8, 9 * day),
    )
    merge = IdentityMerge(spark, str(tmp_path / "job"))
    run_available_now(merge.writer(transactions, identities))
    assert {row[ID]: row.delay_seconds for row in merge.merged().collect()} == {
        1: -day,
        2: day,
        3: None,
        4: None,
    }
    assert sorted(row[ID] for row in merge.waiting().collect()) == [8, 9]


@pytest.mark.parametrize("copies_within", [None, "30 days"])
def test_daily_metrics_ignore_arrival_order_and_late_duplicates(
    spark, awkward_dir, tmp_path, copies_within
):
    monitor = DailyCompletenessMonitor(
        spark, str(tmp_path / "job"), "d9", copies_within=copies_within
    )
    for input_dir in deliver_in_batches(
        tmp_path / "inbox", pq.read_table(f"{awkward_dir}/transaction_lines.parquet"), 3
    ):
        lines_df = stream_folder(spark, input_dir, DELIVERED_LINE)
        run_with_simulated_crash(
            tmp_path / "job", lambda lines_df=lines_df: [monitor.writer(lines_df)]
        )
    assert_matches_sql(
        monitor.days(), awkward_dir, streams_sql.DAILY_COMPLETENESS, ["payment_date"]
    )


def test_lines_are_partially_deduplicated_before_shuffle(spark, tmp_path):
    line = {
        "file_name": "f",
        "line_no": 2,
        "received_at": datetime(2018, 8, 1),
        "raw_line": "x",
    }
    input_dir = next(
        deliver_in_batches(tmp_path / "inbox", pa.Table.from_pylist([line] * 50_000), 1)
    )
    writer = build_append_writer(
        deduplicate_lines(stream_folder(spark, input_dir, DELIVERED_LINE)),
        str(tmp_path),
        "lines",
    )
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    assert [
        row.asDict() for row in spark.read.parquet(f"{tmp_path}/lines").collect()
    ] == [line]
    assert (
        query.recentProgress[0]
        .stateOperators[0]
        .customMetrics["numDroppedDuplicateRows"]
        < 10
    )


def test_running_counts_survive_restarts_and_compaction(spark, awkward_dir, tmp_path):
    counts = RunningCounts(
        spark, str(tmp_path / "job"), streams.COUNTED_COLUMNS, fold_every=2
    )
    for input_dir in deliver_in_batches(
        tmp_path / "inbox", pq.read_table(f"{awkward_dir}/test_transaction.parquet"), 5
    ):
        counts.start_from(
            spark.read.parquet(f"{awkward_dir}/train_transaction.parquet")
        )
        test_df = stream_folder(spark, input_dir, TABLES["test_transaction"])
        run_with_simulated_crash(
            tmp_path / "job", lambda test_df=test_df: [counts.writer(test_df)]
        )
    assert_matches_sql(
        counts.counts(),
        awkward_dir,
        streams_sql.VALUE_COUNTS,
        ["column_name", "text_value"],
    )


def test_multi_file_table_is_streamed_in_place(spark, awkward_dir, tmp_path):
    shutil.copy(f"{awkward_dir}/train_transaction.parquet", tmp_path)
    list(
        deliver_in_batches(
            tmp_path / "test_transaction.parquet",
            pq.read_table(f"{awkward_dir}/test_transaction.parquet"),
            3,
        )
    )
    counts_df = streams.stream_value_counts(
        spark, str(tmp_path), batch_bytes=1, output_dir=f"{tmp_path}/job"
    )
    assert_matches_sql(
        counts_df, awkward_dir, streams_sql.VALUE_COUNTS, ["column_name", "text_value"]
    )
    assert len(list(tmp_path.glob("job/checkpoints/counts/commits/[0-9]*"))) == 3
    assert sorted(path.name for path in (tmp_path / "job").iterdir()) == [
        "checkpoints",
        "counts",
    ]


def test_value_counts_job_ingests_files_added_between_runs(
    spark, awkward_dir, tmp_path
):
    shutil.copy(f"{awkward_dir}/train_transaction.parquet", tmp_path)
    test_table = pq.read_table(f"{awkward_dir}/test_transaction.parquet")
    for input_dir in deliver_in_batches(
        tmp_path / "test_transaction.parquet", test_table, 4
    ):
        counts_df = streams.stream_value_counts(
            spark, str(tmp_path), output_dir=f"{tmp_path}/job"
        )
        n_streamed = sum(
            row.n_streamed
            for row in counts_df.filter("column_name = 'card1'").collect()
        )
        assert n_streamed == len(pq.read_table(input_dir)["card1"].drop_null())
    assert_matches_sql(
        counts_df, awkward_dir, streams_sql.VALUE_COUNTS, ["column_name", "text_value"]
    )


@pytest.mark.parametrize("order", ["received_at", "line_no"])
def test_incremental_merge_matches_full_recompute_regardless_of_arrival_order(
    spark, awkward_dir, tmp_path, order
):
    names = ["transaction_lines.parquet", "identity_lines.parquet"]
    feeds = [
        deliver_in_batches(
            tmp_path / name, pq.read_table(f"{awkward_dir}/{name}").sort_by(order), 4
        )
        for name in names
    ]
    snapshot_dir = shutil.copytree(awkward_dir, tmp_path / "so_far")
    for input_dirs in zip(*feeds, strict=True):
        for name, input_dir in zip(names, input_dirs, strict=True):
            pq.write_table(pq.read_table(input_dir), snapshot_dir / name)
        merged_df = streams.stream_identity_merge(
            spark, str(tmp_path), output_dir=f"{tmp_path}/job"
        )
        assert_matches_sql(
            merged_df, str(snapshot_dir), streams_sql.LINES_WITH_IDENTITY, LINE_KEY
        )


def test_idle_feed_does_not_stall_merge_or_lose_matches(spark, awkward_dir, tmp_path):
    input_dirs = [tmp_path / name for name in ("transaction_lines", "identity_lines")]
    for input_dir in input_dirs:
        input_dir.mkdir()
    sources = [
        stream_folder(spark, str(input_dir), DELIVERED_LINE) for input_dir in input_dirs
    ]
    merge = IdentityMerge(spark, str(tmp_path / "job"), silence=timedelta(hours=1))
    shutil.copy(f"{awkward_dir}/transaction_lines.parquet", input_dirs[0])
    run_available_now(merge.writer(*sources))
    arrival_times = [row.received_at for row in merge.waiting().collect()]
    assert merge.merged().count() > 0 and max(arrival_times) - min(
        arrival_times
    ) <= timedelta(hours=25)

    shutil.copy(f"{awkward_dir}/identity_lines.parquet", input_dirs[1])
    run_with_simulated_crash(tmp_path / "job", lambda: [merge.writer(*sources)])
    merge.flush()
    assert_matches_sql(
        merge.merged(), awkward_dir, streams_sql.LINES_WITH_IDENTITY, LINE_KEY
    )


def test_features_are_appended_exactly_once(spark, awkward_dir, tmp_path):
    fitted = fit_features(
        read_transactions(spark, awkward_dir).filter("split = 'train'"),
        streams.STREAM_FEATURES,
    )
    encoder = StreamEncoder(spark, str(tmp_path / "job"), fitted)
    for input_dir in deliver_in_batches(
        tmp_path / "inbox", pq.read_table(f"{awkward_dir}/test_transaction.parquet"), 3
    ):
        test_df = stream_folder(spark, input_dir, TABLES["test_transaction"])
        run_with_simulated_crash(
            tmp_path / "job", lambda test_df=test_df: [encoder.writer(test_df)]
        )
    assert_matches_sql(
        encoder.features(), awkward_dir, streams_sql.TEST_FEATURES_FROM_TRAIN, [ID]
    )


def test_resumed_stream_reuses_original_fitted_encoders(spark, awkward_dir, tmp_path):
    shutil.copy(f"{awkward_dir}/train_transaction.parquet", tmp_path)
    test_table = pq.read_table(f"{awkward_dir}/test_transaction.parquet")
    for _ in deliver_in_batches(tmp_path / "test_transaction.parquet", test_table, 2):
        features_df = streams.stream_encode(spark, str(tmp_path), f"{tmp_path}/job")
        write_table(tmp_path, "train_transaction", [])
    assert_matches_sql(
        features_df, awkward_dir, streams_sql.TEST_FEATURES_FROM_TRAIN, [ID]
    )
