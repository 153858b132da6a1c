"""Tests for empty input: reports still list every column, and jobs that require data raise a clear error."""

from __future__ import annotations

import pytest

from riskloom.plans import (
    encoding,
    group_statistics,
    profiling,
    refresh,
    streams,
    training,
)
from riskloom.schema import TABLES
from tests.awkward_tables import write_table


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    input_dir = tmp_path_factory.mktemp("empty")
    for name in TABLES:
        write_table(input_dir, name, [])
    return str(input_dir)


@pytest.mark.parametrize(
    ("job", "n_columns", "figures"),
    [
        (
            profiling.table_profile,
            434 + 433,
            {"n_rows": 0, "n_distinct": 0, "filled_ratio": None},
        ),
        (profiling.numeric_summary, 379, {"n_filled": 0, "mean": None}),
        (
            profiling.v_null_groups,
            339,
            {"n_null": 0, "block_leader": "v1", "block_size": 339},
        ),
        (profiling.split_value_overlap, 37, {"n_shared": 0, "unseen_ratio": None}),
    ],
)
def test_reports_include_every_column(spark, empty_dir, job, n_columns, figures):
    assert [
        row.asDict() for row in job(spark, empty_dir).select(*figures).collect()
    ] == [figures] * n_columns


@pytest.mark.parametrize(
    "job",
    [
        encoding.label_encode,
        encoding.frequency_encode,
        encoding.pair_target_mean,
        group_statistics.client_distinct_counts,
        refresh.client_stats_refresh,
        streams.stream_identity_merge,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, job):
    assert job(spark, empty_dir).toArrow().num_rows == 0


@pytest.mark.parametrize(
    ("job", "reason"),
    [
        (training.month_fold_assign, "cannot make 6 folds"),
        (streams.stream_score, "needs labelled rows"),
    ],
)
def test_jobs_requiring_data_raise_on_empty_input(spark, empty_dir, job, reason):
    with pytest.raises(ValueError, match=reason):
        job(spark, empty_dir)
