"""Tests that jobs reusing the merged data join the identity records only once and preserve edge-case rows."""

from __future__ import annotations

from collections import Counter

import pytest

from riskloom.plans import encoding, group_statistics
from riskloom.schema import ID, LABEL, ROW_KEY, SECONDS
from riskloom.session import BROADCAST_BYTES
from tests.awkward_tables import write_table
from tests.support import configured, executed_plan


@pytest.fixture(scope="module")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write synthetic tables with duplicate IDs on both sides of the join, a null ID, null values and empty strings."""
    tables_dir = tmp_path_factory.mktemp("odd")
    client = {"card1": 7, "addr1": 315.0, SECONDS: 0}
    train_rows = [
        client | {ID: 1, LABEL: 1, "p_emaildomain": "mail.test"},
        client | {ID: 1, LABEL: 1, "p_emaildomain": "mail.test"},
        client | {ID: 2, LABEL: 0, "p_emaildomain": ""},
        {LABEL: 0},
    ]
    write_table(tables_dir, "train_transaction", train_rows)
    write_table(
        tables_dir,
        "test_transaction",
        [client | {ID: 1, "p_emaildomain": "Mail.test"}, {ID: 3}],
    )
    write_table(
        tables_dir,
        "train_identity",
        [{ID: 2, "id_02": 5.0, "deviceinfo": "slate"}] * 2 + [{ID: 0, "id_02": 1.0}],
    )
    write_table(tables_dir, "test_identity", [{ID: 1, "id_02": 6.0, "deviceinfo": ""}])
    return str(tables_dir)


def row_counts(df, *columns):
    return Counter(tuple(row) for row in df.select(*ROW_KEY, *columns).collect())


@pytest.mark.parametrize(
    "job",
    [
        group_statistics.client_distinct_counts,
        encoding.label_encode,
        encoding.pair_target_mean,
    ],
)
def test_identity_is_not_joined_again_after_fitting(spark, awkward_dir, job):
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        result_df = job(spark, awkward_dir)
        assert "SortMergeJoin" not in executed_plan(result_df)
    assert not [path for path in result_df.inputFiles() if awkward_dir in path]


@pytest.mark.usefixtures("either_size")
def test_distinct_counts_handle_edge_case_rows(spark, odd_dir):
    counts_df = group_statistics.client_distinct_counts(spark, odd_dir)
    assert row_counts(counts_df, "uid_p_emaildomain_ct", "uid_id_02_ct") == {
        ("train", 1, 3, 2): 2,
        ("train", 2, 3, 2): 2,
        ("train", None, 0, 0): 1,
        ("test", 1, 3, 2): 1,
        ("test", 3, 0, 0): 1,
    }


@pytest.mark.usefixtures("either_size")
def test_label_encoding_handles_edge_case_rows(spark, odd_dir):
    columns = ["p_emaildomain", "deviceinfo"]
    assert row_counts(encoding.label_encode(spark, odd_dir, columns), *columns) == {
        ("train", 1, 0, None): 2,
        ("train", 2, 1, 0): 2,
        ("train", None, None, None): 1,
        ("test", 1, 2, 1): 1,
        ("test", 3, None, None): 1,
    }


def test_pair_target_mean_handles_edge_case_rows(spark, odd_dir):
    columns = ["addr1__card1_target", "id_02__id_20_target"]
    expected = {
        ("train", 1, 0.5, 2 / 3): 2,
        ("train", 2, 0.5, 0): 2,
        ("train", None, 0, 2 / 3): 1,
        ("test", 1, 0.5, None): 1,
        ("test", 3, 0, 2 / 3): 1,
    }
    assert row_counts(encoding.pair_target_mean(spark, odd_dir), *columns) == expected
    # The shared join used for many large lookups regroups by row key, so duplicate IDs collapse into one row.
    with configured(spark, {BROADCAST_BYTES: "0"}):
        assert row_counts(
            encoding.pair_target_mean(spark, odd_dir), *columns
        ) == dict.fromkeys(expected, 1)
