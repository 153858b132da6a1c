"""Tests that monthly incremental refreshes are resumable and idempotent."""

from __future__ import annotations

import shutil

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from riskloom.plans import refresh, refresh_sql
from tests.awkward_tables import DAY, write_table
from tests.support import assert_matches_sql, query

NOVEMBER_2018 = 336 * DAY


@pytest.mark.parametrize(
    ("job", "sql", "key"),
    [
        (
            refresh.label_dictionary_extend,
            refresh_sql.EXTENDED_DICTIONARY,
            ["column_name", "text_value"],
        ),
        (refresh.client_stats_refresh, refresh_sql.CLIENT_TOTALS, ["uid"]),
    ],
    ids=["dictionary", "clients"],
)
def test_refresh_resumes_from_state_without_historical_transactions(
    spark, awkward_dir, tmp_path, job, sql, key
):
    input_dir = shutil.copytree(awkward_dir, tmp_path / "inputs")
    state_dir = str(tmp_path / "state")
    test_table = pq.read_table(input_dir / "test_transaction.parquet")
    pq.write_table(
        test_table.filter(pc.field("transactiondt") < NOVEMBER_2018),
        input_dir / "test_transaction.parquet",
    )
    job(spark, str(input_dir), output_dir=state_dir)

    write_table(input_dir, "train_transaction", [])
    pq.write_table(
        test_table.filter(pc.field("transactiondt") >= NOVEMBER_2018),
        input_dir / "test_transaction.parquet",
    )
    assert_matches_sql(
        job(spark, str(input_dir), output_dir=state_dir), awkward_dir, sql, key
    )

    state_paths = sorted((tmp_path / "state").rglob("*"))
    assert_matches_sql(
        job(spark, awkward_dir, output_dir=state_dir), awkward_dir, sql, key
    )
    assert sorted((tmp_path / "state").rglob("*")) == state_paths


def test_refresh_writes_monthly_deltas_until_compaction(spark, awkward_dir, tmp_path):
    refresh.client_stats_refresh(spark, awkward_dir, output_dir=f"{tmp_path}/pieces")
    monthly_counts = [
        pq.read_table(delta_dir)["n_rows"]
        for delta_dir in tmp_path.glob("pieces/clients/*.month-*")
    ]
    assert sum(pc.sum(n_rows).as_py() for n_rows in monthly_counts) == len(
        query(awkward_dir, "FROM test_transaction")
    )

    compacted_df = refresh.client_stats_refresh(
        spark, awkward_dir, fold_every=2, output_dir=f"{tmp_path}/folded"
    )
    assert list(tmp_path.glob("folded/clients/*-total.*"))
    assert_matches_sql(compacted_df, awkward_dir, refresh_sql.CLIENT_TOTALS, ["uid"])
