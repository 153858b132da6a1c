"""Tests that sketch estimates stay within their error bounds."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr

from riskloom.operators.cells import unpivot_tables
from riskloom.operators.sketches import (
    estimate_distinct_per_split,
    find_frequent_items,
    with_estimated_counts,
)
from riskloom.plans import encoding, profiling
from riskloom.plans.common_sql import MERGED, OPEN_DAY, TRANSACTIONS
from riskloom.plans.encoding_sql import PAIR_FREQUENCIES
from riskloom.schema import ID, LABEL, ROW_KEY, SPLIT
from tests.support import query


def assert_close_counts(estimates: pd.Series, exact: pd.Series) -> None:
    assert sorted(estimates.index) == sorted(exact.index)
    estimates = estimates[exact.index]
    assert ((estimates - exact).abs() <= np.maximum(0.05 * exact, 2)).all()
    assert ((estimates == 0) == (exact == 0)).all()


def test_approx_distinct_counts_per_column(spark, data_dir):
    actual = (
        profiling.approx_column_distinct(spark, data_dir)
        .toPandas()
        .set_index("column_name")
    )
    merged = query(
        data_dir, f"SELECT * EXCLUDE ({LABEL}, had_id) FROM {MERGED}"
    ).set_index(SPLIT)
    assert actual.n_filled.to_dict() == merged.count().to_dict()
    assert_close_counts(actual.train_distinct, merged.loc["train"].nunique())
    assert_close_counts(actual.test_distinct, merged.loc["test"].nunique())
    assert_close_counts(actual.all_distinct, merged.nunique())


def test_approx_distinct_counts_per_card(spark, data_dir):
    actual = (
        profiling.approx_card_distinct(spark, data_dir).toPandas().set_index("card1")
    )
    exact = query(
        data_dir,
        f"""SELECT card1, count(*) AS n_rows, count(DISTINCT [addr1, {OPEN_DAY}]) AS n_clients,
            count(DISTINCT addr1) AS n_regions, count(DISTINCT p_emaildomain) AS n_domains,
            count(DISTINCT transactionamt) AS n_amounts
        FROM {TRANSACTIONS} WHERE card1 IS NOT NULL GROUP BY card1""",
    ).set_index("card1")
    assert actual.n_rows.to_dict() == exact.n_rows.to_dict()
    for name in ("n_clients", "n_regions", "n_domains", "n_amounts"):
        assert_close_counts(actual[name], exact[name])


def test_approx_quantiles_are_within_rank_tolerance(spark, data_dir):
    actual = (
        profiling.approx_rank_thresholds(spark, data_dir)
        .toPandas()
        .sort_values("threshold_no")
    )
    transactions = query(
        data_dir, f"SELECT * EXCLUDE ({ID}, {LABEL}) FROM {TRANSACTIONS}"
    ).set_index(SPLIT)
    columns = {
        (split, name): np.sort(column.dropna().to_numpy(float))
        for split, split_rows in transactions.select_dtypes("number").groupby(SPLIT)
        for name, column in split_rows.items()
        if column.count()
    }
    groups = actual.groupby([SPLIT, "column_name"])
    assert groups.groups.keys() == columns.keys()
    for key, quantiles in groups:
        values = columns[key]
        assert quantiles.threshold_no.tolist() == list(range(1, 8))
        assert (
            quantiles.n_filled == len(values)
        ).all() and quantiles.threshold.is_monotonic_increasing
        left, right = (
            np.searchsorted(values, quantiles.threshold, side)
            for side in ("left", "right")
        )
        target_rank = quantiles.threshold_no * len(values) / 8
        tolerance = len(values) / 1000 + 1
        assert (
            (left < right)
            & (left <= target_rank + tolerance)
            & (right - 1 >= target_rank - tolerance)
        ).all(), key


def test_approx_top_values_include_frequent_and_exclude_rare_values(spark, data_dir):
    actual = profiling.approx_top_values(spark, data_dir).orderBy("place").collect()
    transactions = query(
        data_dir, f"SELECT * EXCLUDE ({SPLIT}, {ID}, {LABEL}) FROM {TRANSACTIONS}"
    )
    assert {row.column_name for row in actual} <= set(transactions)
    for name, column in transactions.items():
        exact, top_rows = column.value_counts(), [
            row for row in actual if row.column_name == name
        ]
        estimates = {
            (
                row.number_value if row.text_value is None else row.text_value
            ): row.n_estimate
            for row in top_rows
        }
        assert [row.place for row in top_rows] == list(range(1, len(estimates) + 1))
        assert list(estimates.values()) == sorted(estimates.values(), reverse=True)
        assert set(exact[exact >= len(transactions) / 100].index) <= estimates.keys()
        for value, estimate in estimates.items():
            assert (
                exact[value] >= len(transactions) / 200 >= abs(estimate - exact[value])
            )


def test_approx_pair_counts_never_underestimate_and_rarely_exceed_error_bound(
    spark, data_dir
):
    actual = (
        encoding.approx_pair_frequency(spark, data_dir)
        .toPandas()
        .set_index(list(ROW_KEY))
        .sort_index()
    )
    exact = query(data_dir, PAIR_FREQUENCIES).set_index(list(ROW_KEY)).sort_index()
    assert actual.index.equals(exact.index)
    error = actual - exact
    assert (error >= 0).all(axis=None)
    assert ((error <= len(exact) / 10_000).mean() >= 0.99).all()


def test_error_bounds_hold_when_cardinality_exceeds_sketch_capacity(spark):
    n_rows = 600_000
    value_expr = (
        "CASE WHEN id % 3 = 0 THEN -1 WHEN id % 60 = 1 THEN -2 ELSE id END AS value"
    )
    df = spark.range(n_rows).selectExpr("id", value_expr)
    n_distinct = n_rows - n_rows // 3 - n_rows // 60 + 2

    unpivoted_df = unpivot_tables({"train": df.select("value")})
    assert (
        abs(estimate_distinct_per_split(unpivoted_df).first().all_distinct - n_distinct)
        <= 0.05 * n_distinct
    )

    top_counts = {
        row.number_value: row.n_estimate
        for row in find_frequent_items(unpivoted_df, n_rows).collect()
    }
    assert top_counts.keys() == {-1, -2}
    assert (
        max(abs(top_counts[-1] - n_rows // 3), abs(top_counts[-2] - n_rows // 60))
        <= n_rows / 200
    )

    true_count = expr(
        f"CASE value WHEN -1 THEN {n_rows // 3} WHEN -2 THEN {n_rows // 60} ELSE 1 END"
    )
    error_df = with_estimated_counts(df, {"n": ["value"]}).select(
        (col("n") - true_count).alias("excess")
    )
    min_error, n_over_bound = error_df.agg(
        F.min("excess"), count_if(col("excess") > n_rows / 10_000)
    ).first()
    assert min_error >= 0 and n_over_bound <= n_rows / 100


def test_rejects_sketch_too_large_to_broadcast(spark):
    with pytest.raises(ValueError, match="at most 4194304 counters"):
        with_estimated_counts(spark.range(1), {"n": ["id"]}, width_bits=21)
