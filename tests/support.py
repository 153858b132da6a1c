"""Test helpers for comparing results and inspecting query plans."""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from itertools import combinations
from typing import Any

import duckdb
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from riskloom.schema import TABLES


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each Parquet table in `data_dir`."""
    connection = duckdb.connect()
    for name in TABLES:
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
        )
    return connection


def query(data_dir: str, sql: str) -> pd.DataFrame:
    with connect_duckdb(data_dir) as connection:
        return connection.execute(sql).df()


def assert_matches_sql(
    df: DataFrame, data_dir: str, sql: str, key_cols: Sequence[str]
) -> None:
    """Assert that `df` has the same columns and rows as the SQL result and is unique on `key_cols`."""
    with connect_duckdb(data_dir) as connection:
        cursor = connection.execute(sql)
        columns = [column[0] for column in cursor.description]
        expected = [dict(zip(columns, row, strict=True)) for row in cursor.fetchall()]
    assert sorted(df.columns) == sorted(columns)
    assert_same_rows(df, expected, key_cols)


def assert_same_rows(
    df: DataFrame, expected: Sequence[Mapping[str, Any]], key_cols: Sequence[str]
) -> None:
    actual = df.toArrow().to_pylist()
    actual_by_key, expected_by_key = (
        {tuple(row[name] for name in key_cols): row for row in rows}
        for rows in (actual, expected)
    )
    assert len(actual_by_key) == len(actual) == len(expected)
    assert actual_by_key.keys() == expected_by_key.keys()
    differences = [
        (row_key, name, actual_by_key[row_key][name], value)
        for row_key, row in expected_by_key.items()
        for name, value in row.items()
        if not _values_match(actual_by_key[row_key][name], value)
    ]
    assert (
        not differences
    ), f"{len(differences)} values differ (key, column, actual, expected): {differences[:5]}"


def _values_match(actual: Any, expected: Any) -> bool:
    if actual == expected:
        return True
    if isinstance(actual, list) and isinstance(expected, list):
        return len(actual) == len(expected) and all(
            map(_values_match, actual, expected)
        )
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return False


def pearson(left: Sequence[float], right: Sequence[float]) -> tuple[int, float | None]:
    """Return the number of non-NaN pairs and their Pearson correlation (None unless both sides vary)."""
    left, right = np.asarray(left), np.asarray(right)
    valid_mask = ~np.isnan(left + right)
    left, right = left[valid_mask], right[valid_mask]
    if len(left) < 2 or np.ptp(left) == 0 or np.ptp(right) == 0:
        return len(left), None
    left = left - left.mean()
    right = right - right.mean()
    return len(left), float(left @ right / math.sqrt((left @ left) * (right @ right)))


def reference_greedy_pruning(
    strengths: Mapping[tuple[int, int], float], indices: Sequence[int], max_steps: int
) -> list[tuple[int, int, float]]:
    """Prune by brute force: repeatedly find the most correlated pair in the matrix and drop its second index."""
    matrix = np.full((max(indices) + 1,) * 2, -np.inf)
    for a, b in combinations(indices, 2):
        matrix[a, b] = round(strengths[a, b], 9)
    pruned_pairs = []
    for _ in range(min(max_steps, len(indices) - 1)):
        a, b = np.unravel_index(matrix.argmax(), matrix.shape)
        pruned_pairs.append((int(a), int(b), float(matrix[a, b])))
        matrix[b, :] = matrix[:, b] = -np.inf
    return pruned_pairs


def pairwise_auc(labels: Sequence[int], scores: Sequence[float]) -> float | None:
    """Compute ROC AUC by comparing the scores of every positive-negative pair."""
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    score_diffs = scores[labels == 1][:, None] - scores[labels == 0][None, :]
    return (
        float(((score_diffs > 0) + 0.5 * (score_diffs == 0)).mean())
        if score_diffs.size
        else None
    )


def executed_plan(df: DataFrame) -> str:
    """Execute `df` and return its final physical plan, excluding the initial AQE plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
