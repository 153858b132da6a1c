"""Tests for general-purpose operators against brute-force reference results."""

from __future__ import annotations

import random
from itertools import accumulate

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, desc

from riskloom.operators.frames import create_small_dataframe, union_splits
from riskloom.operators.integrity import build_key_integrity_report
from riskloom.operators.null_patterns import group_columns_by_null_pattern
from riskloom.operators.numeric import (
    downcast_numeric_types,
    build_downcast_report,
    shift_min_to_zero,
)
from riskloom.operators.running import running_minimum, running_sums
from riskloom.plans import profiling
from riskloom.schema import PROCESSOR_COLUMNS
from tests.support import assert_same_rows, reference_greedy_pruning, pearson, query


@pytest.mark.usefixtures("either_size")
def test_running_aggregates_carry_across_range_partitions(spark):
    rng = random.Random(1)
    rows = [
        (rng.choice([None, "hot", "hot", f"g{pos % 9}"]), pos, rng.randrange(999))
        for pos in range(300)
    ]
    df = create_small_dataframe(spark, rows, "name string, place int, value bigint")
    sums_df = running_sums(
        df, ["name"], ["place"], {"total": col("value")}, totals={"all": col("value")}
    )
    result_df = running_minimum(
        sums_df, ["name"], [desc("place")], "least", col("value")
    )

    expected = []
    for name in {name for name, _, _ in rows}:
        positions, values = zip(
            *[(pos, value) for row_name, pos, value in rows if row_name == name],
            strict=True,
        )
        for i, total in enumerate(accumulate(values)):
            expected.append(
                {
                    "place": positions[i],
                    "total": total,
                    "all": sum(values),
                    "least": min(values[i:]),
                }
            )
    assert_same_rows(result_df, expected, ["place"])


def test_processor_correlations_and_pruning_match_reference(spark, data_dir, tmp_path):
    names = PROCESSOR_COLUMNS
    values = (
        query(data_dir, f"SELECT {', '.join(names)} FROM train_transaction")
        .to_numpy(float)
        .T.copy()
    )
    pairs = {
        (a, b): pearson(values[a], values[b])
        for b in range(len(names))
        for a in range(b)
    }
    expected = [
        {
            "column_a": names[a],
            "column_b": names[b],
            "n_rows": n_rows,
            "correlation": correlation,
        }
        for (a, b), (n_rows, correlation) in pairs.items()
    ]
    assert_same_rows(
        profiling.v_correlation(spark, data_dir), expected, ["column_a", "column_b"]
    )

    non_constant = [
        i for i, column in enumerate(values) if len(set(column[~np.isnan(column)])) > 1
    ]
    strengths = {
        pair: abs(correlation or 0.0) for pair, (_, correlation) in pairs.items()
    }
    expected_report = [
        {
            "column_name": name,
            "kept": i in non_constant,
            "drop_step": None if i in non_constant else 0,
            "partner": None,
        }
        for i, name in enumerate(names)
    ]
    for step, (a, b, strength) in enumerate(
        reference_greedy_pruning(strengths, non_constant, len(non_constant) - 120),
        start=1,
    ):
        expected_report[b] |= {
            "kept": False,
            "drop_step": step,
            "partner": names[a],
            "strength": strength,
        }
    assert_same_rows(
        profiling.v_prune_correlated(spark, data_dir, output_dir=str(tmp_path)),
        expected_report,
        ["column_name"],
    )

    output_df = spark.read.parquet(f"{tmp_path}/train_transaction.parquet")
    retained_cols = [row["column_name"] for row in expected_report if row["kept"]]
    assert [name for name in output_df.columns if name in names] == retained_cols
    assert output_df.count() == values.shape[1]


def test_columns_are_grouped_by_null_pattern_not_null_count(spark):
    df = create_small_dataframe(
        spark, [(None, 1, None, 1), (1, None, 2, 1)], "a int, b int, c int, d int"
    )
    assert sorted(group_columns_by_null_pattern(df, list("abcd")).collect()) == [
        ("a", 1, "a", 2),
        ("b", 1, "b", 1),
        ("c", 1, "a", 2),
        ("d", 0, "d", 1),
    ]
    assert {
        row.block_size
        for row in group_columns_by_null_pattern(
            df.where("false"), list("abcd")
        ).collect()
    } == {4}


def test_key_conflict_detection_is_null_safe(spark):
    scores = [
        (1, None),
        (1, 0.5),
        (2, None),
        (2, None),
        (3, 0.5),
        (3, 0.5),
        (4, 0.1),
        (4, 0.2),
        (9, None),
    ]
    report = build_key_integrity_report(
        create_small_dataframe(spark, scores, "id bigint, score double"),
        ["id"],
        spark.range(6),
        "id",
    ).first()
    assert report.asDict() == {
        "n_rows": 9,
        "n_keys": 5,
        "n_repeated_keys": 4,
        "n_conflicting_keys": 2,
        "n_orphan_ids": 1,
        "n_uncovered_ids": 2,
    }


def test_downcast_respects_type_bounds(spark):
    schema = (
        "id bigint, tiny bigint, small bigint, large bigint, empty bigint, huge double"
    )
    df = create_small_dataframe(
        spark, [(1, -128, 128, 2**31, None, 1e300), (2, 127, 0, 0, None, None)], schema
    )
    downcast_df = downcast_numeric_types(df, keep=["id"])
    expected_types = {
        "tiny": "tinyint",
        "small": "smallint",
        "large": "bigint",
        "empty": "tinyint",
        "huge": "float",
    }
    assert dict(downcast_df.dtypes) == {"id": "bigint", **expected_types}
    assert {
        row.column_name: row.new_type
        for row in build_downcast_report({"t": df}, ["id"]).collect()
    } == expected_types
    assert [row.huge for row in downcast_df.collect()] == [
        float(np.finfo("float32").max),
        None,
    ]


def test_shift_min_to_zero_ignores_then_fills_nulls(spark):
    df = create_small_dataframe(
        spark,
        [(-5, None, 0.5), (None, None, 2.0)],
        "whole bigint, empty double, real double",
    )
    assert shift_min_to_zero(df, df.columns, -1).collect() == [
        (0, -1.0, 0.0),
        (-1, -1.0, 1.5),
    ]


def test_union_splits_aligns_by_name_and_rejects_missing_columns(spark):
    train_df = create_small_dataframe(
        spark, [(1, 0, 2.0)], "transactionid bigint, isfraud bigint, x double"
    )
    test_df = create_small_dataframe(
        spark, [(3.0, "extra", 2)], "x double, other string, transactionid bigint"
    )
    assert union_splits(train_df, test_df).collect() == [
        ("train", 1, 0, 2.0),
        ("test", 2, None, 3.0),
    ]
    with pytest.raises(ValueError, match="test lacks the columns x"):
        union_splits(train_df, test_df.drop("x"))
