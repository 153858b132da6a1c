"""Tests that plans minimize copying and shuffling of wide rows."""

from __future__ import annotations

from riskloom.features import Feature, GroupStat, build_features
from riskloom.operators.categories import (
    decode_text,
    encode_text,
    build_text_dictionary,
)
from riskloom.schema import ID
from tests.support import executed_plan

NUMERIC_EXPRS = [f"id + {i} AS v{i}" for i in range(80)]


def test_only_high_cardinality_dictionaries_are_joined_to_wide_rows(spark):
    text_exprs = {
        "flag": "if(id % 3 = 0, NULL, repeat('a', int(id % 2)))",
        "domain": "id % 60",
        "device": "id",
    }
    text_exprs |= {"unused": "NULL"}
    df = spark.range(200).selectExpr(
        f"id AS {ID}",
        *NUMERIC_EXPRS,
        *[f"string({v}) AS {k}" for k, v in text_exprs.items()],
    )
    dictionary = build_text_dictionary(df)
    encoded_df = encode_text(df, dictionary)
    assert executed_plan(encoded_df).count("BroadcastHashJoin") == 1
    assert sorted(
        decode_text(encoded_df, dictionary, list(text_exprs)).collect()
    ) == sorted(df.collect())


def test_broadcast_statistics_join_wide_rows_without_shuffle_or_sort(spark):
    split_expr = "if(id < 150, 'train', 'test') AS split"
    df = spark.range(200).selectExpr(
        split_expr, f"id AS {ID}", "id % 100 AS card", *NUMERIC_EXPRS
    )
    features = [
        Feature(df.columns[3:]),
        Feature(("v0", "card"), GroupStat("mean"), "mean"),
    ]
    result_df = build_features(df, features)
    plan = executed_plan(result_df)
    plan_above_lookup = plan[plan.index("Range (") : plan.index("BroadcastHashJoin")]
    assert "Exchange" not in plan_above_lookup and "Sort" not in plan_above_lookup
    assert sorted(result_df.select(ID, "mean").collect()) == [
        (row_id, row_id % 100 + 50) for row_id in range(200)
    ]
