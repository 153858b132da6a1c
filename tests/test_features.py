"""Tests for feature definitions and encoders on a small dataset."""

from __future__ import annotations

import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, negative, pandas_udf, raise_error

from riskloom.features import (
    EqualCountBucket,
    Feature,
    FittedFeatures,
    Frequency,
    GroupStat,
    LabelCode,
    LumpRare,
    MinMaxScale,
    OutOfFoldTargetMean,
    Standardize,
    TargetMean,
    build_features,
    fit_features,
)
from riskloom.functions.keys import combine, joined_text
from riskloom.functions.missing import fill_nulls
from riskloom.operators.frames import create_small_dataframe
from riskloom.schema import ID

SCHEMA = "split string, transactionid bigint, isfraud bigint, shop string, month int, amount double"
ROWS = [
    ("train", 2, 1, "b", 1, 1.0),
    ("train", 3, 0, "a", 1, 5.0),
    ("train", 4, 0, "b", 2, 3.0),
    ("train", 5, None, None, 2, 7.0),
    ("test", 1, None, "new", 3, None),
    ("test", 6, None, "b", 3, None),
]


@pytest.fixture
def rows(spark):
    return create_small_dataframe(spark, ROWS, SCHEMA)


def collect_in_input_order(df, column="result"):
    by_id = {row[ID]: row[column] for row in df.collect()}
    return [by_id[row_id] for _, row_id, *_ in ROWS if row_id in by_id]


@pytest.mark.usefixtures("either_size")
@pytest.mark.parametrize(
    ("sources", "operators", "expected"),
    [
        ("shop", Frequency(), [3, 1, 3, None, 1, 3]),
        (
            "shop",
            Frequency(normalize=True, scope="train"),
            [0.5, 0.25, 0.5, None, None, 0.5],
        ),
        ("shop", Frequency(scope="split"), [2, 1, 2, None, 1, 1]),
        ("shop", [fill_nulls("?"), Frequency()], [3, 1, 3, 1, 1, 3]),
        (
            "shop",
            LumpRare(2, "rare", scope="train"),
            ["b", "rare", "b", None, "rare", "b"],
        ),
        ("shop", LabelCode(), [0, 1, 0, None, 2, 0]),
        ("shop", LabelCode(scope="train"), [0, 1, 0, None, None, 0]),
        ("shop", [combine, LabelCode()], [0, 1, 0, 2, 3, 0]),
        (("shop", "split"), [joined_text, LabelCode()], [0, 1, 0, 2, 3, 4]),
        ("shop", TargetMean(), [0.5, 0.0, 0.5, None, None, 0.5]),
        ("shop", TargetMean(smoothing=3), [0.4, 0.25, 0.4, None, 1 / 3, 0.4]),
        (("shop", "month"), OutOfFoldTargetMean(), [0.0, None, 1.0, None, None, 0.5]),
        (("amount", "shop"), GroupStat("var"), [2.0, None, 2.0, None, None, 2.0]),
        (
            ("amount", "shop"),
            GroupStat("mean", missing=-1),
            [1.0, 5.0, 1.0, None, -1.0, 1.0],
        ),
        (("amount", "shop"), GroupStat("nunique"), [2, 1, 2, None, 0, 2]),
        (("amount", "shop"), GroupStat("median"), [2.0, 5.0, 2.0, None, None, 2.0]),
        (
            ("amount", "shop"),
            GroupStat(lambda amount: F.max(amount) - F.min(amount)),
            [2.0, 0.0, 2.0, None, None, 2.0],
        ),
        ("amount", GroupStat("median"), [4.0] * 6),
        (
            ("amount", "shop"),
            Standardize(),
            [-(0.5**0.5), None, 0.5**0.5, None, None, None],
        ),
        ("amount", MinMaxScale(), [0.0, 2 / 3, 1 / 3, 1.0, None, None]),
        ("amount", EqualCountBucket(3), [0, 0, 0, 1, 0, 0]),
        (("amount", "split"), EqualCountBucket(), [0, 3, 1, 5, 0, 0]),
    ],
)
def test_encoder(rows, sources, operators, expected):
    assert collect_in_input_order(
        build_features(rows, [Feature(sources, operators, "result")])
    ) == pytest.approx(expected)


@pytest.mark.usefixtures("either_size")
def test_composite_keys_do_not_collide(spark):
    pairs = [
        ("a|b", "c"),
        ("a", "b|c"),
        ("a_b", "c"),
        (None, ""),
        ("", None),
        ("", ""),
        (None, None),
        ("1:a", None),
    ]
    df = create_small_dataframe(
        spark,
        [(i, *pair) for i, pair in enumerate(pairs)],
        "id int, a string, b string",
    )
    counts_df = build_features(
        df, [Feature(("a", "b"), [combine, Frequency()], "n")], ["id"]
    )
    assert [row.n for row in counts_df.collect()] == [1] * len(pairs)


def test_stddev_of_constant_column_is_zero_across_partitions(spark):
    df = spark.range(1000, numPartitions=7).withColumn("amount", lit(20000000.1))
    assert (
        build_features(df, [Feature("amount", GroupStat("std"))], ["id"]).first().amount
        == 0
    )


@pytest.mark.usefixtures("either_size")
def test_empty_input_returns_no_rows(rows):
    features = [
        Feature("shop", LabelCode()),
        Feature("amount", EqualCountBucket()),
        Feature("month", MinMaxScale()),
    ]
    assert build_features(rows.where("false"), features).collect() == []


def test_only_written_back_results_are_visible_to_downstream_features(rows):
    features = [
        Feature("amount", lambda amount: amount * 10, flag="out"),
        Feature("amount", into="before"),
        Feature("amount", negative, cast="int", flag="back"),
        Feature("amount", into="after"),
    ]
    row = build_features(rows.where(f"{ID} = 2"), features).first()
    assert row.asDict() == {
        "split": "train",
        ID: 2,
        "amount": 10.0,
        "before": 1.0,
        "after": -1,
    }


def test_pandas_udf_can_be_used_as_operator(rows):
    @pandas_udf("string")
    def to_upper(shop: pd.Series) -> pd.Series:
        return shop.str.upper()

    result_df = build_features(
        rows, [Feature("shop", [to_upper, LumpRare(2)], "result")]
    )
    assert collect_in_input_order(result_df) == [
        "B",
        "Others",
        "B",
        None,
        "Others",
        "B",
    ]


@pytest.mark.parametrize(
    ("describe", "message"),
    [
        (lambda: [Feature("nowhere")], "unknown source nowhere"),
        (
            lambda: [Feature("shop", into="copy"), Feature("copy")],
            "unknown source copy",
        ),
        (lambda: [Feature("shop", "upper")], "neither a function"),
        (lambda: [Feature("shop", Frequency)], "neither a function"),
        (lambda: [Feature("shop", flag="through")], "flag must be"),
        (lambda: [Feature("shop", into=("one", "two"))], "1 results for 2 names"),
        (lambda: [Feature(("shop", "month"), LabelCode(), "code")], "feature code"),
        (lambda: [Feature("shop", lambda shop: 3)], "must return Columns"),
        (
            lambda: [Feature(("amount", "shop"), GroupStat("mode"), "usual")],
            "statistic must be",
        ),
        (lambda: [Feature("shop", Frequency(scope="each"))], "scope must be"),
    ],
)
def test_invalid_features_are_rejected_before_reading_data(rows, describe, message):
    fail_on_read_df = rows.where(raise_error("a row was read").isNull())
    with pytest.raises((ValueError, TypeError), match=message):
        build_features(fail_on_read_df, [Feature("month", Frequency()), *describe()])


@pytest.mark.usefixtures("either_size")
def test_saved_encoders_transform_unseen_rows(spark, rows, tmp_path):
    features = [
        Feature("shop", Frequency(), "size", flag="both"),
        Feature(("amount", "size"), GroupStat("max"), "result"),
        Feature("shop", TargetMean(smoothing=3), "rate"),
    ]
    fit_features(rows.where("split = 'train'"), features).save(spark, str(tmp_path))
    test_df = rows.where("split = 'test'").select(ID, "shop", "amount")
    encoded_df = FittedFeatures.load(spark, str(tmp_path), features).transform(
        test_df, [ID]
    )
    assert sorted(encoded_df.collect()) == [
        (1, None, None, pytest.approx(1 / 3)),
        (6, 2, 3.0, pytest.approx(0.4)),
    ]

    for mismatched_features in (
        features[:1],
        [*features[:2], Feature("shop", TargetMean(), "rate")],
    ):
        with pytest.raises(ValueError, match="other descriptors"):
            FittedFeatures.load(spark, str(tmp_path), mismatched_features)
