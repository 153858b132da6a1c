"""Tests that physical plans scale to large and skewed tables."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, spark_partition_id

from riskloom.features import (
    Feature,
    Frequency,
    GroupStat,
    LabelCode,
    build_features,
    each,
    fit_features,
)
from riskloom.operators.running import with_row_number
from riskloom.plans import (
    custom,
    encoding,
    group_statistics,
    profiling,
    row_features,
    training,
)
from riskloom.session import BROADCAST_BYTES, ROWS_PER_TASK
from tests.support import configured, executed_plan

N_ROWS = 120_000
OPTIMIZATIONS_DISABLED = {
    BROADCAST_BYTES: "0",
    ROWS_PER_TASK: "10000",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.shuffle.partitions": "32",
}


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where a third of the rows share one card and another third have a null card."""
    card_expr = "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END AS card"
    return spark.range(N_ROWS).selectExpr(
        "'train' AS split", "id AS transactionid", card_expr, "id % 100 AS amount"
    )


def max_partition_size(df) -> int:
    sizes = (
        df.withColumn("partition", spark_partition_id())
        .groupBy("partition")
        .count()
        .collect()
    )
    assert sum(size for _, size in sizes) == N_ROWS
    return max(size for _, size in sizes)


def test_frequency_encoding_spreads_hot_keys_across_partitions(spark, skewed):
    with configured(spark, OPTIMIZATIONS_DISABLED):
        encoded_df = build_features(skewed, [Feature("card", Frequency(), "n")])
        assert max_partition_size(encoded_df) < N_ROWS / 10
        assert encoded_df.filter(col("n") == N_ROWS // 3 + 1).count() == N_ROWS // 3 + 1


@pytest.mark.parametrize(
    ("statistic", "of_hot_card"), [("nunique", 100), ("median", 49.5)]
)
def test_nunique_and_median_spread_hot_keys_across_partitions(
    spark, skewed, statistic, of_hot_card
):
    with configured(spark, OPTIMIZATIONS_DISABLED):
        df = skewed.withColumn("card", expr("if(transactionid = 7, -1, card)"))
        result_df = build_features(
            df,
            [
                Feature("card"),
                Feature(("amount", "card"), GroupStat(statistic), "result"),
            ],
        )
        assert max_partition_size(result_df) < N_ROWS / 10
        assert result_df.filter("card = 7").groupBy("result").count().collect() == [
            (of_hot_card, N_ROWS // 3)
        ]


def test_transform_spreads_hot_keys_unseen_during_fit(spark, skewed):
    with configured(spark, OPTIMIZATIONS_DISABLED):
        fitted = fit_features(skewed.filter("card > 7"), [Feature("card", Frequency())])
        assert max_partition_size(fitted.transform(skewed)) < N_ROWS / 10


def test_row_number_spreads_large_group_across_partitions(spark, skewed):
    with configured(spark, OPTIMIZATIONS_DISABLED):
        numbered_df = with_row_number(skewed, ["split"], ["transactionid"], "place")
        assert numbered_df.filter("place != transactionid").count() == 0
        assert max_partition_size(numbered_df.filter("place >= 0")) < N_ROWS / 16
        assert (
            "hashpartitioning(_range"
            not in executed_plan(numbered_df).split("BroadcastExchange")[0]
        )


def test_multiple_statistics_shuffle_rows_once_per_key(spark, skewed):
    statistics = ["mean", "std", "min", "max", "sum", "nunique"]
    features = [
        Feature(("amount", "card"), GroupStat(name), name) for name in statistics
    ]
    with configured(spark, OPTIMIZATIONS_DISABLED):
        plan = executed_plan(build_features(skewed, features))
    # One shuffle each for the input rows, the simple aggregates and the distinct counts.
    assert plan.count("Exchange hashpartitioning") == 3


def test_many_lookups_shuffle_rows_twice_regardless_of_key_count(spark, skewed):
    for n_keys in (9, 12):
        keys = {f"key{i}": col("card") + i for i in range(n_keys)}
        with configured(
            spark, OPTIMIZATIONS_DISABLED | {"spark.sql.shuffle.partitions": "4"}
        ):
            encoded_df = build_features(
                skewed.filter("transactionid < 900").withColumns(keys),
                each(keys, Frequency()),
            )
            plan = executed_plan(encoded_df)
        # The rows are shuffled before and after the join, and all lookup tables share the third shuffle.
        assert (
            plan.count("Exchange hashpartitioning"),
            plan.count("SortMergeJoin"),
        ) == (3, 1) and "_salt" in plan
        assert {tuple(row[2:]) for row in encoded_df.collect()} == {
            (n,) * n_keys for n in (None, 1, 301)
        }


def test_small_lookups_share_one_broadcast_without_shuffle(skewed):
    columns = {f"key{size}": col("transactionid") % size for size in (2, 100, 200, 300)}
    plan = executed_plan(
        build_features(skewed.withColumns(columns), each(columns, Frequency()))
    )
    assert (
        len(re.findall(r"- BroadcastExchange", plan)) == 1
        and plan.count("BroadcastHashJoin") == 3
    )
    assert "hashpartitioning" not in plan


def test_wide_passthrough_columns_bypass_encoders(spark, skewed):
    columns = {f"v{i}": col("transactionid") + i for i in range(80)}
    features = [
        Feature(list(columns)),
        Feature("card", Frequency()),
        Feature("amount", LabelCode()),
    ]
    with configured(spark, OPTIMIZATIONS_DISABLED):
        plan = executed_plan(
            build_features(
                skewed.filter("transactionid < 99").withColumns(columns), features
            )
        )
    wide_subplan = plan[plan.index("SortMergeJoin") : plan.index("Range (")]
    assert wide_subplan.count("Exchange") == 1 and "_salt" not in wide_subplan


@pytest.mark.parametrize(
    "job",
    [encoding.label_encode, encoding.pair_frequency, encoding.approx_pair_frequency],
)
def test_chained_lookups_stay_within_jit_method_size_limit(
    spark, awkward_dir, capsys, job
):
    with configured(spark, {"spark.sql.adaptive.enabled": "false"}):
        job(spark, awkward_dir).explain("codegen")
    assert (
        0
        < max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        <= 8000
    )


def test_top_values_are_limited_before_shuffle(spark, awkward_dir):
    assert re.search(
        r"WindowGroupLimit .* 5, Partial",
        executed_plan(profiling.profile_top_values(spark, awkward_dir)),
    )


def test_scans_prune_unused_columns(spark, awkward_dir):
    plan = executed_plan(
        custom.descriptor_features(spark, awkward_dir, [Feature("dist1", F.abs)])
    )
    assert set(re.findall(r"ReadSchema: (\S+)", plan)) == {
        "struct<transactionid:bigint,dist1:double>"
    }


@pytest.mark.usefixtures("either_size")
@pytest.mark.parametrize(
    "job",
    [
        row_features.amount_rank_bucket,
        encoding.frequency_encode,
        encoding.card_key_labels,
        group_statistics.client_stats,
        custom.custom_fitted_encoder,
        training.shuffled_fold_assign,
    ],
)
def test_plan_has_no_cross_join_single_partition_or_python_udf(spark, awkward_dir, job):
    assert not re.search(
        "Cartesian|NestedLoop|SinglePartition|Python",
        executed_plan(job(spark, awkward_dir)),
    )
