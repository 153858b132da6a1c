"""Tests for data skew handling, and for connected components against an in-memory reference implementation."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
from pyspark.sql.functions import spark_partition_id

from riskloom.llm.components import DisjointSets, connected_components
from riskloom.llm.grouping import SeededOrder, salted_join
from riskloom.operators.frames import create_small_dataframe
from riskloom.session import ROWS_PER_TASK
from tests.llm.corpus import reference_connected_components
from tests.support import configured

N_ROWS = 30_000
FIXED_PARTITIONS = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.shuffle.partitions": "24",
}


def skewed(spark):
    return spark.range(N_ROWS).selectExpr("id", "if(id % 3 = 0, -1, id % 500) AS key")


def max_partition_size(df) -> int:
    return max(
        size
        for _, size in df.select(spark_partition_id().alias("p"))
        .groupBy("p")
        .count()
        .collect()
    )


def test_salted_join_spreads_hot_key_across_partitions(spark):
    with configured(spark, FIXED_PARTITIONS):
        joined = salted_join(
            skewed(spark),
            skewed(spark).groupBy("key").count(),
            "key",
            "count",
            N_ROWS,
            "id",
        )
        assert (
            joined.count() == N_ROWS
            and joined.filter(f"count = {N_ROWS // 3}").count() == N_ROWS // 3
        )
        assert max_partition_size(joined) < N_ROWS / 10


def test_ranking_splits_skewed_group_and_is_independent_of_partition_count(spark):
    expected = skewed(spark).selectExpr(
        "*", "row_number() OVER (PARTITION BY key ORDER BY xxhash64(42, id)) - 1"
    )
    assert sorted(
        SeededOrder(skewed(spark), ["key"], ["id"])
        .ranked()
        .select("id", "key", "rank")
        .collect()
    ) == sorted(expected.collect())
    with configured(spark, FIXED_PARTITIONS):
        ranked = (
            SeededOrder(skewed(spark), ["key"], ["id"])
            .ranked()
            .select("id", "key", "rank")
        )
        assert ranked.exceptAll(expected).count() == 0
        assert max_partition_size(ranked.filter("rank >= 0")) < N_ROWS / 10


def test_ranking_spreads_heavily_duplicated_row_across_partitions(spark):
    df = skewed(spark).selectExpr("if(key < 0, NULL, id) AS id", "key")
    expected = df.selectExpr(
        "*", "row_number() OVER (PARTITION BY key ORDER BY xxhash64(42, id)) - 1"
    )
    with configured(spark, FIXED_PARTITIONS | {ROWS_PER_TASK: "2000"}):
        order = SeededOrder(df, ["key"], ["id"])
        ranked = (
            order.ranked(order.sizes())
            .filter("rank < n_rows")
            .select("id", "key", "rank")
        )
        assert Counter(ranked.collect()) == Counter(expected.collect())
        assert max_partition_size(ranked) < N_ROWS / 10


def test_ranking_splits_group_with_few_large_rows(spark):
    df = spark.range(N_ROWS).selectExpr(
        "id", "id % 300 AS key", "if(id % 300 = 0, 1000, 1) AS size"
    )
    with configured(spark, FIXED_PARTITIONS):
        ranked = SeededOrder(df, ["key"], ["id"], bulk="size").ranked()
        assert max_partition_size(ranked.filter("size > 1 AND rank >= 0")) < 25


def test_connected_components_match_reference_on_path_star_and_random_graphs(spark):
    rng = random.Random(1)
    path = rng.sample(range(-30, 30), 60)
    edges = [
        *zip(path, path[1:]),
        *((999, leaf) for leaf in range(700, 999)),
        (5000, 5000),
        (path[0], path[1]),
    ]
    edges += [(rng.randrange(100, 300), rng.randrange(100, 300)) for _ in range(90)]
    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    actual = connected_components(
        create_small_dataframe(spark, [*edges, (None, 7)], "a bigint, b bigint")
    ).collect()
    assert sorted(actual) == sorted(
        (node, root) for node, root in expected.items() if node != root
    )


def test_disjoint_sets_match_reference():
    edges = np.random.default_rng(0).integers(0, 500, (2, 400))
    sets = DisjointSets(500)
    for batch in np.array_split(edges, 3, axis=1):
        sets.unite(*batch)
    assert dict(
        enumerate(sets.roots(np.arange(500)))
    ) == reference_connected_components(range(500), edges.T.tolist())
