"""Tests for budget fitting against brute force, and for source mixing against target sizes."""

from __future__ import annotations

from collections import Counter
from fractions import Fraction
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from riskloom.llm.jobs import source_mix
from riskloom.llm.mixing import (
    fit_budget,
    mix_documents,
    mix_sources,
    expand_mix,
    allocate_source_budgets,
    word_count,
)
from riskloom.session import BROADCAST_BYTES
from tests.llm.corpus import write_data_dir, make_documents_df
from tests.support import configured, executed_plan


@settings(deadline=None, database=None)
@given(
    st.dictionaries(st.integers(0, 60), st.integers(1, 5), min_size=1, max_size=4),
    st.floats(0, 1),
)
def test_fit_budget_matches_brute_force_optimum(histogram, budget_share):
    sizes, counts = np.array(sorted(histogram.items())).T
    budget = int(budget_share * (sizes @ counts))
    selected = fit_budget(sizes, counts, budget)
    assert ((0 <= selected) & (selected <= counts)).all()
    assert abs(sizes @ selected - budget) == min(
        abs(sizes @ combo - budget) for combo in product(*map(range, counts + 1))
    )


def test_fit_budget_meets_large_budget_and_preserves_size_distribution():
    sizes = np.arange(1, 20_001)
    counts = 10**9 // sizes
    budget = int(0.37 * (sizes @ counts))
    selected = fit_budget(sizes, counts, budget)
    assert sizes @ selected == budget
    assert np.abs(selected / counts - 0.37).max() < 0.001


def test_excess_budget_of_capped_sources_is_redistributed_iteratively():
    sizes = {"a": 1, "b": 12, "c": 87, "d": 0, "e": 5}
    weights = {"a": 1, "b": 1, "c": 1, "d": 1}
    assert allocate_source_budgets(sizes, weights, Fraction(100), 3) == {
        "a": 3,
        "b": 36,
        "c": 61,
        "d": 0,
        "e": 0,
    }


def test_source_mix_meets_targets(spark, tmp_path):
    rows = [
        (i, "w " * (1 + i % 37), None, ("B", "a", "é", "B")[i % 4]) for i in range(800)
    ]
    rows += [(800 + i, "the same copy", None, "B") for i in range(400)]
    rows += [
        (2000, None, None, "a"),
        (2001, "x\u00a0y\tz", None, None),
        (2002, "w " * 30_000, None, "B"),
    ]
    mix = source_mix(
        spark, write_data_dir(tmp_path, documents=make_documents_df(spark, rows))
    ).toPandas()
    mix = mix.fillna({"source": "none"}).set_index("doc_id")
    assert len(mix) == len(rows) and mix["size"][[2000, 2001, 2002]].tolist() == [
        0,
        2,
        30_000,
    ]
    assert (mix.taken == mix.copies * mix["size"]).all() and mix.copies.between(
        0, 3
    ).all()

    sources = mix.groupby("source").agg(
        {"size": "sum", "source_size": "max", "target": "max", "taken": "sum"}
    )
    capped = 3 * sources["size"].drop("B")
    assert sources.target.to_dict() == capped.to_dict() | {
        "B": sources["size"].sum() - capped.sum()
    }
    assert (sources["size"] == sources.source_size).all()
    assert (sources.taken == sources.target).drop("B").all()
    assert sources.taken["B"] == 30_000


def test_sampling_depends_on_seed_not_partitioning(spark):
    df = spark.range(3000).selectExpr(
        "id AS doc_id", "string(id % 3) AS source", "if(id < 1000, 7, id % 50) AS n"
    )

    def run_mix(input_df, seed):
        mixed_df = mix_sources(input_df, {"0": 1, "1": 2.5}, col("n"), seed=seed)
        return (
            mixed_df.select("row.doc_id", "row.source", "target", "taken")
            .toPandas()
            .set_index("doc_id")
            .sort_index()
        )

    baseline = run_mix(df, 1)
    sources = baseline.groupby("source").agg({"target": "max", "taken": "sum"})
    assert sources.taken.tolist() == sources.target.round().tolist()
    assert (sources.target / sources.target["0"]).tolist() == pytest.approx([1, 2.5, 0])
    assert baseline.equals(run_mix(df.repartition(7), 1)) and not baseline.equals(
        run_mix(df, 2)
    )


def test_upsampling_preserves_rows_with_null_ids_duplicates_and_column_collisions(
    spark,
):
    df = make_documents_df(
        spark, [(1, "a b", None, None), (1, "a b", None, None), (None, "c", None, None)]
    )
    df = df.selectExpr("*", "'x' AS size", "'y' AS copies", "'z' AS row")
    mixed_df = expand_mix(
        mix_sources(df, {None: 1}, word_count(col("text")), budget_share=2)
    )
    assert mixed_df.dtypes == df.dtypes and Counter(mixed_df.collect()) == Counter(
        df.collect() * 2
    )
    assert (
        expand_mix(mix_sources(df.limit(0), {}, word_count(col("text")))).collect()
        == []
    )


def test_cutoffs_select_same_documents_and_avoid_shuffle_below_broadcast_threshold(
    spark,
):
    source_expr = (
        "element_at(array('a', '', NULL, 'unweighted'), int(id % 4) + 1) AS source"
    )
    df = spark.range(2000).selectExpr(
        "nullif(id, 7) AS doc_id",
        source_expr,
        "nullif(if(id < 700, 7, id % 51), 9) AS n",
    )
    df = df.selectExpr(
        "*", "'x' AS size_class", "'y' AS below", "'z' AS row", "0 AS id"
    )
    weights = {"a": 1, "": 2.5, None: 4}
    expected = Counter(expand_mix(mix_sources(df, weights, col("n"))).collect())
    assert set(expected.values()) == {1, 2, 3}

    mixed_df = mix_documents(df, weights, col("n"))
    assert Counter(
        mixed_df.collect()
    ) == expected and "Exchange hashpartitioning" not in executed_plan(mixed_df)
    with configured(spark, {BROADCAST_BYTES: "0"}):
        assert Counter(mix_documents(df, weights, col("n")).collect()) == expected


@pytest.mark.parametrize("count", [0, 10])
def test_cutoff_meets_target_with_duplicate_ids(spark, count):
    df = make_documents_df(spark, [(1, "a b", None, None)] * count)
    mixed_df = mix_documents(df, {None: 1}, word_count(col("text")), budget_share=1.5)
    assert mixed_df.dtypes == df.dtypes and mixed_df.collect() == df.take(1) * 15
