"""Tests that compare bottom-k sketches with exact shingle sets."""

from __future__ import annotations

import re

import pytest
from pyspark.sql.functions import col, lit

from riskloom.llm import bottom_k
from riskloom.llm.bottom_k import (
    fingerprint_documents,
    merge,
    merge_sketches,
    sketch,
    to_hex,
)
from riskloom.llm.jobs import document_fingerprints
from riskloom.operators.frames import create_small_dataframe
from tests.llm.corpus import write_data_dir, generate_text, make_texts_df
from tests.support import executed_plan

WORDS = generate_text(0, 60_000).split()


def passage(start: int, end: int) -> str:
    return " ".join(WORDS[start:end])


def shingles(text: str) -> set[tuple[str, ...]]:
    words = text.lower().split()
    return {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}


def collect_estimates(spark, pairs) -> list[tuple]:
    sketches = create_small_dataframe(spark, pairs, "a string, b string").select(
        *(sketch(col(x)).alias(x) for x in "ab")
    )
    a, b = col("a"), col("b")
    estimates = (
        bottom_k.estimate_jaccard(a, b),
        bottom_k.estimate_containment(a, b),
        bottom_k.distinct_shingles(a),
    )
    return sketches.select(*estimates).collect()


@pytest.mark.parametrize(("size", "error"), [(60, 1e-12), (3000, 0.15), (30_000, 0.15)])
def test_estimates_are_exact_for_short_texts_and_approximate_for_long_texts(
    spark, size, error
):
    spans = [
        (0, size),
        (0, 2 * size),
        (size // 3, size + size // 3),
        (size // 2, size),
        (size, 2 * size),
    ]
    pairs = [(passage(0, size), passage(*span)) for span in spans]
    for (jaccard, containment, n_shingles), pair in zip(
        collect_estimates(spark, pairs), pairs, strict=True
    ):
        a, b = map(shingles, pair)
        assert jaccard == pytest.approx(len(a & b) / len(a | b), abs=error)
        assert containment == pytest.approx(len(a & b) / len(a), abs=error)
        assert n_shingles == pytest.approx(len(a), rel=2 * error)


def test_estimates_handle_edge_case_texts(spark):
    pairs = [
        (None, " \n"),
        ("", "a"),
        ("a", None),
        ("A  É", "a\né"),
        ("a b", "b a"),
        ("x " * 999, "x " * 5),
    ]
    pairs.append(("a few other words", passage(0, 60_000)))
    expected = [
        (1, 1, 0),
        (0, 1, 0),
        (0, 0, 1),
        (1, 1, 1),
        (0, 0, 1),
        (1, 1, 1),
        (0, None, 1),
    ]
    assert collect_estimates(spark, pairs) == expected


def test_merged_sketches_of_overlapping_chunks_match_full_text_sketch(spark):
    full_sketch, first, second = (
        sketch(lit(passage(*span))) for span in ((0, 2000), (0, 704), (700, 2000))
    )
    expected, merged = spark.range(1).select(full_sketch, merge(first, second)).first()
    assert (
        merged == expected == sorted(set(expected))
        and len(expected) == bottom_k.SKETCH_SIZE
    )

    chunks = [
        ("book", passage(start, min(start + 24, 2000))) for start in range(0, 1990, 20)
    ] * 2 + [(None, None)]
    sketches = fingerprint_documents(
        create_small_dataframe(spark, chunks, "hash string, text string")
    )
    assert dict(merge_sketches(sketches, "hash").collect()) == {
        "book": expected,
        None: [],
    }


def test_fingerprinting_handles_duplicates_column_collision_and_empty_input_without_python_udfs(
    spark,
):
    df = (
        make_texts_df(spark, [passage(0, 9)] * 2)
        .withColumn("sketch", lit(0))
        .repartition(2)
    )
    hex_df = fingerprint_documents(df).select(to_hex(col("sketch")))
    (first,), (second,) = hex_df.collect()
    assert first == second and re.fullmatch("[0-9a-f]{80}", first)
    assert not re.search("Python|Arrow|Pandas", executed_plan(hex_df))
    assert fingerprint_documents(df.limit(0)).collect() == []


def test_job_counts_shingles_per_document(spark, tmp_path):
    result_df = document_fingerprints(
        spark,
        write_data_dir(
            tmp_path, documents=make_texts_df(spark, [None, passage(0, 24)])
        ),
    )
    assert sorted(
        (row.doc_id, len(row.sketch), row.distinct_shingles)
        for row in result_df.collect()
    ) == [
        (0, 0, 0),
        (1, 20, 20),
    ]
