"""Tests for language identification: cross-parsing against naive substring search, and held-out accuracy."""

from __future__ import annotations

import zlib

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from riskloom.llm.jobs import document_languages
from riskloom.llm.language import identify_languages, fit_language_models
from riskloom.llm.suffix_automaton import (
    PADDING,
    build_parsing_table,
    find_phrase_starts,
    build_suffix_automaton,
)
from tests.llm.corpus import (
    SYLLABLES,
    write_data_dir,
    make_documents_df,
    generate_text,
    make_texts_df,
)


def make_labelled_rows(count: int) -> list[tuple]:
    languages = list(SYLLABLES) * count
    return [
        (key, generate_text(key, 8 + key % 90, languages[key]), languages[key], "web")
        for key in range(count)
    ]


def is_held_out(doc_id: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % 3 == 1


def reference_phrase_starts(corpus: bytes, text: bytes) -> list[int]:
    starts, start = [], 0
    while start < len(text):
        end = start + 1
        while end < len(text) and text[start : end + 1] in corpus:
            end += 1
        starts += [start] * (text[start] != PADDING)
        start = end
    return starts


@settings(deadline=None, database=None, max_examples=400)
@given(
    st.lists(st.integers(1, 3), max_size=200),
    st.lists(st.integers(0, 4), max_size=120),
    st.integers(1, 9),
)
def test_automaton_finds_longest_matches_for_any_lane_length(corpus, text, lane_length):
    start_mask = find_phrase_starts(
        build_parsing_table(corpus, 5), np.array(text, np.uint8), lane_length
    )
    assert np.flatnonzero(start_mask).tolist() == reference_phrase_starts(
        bytes(corpus), bytes(text)
    )
    assert len(build_suffix_automaton(corpus)) <= 2 * len(corpus) + 1


def test_parses_periodic_text_and_phrases_spanning_multiple_lanes():
    for period in (3, 1000):
        start_mask = find_phrase_starts(
            build_parsing_table([1] * period, 2), np.ones(1_000_000, np.uint8)
        )
        assert np.array_equal(
            np.flatnonzero(start_mask), np.arange(0, 1_000_000, period)
        )


def test_classifies_mislabelled_held_out_documents_correctly(spark, tmp_path):
    rows = make_labelled_rows(300)
    mislabelled = [
        (key, text, "wrong" if is_held_out(key) else lang, source)
        for key, text, lang, source in rows
    ]
    input_dir = write_data_dir(
        tmp_path, documents=make_documents_df(spark, mislabelled)
    )
    predictions = sorted(document_languages(spark, input_dir).collect())
    assert [row.held_out for row in predictions] == [
        is_held_out(key) for key, *_ in rows
    ]
    assert [row.lang_pred for row in predictions] == [lang for _, _, lang, _ in rows]
    assert all(0.5 < row.score <= 1 for row in predictions)


def test_language_identification_handles_edge_case_texts(spark):
    invalid_rows = [
        (900, None, "none", None),
        (901, "12 34", "digits", None),
        (902, "words", None, None),
    ]
    models = fit_language_models(
        make_documents_df(spark, make_labelled_rows(60) * 2 + invalid_rows)
    )
    assert [model.name for model in models] == sorted(SYLLABLES)

    south = generate_text("x", 30, "south")
    mostly_east = generate_text("y", 2000) + " " + generate_text("y", 200_000, "east")
    texts = [
        None,
        "",
        "12 + 3!",
        "日本語の文章です",
        south,
        south,
        south.upper().replace(" ", "!! "),
        mostly_east,
    ]
    predictions = identify_languages(
        make_texts_df(spark, texts).selectExpr("*", "'old' AS score"), models
    )
    results = [
        tuple(row)
        for row in predictions.select("lang_pred", "score", "match_length").collect()
    ]
    assert results[:3] == [("und", 0.0, 0.0)] * 3
    assert results[3][0] in SYLLABLES and results[3][1:] == (0.0, 1.0)
    assert results[4] == results[5] == results[6] and results[4][0] == "south"
    assert results[7][0] == "east"


def test_training_sample_is_bounded_and_independent_of_partitioning(spark):
    documents = make_documents_df(spark, make_labelled_rows(600))
    models, repartitioned_models = (
        fit_language_models(df, total_sample_chars=6000)
        for df in (documents, documents.repartition(5))
    )
    assert [model.sample_length for model in models] == [2000] * 3
    assert all(
        np.array_equal(a.table, b.table)
        for a, b in zip(models, repartitioned_models, strict=True)
    )


def test_breaks_ties_by_language_name_and_returns_undetermined_without_models(spark):
    duplicate_text_df = make_documents_df(
        spark, [(1, "same words", "b", None), (2, "same words", "a", None)]
    )
    predictions = identify_languages(
        duplicate_text_df, fit_language_models(duplicate_text_df)
    ).collect()
    assert [(row.lang_pred, row.score < 0.5) for row in predictions] == [
        ("a", True)
    ] * 2
    assert fit_language_models(duplicate_text_df.limit(0)) == []
    assert identify_languages(duplicate_text_df, []).first()[-3:] == ("und", 0.0, None)
    assert identify_languages(duplicate_text_df.limit(0), []).collect() == []
