"""Tests for the four feature tables, using hand-computed values for five transactions, and for storage formats."""

from __future__ import annotations

import math

import pytest

from riskloom.operators.categories import (
    decode_text,
    encode_text,
    build_text_dictionary,
)
from riskloom.operators.frames import create_small_dataframe
from riskloom.schema import ID
from tests.awkward_tables import DAY, write_table

FIELDS = (
    ID,
    "transactiondt",
    "transactionamt",
    "productcd",
    "card1",
    "card4",
    "addr1",
    "p_emaildomain",
    "d1",
    "v1",
)
TRAIN_ROWS = [
    (1, 2 * DAY, 10.0, "W", 100, "visa", 0.0, "b.org", 0.0, -2.0),
    (2, 3 * DAY + 7200, 20.5, "W", 100, "visa", -0.0, "b.org", 1.0, 3.0),
    (3, 40 * DAY, 30.125, "C", 300, None, 5.0, "a.org", None, None),
]
TEST_ROWS = [
    (4, 300 * DAY, 31.0, "W", 100, "visa", 0.0, "a.org", 298.0, 0.0),
    (5, 301 * DAY, 1.0, "S", 500, "discover", None, None, 4.0, 1.0),
]


@pytest.mark.usefixtures("either_size")
def test_dictionary_encoding_round_trips(spark):
    texts = [None, "", "a", "A", "a ", "é", "é", "|", "x" * 5000]
    rows = [(i, texts[i % len(texts)], str(i), None, 0.5) for i in range(129)]
    df = create_small_dataframe(
        spark, rows, f"{ID} bigint, few string, many string, none string, code double"
    )
    dictionary = build_text_dictionary(df)
    encoded_df = encode_text(df, dictionary)
    assert [dtype for _, dtype in encoded_df.dtypes] == [
        "bigint",
        "tinyint",
        "smallint",
        "tinyint",
        "double",
    ]
    assert (
        sorted(decode_text(encoded_df, dictionary, ["few", "many", "none"]).collect())
        == rows
    )
