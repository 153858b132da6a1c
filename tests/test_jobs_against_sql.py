"""Tests that jobs expressible in SQL match their reference queries on realistic and edge-case data."""

from __future__ import annotations

import pytest

from riskloom.plans import (
    custom,
    custom_sql,
)
from riskloom.schema import ROW_KEY
from tests.support import assert_matches_sql


def test_custom_group_aggregate_accepts_function_name(spark, awkward_dir):
    medians_df = custom.custom_group_aggregate(
        spark, awkward_dir, "median", "amount_median"
    )
    assert_matches_sql(
        medians_df,
        awkward_dir,
        f"SELECT * EXCLUDE (amount_mad) FROM ({custom_sql.CARD_MEDIANS})",
        ROW_KEY,
    )
