"""Tests for row-wise column functions against manually verified values."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql.functions import col

from riskloom.functions import amounts, clock, keys, missing
from riskloom.operators.frames import create_small_dataframe
from tests.support import configured


@pytest.fixture
def apply(spark):
    """Return a helper that evaluates a column function on each input value or tuple of values."""

    def evaluate(func, dtypes, *inputs):
        schema = ", ".join(f"c{i} {dtype}" for i, dtype in enumerate(dtypes.split()))
        df = create_small_dataframe(
            spark,
            [value if isinstance(value, tuple) else (value,) for value in inputs],
            schema,
        )
        result_cols = func(*map(col, df.columns))
        if isinstance(result_cols, tuple):
            return [tuple(row) for row in df.select(*result_cols).collect()]
        return [value for (value,) in df.select(result_cols).collect()]

    return evaluate


def test_log_amount_is_null_for_non_positive_values(apply):
    assert apply(amounts.log_amount, "double", 1.0, 0.0, -1.0, None) == [
        0.0,
        None,
        None,
        None,
    ]


def test_fractional_part_is_relative_to_floor(apply):
    assert apply(amounts.fraction, "double", -2.25, 3.0, -3.0, 1e300) == [
        0.75,
        0.0,
        0.0,
        0.0,
    ]
    assert apply(amounts.thousandths, "double", 12.95, 0.0005, None) == [949, 0, None]


def test_cents_are_independent_of_integer_part(apply):
    small, large = apply(amounts.cents, "double", 12.95, 107.95)
    assert small == large == pytest.approx(0.95)


def test_printed_precision_counts_decimals_in_fixed_point_notation(apply):
    values = (2e7, 12345678.5, 12.95, 0.0005, -1.25e-7, 0.1 + 0.2, 2**-44, None)
    actual = apply(amounts.printed_precision, "double", *values)
    assert actual == [1, 1, 2, 4, 9, 17, 29, None]


def test_calendar_functions_round_down_before_origin(apply):
    seconds = (-1, 0, 86399, 86400, None)
    assert apply(clock.day_number, "bigint", *seconds) == [-1, 0, 0, 1, None]
    assert apply(clock.hour_of_day, "bigint", *seconds) == [23, 0, 23, 0, None]
    assert apply(clock.day_of_week, "bigint", *seconds) == [5, 6, 6, 0, None]
    assert apply(clock.month_index, "bigint", *seconds, 32 * 86400) == [
        11,
        11,
        11,
        12,
        None,
        13,
    ]


def test_event_time_ignores_session_time_zone_dst_gap(spark, apply):
    dst_gap_time = datetime(2018, 3, 11, 2, 30)
    seconds = int((dst_gap_time - clock.ORIGIN).total_seconds())
    with configured(spark, {"spark.sql.session.timeZone": "America/Los_Angeles"}):
        assert apply(clock.event_time, "bigint", seconds) == [dst_gap_time]
        assert apply(clock.unix_seconds, "bigint", seconds) == [1520735400]


def test_month_range_matches_month_index(apply):
    boundaries = [day * 86400 + offset for day in (1, 32, 63) for offset in (-1, 0)]
    expected = [
        month == 13 for month in apply(clock.month_index, "bigint", *boundaries)
    ]
    assert (
        apply(lambda seconds: clock.is_in_month(seconds, 13), "bigint", *boundaries)
        == expected
    )


def test_plain_digits_avoids_scientific_notation(apply):
    actual = apply(
        keys.plain_digits, "double", 12345678.0, -0.0, 1.5e-7, 1e22, -35.25, None
    )
    assert actual == ["12345678", "0", "0.00000015", "1" + "0" * 22, "-35.25", None]


def test_client_uid_uses_placeholders_for_null_components(apply):
    actual = apply(
        keys.client_uid,
        "bigint double bigint double",
        (20417, None, 86400, 36.0),
        (None, 1.0, 0, None),
    )
    assert actual == ["20417_nan_-35", "nan_1_1"]


def test_far_apart_is_zero_for_missing_values(apply):
    assert apply(
        missing.far_apart, "double double", (0.0, 3.0), (0.0, 3.5), (None, 9.0)
    ) == [0, 1, 0]
