"""Filling and flagging missing values."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, when

from riskloom.schema import TRAIN


def fill_nulls(fill_value: float | str) -> Callable[..., tuple[Column, ...]]:
    """Return an operator that replaces nulls with `fill_value` in each input column."""
    return lambda *columns: tuple(
        coalesce(column, lit(fill_value)) for column in columns
    )


def is_filled(column: Column) -> Column:
    """Check whether the value is non-null."""
    return column.isNotNull()


def far_apart(left: Column, right: Column, tolerance: float = 3) -> Column:
    """Return 1 if two numbers differ by more than `tolerance`, and 0 otherwise or if either is null."""
    return coalesce(F.abs(left - right) > tolerance, lit(False)).cast("tinyint")


def label_or_placeholder(split: Column, label: Column) -> Column:
    """Return the label for training rows and 0 for all others, so that stored splits share one schema."""
    return when(split == TRAIN, label).otherwise(0)
