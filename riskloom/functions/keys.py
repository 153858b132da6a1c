"""Composite keys, including the inferred client key."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import call_function, coalesce, concat_ws, lit, struct, when

from riskloom.functions.clock import day_number
from riskloom.schema import SECONDS

# There is no account holder ID, so these columns are a proxy. They are the arguments of `client_key` and `client_uid`.
CLIENT_SOURCE_COLUMNS = ("card1", "addr1", SECONDS, "d1")

# Enough optional decimal places to print the smallest double in full.
_FULL_PRECISION_FORMAT = "0." + "#" * 340


def combine(*parts: Column) -> Column:
    """Build a non-null composite key. Two keys are equal if and only if all their parts are null-safe equal."""
    return struct(*[part.alias(f"part{index}") for index, part in enumerate(parts)])


def joined_text(*parts: Column, separator: str = "_", missing: str = "nan") -> Column:
    """Build a string key, replacing null parts with `missing`. Prefer `combine` if a part may contain the separator."""
    return concat_ws(
        separator, *[coalesce(part.cast("string"), lit(missing)) for part in parts]
    )


def plain_digits(number: Column) -> Column:
    """Format a number without scientific notation or trailing decimal zeros."""
    integer_part = number.try_cast("bigint")
    return when(integer_part == number, integer_part.cast("string")).otherwise(
        call_function("format_number", number, lit(_FULL_PRECISION_FORMAT))
    )


def opening_day(seconds: Column, account_age: Column) -> Column:
    """Return the day number on which the account was opened. A null account age is treated as -1."""
    return day_number(seconds) - coalesce(account_age, lit(-1))


def client_key(
    card: Column, region: Column, seconds: Column, account_age: Column
) -> Column:
    """Build the client grouping key from the card, billing region and account opening day."""
    return combine(card, region, opening_day(seconds, account_age))


def client_uid(
    card: Column, region: Column, seconds: Column, account_age: Column
) -> Column:
    """The client as text, such as '20417_nan_-35'."""
    return joined_text(
        card, plain_digits(region), plain_digits(opening_day(seconds, account_age))
    )
