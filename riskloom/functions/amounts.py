"""Features derived from a payment amount."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    format_string,
    get,
    length,
    lit,
    ln,
    regexp_extract,
    split,
    when,
)


def log_amount(amount: Column) -> Column:
    """Return the natural logarithm, or null if the amount is not positive."""
    return ln(amount)


def fraction(amount: Column) -> Column:
    """Return the fractional part, `amount - floor(amount)`, so -2.25 gives 0.75."""
    remainder = amount % 1
    return when(remainder < 0, remainder + 1).otherwise(F.abs(remainder))


def cents(amount: Column) -> Column:
    """Return the fractional part as a 32-bit float, so that 12.95 and 107.95 give the same value."""
    return fraction(amount).cast("float")


def thousandths(amount: Column) -> Column:
    """Return the fractional part times 1000, truncated to an integer."""
    return (fraction(amount) * 1000).cast("int")


def printed_precision(amount: Column) -> Column:
    """Count the decimal places in the amount's shortest round-trip representation, with a minimum of 1.

    Three decimal places usually mean that the amount was converted from another currency.
    """
    text = _format_double(amount)
    decimals = length(regexp_extract(text, r"\.([0-9]*[1-9])", 1))
    exponent = coalesce(get(split(text, "E"), 1).cast("int"), lit(0))
    return when(amount % 1 == 0, 1).otherwise(decimals - exponent)


def _format_double(number: Column) -> Column:
    """Format a double as a string, dropping the redundant 17th digit that Java before 19 sometimes prints."""
    text = number.cast("string")
    rounded_text = format_string("%.15E", number)
    has_17_digits = text.rlike(r"[1-9](\.?[0-9]){16}")
    return when(
        has_17_digits & (rounded_text.try_cast("double") == number), rounded_text
    ).otherwise(text)
