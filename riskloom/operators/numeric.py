"""Bulk operations on a table's numeric columns: downcasting, shifting and assembling into arrays."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from itertools import batched, chain

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import expr

from riskloom.functions.means import added_up
from riskloom.operators.frames import create_small_dataframe
from riskloom.schema import INTEGER_TYPES, numeric_columns, quoted
from riskloom.session import run_in_parallel

_INTEGER_LIMITS = dict(zip(INTEGER_TYPES, (2**7, 2**15, 2**31, 2**63), strict=True))
_FLOAT32_MAX = 3.4028234663852886e38

# Limit input columns plus aggregates per scan so that codegen emits a single function small enough to compile.
_FIELDS_PER_SCAN = 90

_MIN_MAX_AGGREGATES = ("min({0})", "max({0})")
_NARROWING_REPORT_SCHEMA = (
    "table_name string, column_name string, old_type string, new_type string, min_number double, max_number double,"
    " n_changed bigint, max_error double"
)


def build_downcast_report(
    tables: Mapping[str, DataFrame], keep: Sequence[str] = ()
) -> DataFrame:
    """Report the downcast type, min, max and precision loss for each table's numeric columns not in `keep`."""
    spark = next(iter(tables.values())).sparkSession
    reports = run_in_parallel(
        spark,
        lambda name: [
            (name, *row) for row in _downcast_report_rows(tables[name], keep)
        ],
        tables,
    )
    return create_small_dataframe(
        spark, chain.from_iterable(reports), _NARROWING_REPORT_SCHEMA
    )


def downcast_numeric_types(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Downcast integers to the smallest type that fits and doubles to floats, skipping the columns in `keep`."""
    types = {name: dtype for name, dtype in df.dtypes if name not in keep}
    cast_exprs = {
        name: _clamp_to_float(quoted(name))
        for name, dtype in types.items()
        if dtype == "double"
    }
    for name, min_max in _aggregate_per_column(
        df, _integer_columns(types, keep), _MIN_MAX_AGGREGATES
    ).items():
        cast_exprs[name] = f"cast({quoted(name)} AS {smallest_integer_type(*min_max)})"
    return _replace_columns(df, cast_exprs)


def shift_min_to_zero(
    df: DataFrame, columns: Sequence[str], fill_value: int
) -> DataFrame:
    """Subtract each column's minimum from its values and replace nulls with `fill_value`."""
    types = dict(df.dtypes)
    shift_exprs = {
        name: f"coalesce({quoted(name)} - cast('{min_value or 0!r}' AS {types[name]}), {fill_value})"
        for name, (min_value,) in _aggregate_per_column(
            df, columns, ["min({0})"]
        ).items()
    }
    return _replace_columns(df, shift_exprs)


def to_double_array(columns: Sequence[str], fill_value: float | None = None) -> Column:
    """Assemble the columns into an array of doubles, replacing nulls with `fill_value` if provided."""
    values = [f"double({quoted(name)})" for name in columns]
    if fill_value is not None:
        values = [
            f"coalesce({value}, double('{float(fill_value)!r}'))" for value in values
        ]
    return expr(f"cast(array({', '.join(values)}) AS array<double>)")


def null_count(columns: Sequence[str]) -> Column:
    """Count the nulls across `columns` in each row."""
    return expr(added_up([f"int({quoted(name)} IS NULL)" for name in columns])).cast(
        "int"
    )


def _downcast_report_rows(df: DataFrame, keep: Sequence[str]) -> Iterator[tuple]:
    """Yield the `build_downcast_report` rows for one table, without the table name."""
    types = dict(df.dtypes)
    int_columns = _integer_columns(types, keep)
    for name, min_max in _aggregate_per_column(
        df, int_columns, _MIN_MAX_AGGREGATES
    ).items():
        min_value, max_value = (
            None if value is None else float(value) for value in min_max
        )
        yield name, types[name], smallest_integer_type(
            *min_max
        ), min_value, max_value, 0, 0.0

    error = f"abs({{0}} - {_clamp_to_float('{0}')})"
    aggregates = [
        *_MIN_MAX_AGGREGATES,
        f"count_if({error} > 0)",
        f"coalesce(max({error}), 0)",
    ]
    for name, stats in _aggregate_per_column(
        df, numeric_columns(types, *keep, *int_columns), aggregates
    ).items():
        yield name, types[name], "float", *stats


def _integer_columns(types: Mapping[str, str], excluded: Sequence[str]) -> list[str]:
    return [
        name
        for name, dtype in types.items()
        if dtype in INTEGER_TYPES and name not in excluded
    ]


def smallest_integer_type(low: int | None, high: int | None) -> str:
    """Return the smallest integer type that can represent both `low` and `high`."""
    return next(
        dtype
        for dtype, limit in _INTEGER_LIMITS.items()
        if -limit <= (low or 0) and (high or 0) < limit
    )


def _clamp_to_float(value: str) -> str:
    return f"float(if(abs({value}) > {_FLOAT32_MAX}, sign({value}) * {_FLOAT32_MAX}, {value}))"


def _aggregate_per_column(
    df: DataFrame, columns: Sequence[str], aggregates: Sequence[str]
) -> dict[str, Row]:
    """Compute SQL aggregates per column in parallel batches, which is several times faster than one wide scan."""

    def aggregate_batch(names: Sequence[str]) -> Row:
        return df.selectExpr(
            *[f"struct({', '.join(aggregates)})".format(quoted(name)) for name in names]
        ).first()

    results = run_in_parallel(
        df.sparkSession,
        aggregate_batch,
        batched(columns, _FIELDS_PER_SCAN // (1 + len(aggregates))),
    )
    return dict(zip(columns, chain.from_iterable(results), strict=True))


def _replace_columns(df: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    return df.selectExpr(
        *[
            (
                f"{expressions[name]} AS {quoted(name)}"
                if name in expressions
                else quoted(name)
            )
            for name in df.columns
        ]
    )
