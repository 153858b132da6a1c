"""Unpivot wide tables to one row per non-null cell, so that a single aggregation can profile all columns."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass
from functools import reduce
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from riskloom.operators.frames import create_small_dataframe
from riskloom.schema import INTEGER_TYPES, NUMERIC_TYPES, quoted

# Cells are split by kind (integer, other numeric, text) so that each kind is aggregated in its own data type.
KINDS = {"whole": "bigint", "real": "double", "text": "string"}

# SQL expression for the value of a numeric column in the output of `Cells.counts`.
NUMBER = "coalesce(real, double(whole))"

# Spark disables whole-stage codegen above 100 columns, and sketches fall back to sorting above 128 groups per task.
_COLUMNS_PER_SCAN = 64


@dataclass(frozen=True)
class Cells:
    """The non-null cells of one or more tables, in long format.

    by_kind: a DataFrame of `column_no` and `value` for each kind present, with one row per non-null cell.
    catalog: `column_no`, `table_name`, `column_name` and `data_type` for every column, including all-null columns.
    """

    by_kind: Mapping[str, DataFrame]
    catalog: DataFrame

    def each_kind(self, func: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
        """Apply `func(df, kind)` to the cells of each kind and union the results."""
        return reduce(
            DataFrame.union, [func(df, kind) for kind, df in self.by_kind.items()]
        )

    def numbers(self) -> DataFrame:
        """Return the numeric cells with `value` cast to double."""
        numeric_dfs = [df for kind, df in self.by_kind.items() if kind != "text"]
        return reduce(
            DataFrame.union,
            [
                df.selectExpr("column_no", "double(value) AS value")
                for df in numeric_dfs
            ],
        )

    def counts(self) -> DataFrame:
        """Return `n_rows` per `column_no` and value. The value is in its kind's column; the other kinds are null."""

        def count_values(df: DataFrame, value_kind: str) -> DataFrame:
            exprs = [
                f"cast({'value' if kind == value_kind else 'NULL'} AS {KINDS[kind]}) AS {kind}"
                for kind in KINDS
            ]
            return (
                df.groupBy("column_no", "value")
                .count()
                .selectExpr("column_no", *exprs, "count AS n_rows")
            )

        return self.each_kind(count_values)

    def named(self, df: DataFrame) -> DataFrame:
        """Add the table name, column name and data type by joining the catalog on `column_no`."""
        return df.join(broadcast(self.catalog), "column_no")

    def for_every_column(self, stats_df: DataFrame) -> DataFrame:
        """Left-join `stats_df`, which must have at most one row per `column_no`, onto the catalog."""
        return self.catalog.join(broadcast(stats_df), "column_no", "left")


def unpivot_tables(
    tables: Mapping[str, DataFrame] | Iterable[tuple[str, DataFrame]],
) -> Cells:
    """Unpivot the named tables into `Cells`. A table name may repeat if its DataFrames have different columns.

    Each scan reads a few dozen columns. Columnar files are still read only once overall, but a DataFrame that is
    expensive to recompute should be materialized first.
    """
    catalog: list[tuple[int, str, str, str]] = []
    scans: dict[str, list[DataFrame]] = defaultdict(list)
    for table_name, df in tables.items() if isinstance(tables, Mapping) else tables:
        types = dict(df.dtypes)
        column_ids = {
            name: column_id for column_id, name in enumerate(types, start=len(catalog))
        }
        catalog += [(column_ids[name], table_name, name, types[name]) for name in types]
        for kind in KINDS:
            for names in batched(
                [name for name in types if _get_type_kind(types[name]) == kind],
                _COLUMNS_PER_SCAN,
            ):
                scans[kind].append(
                    _unpivot_columns(
                        df, {name: column_ids[name] for name in names}, kind
                    )
                )

    by_kind = {kind: reduce(DataFrame.union, dfs) for kind, dfs in scans.items()}
    catalog_schema = (
        "column_no int, table_name string, column_name string, data_type string"
    )
    return Cells(
        by_kind,
        create_small_dataframe(
            next(iter(by_kind.values())).sparkSession, catalog, catalog_schema
        ),
    )


def _get_type_kind(data_type: str) -> str:
    return (
        "whole"
        if data_type in INTEGER_TYPES
        else "real" if data_type in NUMERIC_TYPES else "text"
    )


def _unpivot_columns(
    df: DataFrame, column_ids: Mapping[str, int], kind: str
) -> DataFrame:
    casts_sql = ", ".join(
        f"cast({quoted(name)} AS {KINDS[kind]})" for name in column_ids
    )
    # Add 0 to normalize -0.0 to 0.0; a sketch would otherwise count them as distinct values.
    value_expr = "value + 0 AS value" if kind == "real" else "value"
    return (
        df.selectExpr(f"posexplode(array({casts_sql})) AS (place, value)")
        .filter("value IS NOT NULL")
        .selectExpr(
            f"array({', '.join(map(str, column_ids.values()))})[place] AS column_no",
            value_expr,
        )
    )
