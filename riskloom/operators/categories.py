"""Lossless dictionary encoding of string columns as compact integer codes."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    count,
    expr,
    inline,
    lit,
    struct,
)

from riskloom.operators.lookup import (
    KEY,
    MAX_LITERAL_ENTRIES,
    PART,
    Lookup,
    JoinStrategy,
    join_lookups,
    entry_bytes_sql,
    join_key_sql,
)
from riskloom.operators.numeric import smallest_integer_type
from riskloom.operators.running import with_row_number
from riskloom.schema import ID, quoted
from riskloom.session import broadcast_limit
from riskloom.storage import checkpoint

# Literal maps are embedded in the query plan, which every task deserializes.
_MAX_LITERAL_BYTES = 2**16


def build_text_dictionary(df: DataFrame) -> DataFrame:
    """Assign a zero-based `code` to each distinct non-null `text_value` per `column_name`, in code point order."""
    values_df = (
        df.unpivot([], _text_columns(df), "column_name", "text_value")
        .dropna()
        .distinct()
    )
    return with_row_number(values_df, ["column_name"], ["text_value"], "code")


def encode_text(
    df: DataFrame, dictionary_df: DataFrame, row_key: Sequence[str] = (ID,)
) -> DataFrame:
    """Replace strings with their codes, using the smallest integer type that fits each column's maximum code."""
    max_codes = dict(dictionary_df.groupBy("column_name").agg(F.max("code")).collect())
    types = {
        name: smallest_integer_type(0, max_codes.get(name))
        for name in _text_columns(df)
    }
    return _map_with_dictionary(df, dictionary_df, "text_value", "code", types, row_key)


def decode_text(
    df: DataFrame,
    dictionary_df: DataFrame,
    columns: Sequence[str],
    row_key: Sequence[str] = (ID,),
) -> DataFrame:
    """Restore the original strings in the given columns of a DataFrame encoded by `encode_text`."""
    return _map_with_dictionary(
        df,
        dictionary_df,
        "code",
        "text_value",
        dict.fromkeys(columns, "string"),
        row_key,
    )


def count_code_usage(df: DataFrame, dictionary_df: DataFrame) -> DataFrame:
    """Return each dictionary entry used in the encoded `df`, with its `n_rows` and its column's `code_type`."""
    names = [
        name for (name,) in dictionary_df.select("column_name").distinct().collect()
    ]
    types = dict(df.dtypes)
    cells = array(
        *[
            struct(lit(name), expr(f"bigint({quoted(name)})"), lit(types[name]))
            for name in names
        ]
    )
    cells = df.select(
        inline(
            cells.cast(
                "array<struct<column_name: string, code: bigint, code_type: string>>"
            )
        )
    )
    counts_df = cells.groupBy(*cells.columns).agg(count("*").alias("n_rows"))
    usage_df = dictionary_df.join(counts_df, ["column_name", "code"])
    return usage_df.select("column_name", "code", "text_value", "n_rows", "code_type")


def _text_columns(df: DataFrame) -> list[str]:
    return [name for name, dtype in df.dtypes if dtype == "string"]


def _map_with_dictionary(
    df: DataFrame,
    dictionary_df: DataFrame,
    source: str,
    target: str,
    types: Mapping[str, str],
    row_key: Sequence[str],
) -> DataFrame:
    """Map the values of each column in `types` from the dictionary's `source` column to its `target` column."""
    part_col = array_position(lit(list(types)), col("column_name")).alias(PART)
    key_col = expr(join_key_sql(dictionary_df.schema, [source])).alias(KEY)
    entries_df = checkpoint(
        dictionary_df.select(part_col, key_col, target).filter(col(PART) > 0)
    )
    part_ids = {name: part_id for part_id, name in enumerate(types, start=1)}
    strategies = dict.fromkeys(part_ids.values(), "literal") | _methods(
        entries_df, len(df.columns)
    )
    tables = {
        strategy: entries_df.filter(
            col(PART).isin(
                [part for part in strategies if strategies[part] == strategy]
            )
        )
        for strategy in set(strategies.values())
    }
    lookups = [
        Lookup(
            [name],
            tables[strategies[part_id]],
            part_id,
            {target: f"_found_{part_id}"},
            strategies[part_id],
        )
        for name, part_id in part_ids.items()
    ]
    exprs = {
        name: f"cast(_found_{part_ids[name]} AS {dtype}) AS {quoted(name)}"
        for name, dtype in types.items()
    }
    return join_lookups(df, lookups, row_key).selectExpr(
        *[exprs.get(name, quoted(name)) for name in df.columns]
    )


def _methods(entries_df: DataFrame, n_columns: int) -> dict[int, JoinStrategy]:
    """Choose a join strategy per non-empty part, allocating the shared broadcast budget to the smallest first.

    A join copies every column of the row, so a literal map is cheaper as long as it has at most `n_columns` entries.
    """
    sizes_df = entries_df.groupBy(PART).agg(
        expr(f"sum({entry_bytes_sql(entries_df.schema)}) AS size"), count("*")
    )
    budget = broadcast_limit(entries_df.sparkSession)
    strategies = {}
    for part, size, n_entries in sorted(
        sizes_df.collect(), key=lambda row: (row.size, row[PART])
    ):
        budget -= size
        fits_literal = (
            n_entries <= max(MAX_LITERAL_ENTRIES, n_columns)
            and size <= _MAX_LITERAL_BYTES
        )
        strategies[part] = (
            "shuffle" if budget < 0 else "literal" if fits_literal else "broadcast"
        )
    return strategies
