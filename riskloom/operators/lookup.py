"""Skew-tolerant many-to-one lookup joins.

The join strategy depends on the lookup's measured size. Very small lookups become literal maps, and tables within
`spark.riskloom.broadcastBytes` are broadcast. Larger ones use a shuffle join in which hot keys are salted across
several tasks and their entries replicated. Shuffle lookups on many different join keys are combined into one join.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Literal

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    create_map,
    explode,
    first,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    FloatType,
    NumericType,
    StructType,
)

from riskloom.operators.frames import union_all, with_codegen_barrier
from riskloom.schema import quoted
from riskloom.session import broadcast_limit, num_shuffle_partitions
from riskloom.storage import checkpoint_with_metrics

PART = "_part"
KEY = "_key"
KEY_ROWS = "_key_rows"

# Map lookups in Spark are linear scans, so they only outperform a join for small maps.
MAX_LITERAL_ENTRIES = 24

_HASH_ENTRY_BYTES = 48

# Up to about this many join keys, one join per key shuffles fewer bytes than a single stacked join.
_MAX_CHAINED_KEYS = 8

# Approximate generated code size in bytes: per lookup, per lookup column, and the limit for one function.
_CODE_PER_LOOKUP = 350
_CODE_PER_COLUMN = 120
_CODE_PER_FUNCTION = 5700

JoinStrategy = Literal["literal", "broadcast", "shuffle"]


@dataclass(frozen=True)
class Lookup:
    """One `_part` of a materialized lookup table, unique on `_key`, and its join strategy.

    key:      the input columns from which `join_key_sql` builds the join key.
    columns:  mapping from lookup table columns to their output names.
    hot_keys: the result of `hot_keys` for the input DataFrame, if known. Otherwise computed at join time.

    Literal and broadcast lookups may share a table, which is then collected or broadcast only once. A literal lookup
    has either no key or at most `MAX_LITERAL_ENTRIES` entries, unless the input is very wide.
    """

    key: Sequence[str]
    table: DataFrame
    part: int
    columns: Mapping[str, str]
    method: JoinStrategy
    hot_keys: DataFrame | None = None

    def renamed(self) -> list[str]:
        """Return SQL expressions that alias the lookup columns to their output names."""
        return [
            f"{quoted(name)} AS {quoted(alias)}" for name, alias in self.columns.items()
        ]


def join_key_sql(schema: StructType, columns: Sequence[str], prefix: str = "") -> str:
    """Build SQL for a null-safe string join key that is equal for two rows if and only if all key columns are.

    This gives all keys the same type, and Spark hashes and sorts strings much faster than nested structs.
    Whole numbers are serialized by value, regardless of type. A single null column yields just the prefix.
    """
    columns = list(dict.fromkeys(columns))

    def flatten(path: str, dtype: DataType) -> list[tuple[str, DataType]]:
        if not isinstance(dtype, StructType):
            return [(path, dtype)]
        return [
            leaf
            for field in dtype
            for leaf in flatten(f"{path}.{quoted(field.name)}", field.dataType)
        ]

    def serialize(path: str, dtype: DataType) -> str:
        expr = f"string({path})"
        if isinstance(dtype, (DoubleType, FloatType)):
            expr = f"if(floor({path}) = {path}, string(floor({path})), {expr})"
        if path == quoted(columns[-1]):
            return expr
        # The length prefix prevents key collisions when a value contains the separator.
        delimited = (
            expr
            if isinstance(dtype, NumericType)
            else f"concat(octet_length({expr}), ':', {expr})"
        )
        return f"coalesce({delimited}, '')"

    field_exprs = [
        serialize(*leaf)
        for name in columns
        for leaf in flatten(quoted(name), schema[name].dataType)
    ]
    return f"concat_ws('|', {', '.join([repr(prefix), *field_exprs])})"


def entry_bytes_sql(schema: StructType) -> str:
    """Build SQL that estimates the size in bytes of one row in a broadcast hash table."""
    variable_width = [
        field.name
        for field in schema
        if not isinstance(field.dataType, (NumericType, BooleanType))
    ]
    lengths = [
        f"coalesce(octet_length(string({quoted(name)})), 0)" for name in variable_width
    ]
    return " + ".join([f"{_HASH_ENTRY_BYTES + 8 * len(schema)}L", *lengths])


def materialize_lookup(
    key: Sequence[str], df: DataFrame, columns: Mapping[str, str]
) -> Lookup:
    """Checkpoint a DataFrame with one row per `_key` and choose its join strategy by size.

    An optional `_key_rows` column with the join input's row count per key avoids a recount to detect hot keys.
    """
    has_counts = KEY_ROWS in df.columns
    df = df.select(
        lit(0).alias(PART),
        KEY,
        *columns,
        KEY_ROWS if has_counts else lit(0).alias(KEY_ROWS),
    )
    lookup_df, metrics = checkpoint_with_metrics(
        df,
        size=f"coalesce(sum({entry_bytes_sql(df.schema)}), 0)",
        rows=f"coalesce(sum({KEY_ROWS}), 0)",
    )
    if not key or metrics["size"] <= broadcast_limit(df.sparkSession):
        return Lookup(key, lookup_df, 0, columns, "broadcast" if key else "literal")
    return Lookup(
        key,
        lookup_df,
        0,
        columns,
        "shuffle",
        hot_keys(lookup_df, metrics["rows"]) if has_counts else None,
    )


def hot_keys(counts_df: DataFrame, total_rows: int) -> DataFrame:
    """Return the keys that exceed a quarter of an average shuffle partition, with the number of `_salts` each needs.

    Each holds over 1/(4 * partitions) of the rows, so there are always fewer than 4 * partitions hot keys.
    """
    max_rows = max(total_rows / (4 * num_shuffle_partitions(counts_df.sparkSession)), 1)
    return counts_df.filter(col(KEY_ROWS) > max_rows).select(
        KEY, ceil(col(KEY_ROWS) / max_rows).alias("_salts")
    )


def join_lookups(
    df: DataFrame, lookups: Sequence[Lookup], row_key: Sequence[str]
) -> DataFrame:
    """Left-join all lookups onto `df`, with nulls for unmatched keys. No rows are dropped or duplicated.

    `row_key` lists the columns that uniquely identify a row. Salts are hashed from them rather than drawn at random,
    so a row goes to the same partition when a task is retried.
    """
    # Every join copies the row, so apply the widest lookups last.
    lookups = sorted(lookups, key=lambda lookup: len(lookup.columns))
    literal, broadcast = (
        [lkp for lkp in lookups if lkp.method == strategy]
        for strategy in ("literal", "broadcast")
    )
    tables = {id(lookup.table): lookup.table for lookup in literal}
    collected = {table_id: table.collect() for table_id, table in tables.items()}

    joined_df = df
    for i, stage in enumerate(_split_by_codegen_stage(literal + broadcast)):
        joined_df = with_codegen_barrier(joined_df) if i else joined_df
        joined_df = _apply_literal_lookups(
            joined_df, [lkp for lkp in stage if lkp.method == "literal"], collected
        )
        joined_df = _join_broadcast_lookups(
            joined_df, [lkp for lkp in stage if lkp.method == "broadcast"]
        )

    shuffled: dict[tuple[str, ...], list[Lookup]] = defaultdict(list)
    for lookup in lookups:
        if lookup.method == "shuffle":
            shuffled[tuple(lookup.key)].append(lookup)
    unshared_keys = [columns for columns, group in shuffled.items() if len(group) == 1]
    if len(unshared_keys) > _MAX_CHAINED_KEYS:
        joined_df = _stacked_join(
            joined_df, [shuffled.pop(columns)[0] for columns in unshared_keys], row_key
        )
    for columns, group in shuffled.items():
        key = join_key_sql(df.schema, columns)
        hot_dfs = [lookup.hot_keys for lookup in group if lookup.hot_keys is not None]
        joined_df = _salted_join(
            joined_df,
            key,
            group,
            hot_dfs[0] if hot_dfs else _count_hot_keys(df, key),
            row_key,
        )
    return joined_df


def join_lookups_in_key_order(
    df: DataFrame, lookups: Sequence[Lookup], row_key: Sequence[str]
) -> DataFrame:
    """Like `join_lookups`, but partition and sort the result for a sort-merge join on `row_key`.

    Literal and broadcast lookups preserve that order and run last, so their columns are never shuffled or sorted.
    """
    narrow_df = join_lookups(
        df, [lookup for lookup in lookups if lookup.method == "shuffle"], row_key
    )
    # Without the barrier, Spark eliminates the sort below the join and sorts the wider joined rows instead.
    sorted_df = with_codegen_barrier(
        narrow_df.repartition(*row_key).sortWithinPartitions(*row_key)
    )
    return join_lookups(
        sorted_df, [lookup for lookup in lookups if lookup.method != "shuffle"], row_key
    )


def join_lookups_to_materialized(
    df: DataFrame, lookups: Sequence[Lookup], row_key: Sequence[str]
) -> DataFrame:
    """Like `join_lookups`, but optimized for a DataFrame that is cheap to scan twice.

    A large lookup may have a majority key, such as null in a sparse column. Rows that have the majority key of every
    such lookup are joined to them map-side, and only the remaining rows are shuffled for those lookups.
    """
    small = [lookup for lookup in lookups if lookup.method != "shuffle"]
    large = [lookup for lookup in lookups if lookup.method == "shuffle"]
    if len(large) > _MAX_CHAINED_KEYS:
        # This many join keys share a single stacked join, which is not worth splitting.
        return join_lookups(df, lookups, row_key)
    majority_keys = {
        tuple(lookup.key): key
        for lookup in large
        if (key := _find_majority_key(lookup)) is not None
    }
    if not majority_keys:
        return join_lookups(df, lookups, row_key)

    is_majority = lit(True)
    for columns, key in majority_keys.items():
        is_majority &= F.expr(join_key_sql(df.schema, columns)) == key
    skewed = [lookup for lookup in large if tuple(lookup.key) in majority_keys]
    majority_lookups = [
        _filter_lookup_to_key(lookup, majority_keys[tuple(lookup.key)])
        for lookup in skewed
    ]
    majority_df = join_lookups(
        df.filter(is_majority), small + majority_lookups, row_key
    )
    rest_df = join_lookups(df.filter(~is_majority), small + skewed, row_key)
    return join_lookups(
        majority_df.unionByName(rest_df),
        [lkp for lkp in large if tuple(lkp.key) not in majority_keys],
        row_key,
    )


def left_join_null_safe(
    df: DataFrame, lookup_df: DataFrame, key: str, row_key: Sequence[str]
) -> DataFrame:
    """Left-join `lookup_df`, which must be unique on the column `key`, using null-safe equality."""
    columns = {name: name for name in lookup_df.columns if name not in (key, KEY_ROWS)}
    keyed_df = lookup_df.withColumn(KEY, F.expr(join_key_sql(lookup_df.schema, [key])))
    return join_lookups(df, [materialize_lookup([key], keyed_df, columns)], row_key)


def _find_majority_key(lookup: Lookup) -> str | None:
    """Return the key known to cover more than half of the rows, or None."""
    if lookup.hot_keys is None:
        return None
    # The full input corresponds to four salts per shuffle partition, so more than two implies a majority.
    rows = lookup.hot_keys.filter(
        col("_salts") > 2 * num_shuffle_partitions(lookup.table.sparkSession)
    ).collect()
    return rows[0][KEY] if rows else None


def _filter_lookup_to_key(lookup: Lookup, key: str) -> Lookup:
    """Filter the lookup to a single key so that it can be joined without a shuffle."""
    entry_df = lookup.table.filter((col(PART) == lookup.part) & (col(KEY) == key))
    all_numeric = all(
        isinstance(entry_df.schema[name].dataType, NumericType)
        for name in lookup.columns
    )
    return replace(
        lookup, table=entry_df, method="literal" if all_numeric else "broadcast"
    )


def _split_by_codegen_stage(lookups: Sequence[Lookup]) -> list[list[Lookup]]:
    """Split the lookups into consecutive batches, each sized for one whole-stage codegen function."""
    stages: list[list[Lookup]] = []
    remaining_bytes = 0
    for lookup in lookups:
        code_size = _CODE_PER_LOOKUP + _CODE_PER_COLUMN * len(lookup.columns)
        if code_size > remaining_bytes:
            stages.append([])
            remaining_bytes = _CODE_PER_FUNCTION
        stages[-1].append(lookup)
        remaining_bytes -= code_size
    return stages


def _apply_literal_lookups(
    df: DataFrame, lookups: Sequence[Lookup], collected: Mapping[int, Sequence[Row]]
) -> DataFrame:
    new_columns: dict[str, Column] = {}
    for lookup in lookups:
        entries = [
            entry for entry in collected[id(lookup.table)] if entry[PART] == lookup.part
        ]
        key = F.expr(join_key_sql(df.schema, lookup.key))
        for column, alias in lookup.columns.items():
            value_map = create_map(
                *[lit(entry[name]) for entry in entries for name in (KEY, column)]
            )
            new_columns[alias] = (value_map[key] if entries else lit(None)).cast(
                lookup.table.schema[column].dataType
            )
    return df.withColumns(new_columns) if new_columns else df


def _join_broadcast_lookups(df: DataFrame, lookups: Sequence[Lookup]) -> DataFrame:
    # Project all keys at once so that subexpression elimination keeps the generated code small enough to compile.
    keys = {
        f"{KEY}_{i}": join_key_sql(df.schema, lookup.key, str(lookup.part))
        for i, lookup in enumerate(lookups)
    }
    joined_df = (
        df.selectExpr("*", *[f"{key} AS {name}" for name, key in keys.items()])
        if keys
        else df
    )
    for name, lookup in zip(keys, lookups, strict=True):
        lookup_df = lookup.table.selectExpr(
            f"concat({PART}, {KEY}) AS {KEY}", *lookup.renamed()
        )
        joined_df = joined_df.join(
            F.broadcast(lookup_df), F.expr(f"{name} = {KEY}"), "left"
        ).drop(name, KEY)
    return joined_df


def _count_hot_keys(df: DataFrame, key_expr: str) -> DataFrame:
    counts_df = df.groupBy(F.expr(key_expr).alias(KEY)).agg(count("*").alias(KEY_ROWS))
    counts_df, metrics = checkpoint_with_metrics(
        counts_df, total=f"coalesce(sum({KEY_ROWS}), 0)"
    )
    return hot_keys(counts_df, metrics["total"])


def _stacked_join(
    df: DataFrame, lookups: Sequence[Lookup], row_key: Sequence[str]
) -> DataFrame:
    """Join lookups on many keys at once: explode to one narrow row per lookup, join once, then regroup by `row_key`.

    Only the first exploded row carries the original columns.
    """
    slots = {f"_slot_{i}": (str(i), lookup) for i, lookup in enumerate(lookups)}
    keys_sql = ", ".join(
        join_key_sql(df.schema, lookup.key, prefix) for prefix, lookup in slots.values()
    )
    exploded_keys = F.expr(f"posexplode(array({keys_sql})) AS (_place, _slot)")
    stacked_df = df.select(
        struct(*row_key).alias("_id"), struct("*").alias("_row"), exploded_keys
    )
    stacked_df = stacked_df.withColumn("_row", F.expr("if(_place = 0, _row, NULL)"))

    def prefix_keys(keyed_df: DataFrame, prefix: str, value_expr: str) -> DataFrame:
        return keyed_df.selectExpr(f"concat('{prefix}', {KEY}) AS {KEY}", value_expr)

    lookup_df = union_all(
        prefix_keys(
            lkp.table.filter(col(PART) == lkp.part),
            prefix,
            f"struct({', '.join(lkp.renamed())}) AS {slot}",
        )
        for slot, (prefix, lkp) in slots.items()
    )
    if all(lookup.hot_keys is not None for lookup in lookups):
        hot_df = union_all(
            prefix_keys(lookup.hot_keys, prefix, "_salts")
            for prefix, lookup in slots.values()
        )
    else:
        hot_df = _count_hot_keys(stacked_df, "_slot")
    combined = Lookup(
        ["_slot"],
        lookup_df.withColumn(PART, lit(0)),
        0,
        {slot: slot for slot in slots},
        "shuffle",
    )
    joined_df = _salted_join(stacked_df, "_slot", [combined], hot_df, ["_id"])
    # Rows with the same `_id` are in different partitions, so partial aggregation before the shuffle would not help.
    aggs = [first(name, ignorenulls=True).alias(name) for name in ("_row", *slots)]
    return (
        joined_df.repartition("_id")
        .groupBy("_id")
        .agg(*aggs)
        .select("_row.*", *[f"{slot}.*" for slot in slots])
    )


def _salted_join(
    df: DataFrame,
    key_expr: str,
    lookups: Sequence[Lookup],
    hot_df: DataFrame,
    row_key: Sequence[str],
) -> DataFrame:
    """Join lookups that share a join key, salting the hot keys and shuffling `df` only once."""
    n_salts = coalesce("_salts", lit(1))
    df = df.withColumn(KEY, F.expr(key_expr)).join(F.broadcast(hot_df), KEY, "left")
    df = df.withColumn("_salt", pmod(xxhash64(*row_key), n_salts)).drop("_salts")
    for lookup in lookups:
        lookup_df = lookup.table.filter(col(PART) == lookup.part).selectExpr(
            KEY, *lookup.renamed()
        )
        salted_df = lookup_df.join(F.broadcast(hot_df), KEY, "left")
        salted_df = salted_df.withColumn(
            "_salt", explode(sequence(lit(0), n_salts - 1))
        ).drop("_salts")
        df = df.join(salted_df.hint("merge"), [KEY, "_salt"], "left")
    return df.drop(KEY, "_salt")
