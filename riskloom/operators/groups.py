"""Add per-group statistics to each row of a DataFrame.

Equivalent to `aggregate OVER (PARTITION BY keys)`, but without requiring a whole group to fit in one task: statistics
are pre-aggregated into small tables and joined back. Requests are batched, so all statistics for a key need a single
aggregation, and keys that need the same statistics share one scan and one shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Hashable, Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from riskloom.operators.lookup import (
    KEY,
    KEY_ROWS,
    MAX_LITERAL_ENTRIES,
    PART,
    Lookup,
    JoinStrategy,
    entry_bytes_sql,
    hot_keys,
    join_key_sql,
    materialize_lookup,
)
from riskloom.operators.partitions import stacked_in_parts
from riskloom.operators.running import with_row_number
from riskloom.schema import NUMERIC_TYPES, quoted
from riskloom.session import broadcast_limit, run_in_parallel
from riskloom.storage import checkpoint_with_metrics, materialize

Keys = tuple[str, ...]

# Maximum number of statistics in a scan shared by keys that need different statistics.
_MAX_MIXED_STATISTICS = 4


@dataclass(frozen=True)
class _Statistic:
    """An aggregate expression. Requests are deduplicated by `identity` because Columns cannot be compared."""

    identity: Hashable
    expression: Column = field(compare=False)
    ranked: bool = False


class GroupStatistics:
    """Collects the group statistics to compute for a DataFrame.

    Each request returns a Column that can be selected once the lookups from `fit` are joined to the DataFrame. Keys
    are column names; empty keys give a global aggregate. Null keys form their own group. `requested` lists the output
    column of every request so far.
    """

    def __init__(self, prefix: str = "_statistic") -> None:
        self.requested: list[str] = []
        self._prefix = prefix
        self._names: dict[Hashable, str] = {}
        self._aggregates: dict[Keys, dict[_Statistic, str]] = {}
        self._distinct_counts: dict[Keys, _DistinctCounts] = {}
        self._summaries: dict[Hashable, _Summary] = {}

    def aggregate(self, keys: Sequence[str], expression: str | Column) -> Column:
        """Request a per-group aggregate, given as a SQL expression or a Column."""
        if isinstance(expression, str):
            return self._request(keys, _Statistic(expression, F.expr(expression)))
        return self._request(keys, _Statistic(id(expression), expression))

    def distinct_count(self, keys: Sequence[str], column: str) -> Column:
        """Request the exact number of distinct non-null values per group."""
        counts = self._distinct_counts.setdefault(
            tuple(keys), _DistinctCounts(tuple(keys))
        )
        counts.names[column] = self._name((counts.keys, "distinct", column))
        return col(counts.names[column])

    def rank(self, keys: Sequence[str], expression: str) -> Column:
        """Request the zero-based rank of each group, ordered by a SQL aggregate.

        A group is excluded from the ranking and gets null if its aggregate or its only key column is null.
        """
        return self._request(
            keys, _Statistic(expression, F.expr(expression), ranked=True)
        )

    def summarize(
        self,
        keys: Sequence[str],
        column: str,
        func: Callable[[DataFrame], DataFrame],
        output_columns: Sequence[str],
    ) -> tuple[Column, ...]:
        """Request statistics that need a group's full value distribution, such as a median.

        `func` takes a DataFrame of `key`, `value` (including null) and `n_rows`, and returns at most one row per `key`
        with the columns in `output_columns`.
        """
        identity = (tuple(keys), column, func, tuple(output_columns))
        names = {output: self._name((identity, output)) for output in output_columns}
        self._summaries[identity] = _Summary(tuple(keys), column, func, names)
        return tuple(col(name) for name in names.values())

    def fit(self, df: DataFrame) -> list[Lookup]:
        """Compute and materialize all requested statistics, and return them as lookups."""
        scans = [
            *_plan_shared_scans(self._aggregates),
            *self._distinct_counts.values(),
            *self._summaries.values(),
        ]
        lookups_per_scan = run_in_parallel(
            df.sparkSession, lambda scan: scan.fit(df), scans
        )
        return [lookup for lookups in lookups_per_scan for lookup in lookups]

    def _name(self, request: Hashable) -> str:
        self.requested.append(
            self._names.setdefault(request, f"{self._prefix}_{len(self._names)}")
        )
        return self.requested[-1]

    def _request(self, keys: Sequence[str], statistic: _Statistic) -> Column:
        name = self._name((tuple(keys), statistic))
        self._aggregates.setdefault(tuple(keys), {})[statistic] = name
        return col(name)


@dataclass
class _DistinctCounts:
    """Per-group distinct counts for multiple columns.

    For each `count(DISTINCT ...)`, Spark would shuffle a copy of the row as wide as all counted columns combined.
    Instead, rows are shuffled once by group key and then unpivoted, with one value column per data type.
    Groups too large for one task are unpivoted before the shuffle and distributed by value.
    """

    keys: Keys
    names: dict[str, str] = field(default_factory=dict)

    def fit(self, df: DataFrame) -> list[Lookup]:
        keyed_df = df.selectExpr(
            f"{join_key_sql(df.schema, self.keys)} AS {KEY}", *map(quoted, self.names)
        )
        counts_df = stacked_in_parts(
            keyed_df, [KEY], self._counted, cells_per_row=len(self.names)
        )
        aliases = {f"count_{i}": name for i, name in enumerate(self.names.values())}
        return [materialize_lookup(self.keys, counts_df, aliases)]

    def _counted(self, df: DataFrame) -> DataFrame:
        """Return the row count and each column's distinct count (`count_0`, `count_1`, ...) per `_key`."""
        types = {column: df.schema[column].dataType for column in self.names}
        value_columns = {
            dtype: f"value_{i}" for i, dtype in enumerate(dict.fromkeys(types.values()))
        }
        stack_rows = [
            ", ".join(
                [
                    str(i),
                    *[
                        quoted(column) if dtype == value_type else "NULL"
                        for value_type in value_columns
                    ],
                ]
            )
            for i, (column, dtype) in enumerate(types.items())
        ]
        stacked_df = df.selectExpr(
            KEY,
            f"stack({len(stack_rows)}, {', '.join(stack_rows)}) AS (place, {', '.join(value_columns.values())})",
        )
        has_value = " OR ".join(
            f"{name} IS NOT NULL" for name in value_columns.values()
        )
        count_exprs = {
            f"count_{i}": f"count_if(place = {i} AND ({has_value}))"
            for i in range(len(stack_rows))
        }
        # Keep the first column's nulls so that its cells give the row count and all-null groups get zero counts.
        agg_exprs = count_exprs | {KEY_ROWS: "sum(if(place = 0, count, 0))"}
        return (
            stacked_df.filter(f"place = 0 OR {has_value}")
            .groupBy(*stacked_df.columns)
            .count()
            .groupBy(KEY)
            .agg(*[F.expr(f"{expr} AS {name}") for name, expr in agg_exprs.items()])
        )


@dataclass
class _Summary:
    """A custom summary computed from one column's value counts per group."""

    keys: Keys
    column: str
    function: Callable[[DataFrame], DataFrame]
    names: Mapping[str, str]

    def fit(self, df: DataFrame) -> list[Lookup]:
        values_df = df.selectExpr(
            f"{join_key_sql(df.schema, self.keys)} AS key",
            f"{quoted(self.column)} AS value",
        )
        summary_df = self.function(
            values_df.groupBy("key", "value").agg(count("*").alias("n_rows"))
        )
        return [
            materialize_lookup(
                self.keys, summary_df.withColumnRenamed("key", KEY), self.names
            )
        ]


@dataclass
class _SharedScan:
    """Computes statistics for several grouping keys in one aggregation, with one numbered part per key."""

    wanted: dict[Keys, dict[_Statistic, str]]

    def statistics(self) -> list[_Statistic]:
        return list(
            dict.fromkeys(
                statistic for names in self.wanted.values() for statistic in names
            )
        )

    def accepts(self, statistics: set[_Statistic]) -> bool:
        existing = set(self.statistics())
        if any(statistic.ranked for statistic in existing) != any(
            statistic.ranked for statistic in statistics
        ):
            return False
        return (
            existing == statistics
            or len(existing | statistics) <= _MAX_MIXED_STATISTICS
        )

    def fit(self, df: DataFrame) -> list[Lookup]:
        parts = range(len(self.wanted))
        columns = {
            statistic: f"value_{i}" for i, statistic in enumerate(self.statistics())
        }
        materialized_df, metrics = self._aggregated(df, columns)

        stats_df = materialized_df
        for statistic, name in columns.items():
            if statistic.ranked:
                stats_df = _replace_with_ranks(stats_df, name, sum(metrics["entries"]))
        all_numeric = all(
            dtype in NUMERIC_TYPES
            for name, dtype in stats_df.dtypes
            if name in columns.values()
        )
        strategies = self._methods(
            metrics["entries"],
            metrics["sizes"],
            broadcast_limit(df.sparkSession),
            all_numeric,
        )
        if len(parts) > 1 and "shuffle" in strategies:
            # Large parts are read separately, so partition by part to enable partition pruning.
            stats_df = materialized_df = materialize(stats_df, partition_by=[PART])
        tables = {
            strategy: stats_df.filter(
                col(PART).isin([part for part in parts if strategies[part] == strategy])
            )
            for strategy in set(strategies)
        }

        lookups = []
        for part, (keys, names), strategy in zip(
            parts, self.wanted.items(), strategies, strict=True
        ):
            aliases = {columns[statistic]: name for statistic, name in names.items()}
            hot_df = (
                hot_keys(materialized_df.filter(col(PART) == part), metrics["rows"])
                if strategy == "shuffle"
                else None
            )
            lookups.append(
                Lookup(keys, tables[strategy], part, aliases, strategy, hot_df)
            )
        return lookups

    def _aggregated(
        self, df: DataFrame, columns: Mapping[_Statistic, str]
    ) -> tuple[DataFrame, dict[str, Any]]:
        """Return the checkpointed statistics and metrics: input `rows`, and per-part `entries` and `sizes` in bytes."""
        keys = {
            f"{KEY}_{part}": join_key_sql(df.schema, key_columns)
            for part, key_columns in enumerate(self.wanted)
        }
        stats_df = (
            df.selectExpr("*", *[f"{key} AS {name}" for name, key in keys.items()])
            .selectExpr("*", f"posexplode(array({', '.join(keys)})) AS ({PART}, {KEY})")
            .groupBy(PART, KEY)
            .agg(
                count("*").alias(KEY_ROWS),
                *[stat.expression.alias(name) for stat, name in columns.items()],
            )
        )

        def sum_by_part_sql(expr: str) -> str:
            sums = [
                f"coalesce(sum(if({PART} = {part}, {expr}, 0)), 0)"
                for part in range(len(keys))
            ]
            return f"array({', '.join(sums)})"

        materialized_df, metrics = checkpoint_with_metrics(
            stats_df.selectExpr("*", f"{entry_bytes_sql(stats_df.schema)} AS _bytes"),
            rows=f"coalesce(sum({KEY_ROWS}), 0) div {len(keys)}",
            entries=sum_by_part_sql("1"),
            sizes=sum_by_part_sql("_bytes"),
        )
        return materialized_df.drop("_bytes"), metrics

    def _methods(
        self,
        n_entries: Sequence[int],
        sizes: Sequence[int],
        budget: int,
        all_numeric: bool,
    ) -> list[JoinStrategy]:
        """Choose a join strategy per part, allocating the shared broadcast budget to the smallest first."""
        strategies: list[JoinStrategy] = ["shuffle"] * len(sizes)
        keys = list(self.wanted)
        for part in sorted(range(len(sizes)), key=sizes.__getitem__):
            budget -= sizes[part]
            if not keys[part] or (
                budget >= 0 and all_numeric and n_entries[part] <= MAX_LITERAL_ENTRIES
            ):
                strategies[part] = "literal"
            elif budget >= 0:
                strategies[part] = "broadcast"
        return strategies


def _plan_shared_scans(
    requests: Mapping[Keys, dict[_Statistic, str]],
) -> list[_SharedScan]:
    scans: list[_SharedScan] = []
    for keys, names in requests.items():
        if scan := next((scan for scan in scans if scan.accepts(set(names))), None):
            scan.wanted[keys] = names
        else:
            scans.append(_SharedScan({keys: names}))
    return scans


def _replace_with_ranks(df: DataFrame, column: str, n_entries: int) -> DataFrame:
    """Replace a column's values with their zero-based rank within each part."""
    is_rankable = col(column).isNotNull() & (col(KEY) != "")
    ranked_df = with_row_number(
        df, [PART], [~is_rankable, column, KEY], "_place", n_entries
    )
    return ranked_df.withColumn(column, when(is_rankable, col("_place"))).drop("_place")
