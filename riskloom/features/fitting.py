"""Fit feature encoders, apply them to batch or streaming DataFrames, and save and load the fitted state."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from riskloom.features.descriptors import Encoder, Feature, Operator, as_tuple
from riskloom.operators.frames import require_columns
from riskloom.operators.groups import GroupStatistics
from riskloom.operators.lookup import (
    Lookup,
    join_lookups,
    join_lookups_in_key_order,
    join_lookups_to_materialized,
)
from riskloom.schema import ROW_KEY
from riskloom.session import run_in_parallel
from riskloom.storage import checkpoint, exists, read_json, write_json

# Above this many pass-through columns, encoders run on a narrow projection that is joined back once.
_MAX_CARRIED_COLUMNS = 50

LayerLookupProvider = Callable[[int, DataFrame], Sequence[Lookup]]


def build_features(
    df: DataFrame,
    features: Sequence[Feature],
    row_key: Sequence[str] = ROW_KEY,
    is_stored: bool = False,
) -> DataFrame:
    """Fit the features on `df` and return the row key and feature columns for each row.

    `row_key` must be unique and non-null. Invalid descriptors are rejected before any Spark job runs.
    Set `is_stored` if `df` is cheap to re-read, which reduces shuffles; see `join_lookups_to_materialized`.
    """
    expressions = _FeatureExpressions(features, df.columns)
    require_columns(df, [*row_key, *expressions.encoder_sources], "the input")
    return expressions.evaluate(
        df,
        row_key,
        lambda depth, layer_df: expressions.layers[depth].groups.fit(layer_df),
        is_stored,
    )


def fit_features(
    df: DataFrame, features: Sequence[Feature], row_key: Sequence[str] = ROW_KEY
) -> FittedFeatures:
    """Fit the features on `df` so they can be applied to other data."""
    expressions = _FeatureExpressions(features, df.columns)
    require_columns(df, [*row_key, *expressions.encoder_sources], "the input")
    fitted_lookups: list[list[Lookup]] = []

    def fit_layer(depth: int, layer_df: DataFrame) -> list[Lookup]:
        lookups = expressions.layers[depth].groups.fit(layer_df)
        # Clear the hot keys, since other data will have different skew.
        fitted_lookups.append([replace(lookup, hot_keys=None) for lookup in lookups])
        return lookups

    expressions.through_layers(df, row_key, fit_layer)
    return FittedFeatures(features, fitted_lookups)


@dataclass(frozen=True)
class FittedFeatures:
    """Feature descriptors and their fitted lookup tables. Transforming data never modifies the tables."""

    features: Sequence[Feature]
    lookups: Sequence[Sequence[Lookup]]

    def transform(self, df: DataFrame, row_key: Sequence[str] = ROW_KEY) -> DataFrame:
        """Return the row key and feature columns for each row. Values unseen during fitting have no statistics."""
        return _FeatureExpressions(self.features, df.columns).evaluate(
            df, row_key, lambda depth, _: self.lookups[depth]
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the lookup tables as Parquet, followed by a JSON manifest."""
        tables = {
            id(lookup.table): lookup.table for layer in self.lookups for lookup in layer
        }
        table_dirs = {
            table_id: f"table-{index}" for index, table_id in enumerate(tables)
        }
        run_in_parallel(
            spark,
            lambda table_id: tables[table_id].write.parquet(
                f"{path}/{table_dirs[table_id]}"
            ),
            tables,
        )

        def serialize_lookup(lookup: Lookup) -> dict[str, object]:
            metadata = {
                name: getattr(lookup, name)
                for name in ("key", "part", "columns", "method")
            }
            return metadata | {"table": table_dirs[id(lookup.table)]}

        layers = [
            [serialize_lookup(lookup) for lookup in layer] for layer in self.lookups
        ]
        write_json(
            spark,
            f"{path}/encoders.json",
            {"features": _describe_features(self.features), "layers": layers},
        )

    @staticmethod
    def is_saved(spark: SparkSession, path: str) -> bool:
        """Return whether `save` has completed at `path`."""
        return exists(spark, f"{path}/encoders.json")

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, features: Sequence[Feature]
    ) -> FittedFeatures:
        """Load the state written by `save`. Operators are not serialized, so pass the same `features` used to fit."""
        manifest = read_json(spark, f"{path}/encoders.json")
        if manifest["features"] != _describe_features(features):
            raise ValueError(
                f"the encoders at {path} were fitted for other descriptors"
            )
        table_dirs = {entry["table"] for layer in manifest["layers"] for entry in layer}
        tables = {
            table_dir: spark.read.parquet(f"{path}/{table_dir}")
            for table_dir in table_dirs
        }
        layers = [
            [Lookup(**entry | {"table": tables[entry["table"]]}) for entry in layer]
            for layer in manifest["layers"]
        ]
        return cls(features, layers)


def _describe_features(features: Sequence[Feature]) -> list[str]:
    """Return a one-line description of each feature, including encoder settings, that is stable across processes."""

    def describe_operator(operator: Operator) -> str:
        return getattr(operator, "__name__", None) or re.sub(
            r" at 0x\w+", "", repr(operator)
        )

    return [
        " -> ".join(
            [
                ", ".join(f.sources),
                *map(describe_operator, f.operators),
                ", ".join(f.into),
            ]
        )
        for f in features
    ]


@dataclass(frozen=True, eq=False)
class _TrackedExpression:
    """A column name or expression with its lineage: encoder layer depth, source columns and required statistics."""

    expression: str | Column
    depth: int
    sources: frozenset[str]
    statistics: frozenset[str] = frozenset()

    def column(self) -> Column:
        return (
            col(self.expression)
            if isinstance(self.expression, str)
            else self.expression
        )


@dataclass
class _EncoderLayer:
    """Independent encoders that are fitted together, and the input columns introduced at this layer."""

    groups: GroupStatistics
    inputs: dict[str, Column] = field(default_factory=dict)


class _FeatureExpressions:
    """Descriptors compiled to Column expressions over the input columns and the statistics their encoders request."""

    def __init__(self, features: Sequence[Feature], columns: Iterable[str]) -> None:
        self.layers: list[_EncoderLayer] = []
        self.encoder_sources: set[str] = set()
        self._encoder_statistics: set[str] = set()
        self._output_sources: set[str] = set()
        self._outputs: dict[str, str | Column] = {}
        self._input_names: dict[_TrackedExpression, str] = {}
        self._applied: dict[
            tuple[int, tuple[_TrackedExpression, ...]], tuple[_TrackedExpression, ...]
        ] = {}
        self._visible = {
            name: _TrackedExpression(name, 0, frozenset([name])) for name in columns
        }
        for feature in features:
            self._add(feature)

    def evaluate(
        self,
        df: DataFrame,
        row_key: Sequence[str],
        get_lookups: LayerLookupProvider,
        is_stored: bool = False,
    ) -> DataFrame:
        """Join all lookups and select the output columns."""
        encoder_columns = [
            name
            for name in df.columns
            if name in self.encoder_sources and name not in row_key
        ]
        join_back = (
            bool(self.layers)
            and len(self._output_sources - self.encoder_sources) > _MAX_CARRIED_COLUMNS
        )
        working_df = (
            checkpoint(df.select(*row_key, *encoder_columns)) if join_back else df
        )
        working_df, lookups = self.through_layers(working_df, row_key, get_lookups)
        if join_back:
            encoded_df = join_lookups_in_key_order(working_df, lookups, row_key).drop(
                *encoder_columns
            )
            working_df = df.join(encoded_df.hint("merge"), list(row_key))
        elif is_stored:
            working_df = join_lookups_to_materialized(working_df, lookups, row_key)
        else:
            working_df = join_lookups(working_df, lookups, row_key)
        return working_df.select(*row_key, *self._outputs.values())

    def through_layers(
        self, df: DataFrame, row_key: Sequence[str], get_lookups: LayerLookupProvider
    ) -> tuple[DataFrame, list[Lookup]]:
        """Get each layer's lookups and join only those later layers need. Return the DataFrame and deferred lookups."""
        deferred_lookups = []
        for depth, layer in enumerate(self.layers):
            df = df.withColumns(layer.inputs)
            required_lookups = []
            for lookup in get_lookups(depth, df):
                if self._encoder_statistics.isdisjoint(lookup.columns.values()):
                    deferred_lookups.append(lookup)
                else:
                    required_lookups.append(lookup)
            df = join_lookups(df, required_lookups, row_key)
        return df, deferred_lookups

    def _add(self, feature: Feature) -> None:
        if unknown_sources := [
            name for name in feature.sources if name not in self._visible
        ]:
            raise ValueError(
                f"{feature.title}: unknown source {', '.join(unknown_sources)}"
            )
        exprs = tuple(self._visible[name] for name in feature.sources)
        for operator in feature.operators:
            # Memoize so identical operator chains yield the same expression and encoders on it share statistics.
            if (id(operator), exprs) not in self._applied:
                try:
                    self._applied[id(operator), exprs] = self._apply(operator, exprs)
                except TypeError as error:
                    raise TypeError(f"{feature.title}: {error}") from error
            exprs = self._applied[id(operator), exprs]
        if len(exprs) != len(feature.into):
            raise ValueError(
                f"{feature.title}: {len(exprs)} results for {len(feature.into)} names"
            )

        for name, expr in zip(feature.into, exprs, strict=True):
            if feature.cast:
                expr = replace(expr, expression=expr.column().cast(feature.cast))
            if feature.flag != "out":
                self._visible[name] = expr
            if feature.flag != "back":
                self._output_sources |= expr.sources
                self._outputs[name] = self._output(name, expr, feature.categorical)

    def _apply(
        self, operator: Operator, exprs: tuple[_TrackedExpression, ...]
    ) -> tuple[_TrackedExpression, ...]:
        depth = max((expr.depth for expr in exprs), default=0)
        sources = frozenset().union(*(expr.sources for expr in exprs))
        statistics = frozenset().union(*(expr.statistics for expr in exprs))
        if isinstance(operator, Encoder):
            if depth == len(self.layers):
                self.layers.append(
                    _EncoderLayer(GroupStatistics(f"_statistic_{depth}"))
                )
            self.encoder_sources |= sources.union(operator.also_reads())
            self._encoder_statistics |= statistics
            groups = self.layers[depth].groups
            request_offset = len(groups.requested)
            results = as_tuple(
                operator.encode(groups, *[self._input_name(expr) for expr in exprs])
            )
            depth, statistics = depth + 1, frozenset(groups.requested[request_offset:])
        else:
            results = as_tuple(operator(*[expr.column() for expr in exprs]))
        if not all(isinstance(result, Column) for result in results):
            raise TypeError(f"{operator!r} must return Columns")
        return tuple(
            _TrackedExpression(result, depth, sources, statistics) for result in results
        )

    def _input_name(self, expr: _TrackedExpression) -> str:
        """Return the input column name for `expr`, registering it in the earliest layer that can compute it."""
        if expr not in self._input_names:
            self._input_names[expr] = f"_input_{len(self._input_names)}"
            self.layers[expr.depth].inputs[self._input_names[expr]] = expr.column()
        return self._input_names[expr]

    @staticmethod
    def _output(name: str, expr: _TrackedExpression, categorical: bool) -> str | Column:
        if categorical:
            return expr.column().alias(name, metadata={"categorical": True})
        is_passthrough = isinstance(expr.expression, str) and expr.expression == name
        return name if is_passthrough else expr.column().alias(name)
