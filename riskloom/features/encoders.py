"""Built-in encoders.

A null value or grouping key yields null. To treat null as a value, apply `fill_nulls` or `combine` before the encoder.

`scope` selects the rows an encoder is fitted on: 'all' rows, 'train' rows only, or each 'split' separately.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Literal, get_args

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, get, lit, try_divide, when, zeroifnull

from riskloom.features.descriptors import Encoder
from riskloom.operators.groups import GroupStatistics
from riskloom.operators.order_statistics import equal_frequency_thresholds, median
from riskloom.schema import ID, LABEL, SPLIT, TRAIN, quoted

Scope = Literal["all", "train", "split"]

IS_TRAIN_SQL = f"{SPLIT} = '{TRAIN}'"

# Merging partial variances can introduce floating-point error, so detect constant groups by comparing min and max.
_AGGREGATES = {
    "count": "count({0})",
    "sum": "sum({0})",
    "mean": "avg({0})",
    "min": "min({0})",
    "max": "max({0})",
    "std": "stddev_samp({0}) * int(min({0}) < max({0}))",
    "var": "var_samp({0}) * int(min({0}) < max({0}))",
}
_STATISTIC_NAMES = (*_AGGREGATES, "nunique", "median")


def train_label_sql(label: str = LABEL) -> str:
    """Return a SQL expression that yields the label for training rows and null otherwise."""
    return f"if({IS_TRAIN_SQL}, {quoted(label)}, NULL)"


def null_if_any_null(columns: Sequence[str], result: Column) -> Column:
    """Return `result` where all `columns` are non-null, and null otherwise."""
    if not columns:
        return result
    return when(
        expr(" AND ".join(f"{quoted(column)} IS NOT NULL" for column in columns)),
        result,
    )


@dataclass(frozen=True, kw_only=True)
class _ScopedEncoder(Encoder):
    scope: Scope = "all"

    def __post_init__(self) -> None:
        if self.scope not in get_args(Scope):
            raise ValueError(
                f"scope must be one of {get_args(Scope)}, not {self.scope!r}"
            )

    def also_reads(self) -> Sequence[str]:
        return () if self.scope == "all" else (SPLIT,)

    def _keys(self, *keys: str) -> list[str]:
        return [SPLIT, *keys] if self.scope == "split" else [*keys]

    def _count(self, groups: GroupStatistics, *keys: str) -> Column:
        count_sql = (
            f"nullif(count_if({IS_TRAIN_SQL}), 0)"
            if self.scope == "train"
            else "count(1)"
        )
        return groups.aggregate(self._keys(*keys), count_sql)


@dataclass(frozen=True)
class Frequency(_ScopedEncoder):
    """Encode each value as its row count, using any additional inputs as grouping keys.

    `normalize` divides by the group's row count within the scope, including rows with a null value.
    """

    normalize: bool = False

    def encode(self, groups: GroupStatistics, value: str, *keys: str) -> Column:
        count = self._count(groups, *keys, value)
        return null_if_any_null(
            [value, *keys],
            count / self._count(groups, *keys) if self.normalize else count,
        )


@dataclass(frozen=True)
class LumpRare(_ScopedEncoder):
    """Replace values that occur in fewer than `min_rows` rows with `label`."""

    min_rows: int = 200
    label: str | float = "Others"

    def encode(self, groups: GroupStatistics, value: str) -> Column:
        is_frequent = self._count(groups, value) >= self.min_rows
        return null_if_any_null(
            [value], when(is_frequent, col(value)).otherwise(self.label)
        )


@dataclass(frozen=True)
class LabelCode(_ScopedEncoder):
    """Assign dense, zero-based codes in order of first appearance: train before test, then by ascending `order_by`."""

    order_by: str = ID

    def also_reads(self) -> Sequence[str]:
        return SPLIT, self.order_by

    def encode(self, groups: GroupStatistics, value: str) -> Column:
        first_seen = f"min({quoted(self.order_by)})"
        first_seen_in_train = f"min(if({IS_TRAIN_SQL}, {quoted(self.order_by)}, NULL))"
        train_first_order = f"struct({first_seen_in_train} IS NULL, coalesce({first_seen_in_train}, {first_seen}))"
        return groups.rank(
            self._keys(value),
            first_seen_in_train if self.scope == "train" else train_first_order,
        )

    def __post_init__(self) -> None:
        if self.scope not in ("all", "train"):
            raise ValueError(
                "codes must agree between splits, so scope must be 'all' or 'train'"
            )


@dataclass(frozen=True)
class TargetMean(Encoder):
    """Target-encode each value as its mean training label. A training row's own label is included.

    `smoothing` shrinks the result towards the global mean, which acts as a prior weighted by that many rows.
    """

    label: str = LABEL
    smoothing: float = 0

    def also_reads(self) -> Sequence[str]:
        return SPLIT, self.label

    def encode(self, groups: GroupStatistics, value: str) -> Column:
        label_sql = train_label_sql(self.label)
        if not self.smoothing:
            return null_if_any_null(
                [value], groups.aggregate([value], f"avg({label_sql})")
            )
        label_sum = zeroifnull(groups.aggregate([value], f"sum({label_sql})"))
        label_count = zeroifnull(groups.aggregate([value], f"count({label_sql})"))
        global_mean = groups.aggregate([], f"avg({label_sql})")
        return null_if_any_null(
            [value],
            (label_sum + self.smoothing * global_mean) / (label_count + self.smoothing),
        )


@dataclass(frozen=True)
class OutOfFoldTargetMean(Encoder):
    """Target-encode each value, excluding a training row's own fold (the second input) to prevent target leakage."""

    label: str = LABEL

    def also_reads(self) -> Sequence[str]:
        return SPLIT, self.label

    def encode(self, groups: GroupStatistics, value: str, fold: str) -> Column:
        def aggregate_out_of_fold(agg_name: str) -> Column:
            sql = f"{agg_name}({train_label_sql(self.label)})"
            in_fold = when(expr(IS_TRAIN_SQL), groups.aggregate([value, fold], sql))
            return groups.aggregate([value], sql) - zeroifnull(in_fold)

        return null_if_any_null(
            [value],
            try_divide(aggregate_out_of_fold("sum"), aggregate_out_of_fold("count")),
        )


@dataclass(frozen=True)
class GroupStat(Encoder):
    """Aggregate the first input, grouped by the remaining inputs.

    `statistic` is 'count', 'sum', 'mean', 'min', 'max', 'std', 'var', 'nunique', 'median', or a function from a
    Column to a Spark aggregate. Nulls are ignored unless `missing` provides a fill value.
    """

    statistic: str | Callable[[Column], Column]
    missing: float | None = None

    def __post_init__(self) -> None:
        if not callable(self.statistic) and self.statistic not in _STATISTIC_NAMES:
            raise ValueError(
                f"statistic must be a function or one of {_STATISTIC_NAMES}, not {self.statistic!r}"
            )
        if self.missing is not None and self.statistic in ("nunique", "median"):
            raise ValueError(
                f"{self.statistic} takes no `missing`; put `fill` before it"
            )

    def encode(self, groups: GroupStatistics, value: str, *keys: str) -> Column:
        value_sql = (
            value if self.missing is None else f"coalesce({value}, {self.missing!r})"
        )
        if callable(self.statistic):
            result = groups.aggregate(keys, self.statistic(expr(value_sql)))
        elif self.statistic == "nunique":
            result = groups.distinct_count(keys, value)
        elif self.statistic == "median":
            (result,) = groups.summarize(keys, value, median, ["result"])
        else:
            result = groups.aggregate(
                keys, _AGGREGATES[self.statistic].format(value_sql)
            )
        return null_if_any_null(keys, result)


@dataclass(frozen=True)
class GroupSummary(Encoder):
    """Compute custom statistics over all values in a group; see `GroupStatistics.summarize` for `function`.

    `function` receives a DataFrame of value counts rather than one list per group, so groups can be arbitrarily large.
    """

    function: Callable[[DataFrame], DataFrame]
    results: Sequence[str] = ("result",)

    def encode(
        self, groups: GroupStatistics, value: str, *keys: str
    ) -> tuple[Column, ...]:
        return tuple(
            null_if_any_null(keys, result)
            for result in groups.summarize(keys, value, self.function, self.results)
        )


@dataclass(frozen=True)
class Standardize(Encoder):
    """Compute the z-score within each group, or 0 if the group's standard deviation is below `min_deviation`."""

    min_deviation: float = 1e-3

    def encode(self, groups: GroupStatistics, value: str, *keys: str) -> Column:
        mean, stddev = (
            GroupStat(name).encode(groups, value, *keys) for name in ("mean", "std")
        )
        return when(stddev < self.min_deviation, 0.0).otherwise(
            try_divide(col(value) - mean, stddev)
        )


@dataclass(frozen=True)
class MinMaxScale(Encoder):
    """Scale values to [0, 1] within each group. The result is null if the group's min and max are equal."""

    def encode(self, groups: GroupStatistics, value: str, *keys: str) -> Column:
        group_min, group_max = (
            GroupStat(name).encode(groups, value, *keys) for name in ("min", "max")
        )
        return try_divide(col(value) - group_min, group_max - group_min)


@dataclass(frozen=True)
class EqualCountBucket(Encoder):
    """Assign each value a zero-based, equal-frequency bucket, grouped by the remaining inputs.

    Ties share a bucket. Nulls sort last when the thresholds are computed, but are assigned to bucket 0.
    """

    buckets: int = 8

    def encode(self, groups: GroupStatistics, value: str, *keys: str) -> Column:
        (thresholds,) = groups.summarize(keys, value, self._thresholds, ["result"])
        above_threshold = [
            when(get(thresholds, i) < col(value), 1).otherwise(0)
            for i in range(self.buckets - 1)
        ]
        return null_if_any_null(keys, sum(above_threshold, lit(0)))

    def _thresholds(self, counts: DataFrame) -> DataFrame:
        return equal_frequency_thresholds(counts, self.buckets)
