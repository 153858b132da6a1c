"""Feature descriptors, which declare input columns, the operators to apply and the output column names."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from typing import Any, Literal, get_args

from pyspark.sql import Column

from riskloom.operators.groups import GroupStatistics

Flag = Literal["out", "back", "both"]


class Encoder(ABC):
    """Base class for operators whose output depends on other rows. Subclass it to add a custom encoder.

    An encoder triggers no Spark jobs. It requests statistics from `groups` and returns an expression over them, so it
    shares scans with all other encoders, tolerates hot keys, and can be saved and applied to new data.
    """

    def also_reads(self) -> Sequence[str]:
        """Return the source columns the statistics require in addition to the operator's inputs and the row key."""
        return ()

    @abstractmethod
    def encode(
        self, groups: GroupStatistics, *columns: str
    ) -> Column | tuple[Column, ...]:
        """Build the output expressions from the names of the operator's input columns."""


Operator = Encoder | Callable[..., Column | tuple[Column, ...]]


@dataclass(frozen=True)
class Feature:
    """A single transformation step in a feature table definition.

    sources:     the input columns.
    operators:   applied in order, each to all outputs of the previous one; if empty, the sources pass through.
                 An operator is an `Encoder` or any function that maps Columns to one or more Columns.
    into:        the output column names; defaults to the source names.
    cast:        the SQL type to cast the outputs to.
    flag:        'out' includes the outputs in the result, 'back' exposes them to later descriptors (shadowing any
                 column with the same name), and 'both' does both.
    categorical: marks the outputs as unordered categorical features for the model.
    """

    sources: str | Sequence[str]
    operators: Operator | Sequence[Operator] = ()
    into: str | Sequence[str] | None = None
    cast: str | None = None
    flag: Flag = "out"
    categorical: bool = False

    def __post_init__(self) -> None:
        object.__setattr__(self, "sources", as_tuple(self.sources))
        object.__setattr__(self, "operators", as_tuple(self.operators))
        object.__setattr__(
            self, "into", self.sources if self.into is None else as_tuple(self.into)
        )
        if self.flag not in get_args(Flag):
            raise ValueError(
                f"{self.title}: flag must be one of {get_args(Flag)}, not {self.flag!r}"
            )
        for operator in self.operators:
            if not isinstance(operator, Encoder) and (
                isinstance(operator, type) or not callable(operator)
            ):
                raise TypeError(
                    f"{self.title}: {operator!r} is neither a function of columns nor an Encoder instance"
                )

    @property
    def title(self) -> str:
        """The display name used in error messages."""
        return f"feature {', '.join(self.into)}"


def as_tuple(items: Any) -> tuple[Any, ...]:
    """Normalize a single item, list or tuple to a tuple."""
    return tuple(items) if isinstance(items, (list, tuple)) else (items,)


def each(
    columns: Iterable[str],
    operators: Operator | Sequence[Operator],
    into: str = "{}",
    **options: Any,
) -> list[Feature]:
    """Create one feature per column using the same operators. `into` is the output name template."""
    return [
        Feature(column, operators, into.format(column), **options) for column in columns
    ]


def group_features(
    targets: Sequence[str],
    keys: Sequence[str],
    statistics: Mapping[str, Operator | Sequence[Operator]],
    into: str = "{target}_{key}_{statistic}",
) -> list[Feature]:
    """Create one feature per statistic, grouping key and target column. The operators receive `(target, key)`."""
    return [
        Feature(
            (target, key),
            operators,
            into.format(target=target, key=key, statistic=statistic),
        )
        for statistic, operators in statistics.items()
        for key in keys
        for target in targets
    ]
