"""Weighted source mixing that samples whole documents so their sizes add up to each source's budget.

Each source is repeated in full as many times as its target allows. Filling the remainder is a subset-sum problem over
the histogram of document sizes. The solution gives the number of documents of each size that get an extra copy, and a
seeded ordering selects them.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    broadcast,
    col,
    count,
    inline,
    lit,
    regexp_count,
    struct,
    when,
    zeroifnull,
)

from riskloom.llm.grouping import SEED, SeededOrder, seeded_sort_key
from riskloom.operators.frames import create_small_dataframe
from riskloom.operators.lookup import KEY_ROWS, left_join_null_safe
from riskloom.storage import checkpoint_with_metrics, materialize

Source = str | None
Weights = Mapping[Source, float]

MAX_REPEATS = 3

# Weights are specified per source, so source totals are collected to the driver. Exceeding this limit raises an error.
MAX_SOURCES = 1_000_000

# The portion of a budget solved by dynamic programming. Any excess is sampled proportionally across all sizes.
_MAX_KNAPSACK_BUDGET = 2**17


def word_count(text: Column) -> Column:
    """Count words delimited by ASCII whitespace, returning 0 for null."""
    return zeroifnull(regexp_count(text, lit(r"[^\x20\x09-\x0D]+"))).cast("bigint")


def mix_sources(
    df: DataFrame,
    weights: Weights | Callable[[Sequence[Source]], Weights],
    size: Column,
    id_column: str = "doc_id",
    source_column: str = "source",
    budget_share: float = 1.0,
    max_repeats: int = MAX_REPEATS,
    seed: int = SEED,
) -> DataFrame:
    """Compute the number of copies of each row in the mix. The result has the input row as the struct `row`, plus:

    size, source_size: the row's size, in any integer unit, and the total size of its source.
    target:            the source's budget; see `allocate_source_budgets`. The total is `budget_share` of the input size.
    copies, taken:     the number of copies, at most `max_repeats`, and that number times the row's size.

    `weights` maps sources to weights, or is a callable that builds the map from the sources in code point order, null
    last. Sources without a weight contribute nothing. Null is a valid source, and a null size counts as 0. Each row is
    a separate document, even with a null or duplicate id. Sampling depends on the seed and ids, not on partitioning.
    The input is scanned twice. Empty input produces empty output.
    """
    documents = df.select(
        struct("*").alias("row"),
        col(id_column).alias("id"),
        struct(col(source_column).cast("string").alias("name")).alias("source"),
        zeroifnull(size).cast("bigint").alias("size"),
    )
    order = SeededOrder(documents, ["source", "size"], ["id"], seed, bulk="size")
    histogram = order.sizes()

    totals = (
        histogram.groupBy("source.name")
        .agg(F.sum(col("size") * col("n_rows")))
        .take(MAX_SOURCES + 1)
    )
    if len(totals) > MAX_SOURCES:
        raise ValueError(f"a mixture can have at most {MAX_SOURCES} sources")
    source_sizes = dict(sorted(totals, key=lambda row: (row.name is None, row.name)))
    weights = weights(list(source_sizes)) if callable(weights) else weights
    targets = allocate_source_budgets(
        source_sizes,
        weights,
        Fraction(budget_share) * sum(source_sizes.values()),
        max_repeats,
    )
    budgets = create_small_dataframe(
        df.sparkSession,
        [
            (
                {"name": name},
                total,
                float(targets[name]),
                *divmod(round(targets[name]), max(total, 1)),
            )
            for name, total in source_sizes.items()
        ],
        "source struct<name: string>, source_size bigint, target double, repeats bigint, remainder bigint",
    )

    def allocate_remainder(counts: pa.Table) -> pa.Table:
        counts = counts.sort_by("size")
        n_extra = fit_budget(
            counts["size"].to_numpy(),
            counts["n_rows"].to_numpy(),
            counts["remainder"][0].as_py(),
            seed,
        )
        return counts.append_column("n_extra", pa.array(n_extra))

    # One task handles all of a source's distinct sizes. A source of n words has fewer than sqrt(2n) of them.
    budgeted = histogram.join(broadcast(budgets), "source")
    schema = ", ".join(
        f"{name} {dtype}" for name, dtype in [*budgeted.dtypes, ("n_extra", "bigint")]
    )
    ranked = order.ranked(
        budgeted.groupBy("source").applyInArrow(allocate_remainder, schema)
    )
    copies = col("repeats") + (col("rank") < col("n_extra")).cast("bigint")
    sampled_size = (copies * col("size")).alias("taken")
    return ranked.select(
        "row",
        "size",
        "source_size",
        "target",
        copies.cast("int").alias("copies"),
        sampled_size,
    )


def expand_mix(mix: DataFrame) -> DataFrame:
    """Expand the output of `mix_sources` into the original rows, each repeated `copies` times."""
    return mix.select(inline(array_repeat("row", col("copies"))))


def mix_documents(
    df: DataFrame,
    weights: Weights | Callable[[Sequence[Source]], Weights],
    size: Column,
    id_column: str = "doc_id",
    source_column: str = "source",
    budget_share: float = 1.0,
    max_repeats: int = MAX_REPEATS,
    seed: int = SEED,
) -> DataFrame:
    """Compute `expand_mix(mix_sources(...))` for rows too large to shuffle. Edge cases are handled identically.

    The mix is computed from ids and sizes only. Within each (source, size) group it prefers the lowest seeded sort keys,
    so one threshold per group captures the selection and can be applied map-side. The thresholds are broadcast if
    their measured size allows it. Full rows are ranked only if a threshold falls between rows with the same id, since
    their sort keys are equal.
    """
    documents = df.select(
        struct("*").alias("row"),
        col(id_column).alias("id"),
        col(source_column).cast("string").alias("source"),
        zeroifnull(size).cast("bigint").alias("size"),
    )

    def compute_mix(input_df: DataFrame) -> DataFrame:
        return mix_sources(
            input_df,
            weights,
            col("size"),
            "id",
            "source",
            budget_share,
            max_repeats,
            seed,
        )

    selection = struct("copies", seeded_sort_key(["row.id"], seed).alias("draw"))
    size_groups = compute_mix(materialize(documents.drop("row"))).groupBy(
        struct("row.source", "size").alias("size_class")
    )
    thresholds, metrics = checkpoint_with_metrics(
        size_groups.agg(
            F.max(selection).alias("below"),
            F.min(selection).alias("above"),
            count("*").alias(KEY_ROWS),
        ),
        divided_ids="count_if(below.copies > above.copies AND below.draw = above.draw)",
    )
    if metrics["divided_ids"]:
        return expand_mix(compute_mix(documents).select("row.row", "copies"))

    keyed = documents.withColumn("size_class", struct("source", "size"))
    joined = left_join_null_safe(keyed, thresholds, "size_class", ["id"])
    row_selection = when(
        seeded_sort_key(["id"], seed) <= col("below.draw"), col("below")
    ).otherwise(col("above"))
    return expand_mix(joined.withColumn("copies", row_selection["copies"]))


def allocate_source_budgets(
    sizes: Mapping[Source, int], weights: Weights, budget: Fraction, max_repeats: int
) -> dict[Source, Fraction]:
    """Allocate the budget by weight, capping each source at `max_repeats` times its size and redistributing the excess."""
    if any(weight < 0 for weight in weights.values()):
        raise ValueError("weights must not be negative")
    positive_weights = {
        name: Fraction(weights[name]) for name in sizes if weights.get(name)
    }
    remaining_weight = sum(positive_weights.values())
    targets = dict.fromkeys(sizes, Fraction(0))
    for name in sorted(
        positive_weights, key=lambda name: sizes[name] / positive_weights[name]
    ):
        targets[name] = min(
            budget * positive_weights[name] / remaining_weight,
            Fraction(max_repeats * sizes[name]),
        )
        budget -= targets[name]
        remaining_weight -= positive_weights[name]
    return targets


def fit_budget(
    sizes: np.ndarray, counts: np.ndarray, budget: int, seed: int = SEED
) -> np.ndarray:
    """Return how many documents of each size (sorted ascending) to select so their total is closest to the budget.

    Most of a large budget is filled with the same fraction of every size, carrying each rounding error over to the next
    smaller size, which preserves the size distribution. The remainder is solved as a bounded knapsack problem.
    """
    n_selected = np.zeros_like(counts)
    if budget > _MAX_KNAPSACK_BUDGET:
        fraction = (budget - _MAX_KNAPSACK_BUDGET) / int(sizes @ counts)
        carry = 0.0
        for size_index in np.flatnonzero(sizes)[::-1]:
            carry += fraction * sizes[size_index] * counts[size_index]
            n_selected[size_index] = min(counts[size_index], carry // sizes[size_index])
            carry -= n_selected[size_index] * sizes[size_index]
    return n_selected + _solve_bounded_knapsack(
        sizes, counts - n_selected, budget - int(sizes @ n_selected), seed
    )


def _solve_bounded_knapsack(
    sizes: np.ndarray, counts: np.ndarray, budget: int, seed: int
) -> np.ndarray:
    """Solve the bounded knapsack by binary splitting: bundles of 1, 2, 4, ... same-size documents become 0/1 items.

    Sums above twice the budget are worse than selecting nothing, so they are skipped. Bundles are tried in a seeded
    random order so that stopping at the first exact match does not bias towards any size. Ties go to the smaller sum.
    """
    max_sum = 2 * budget
    bundles = []
    for size_index in np.flatnonzero(sizes):
        remaining = min(counts[size_index], max_sum // sizes[size_index])
        n_documents = 1
        while remaining > 0:
            bundles.append((size_index, min(n_documents, remaining)))
            remaining = remaining - n_documents
            n_documents = 2 * n_documents
    bundles = [
        bundles[bundle_index]
        for bundle_index in np.random.default_rng(seed).permutation(len(bundles))
    ]

    is_reachable = np.arange(max_sum + 1) == 0
    last_bundle = np.zeros(max_sum + 1, np.int32)
    for bundle_index, (size_index, n_documents) in enumerate(bundles):
        if is_reachable[budget]:
            break
        weight = sizes[size_index] * n_documents
        new_sums = weight + np.flatnonzero(
            is_reachable[:-weight] & ~is_reachable[weight:]
        )
        is_reachable[new_sums], last_bundle[new_sums] = True, bundle_index

    sums = np.flatnonzero(is_reachable)
    total = sums[np.abs(sums - budget).argmin()]
    n_selected = np.zeros_like(counts)
    while total:
        size_index, n_documents = bundles[last_bundle[total]]
        n_selected[size_index] += n_documents
        total -= sizes[size_index] * n_documents
    return n_selected
