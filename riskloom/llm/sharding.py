"""Co-locate linked documents in equal-sized shards using balanced label propagation (Ugander and Backstrom, 2013).

Linked documents start in random shards. Each pass joins them to their neighbours' labels and proposes a move to the
shard with the most neighbours. A quota for each pair of shards accepts as many moves as capacity allows. Unlinked
documents do not affect the edge cut, so they are assigned last to fill the remaining capacity.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    desc,
    expr,
    get,
    lit,
    size,
    struct,
    when,
    xxhash64,
)

from riskloom.llm.grouping import (
    SEED,
    SeededOrder,
    deduplicate_by_id,
    salted_join,
    add_unique_row_ids,
)
from riskloom.operators.running import with_row_number
from riskloom.storage import checkpoint, checkpoint_with_count, checkpoint_with_metrics

# Bounds the shard-by-shard quota matrix, which is collected to the driver and broadcast.
MAX_SHARDS = 2048


class _Graph(NamedTuple):
    """A symmetric edge list (`node`, `neighbour`) and its degree table (`node`, `degree`, `is_known`)."""

    edges: DataFrame
    n_edges: int
    degrees: DataFrame
    n_nodes: int


def build_equal_value_edges(df: DataFrame, id_column: str, value: Column) -> DataFrame:
    """Link each row to the smallest id with the same value, giving n - 1 edges per group of n. Nulls are ignored."""
    keyed, n_rows = checkpoint_with_count(
        df.select(F.col(id_column).alias("node"), value.alias("value")).dropna()
    )
    groups = (
        keyed.groupBy("value")
        .agg(F.min("node").alias("neighbour"), F.count("*").alias("n"))
        .filter("n > 1")
    )
    members = salted_join(keyed, checkpoint(groups), "value", "n", n_rows, "node")
    return members.filter("node != neighbour").select("node", "neighbour")


def assign_shards(
    df: DataFrame,
    edges: DataFrame,
    n_shards: int,
    id_column: str = "doc_id",
    max_passes: int = 10,
    seed: int = SEED,
) -> DataFrame:
    """Assign each row a `shard` and a contiguous, zero-based `slot` within it. Shard sizes differ by at most one row.

    `edges` has two id columns and is undirected. Duplicate edges, self-loops and unknown or null ids are ignored.
    Groups larger than a shard are split. Propagation stops after two consecutive passes without a move, or after
    `max_passes`. The result is deterministic for a given seed and ids, regardless of partitioning.

    Every row gets its own slot, even if its id is null or duplicated. Edges apply only to the row with the smallest
    hash for each id. Existing `shard` and `slot` columns are overwritten. Empty input produces empty output.
    """
    if not 1 <= n_shards <= MAX_SHARDS:
        raise ValueError(f"n_shards must be from 1 to {MAX_SHARDS}")
    documents = df.drop("shard", "slot").select(
        F.col(id_column).alias("node"), struct("*").alias("row")
    )
    documents, n_rows = add_unique_row_ids(
        documents.withColumn("version", xxhash64(F.col("row").cast("string"))), "serial"
    )
    capacity = _balanced_shard_sizes(n_rows, n_shards)

    nodes = checkpoint(
        deduplicate_by_id(documents.drop("row"), "node", "version", "serial").drop(
            "version"
        )
    )
    labels, load = _propagate_labels(
        _build_graph(edges, nodes.select("node")), capacity, max_passes, seed
    )
    assignments = nodes.join(labels.hint("merge"), "node").select("serial", "shard")
    labelled = (
        documents.join(assignments.hint("merge"), "serial", "left")
        .drop("serial")
        .fillna({"shard": -1})
    )
    ranked = SeededOrder(
        checkpoint(labelled), ["shard"], ["node", "version"], seed
    ).ranked()

    # Assign unlinked documents in rank order, filling each shard's remaining capacity in turn.
    cumulative_free_slots = lit(np.cumsum(capacity - load).tolist()).cast(
        "array<bigint>"
    )
    fallback_shard = size(
        F.filter(cumulative_free_slots, lambda end: end <= F.col("rank"))
    )
    slot_offsets = lit((capacity - np.cumsum(capacity - load)).tolist()).cast(
        "array<bigint>"
    )
    is_linked = F.col("shard") >= 0
    return ranked.select(
        "row.*",
        when(is_linked, F.col("shard"))
        .otherwise(fallback_shard)
        .cast("int")
        .alias("shard"),
        (
            F.col("rank")
            + when(is_linked, 0).otherwise(get(slot_offsets, fallback_shard))
        ).alias("slot"),
    )


def compute_move_quotas(
    proposal_counts: np.ndarray, free_capacity: np.ndarray
) -> np.ndarray:
    """Return the number of proposed moves to allow, indexed by source and target shard.

    A shard's inflow is limited to its free capacity plus its outflow. Excess inflow is reduced proportionally across
    source shards. This may overfill those shards in turn, so it repeats until every shard is within capacity.
    """
    quotas = proposal_counts.copy()
    while (excess := quotas.sum(axis=0) - quotas.sum(axis=1) - free_capacity).max() > 0:
        for shard in np.flatnonzero(excess > 0):
            cum_inflow = np.cumsum(quotas[:, shard]).astype(object)
            quotas[:, shard] = np.diff(
                cum_inflow * (cum_inflow[-1] - int(excess[shard])) // cum_inflow[-1],
                prepend=0,
            )
    return quotas


def _balanced_shard_sizes(total: int, n_shards: int) -> np.ndarray:
    return total // n_shards + (np.arange(n_shards) < total % n_shards)


def _build_graph(raw_edges: DataFrame, nodes: DataFrame) -> _Graph:
    """Build an undirected graph from the edges whose endpoints are both in `nodes`."""
    pairs = raw_edges.toDF("node", "neighbour").filter("node != neighbour")
    edges = pairs.selectExpr(
        "stack(2, node, neighbour, neighbour, node) AS (node, neighbour)"
    ).distinct()
    known_nodes = nodes.withColumn("is_known", lit(True)).hint("merge")
    while True:
        edges, n_edges = checkpoint_with_count(edges)
        degrees = (
            edges.groupBy("node")
            .agg(F.count("*").alias("degree"))
            .join(known_nodes, "node", "left")
        )
        degrees, metrics = checkpoint_with_metrics(
            degrees, n_nodes="count(1)", n_known="count(is_known)"
        )
        if metrics["n_known"] == metrics["n_nodes"]:
            return _Graph(edges, n_edges, degrees, metrics["n_nodes"])
        for _ in ("one end", "the other"):
            edges = salted_join(
                edges,
                degrees.filter("is_known"),
                "node",
                "degree",
                n_edges,
                "neighbour",
            )
            edges = edges.selectExpr("neighbour AS node", "node AS neighbour")


def _propagate_labels(
    graph: _Graph, capacity: np.ndarray, max_passes: int, seed: int
) -> tuple[DataFrame, np.ndarray]:
    """Return the `shard` of every linked `node` and the number of linked nodes per shard."""
    n_shards = len(capacity)
    ranked = SeededOrder(graph.degrees, ["is_known"], ["node"], seed).ranked()
    labels = checkpoint(
        ranked.select(
            "node", "degree", (F.col("rank") % n_shards).cast("int").alias("shard")
        )
    )
    load = _balanced_shard_sizes(graph.n_nodes, n_shards)

    # Alternate between followers and leaders, since neighbours that move simultaneously would just swap shards.
    move_followers, proposals = True, None
    for _ in range(max_passes):
        is_retry = proposals is not None
        proposals = (
            proposals if is_retry else checkpoint(_propose_moves(graph, labels, seed))
        )
        moves = proposals.filter(F.col("follows") == move_followers)
        move_followers = not move_followers
        proposal_counts = np.zeros((n_shards, n_shards), np.int64)
        source, target, count = (
            col.to_numpy()
            for col in moves.groupBy("shard", "target").count().toArrow().columns
        )
        proposal_counts[source, target] = count
        quotas = compute_move_quotas(proposal_counts, capacity - load)
        if quotas.any():
            joined = labels.join(
                _accept_moves(moves, proposal_counts, quotas).hint("merge"),
                "node",
                "left",
            )
            labels = checkpoint(
                joined.selectExpr("node", "degree", "coalesce(target, shard) AS shard")
            )
            proposals = None
            load += quotas.sum(axis=0) - quotas.sum(axis=1)
        elif is_retry:
            break
    return labels, load


def _propose_moves(graph: _Graph, labels: DataFrame, seed: int) -> DataFrame:
    """Return nodes with more neighbours in a `target` shard than in their own, with the difference as `gain`.

    Nodes are prioritised by degree, then by a seeded hash. Ties between shards go to the one containing the
    highest-priority neighbour, the `leader`. `follows` is true if the leader has a higher priority than the node.
    """
    priority = struct("degree", xxhash64(lit(seed), "node").alias("draw")).alias(
        "standing"
    )
    messages = salted_join(
        graph.edges, labels, "node", "degree", graph.n_edges, "neighbour"
    ).select("*", priority)
    votes = messages.groupBy(
        F.col("neighbour").alias("node"), F.col("shard").alias("target")
    ).agg(F.count("*").alias("votes"), F.max("standing").alias("leader"))
    vote_summary = (
        votes.join(labels.select("node", "shard", priority).hint("merge"), "node")
        .groupBy("node", "shard", "standing")
        .agg(
            expr("max(struct(votes, leader, target)) AS best"),
            expr("sum(if(target = shard, votes, 0)) AS home"),
        )
    )
    return vote_summary.filter("best.votes > home").selectExpr(
        "node",
        "shard",
        "best.target",
        "best.leader",
        "best.votes - home AS gain",
        "best.leader > standing AS follows",
    )


def _accept_moves(
    moves: DataFrame, proposal_counts: np.ndarray, quotas: np.ndarray
) -> DataFrame:
    """Select moves within the quotas, preferring the largest gain, then moves to small groups that can stay intact."""
    pairs = quotas.nonzero()
    limits = pa.table(
        [*pairs, quotas[pairs], (quotas < proposal_counts)[pairs]],
        ["shard", "target", "quota", "is_scarce"],
    )
    moves = moves.join(
        broadcast(moves.sparkSession.createDataFrame(limits)), ["shard", "target"]
    )
    order_by = [desc("gain"), "leader", "node"]
    n_competing = int(proposal_counts[(quotas > 0) & (quotas < proposal_counts)].sum())
    ranked_moves = with_row_number(
        moves.filter("is_scarce"), ["shard", "target"], order_by, "place", n_competing
    )
    accepted_moves = ranked_moves.filter("place < quota").select("node", "target")
    return accepted_moves.union(moves.filter("NOT is_scarce").select("node", "target"))
