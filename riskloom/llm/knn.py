"""Exact top-k inner product search, implemented as a Voronoi kNN join (based on Lu et al., 2012).

An extra coordinate maps the data onto a unit sphere, where a larger inner product means a smaller distance (Bachrach
et al., 2014). Queries and data are partitioned into cells by nearest pivot. Per-cell statistics bound the distance to
each query's k-th neighbour, which determines the candidate data rows. Query cells are combined into groups, each
group receives only its candidates, and each task searches one query block against one data block.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    forall,
    lit,
    pmod,
    sequence,
    size,
    sqrt,
    when,
    xxhash64,
)

from riskloom.llm.grouping import seeded_sample
from riskloom.operators.frames import create_small_dataframe
from riskloom.storage import materialize

MAX_PIVOTS = 2048

_SAMPLES_PER_PIVOT = 16
_KMEANS_ITERATIONS = 5
_SCORES_PER_BATCH = 2**21

# Distance errors on the unit sphere are far below this, so rounding never prunes a neighbour or a tie.
_TOLERANCE = 1e-6


class RoutingPlan(NamedTuple):
    """Plan for routing rows to groups and blocks. All array dimensions are bounded by the number of pivots.

    group_of_cell: the group that each cell's queries are assigned to.
    reach:         per cell and group, the minimum distance from its pivot at which a data row is sent to the group.
    query_blocks, data_blocks: the number of query blocks and data blocks in each group.
    """

    group_of_cell: np.ndarray
    reach: np.ndarray
    query_blocks: np.ndarray
    data_blocks: np.ndarray


def top_k_neighbours(
    queries: DataFrame,
    data: DataFrame,
    k: int = 10,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    exclude_own_id: bool = True,
    n_pivots: int | None = None,
    queries_per_block: int = 16_384,
    rows_per_block: int = 16_384,
) -> DataFrame:
    """Return each query's top k data rows by inner product as `query_id`, one-based `rank`, the id, and `score`.

    Both inputs need an integer id and a vector. The score is an exact bigint if both have integer vectors, and a
    double otherwise. Ties go to the smaller id, and a query gets fewer than k rows if fewer are available. With
    `exclude_own_id`, a query never matches the row with its own id. `n_pivots` defaults to the square root of the data
    row count, with 16 rows sampled per pivot. Pivots and block sizes affect performance but never the result.

    Rows with a null id, a null vector, or a null or non-finite component are dropped. Rows are deduplicated by id,
    keeping the smallest vector. Shorter vectors are zero-padded. Other columns are ignored.
    """
    spark = data.sparkSession
    queries, data = (
        _select_valid_vectors(df, id_column, vector_column) for df in (queries, data)
    )
    is_integral = all(df.dtypes[1][1].endswith("int>") for df in (queries, data))
    score_type = "bigint" if is_integral else "double"
    combined = data.withColumn("is_query", lit(False)).union(
        queries.withColumn("is_query", lit(True))
    )
    combined = materialize(
        combined.groupBy("is_query", "id").agg(F.min("vector").alias("vector"))
    )

    norm = sqrt(
        aggregate("vector", lit(0.0), lambda acc, x: acc + x.cast("double") * x)
    )
    side_stats = (
        combined.groupBy("is_query")
        .agg(count("*"), F.max(size("vector")), F.max(norm))
        .collect()
    )
    if len(side_stats) < 2 or k < 1:
        return create_small_dataframe(
            spark, [], f"query_id bigint, rank int, id bigint, score {score_type}"
        ).toDF("query_id", "rank", id_column, "score")
    (_, n_data, data_width, max_norm), (_, _, query_width, _) = sorted(side_stats)
    bounds = _VectorBounds(max(data_width, query_width), max_norm or 1.0)

    n_pivots = min(n_pivots or math.isqrt(n_data), n_data, MAX_PIVOTS)
    pivots = _choose_pivots(combined.filter("NOT is_query"), n_data, n_pivots, bounds)
    assigned = materialize(
        combined.select("*", _assign_cell(pivots, bounds).alias("at")).select(
            *combined.columns, "at.*"
        )
    )
    summaries = _summaries(assigned, k + exclude_own_id)
    routes = plan_routes(
        pivots, summaries, k + exclude_own_id, queries_per_block, rows_per_block
    )

    def search(block: pa.Table) -> pa.Table:
        return _search_block(block, bounds.width, k, exclude_own_id, is_integral)

    blocks = replicate_to_blocks(assigned, routes).groupBy(
        "group", "query_block", "data_block"
    )
    candidates = blocks.applyInArrow(
        search, f"query_id bigint, id bigint, score {score_type}"
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "id")
    )
    ranked = candidates.select(
        "query_id", rank.alias("rank"), col("id").alias(id_column), "score"
    )
    return ranked.filter(col("rank") <= k)


def plan_routes(
    pivots: np.ndarray,
    summaries: pa.Table,
    k: int,
    queries_per_block: int,
    rows_per_block: int,
) -> RoutingPlan:
    """Use the cell summaries to determine which data rows each query group needs.

    A query lies within its cell's radius of its pivot, and the summaries list data rows at known distances from their
    pivots. By the triangle inequality, this gives an upper bound on the k-th neighbour distance for every query in the
    cell. Data rows too close to their own pivot to fall within that bound are pruned.
    """
    queries = summaries.filter(summaries["is_query"])
    data = summaries.filter(pc.invert(summaries["is_query"]))
    query_cells = queries["cell"].to_numpy()
    data_cells = data["cell"].to_numpy()
    dists = _pairwise_distances(pivots, pivots)
    innermost = data["innermost"].combine_chunks()
    candidate_cells = data_cells[innermost.value_parent_indices()]
    candidate_dists = innermost.flatten().to_numpy()

    groups = _group_cells(
        dists[np.ix_(query_cells, query_cells)],
        queries["n_rows"].to_numpy(),
        queries_per_block,
    )
    thresholds = np.full((len(pivots), groups.max() + 1), np.inf)
    for cell, radius, group in zip(
        query_cells, queries["radius"].to_numpy(), groups, strict=True
    ):
        upper_bounds = np.sort(radius + dists[cell, candidate_cells] + candidate_dists)
        kth_bound = upper_bounds[k - 1] if len(upper_bounds) >= k else np.inf
        thresholds[:, group] = np.minimum(
            thresholds[:, group], dists[cell] - radius - kth_bound - _TOLERANCE
        )

    group_of_cell = np.full(len(pivots), -1)
    group_of_cell[query_cells] = groups
    n_queries = np.bincount(groups, queries["n_rows"].to_numpy())
    n_data = data["n_rows"].to_numpy() @ (
        data["radius"].to_numpy()[:, None] >= thresholds[data_cells]
    )
    block_counts = np.ceil(
        [n_queries / queries_per_block, n_data / rows_per_block]
    ).astype(np.int64)
    return RoutingPlan(group_of_cell, thresholds, *block_counts)


def replicate_to_blocks(assigned: DataFrame, routes: RoutingPlan) -> DataFrame:
    """Replicate each row to every task that needs it.

    Within each group, a row is hashed by id to one block on its own side and paired with every block on the other.
    """

    @arrow_udf("array<bigint>")
    def get_target_groups(
        is_query: pa.Array, cells: pa.Array, distances: pa.Array
    ) -> pa.Array:
        query_mask, cell, distance = (
            column.to_numpy(zero_copy_only=False)
            for column in (is_query, cells, distances)
        )
        is_needed = np.zeros((len(cell), routes.reach.shape[1]), bool)
        for group, threshold in enumerate(routes.reach.T):
            is_needed[:, group] = np.where(
                query_mask,
                routes.group_of_cell[cell] == group,
                distance >= threshold[cell],
            )
        offsets = np.concatenate([[0], np.cumsum(is_needed.sum(axis=1))])
        return pa.ListArray.from_arrays(
            pa.array(offsets, pa.int32()), is_needed.nonzero()[1].copy()
        )

    def explode_block_ids(is_own_side: Column, count_column: str) -> Column:
        own_block = array(pmod(xxhash64("id"), col(count_column)))
        return explode(
            when(is_own_side, own_block).otherwise(
                sequence(lit(0), col(count_column) - 1)
            )
        )

    sizes = enumerate(
        zip(routes.query_blocks.tolist(), routes.data_blocks.tolist(), strict=True)
    )
    schema = "group bigint, query_blocks bigint, data_blocks bigint"
    layout = create_small_dataframe(
        assigned.sparkSession, [(group, *counts) for group, counts in sizes], schema
    )
    return (
        assigned.withColumn(
            "group", explode(get_target_groups("is_query", "cell", "distance"))
        )
        .join(broadcast(layout), "group")
        .withColumn("query_block", explode_block_ids(col("is_query"), "query_blocks"))
        .withColumn("data_block", explode_block_ids(~col("is_query"), "data_blocks"))
        .drop("cell", "distance", "query_blocks", "data_blocks")
    )


def is_finite_vector(vector: Column) -> Column:
    """Return whether the vector is non-null and has no null, NaN or infinite components."""
    return coalesce(
        forall(vector, lambda x: F.abs(x.cast("double")) < math.inf), lit(False)
    )


class _VectorBounds(NamedTuple):
    """The maximum vector dimension (`width`) and the maximum norm of the data vectors (`radius`)."""

    width: int
    radius: float

    def lift(self, vectors: pa.Array, is_query: np.ndarray) -> np.ndarray:
        """Map vectors onto the unit sphere.

        Data vectors are scaled and gain a coordinate that makes their norm 1. Queries are normalized, which preserves
        their neighbour ranking.
        """
        points = _to_matrix(vectors, self.width, np.float64)
        norms = np.linalg.norm(points, axis=1)
        scale = np.where(is_query, np.where(norms > 0, norms, 1), self.radius)
        extra_coord = np.where(
            is_query, 0, np.sqrt(np.maximum(1 - (norms / scale) ** 2, 0))
        )
        return np.column_stack([points / scale[:, None], extra_coord])


def _select_valid_vectors(
    df: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    vectors = df.select(
        col(id_column).cast("bigint").alias("id"), col(vector_column).alias("vector")
    )
    return vectors.filter(col("id").isNotNull() & is_finite_vector(col("vector")))


def _choose_pivots(
    data: DataFrame, n_data: int, n_pivots: int, bounds: _VectorBounds
) -> np.ndarray:
    """Return the centroids from a few k-means iterations on a seeded sample."""
    sample = seeded_sample(data, _SAMPLES_PER_PIVOT * n_pivots, n_data).toArrow()
    points = bounds.lift(sample["vector"].combine_chunks(), np.zeros(len(sample), bool))
    pivots = points[:n_pivots]
    for _ in range(_KMEANS_ITERATIONS):
        _, cell, counts = np.unique(
            _find_nearest_pivots(points, pivots)[0],
            return_inverse=True,
            return_counts=True,
        )
        pivots = (
            np.column_stack([np.bincount(cell, axis) for axis in points.T])
            / counts[:, None]
        )
    return pivots


def _assign_cell(pivots: np.ndarray, bounds: _VectorBounds) -> Column:
    @arrow_udf("cell bigint, distance double")
    def find_nearest_pivot(vectors: pa.Array, is_query: pa.Array) -> pa.Array:
        points = bounds.lift(vectors, is_query.to_numpy(zero_copy_only=False))
        return pa.StructArray.from_arrays(
            _find_nearest_pivots(points, pivots), ["cell", "distance"]
        )

    return find_nearest_pivot("vector", "is_query")


def _summaries(assigned: DataFrame, k: int) -> pa.Table:
    """Compute `n_rows`, `radius` and the k smallest distances to the pivot (`innermost`) for each side and cell."""
    cell_key = ["is_query", "cell"]
    cell_stats = assigned.groupBy(*cell_key).agg(
        count("*").alias("n_rows"), F.max("distance").alias("radius")
    )
    row_number = F.row_number().over(Window.partitionBy(*cell_key).orderBy("distance"))
    innermost = assigned.select(
        *cell_key, "distance", row_number.alias("place")
    ).filter(col("place") <= k)
    innermost = innermost.groupBy(*cell_key).agg(
        collect_list("distance").alias("innermost")
    )
    return cell_stats.join(innermost, cell_key).toArrow().sort_by("cell")


def _group_cells(
    distances: np.ndarray, n_queries: np.ndarray, queries_per_block: int
) -> np.ndarray:
    """Group nearby cells by greedily visiting the nearest unassigned one, starting a new group when a block is full."""
    groups = np.full(len(distances), -1)
    cell = group = load = 0
    for _ in groups:
        if load and load + n_queries[cell] > queries_per_block:
            group, load = group + 1, 0
        groups[cell], load = group, load + n_queries[cell]
        cell = np.where(groups < 0, distances[cell], np.inf).argmin()
    return groups


def _search_block(
    block: pa.Table, width: int, k: int, exclude_own_id: bool, is_integral: bool
) -> pa.Table:
    """Return the highest-scoring data rows for each query in a block."""
    queries = block.filter(block["is_query"])
    data = block.filter(pc.invert(block["is_query"])).sort_by("id")
    vectors = [side["vector"].combine_chunks() for side in (queries, data)]
    left, right = (_to_matrix(side, width, np.float64) for side in vectors)
    # float64 multiplication is much faster than int64, but is only exact for integers up to 2^53.
    if (
        is_integral
        and np.abs(left).sum(axis=1).max(initial=0) * np.abs(right).max(initial=0)
        >= 2**53
    ):
        left, right = (_to_matrix(side, width, np.int64) for side in vectors)

    candidates = [(np.empty(0, np.int64),) * 3]
    n_candidates = min(k + exclude_own_id, len(right))
    for batch in _iter_row_slices(len(left) if n_candidates else 0, len(right)):
        scores = left[batch] @ right.T
        cutoff = np.partition(scores, -n_candidates, axis=1)[:, [-n_candidates]]
        is_above = scores > cutoff
        is_tied = scores == cutoff
        max_ties = n_candidates - is_above.sum(axis=1, keepdims=True)
        query, row = np.nonzero(
            is_above | (is_tied & (is_tied.cumsum(axis=1, dtype=np.int32) <= max_ties))
        )
        candidates.append((batch.start + query, row, scores[query, row]))
    query, row, score = map(np.concatenate, zip(*candidates, strict=True))
    score = score.astype(np.int64 if is_integral else np.float64)
    pairs = pa.table(
        {
            "query_id": queries["id"].take(query),
            "id": data["id"].take(row),
            "score": score,
        }
    )
    return (
        pairs.filter(pc.not_equal(pairs["query_id"], pairs["id"]))
        if exclude_own_id
        else pairs
    )


def _to_matrix(vectors: pa.Array, width: int, dtype: type) -> np.ndarray:
    matrix = np.zeros((len(vectors), width), dtype)
    matrix[np.arange(width) < vectors.value_lengths().to_numpy()[:, None]] = (
        vectors.flatten().to_numpy()
    )
    return matrix


def _pairwise_distances(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    squared_distances = (
        (points**2).sum(axis=1)[:, None]
        + (pivots**2).sum(axis=1)
        - 2 * points @ pivots.T
    )
    return np.sqrt(np.maximum(squared_distances, 0))


def _find_nearest_pivots(
    points: np.ndarray, pivots: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each point's nearest pivot and the distance to it."""
    cell = np.empty(len(points), np.int64)
    for batch in _iter_row_slices(len(points), len(pivots)):
        cell[batch] = _pairwise_distances(points[batch], pivots).argmin(axis=1)
    return cell, np.linalg.norm(points - pivots[cell], axis=1)


def _iter_row_slices(n_rows: int, n_columns: int) -> Iterator[slice]:
    """Yield row slices for batching a matrix that is too large to compute at once."""
    batch_size = max(_SCORES_PER_BATCH // max(n_columns, 1), 1)
    return (slice(start, start + batch_size) for start in range(0, n_rows, batch_size))
