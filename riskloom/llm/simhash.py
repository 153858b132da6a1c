"""Near-duplicate detection using SimHash fingerprints (Charikar, 2002) and a Gray-order index.

Fingerprints are deduplicated first, so each is indexed once. Two fingerprints within Hamming distance d match on at
least one of d + 1 bit blocks. Each block is rotated into the prefix, making equal blocks a contiguous run in Gray
order. The entries are range-partitioned evenly in that order, and each task indexes and searches one range. Runs of
any size that span several ranges are searched by segment pair, skipping pairs whose fixed bits already differ too much.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    shiftrightunsigned,
    spark_partition_id,
    struct,
    xxhash64,
)

from riskloom.llm.components import DisjointSets, connected_components
from riskloom.llm.gray_index import GrayIndex
from riskloom.llm.grouping import deduplicate_by_id, salted_join, add_unique_row_ids
from riskloom.session import rows_per_task, num_shuffle_partitions
from riskloom.storage import checkpoint, checkpoint_with_count

SHINGLE_WORDS = 3
MAX_DISTANCE = 3

_HASH_SEED = 42
_SHINGLES_PER_BATCH = 2**15


def simhash(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the SimHash fingerprint of the full text as a signed 64-bit integer.

    Text is split on ASCII whitespace, with A-Z lowercased. A bit is set if it is set in the XXH64 of more than half
    the shingles, counting duplicates. Text with too few words forms one shingle; null or blank text hashes to 0.
    """

    @arrow_udf("bigint")
    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        packed = b"".join(
            _fingerprint_text(value.as_py() or b"", shingle_words) for value in texts
        )
        return pa.array(np.frombuffer(packed, ">i8").astype(np.int64))

    return fingerprint_batch(text.cast("binary"))


def find_near_duplicate_groups(
    df: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's integer id, `fingerprint` and `component_id`, the smallest id in its connected component.

    Rows are linked if their fingerprints differ in at most `max_distance` bits, and the search is exact. Null and blank
    texts share fingerprint 0. Each row is a separate document, even if its id is null or duplicated. A group with only
    null ids has a null `component_id`. Other columns are ignored. Empty input produces empty output.
    """
    documents, n_documents = add_unique_row_ids(
        _compute_fingerprints(df, id_column, text_column, shingle_words), "serial"
    )
    fingerprints, n_fingerprints = checkpoint_with_count(
        _cluster_fingerprints(documents, max_distance)
    )
    groups = fingerprints.groupBy("component").agg(
        F.min("first.id").alias("component_id"), count("*").alias("n_classes")
    )
    labelled = salted_join(
        fingerprints,
        checkpoint(groups),
        "component",
        "n_classes",
        n_fingerprints,
        "fingerprint",
    )
    labelled = checkpoint(labelled.select("fingerprint", "n_documents", "component_id"))
    grouped = salted_join(
        documents, labelled, "fingerprint", "n_documents", n_documents, "serial"
    )
    return grouped.select(
        col("identity.id").alias(id_column), "fingerprint", "component_id"
    )


def drop_near_duplicates(
    df: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the full row with the smallest id (nulls last) in each group from `find_near_duplicate_groups`.

    Ties go to the smaller hash. Deduplication is based only on text, so rows with null or duplicate ids may remain.
    """
    fingerprints = checkpoint(
        _compute_fingerprints(df, id_column, text_column, shingle_words)
    )
    canonical = (
        _cluster_fingerprints(fingerprints, max_distance)
        .groupBy("component")
        .agg(F.min("first").alias("identity"))
    )
    documents = df.select(struct("*").alias("row"), _identity(id_column, text_column))
    # Deduplicate rows before the shuffle. This sorts the texts, so only do it when duplicates exist.
    if not fingerprints.groupBy("identity").count().filter("count > 1").isEmpty():
        documents = deduplicate_by_id(
            documents, "identity", xxhash64(col("row").cast("string"))
        )
    return documents.join(canonical.hint("merge"), "identity").select("row.*")


def build_fingerprint_edges(
    fingerprints: DataFrame, n_fingerprints: int, max_distance: int
) -> DataFrame:
    """Build edges with the same connected components as the graph of all pairs within `max_distance`.

    `fingerprints` has `n_fingerprints` rows, each with a `node` and a distinct `fingerprint`. Each task returns a
    spanning forest of the pairs it finds, so the edge count never exceeds the number of indexed rows.
    """
    spark = fingerprints.sparkSession
    n_blocks = max_distance + 1
    block_bits = 64 // n_blocks
    rotation = explode(lit([block * block_bits for block in range(n_blocks)]))
    entries = fingerprints.select(
        "node", "fingerprint", rotation.alias("turn")
    ).selectExpr(
        "node",
        "turn",
        "shiftleft(fingerprint, turn) | shiftrightunsigned(fingerprint, 64 - turn) AS code",
    )
    entries = entries.withColumn("gray_rank", col("code"))
    for shift in (1, 2, 4, 8, 16, 32):
        entries = entries.withColumn(
            "gray_rank", expr(f"gray_rank ^ shiftrightunsigned(gray_rank, {shift})")
        )

    # Range boundaries are sampled. Checkpoint so that all downstream reads see the same partitions.
    n_ranges = max(
        math.ceil(n_blocks * n_fingerprints / rows_per_task(spark)),
        num_shuffle_partitions(spark),
    )
    partitioned = entries.repartitionByRange(n_ranges, "turn", "gray_rank")
    partitioned = checkpoint(
        partitioned.select("node", "turn", "code", spark_partition_id().alias("range"))
    )

    def search_range(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if batches := list(batches):
            yield from _build_spanning_edges(
                pa.Table.from_batches(batches), max_distance, block_bits
            ).to_batches()

    def search_range_pair(pair_entries: pa.Table) -> pa.Table:
        return _build_spanning_edges(pair_entries, max_distance, block_bits)

    schema = "node bigint, neighbour bigint"
    range_pairs = _replicate_to_candidate_ranges(
        partitioned, max_distance, block_bits
    ).groupBy("first_range", "second_range")
    return partitioned.mapInArrow(search_range, schema).union(
        range_pairs.applyInArrow(search_range_pair, schema)
    )


def _identity(id_column: str, text_column: str) -> Column:
    """Build a composite key that distinguishes rows sharing an id and sorts them by deduplication preference."""
    key = col(id_column).cast("bigint")
    fields = [
        key.isNull().alias("lacks_id"),
        key.alias("id"),
        xxhash64(text_column).alias("text_hash"),
    ]
    return struct(*fields).alias("identity")


def _compute_fingerprints(
    df: DataFrame, id_column: str, text_column: str, shingle_words: int
) -> DataFrame:
    fingerprint = simhash(col(text_column), shingle_words).alias("fingerprint")
    return df.select(_identity(id_column, text_column), fingerprint)


def _cluster_fingerprints(documents: DataFrame, max_distance: int) -> DataFrame:
    """Return each distinct `fingerprint` with its `first` document, `n_documents` and connected `component`."""
    if not 0 <= max_distance < 64:
        raise ValueError("max_distance must be from 0 to 63")
    fingerprints, n_fingerprints = checkpoint_with_count(
        documents.groupBy("fingerprint").agg(
            F.min("identity").alias("first"), count("*").alias("n_documents")
        )
    )
    edges = build_fingerprint_edges(
        fingerprints.withColumn("node", col("fingerprint")),
        n_fingerprints,
        max_distance,
    )
    components = connected_components(edges).withColumnRenamed("node", "fingerprint")
    labelled = fingerprints.join(components.hint("merge"), "fingerprint", "left")
    return labelled.withColumn("component", coalesce("component", "fingerprint"))


def _replicate_to_candidate_ranges(
    partitioned: DataFrame, max_distance: int, block_bits: int
) -> DataFrame:
    """Replicate the entries of runs that span ranges, once for each other segment that may contain a match.

    These segments form the top level of the index. Only the first and last run of a range can cross a boundary, so
    there are at most two segments per range, regardless of the data.
    """
    run_keys = ["turn", "block"]
    entries = partitioned.withColumn(
        "block", shiftrightunsigned("code", 64 - block_bits)
    )
    segments = entries.groupBy(*run_keys, "range").agg(
        expr("bit_and(code) AS pattern"),
        expr("~(bit_and(code) ^ bit_or(code)) AS mask"),
    )
    segments = checkpoint(
        segments.withColumn("n", count("*").over(Window.partitionBy(*run_keys))).filter(
            "n > 1"
        )
    )
    range_pairs = (
        segments.alias("a")
        .join(broadcast(segments).alias("b"), run_keys)
        .filter(
            f"a.range != b.range AND bit_count((a.pattern ^ b.pattern) & a.mask & b.mask) <= {max_distance}"
        )
        .selectExpr(
            *run_keys,
            "a.range",
            "least(a.range, b.range) first_range",
            "greatest(a.range, b.range) second_range",
        )
    )
    boundary_entries = entries.join(
        broadcast(segments), [*run_keys, "range"], "left_semi"
    )
    return boundary_entries.join(range_pairs.hint("merge"), [*run_keys, "range"]).drop(
        "block", "range"
    )


def _build_spanning_edges(
    entries: pa.Table, max_distance: int, block_bits: int
) -> pa.Table:
    """Find close pairs for each rotation and link every node to the smallest node in its connected component."""
    nodes, node_indices = np.unique(entries["node"].to_numpy(), return_inverse=True)
    rotations = entries["turn"].to_numpy()
    codes = entries["code"].to_numpy().view(np.uint64)
    prefix_mask = (2**block_bits - 1) << (64 - block_bits)
    union_find = DisjointSets(len(nodes))
    for rotation in np.unique(rotations):
        members = node_indices[rotations == rotation]
        for left, right in GrayIndex(codes[rotations == rotation]).close_pairs(
            max_distance, prefix_mask
        ):
            union_find.unite(members[left], members[right])
    roots = nodes[union_find.roots(np.arange(len(nodes)))]
    return pa.table({"node": nodes[nodes != roots], "neighbour": roots[nodes != roots]})


def _fingerprint_text(text: bytes, shingle_words: int) -> bytes:
    """Return the big-endian fingerprint of UTF-8 text. On bytes, `lower` and `split` only handle ASCII."""
    words = text.lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
    )
    digests = map(xxhash.xxh64_digest, map(b" ".join, shingles), repeat(_HASH_SEED))
    votes = np.zeros(64, np.int64)
    while chunk := b"".join(islice(digests, _SHINGLES_PER_BATCH)):
        bits = np.unpackbits(np.frombuffer(chunk, np.uint8)).reshape(-1, 64)
        votes += 2 * bits.sum(axis=0, dtype=np.uint16).astype(np.int64) - len(bits)
    return np.packbits(votes > 0).tobytes()
