"""Packing tokenized documents into training sequences with little padding.

`tokenize_and_split` produces pieces, `pack_pieces` assigns them to sequences, and `assemble_sequences` builds those.
Only the histogram of piece lengths is collected to the driver; the packing plan is joined back to the pieces by rank.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    collect_list,
    desc,
    expr,
    least,
    lit,
    make_valid_utf8,
    sort_array,
    struct,
    when,
)

from riskloom.llm.arrays import concat_ranges, lengths_to_offsets, iter_text_batches
from riskloom.llm.cutting_stock import Pattern, solve_cutting_stock
from riskloom.llm.grouping import SEED, SeededOrder
from riskloom.llm.tokens import BatchTokenizer, default_tokenizer_path
from riskloom.operators.frames import create_small_dataframe
from riskloom.storage import materialize

SEQUENCE_LENGTH = 2048

# Cells per sequence, which is also the row count of the linear program. Piece lengths are rounded up to whole cells.
CELLS = 512

_TOKENIZE_BATCH_BYTES = 2**21
_ASSEMBLE_BATCH_TOKENS = 2**20


def tokenize_and_split(
    df: DataFrame,
    eos_id: int,
    tokenizer_path: str | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
    sequence_length: int = SEQUENCE_LENGTH,
    id_bytes: int = 4,
) -> DataFrame:
    """Tokenize each full text, append `eos_id`, and split only documents longer than `sequence_length`.

    Returns one row per piece: the document id, `start` (token offset in the document), `length`, `doc_tokens`, and `ids`
    as little-endian unsigned integers of `id_bytes` each. If the vocabulary fits, 2 bytes halves the size of downstream
    shuffles. The tokenizer file is broadcast to the executors.

    A null or empty text yields only the EOS token. Each row is a separate document, even with a null or duplicate id.
    Other columns are dropped. Empty input produces empty output.
    """
    definition = Path(tokenizer_path or default_tokenizer_path()).read_text(
        encoding="utf-8"
    )
    # Workers reuse broadcast values across tasks, so storing the tokenizer there preserves its cache of encoded words.
    worker_cache = df.sparkSession.sparkContext.broadcast({"definition": definition})

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if "tokenizer" not in worker_cache.value:
                worker_cache.value["tokenizer"] = BatchTokenizer(
                    worker_cache.value["definition"]
                )
            tokenizer = worker_cache.value["tokenizer"]
            row_offset = 0
            for texts in iter_text_batches(batch["text"], _TOKENIZE_BATCH_BYTES):
                token_ids, lengths = tokenizer.encode(texts)
                if int(token_ids.max(initial=eos_id)) >= 256**id_bytes:
                    raise ValueError(
                        f"the tokenizer's ids do not fit into {id_bytes} bytes"
                    )
                ids_with_eos = np.insert(
                    token_ids.astype(f"<u{id_bytes}", copy=False),
                    np.cumsum(lengths),
                    eos_id,
                )
                yield _pieces(
                    batch["id"][row_offset : row_offset + len(texts)],
                    ids_with_eos,
                    lengths + 1,
                    sequence_length,
                )
                row_offset += len(texts)

    documents = df.select(
        col(id_column).alias("id"), make_valid_utf8(text_column).alias("text")
    )
    schema = f"id {documents.dtypes[0][1]}, start bigint, length bigint, doc_tokens bigint, ids binary"
    return documents.mapInArrow(tokenize_batches, schema).withColumnRenamed(
        "id", id_column
    )


def pack_pieces(
    pieces: DataFrame,
    sequence_length: int = SEQUENCE_LENGTH,
    cells: int = CELLS,
    seed: int = SEED,
) -> DataFrame:
    """Bin-pack pieces by `length`, adding a `sequence_id` and an `offset` within it, both zero-based and contiguous.

    Pieces are never split further and must fit in `sequence_length`, which no sequence exceeds. Equal-length pieces are
    assigned in a seeded order, so results are reproducible. Other columns and duplicate rows are preserved, and empty
    input produces empty output. Sequences with the same pattern have consecutive ids; shuffle them before training.
    """
    cell_length = -(-sequence_length // cells)
    capacity = sequence_length // cell_length
    length = col("length")
    n_cells = when(
        length.between(1, sequence_length),
        least(ceil(length / cell_length), lit(capacity)),
    )
    binned = pieces.drop("sequence_id", "offset").select(
        struct("*").alias("piece"), n_cells.alias("cells")
    )
    order = SeededOrder(materialize(binned), ["cells"], ["piece"], seed, bulk="cells")
    histogram = dict(order.sizes().collect())
    if None in histogram:
        raise ValueError(f"the length of a piece must be from 1 to {sequence_length}")

    placements = broadcast(
        _build_placement_table(
            pieces.sparkSession, solve_cutting_stock(histogram, capacity)
        )
    )
    assigned = (
        order.ranked()
        .join(placements, "cells")
        .filter("rank >= first_rank AND rank < end_rank")
    )
    assigned = assigned.withColumn(
        "sequence_id", expr("first_sequence + (rank - first_rank) DIV per_sequence")
    )
    window = Window.partitionBy("sequence_id").orderBy(desc("cells"), "rank")
    offset = F.sum("piece.length").over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    ) - col("piece.length")
    return assigned.select("piece.*", "sequence_id", offset.alias("offset"))


def assemble_sequences(
    packed: DataFrame,
    pad_id: int,
    id_column: str = "doc_id",
    sequence_length: int = SEQUENCE_LENGTH,
) -> DataFrame:
    """Build one row per `sequence_id`, with its `n_tokens` and `input_ids`. Needs no shuffle after `pack_pieces`.

    `input_ids` is padded to `sequence_length` unless `n_tokens` is a power of two. The parallel arrays `doc_ids`,
    `starts` and `offsets` hold each piece's document id, offset in that document, and offset in the sequence.
    """
    pieces = sort_array(
        collect_list(struct("offset", col(id_column).alias("id"), "start", "ids"))
    )
    sequences = packed.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), pieces.alias("pieces")
    )
    sequences = sequences.selectExpr(
        "sequence_id",
        "n_tokens",
        "pieces.id doc_ids",
        "pieces.start starts",
        "pieces.offset offsets",
        "pieces.ids",
    )

    def concat_and_pad(buffers: list[bytes], n_tokens: int) -> np.ndarray:
        token_bytes = b"".join(buffers)
        input_ids = np.full(
            n_tokens if n_tokens.bit_count() == 1 else sequence_length, pad_id, np.int32
        )
        input_ids[:n_tokens] = np.frombuffer(
            token_bytes, f"<u{len(token_bytes) // n_tokens}"
        )
        return input_ids

    def pad_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in pa.Table.from_batches([batch]).to_batches(
                _ASSEMBLE_BATCH_TOKENS // sequence_length + 1
            ):
                input_ids = list(
                    map(
                        concat_and_pad,
                        chunk["ids"].to_pylist(),
                        chunk["n_tokens"].to_pylist(),
                    )
                )
                yield chunk.drop_columns("ids").append_column(
                    "input_ids", pa.array(input_ids, pa.list_(pa.int32()))
                )

    columns = [*sequences.drop("ids").dtypes, ("input_ids", "array<int>")]
    return sequences.mapInArrow(pad_batches, ", ".join(map(" ".join, columns)))


def _pieces(
    doc_ids: pa.Array, token_ids: np.ndarray, lengths: np.ndarray, sequence_length: int
) -> pa.RecordBatch:
    n_pieces = -(-lengths // sequence_length)
    doc_index = np.repeat(np.arange(len(lengths)), n_pieces)
    start = sequence_length * concat_ranges(np.zeros_like(n_pieces), n_pieces)
    bounds = np.append(lengths_to_offsets(lengths)[doc_index] + start, len(token_ids))
    buffers = [None, pa.py_buffer(bounds * token_ids.itemsize), pa.py_buffer(token_ids)]
    return pa.record_batch(
        {
            "id": doc_ids.take(doc_index),
            "start": start,
            "length": np.diff(bounds),
            "doc_tokens": lengths[doc_index],
            "ids": pa.Array.from_buffers(
                pa.large_binary(), len(doc_index), buffers
            ).cast(pa.binary()),
        }
    )


def _build_placement_table(
    spark: SparkSession, plan: Mapping[Pattern, int]
) -> DataFrame:
    """Build a lookup table of the piece rank range for each (pattern, length) pair. Its size is bounded by the plan."""
    placements = []
    next_rank: Counter[int] = Counter()
    first_sequence = 0
    for pattern, n_sequences in plan.items():
        for cells, per_sequence in Counter(pattern).items():
            first_rank = next_rank[cells]
            next_rank[cells] += per_sequence * n_sequences
            placements.append(
                (cells, first_rank, next_rank[cells], first_sequence, per_sequence)
            )
        first_sequence += n_sequences
    schema = "cells bigint, first_rank bigint, end_rank bigint, first_sequence bigint, per_sequence bigint"
    return create_small_dataframe(spark, placements, schema)
