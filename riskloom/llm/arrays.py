"""Helpers for processing Arrow batches and ragged NumPy arrays within a task."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def iter_text_batches(texts: pa.Array, max_bytes: int) -> Iterator[pa.Array]:
    """Yield one or more consecutive batches of about `max_bytes`. Texts are never split, and nulls become empty."""
    texts = texts.fill_null("")
    end_offsets = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
    split_indices = np.flatnonzero(np.diff(end_offsets // max_bytes)) + 1
    for start, stop in pairwise([0, *split_indices, len(texts)]):
        yield texts[start:stop]


def decode_texts(texts: pa.Array) -> list[str]:
    """Decode the texts to Python strings. Nulls become empty strings, and invalid UTF-8 becomes U+FFFD."""
    return [
        raw.decode(errors="replace") if raw else ""
        for raw in texts.cast(pa.large_binary()).to_pylist()
    ]


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offsets of contiguous segments with the given lengths (an exclusive prefix sum)."""
    return np.cumsum(lengths) - lengths


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[start, start + length)` into one array."""
    return np.repeat(starts - lengths_to_offsets(lengths), lengths) + np.arange(
        lengths.sum()
    )
