"""Encode text as token ids using a Hugging Face `tokenizers` file."""

from __future__ import annotations

import json
import os
import string
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from riskloom.llm.arrays import decode_texts, concat_ranges, iter_text_batches

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# An encoding uses about 100 bytes per token, so limit the amount of text per tokenizer call.
_ENCODE_BATCH_BYTES = 2**18
_WORDS_PER_TEXT = 500
_MAX_CACHE_BYTES = 2**24
_SLOT_BITS = 22

# 2^64 divided by the golden ratio, the standard constant for multiplicative hashing.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# Possible leading bytes of a UTF-8 whitespace or control character.
_MAY_BEGIN_SPACE = np.isin(np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])
_IS_ASCII_LETTER = np.isin(np.arange(256), list(string.ascii_letters.encode()))


def default_tokenizer_path() -> str:
    """Return the default byte-level tokenizer's path, based on the TOKENIZER_DIR environment variable."""
    if "TOKENIZER_DIR" not in os.environ:
        raise ValueError("pass the path of a tokenizer file, or set TOKENIZER_DIR")
    return os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)


class BatchTokenizer:
    """Tokenize Arrow arrays of valid UTF-8, matching the ids from `Tokenizer.encode(text, add_special_tokens=False)`.

    Plain byte-level BPE never merges across the space before a word or the punctuation after it. Such tokenizers use a
    much faster path that splits texts at those boundaries, encodes only uncached words and gathers ids from the cache.
    """

    def __init__(self, definition: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._token_bytes = _token_bytes(json.loads(definition))
        added_token_chars = "".join(
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        )
        self._ends_word = np.isin(
            np.arange(256),
            [*map(ord, set(string.punctuation) - set(added_token_chars))],
        )
        self._forget_words()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the token count per text. Nulls are treated as empty strings."""
        texts = texts.fill_null("").cast(pa.large_binary())
        if self._token_bytes is None:
            return self._encode_whole(texts)
        data, text_offsets = _to_bytes_and_offsets(texts)
        is_boundary = np.append(_word_start_mask(data), True)
        is_boundary[text_offsets[text_offsets > 0] - 1] = False
        punctuation_offsets = np.flatnonzero(self._ends_word[data])
        is_boundary[punctuation_offsets] = _IS_ASCII_LETTER[
            data[punctuation_offsets - 1]
        ]
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        cache_indices = self._numbered(_to_binary_array(data, word_offsets))
        lengths = np.diff(self._id_bounds)[cache_indices]
        token_offsets = np.concatenate([[0], np.cumsum(lengths)])[
            np.searchsorted(word_offsets, text_offsets)
        ]
        return self._ids[
            concat_ranges(self._id_bounds[cache_indices], lengths)
        ], np.diff(token_offsets)

    def _forget_words(self) -> None:
        """Reset the word cache. Unused slots point to the empty word, a sentinel that never occurs in the input."""
        self._words, self._place_by_slot = pa.array([b""], pa.large_binary()), np.zeros(
            2**_SLOT_BITS, np.int32
        )
        self._ids, self._id_bounds = np.empty(0, np.uint32), np.zeros(2, np.int64)

    def _numbered(self, words: pa.Array) -> np.ndarray:
        """Return each word's cache index, encoding and caching any missing words.

        Each hash slot holds the latest word that hashed to it. A word evicted by a collision is encoded again.
        """
        if self._words.nbytes > _MAX_CACHE_BYTES:
            self._forget_words()
        encoded = words.dictionary_encode()
        slots = _slots(encoded.dictionary)
        cache_indices = self._place_by_slot[slots]
        is_miss = pc.not_equal(
            self._words.take(cache_indices), encoded.dictionary
        ).to_numpy(zero_copy_only=False)
        new_words = encoded.dictionary.filter(is_miss)
        cache_indices[is_miss] = self._place_by_slot[slots[is_miss]] = len(
            self._words
        ) + np.arange(len(new_words))

        ids, token_offsets = self._encode_words(new_words)
        self._id_bounds = np.append(self._id_bounds, len(self._ids) + token_offsets[1:])
        self._words, self._ids = pa.concat_arrays([self._words, new_words]), np.append(
            self._ids, ids
        )
        return cache_indices[encoded.indices]

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode words in concatenated chunks, then recover word boundaries from the tokens' byte lengths."""
        data, offsets = _to_bytes_and_offsets(words)
        starts = offsets[:-1]
        is_chunk_start = ~_word_start_mask(data)[starts] | (np.diff(offsets) == 1)
        is_chunk_start[::_WORDS_PER_TEXT] = True
        ids, _ = self._encode_whole(
            _to_binary_array(data, np.append(starts[is_chunk_start], len(data)))
        )
        return ids, np.searchsorted(
            np.cumsum(self._token_bytes[ids]), offsets, side="right"
        )

    def _encode_whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        id_batches, lengths = [], []
        for batch in iter_text_batches(texts, _ENCODE_BATCH_BYTES):
            ids = [
                enc.ids
                for enc in self._tokenizer.encode_batch_fast(
                    decode_texts(batch), add_special_tokens=False
                )
            ]
            id_batches.append(np.fromiter(chain.from_iterable(ids), np.uint32))
            lengths += map(len, ids)
        return np.concatenate(id_batches), np.array(lengths, np.int64)


def _token_bytes(definition: dict) -> np.ndarray | None:
    """Return token byte lengths indexed by id, or None unless the tokenizer encodes each word independently."""
    pre_tokenizer = definition["pre_tokenizer"] or {}
    model = definition["model"]
    added_tokens = definition["added_tokens"]
    is_plain_bpe = (
        definition["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and "merges" in model
        and sum(len(token) == 1 for token in model["vocab"]) == 256
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and not any(" " in token["content"] for token in added_tokens)
        and not any(
            token[option]
            for token in added_tokens
            for option in ("lstrip", "rstrip", "single_word")
        )
    )
    if not is_plain_bpe:
        return None
    byte_lengths = {token_id: len(token) for token, token_id in model["vocab"].items()}
    byte_lengths |= {
        token["id"]: len(token["content"].encode()) for token in added_tokens
    }
    return np.array(
        [byte_lengths.get(token_id, 0) for token_id in range(max(byte_lengths) + 1)]
    )


def _slots(words: pa.Array) -> np.ndarray:
    """Compute each word's cache slot by hashing its first and last eight bytes."""
    data, offsets = _to_bytes_and_offsets(words)
    uint64_windows = np.ndarray(
        len(data) + 1, "<u8", np.append(data, np.zeros(8, np.uint8)), strides=(1,)
    )
    excess_bits = 8 * np.maximum(8 - np.diff(offsets), 0).astype(np.uint64)
    hashes = np.zeros(len(words), np.uint64)
    for starts in (offsets[:-1], np.maximum(offsets[1:] - 8, offsets[:-1])):
        hashes = (
            hashes + (hashes >> 32) + (uint64_windows[starts] << excess_bits)
        ) * _HASH_MULTIPLIER
    return (hashes >> (64 - _SLOT_BITS)).astype(np.intp)


def _word_start_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask of spaces followed by a byte that cannot start a whitespace character."""
    is_word_start = np.zeros(len(data), bool)
    spaces = np.flatnonzero(data[:-1] == 0x20)
    is_word_start[spaces] = ~_MAY_BEGIN_SPACE[data[spaces + 1]]
    return is_word_start


def _to_bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def _to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )
