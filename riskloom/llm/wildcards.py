"""Multi-pattern glob matching using the bit-parallel Shift-And algorithm (Baeza-Yates and Gonnet, 1992).

Each pattern compiles to a chain of states, one per byte, and the chains are packed into a vector of 64-bit words. Each
input byte shifts the vector by one bit and masks it, advancing all patterns at once. `*` is a self-loop on a state.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

import numpy as np

from riskloom.llm.arrays import lengths_to_offsets

# Field separator for patterns and inputs. Wildcards never match it, and it cannot occur in valid UTF-8.
_FIELD_END = b"\xff"

_ANY_BYTE = list(range(0xFF))
_CONTINUATION_BYTES = list(range(0x80, 0xC0))
_FIRST_BYTES = [*range(0x80), *range(0xC0, 0xFF)]

_GLOB_TOKEN = re.compile(r"\\.|.", re.DOTALL)
_STATE_WORDS_PER_BATCH = 2**18
_ONE, _TOP = np.uint64(1), np.uint64(63)


class WildcardAutomaton:
    """Matcher for multi-field glob patterns. `*` matches any text, `?` one character, and a backslash escapes."""

    def __init__(self, patterns: Sequence[Sequence[str]]) -> None:
        chains = [_compile_pattern(fields) for fields in patterns]
        self._n_words = sum(map(len, chains)) // 64 + 1
        self._enter, self._stay = np.zeros((2, 256, self._n_words), np.uint64)
        self._initial, self._final = np.zeros((2, self._n_words), np.uint64)
        self._pattern_at = np.full(64 * self._n_words, -1)
        state = 0
        for pattern_idx, chain in enumerate(chains):
            self._initial[state // 64] |= np.uint64(1 << state % 64)
            for transition_bytes, loop_bytes in chain:
                word_idx = state // 64
                bit = np.uint64(1 << state % 64)
                self._enter[transition_bytes, word_idx] |= bit
                self._stay[loop_bytes, word_idx] |= bit
                state += 1
            self._final[word_idx] |= bit
            self._pattern_at[state - 1] = pattern_idx

    def first_matches(self, inputs: Sequence[Sequence[bytes]]) -> np.ndarray:
        """Return the index of the first pattern that fully matches each input (a sequence of UTF-8 fields), or -1."""
        joined = [_FIELD_END.join(fields) for fields in inputs]
        step = max(_STATE_WORDS_PER_BATCH // self._n_words, 1)
        matches = np.empty(len(joined), np.int64)
        for start in range(0, len(joined), step):
            matches[start : start + step] = self._first_accepted(
                self._states_after(joined[start : start + step])
            )
        return matches

    def _states_after(self, inputs: Sequence[bytes]) -> np.ndarray:
        """Run the automaton on all inputs at once. Sorting longest first keeps the active inputs in a prefix."""
        data = np.frombuffer(b"".join(inputs), np.uint8)
        lengths = np.fromiter(map(len, inputs), np.int64)
        order = np.argsort(-lengths)
        starts = lengths_to_offsets(lengths)[order]
        states = np.tile(self._initial, (len(inputs), 1))
        for position, n_active in enumerate(
            np.searchsorted(-lengths[order], -np.arange(lengths.max()))
        ):
            active = states[:n_active]
            current_bytes = data[starts[:n_active] + position]
            shifted = active << _ONE
            shifted[:, 1:] |= active[:, :-1] >> _TOP
            active &= self._stay[current_bytes]
            active |= shifted & self._enter[current_bytes]
        return states[np.argsort(order)]

    def _first_accepted(self, states: np.ndarray) -> np.ndarray:
        accepted = states & self._final
        word_idx = (accepted != 0).argmax(axis=1)
        word = accepted[np.arange(len(states)), word_idx]
        lowest_bit = np.bitwise_count(~word & (word - _ONE)) % 64
        return np.where(word != 0, self._pattern_at[64 * word_idx + lowest_bit], -1)


def _compile_pattern(fields: Sequence[str]) -> list[tuple[list[int], list[int]]]:
    """Compile a pattern into a chain of states, each a pair of (incoming transition bytes, self-loop bytes)."""
    chain: list[tuple[list[int], list[int]]] = []
    for field in fields:
        chain.append((list(_FIELD_END) if chain else [], []))
        for token in _GLOB_TOKEN.findall(field):
            if token == "*":
                chain[-1] = (chain[-1][0], _ANY_BYTE)
            elif token == "?":
                chain.append((_FIRST_BYTES, _CONTINUATION_BYTES))
            else:
                chain += [([byte], []) for byte in token[-1].encode()]
    return chain
