"""Split text into the fewest phrases that occur in a reference text, using the reference's suffix automaton."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

# Separator between texts. It terminates the current phrase and is never part of one.
PADDING = 0

_LANE_LENGTH = 256


def build_suffix_automaton(symbols: Sequence[int]) -> list[dict[int, int]]:
    """Build the minimal suffix automaton (Blumer et al., 1985) and return each state's transitions.

    Paths from state 0 correspond to the substrings of `symbols`.
    """
    transitions: list[dict[int, int]] = [{}]
    suffix_link, max_length, last = [-1], [0], 0
    for symbol in symbols:
        state, last = last, len(transitions)
        transitions.append({})
        suffix_link.append(0)
        max_length.append(max_length[state] + 1)
        while state >= 0 and symbol not in transitions[state]:
            transitions[state][symbol] = last
            state = suffix_link[state]
        if state < 0:
            continue
        next_state = transitions[state][symbol]
        if max_length[next_state] == max_length[state] + 1:
            suffix_link[last] = next_state
            continue
        clone = len(transitions)
        transitions.append(dict(transitions[next_state]))
        suffix_link.append(suffix_link[next_state])
        max_length.append(max_length[state] + 1)
        while state >= 0 and transitions[state].get(symbol) == next_state:
            transitions[state][symbol] = clone
            state = suffix_link[state]
        suffix_link[next_state] = suffix_link[last] = clone
    return transitions


def build_parsing_table(symbols: Sequence[int], n_symbols: int) -> np.ndarray:
    """Build a complete state-by-symbol transition table from the suffix automaton, for `find_phrase_starts`.

    When the longest match ends, the table transitions directly to a new phrase starting with the mismatched symbol.
    These phrase-start states have dedicated rows indexed by symbol, so a phrase begins exactly when a state from 1 to
    `n_symbols - 1` is entered. Row 0 is the initial state, and padding resets to it.
    """
    automaton = build_suffix_automaton(symbols)
    start_rows = [
        automaton[automaton[0][symbol]] if symbol in automaton[0] else {}
        for symbol in range(n_symbols)
    ]
    rows = [*start_rows, *automaton]
    table = np.tile(
        np.arange(n_symbols, dtype=np.min_scalar_type(len(rows))), (len(rows), 1)
    )
    for state, transitions in enumerate(rows):
        for symbol, target in transitions.items():
            table[state, symbol] = n_symbols + target
    return table


def find_phrase_starts(
    table: np.ndarray, symbols: np.ndarray, lane_length: int = _LANE_LENGTH
) -> np.ndarray:
    """Return a mask of phrase starts in a greedy left-to-right parse. `lane_length` only affects performance.

    The input is split into lanes that are parsed in lockstep, each assuming it starts a new phrase. Each lane is then
    reparsed from the previous lane's final state until it converges with the first pass, usually within a few phrases.
    """
    n_symbols = np.intp(table.shape[1])
    flat_table = table.ravel()
    padded = np.pad(symbols, (0, -len(symbols) % lane_length), constant_values=PADDING)
    lanes = np.ascontiguousarray(padded.reshape(-1, lane_length).T)
    lane_states = np.empty(lanes.shape, table.dtype)
    state = np.zeros(lanes.shape[1], table.dtype)
    for position, step_symbols in enumerate(lanes):
        state = lane_states[position] = flat_table.take(
            state * n_symbols + step_symbols
        )

    pending_lanes = np.arange(1, len(state))
    state = state[:-1]
    for position, step_symbols in enumerate(lanes):
        state = flat_table.take(state * n_symbols + step_symbols[pending_lanes])
        is_mismatch = state != lane_states[position, pending_lanes]
        pending_lanes = pending_lanes[is_mismatch]
        state = state[is_mismatch]
        if not len(pending_lanes):
            break
        lane_states[position, pending_lanes] = state

    states = lane_states.T.ravel()[: len(symbols)]
    _resync_states(table, padded, states, (pending_lanes + 1) * lane_length)
    return (states != PADDING) & (states < n_symbols)


def _resync_states(
    table: np.ndarray, symbols: np.ndarray, states: np.ndarray, starts: np.ndarray
) -> None:
    """Recompute `states` in place from each offset in `starts` (ascending) until they match the stored states.

    This is needed for periodic text and runs in linear time.
    """
    table_view, symbols_view, states_view = map(memoryview, (table, symbols, states))
    for start in starts[starts < len(states)].tolist():
        state = states_view[start - 1]
        for position in range(start, len(states)):
            state = table_view[state, symbols_view[position]]
            if state == states_view[position]:
                break
            states_view[position] = state
