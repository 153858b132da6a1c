"""Hierarchical index of Gray-ordered 64-bit codes for Hamming range search (based on Tang et al., 2015).

Codes that are adjacent in Gray order differ in few bits, so a contiguous range shares many bits. Each node covers one
such range and stores its common bits, excluding those already stored by its ancestors. A search accumulates the
Hamming distance as it descends and prunes a subtree as soon as the distance exceeds the threshold.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

_FAN_OUT = 4
_VISITS_PER_BATCH = 2**16


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Return the position of each code in the reflected Gray sequence."""
    for shift in (1, 2, 4, 8, 16, 32):
        codes = codes ^ (codes >> np.uint64(shift))
    return codes


class GrayIndex:
    """Tree index over unsigned codes. Level 0 has one leaf per code, and the last level is the root."""

    def __init__(self, codes: np.ndarray) -> None:
        self._order = np.argsort(gray_rank(codes), kind="stable")
        set_in_all = set_in_any = codes[self._order]
        self._patterns = [set_in_all]
        self._masks = [~np.zeros_like(codes)]
        while len(set_in_all) > 1:
            group_starts = np.arange(0, len(set_in_all), _FAN_OUT)
            set_in_all = np.bitwise_and.reduceat(set_in_all, group_starts)
            set_in_any = np.bitwise_or.reduceat(set_in_any, group_starts)
            shared_mask = ~(set_in_all ^ set_in_any)
            self._masks[-1] &= ~np.repeat(shared_mask, _FAN_OUT)[: len(self._masks[-1])]
            self._patterns.append(set_in_all)
            self._masks.append(shared_mask)

    def close_pairs(
        self, max_distance: int, equal_bits: int = 0
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield bounded batches of index pairs for codes within `max_distance` that match on the `equal_bits` mask."""
        codes = self._patterns[0]
        indices = np.arange(len(codes))
        stack = [
            (
                len(self._patterns),
                indices,
                np.zeros_like(indices),
                np.zeros(len(codes), np.uint8),
            )
        ]
        while stack:
            level, probe, node, distance = stack.pop()
            if len(probe) > _VISITS_PER_BATCH:
                halves = (
                    np.array_split(values, 2) for values in (probe, node, distance)
                )
                stack += [(level, *half) for half in zip(*halves, strict=True)]
            elif level == 0:
                yield self._order[probe], self._order[node]
            elif len(probe):
                level -= 1
                child = (node[:, None] * _FAN_OUT + np.arange(_FAN_OUT)).ravel()
                probe, distance = np.repeat(probe, _FAN_OUT), np.repeat(
                    distance, _FAN_OUT
                )
                # Compare each code only with later codes, so each pair is emitted once.
                in_range = (child < len(self._patterns[level])) & (
                    (child + 1) * _FAN_OUT**level > probe + 1
                )
                probe, child, distance = (
                    probe[in_range],
                    child[in_range],
                    distance[in_range],
                )
                diff_bits = (codes[probe] ^ self._patterns[level][child]) & self._masks[
                    level
                ][child]
                distance += np.bitwise_count(diff_bits)
                is_candidate = (distance <= max_distance) & (
                    diff_bits & np.uint64(equal_bits) == 0
                )
                stack.append(
                    (
                        level,
                        probe[is_candidate],
                        child[is_candidate],
                        distance[is_candidate],
                    )
                )
