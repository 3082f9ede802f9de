"""Find all maximal scoring segments of many sequences in linear time (Ruzzo and Tompa, 1999)."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from authlens.llm.arrays import is_run_start


class Segments(NamedTuple):
    """Parallel arrays of each segment's first index, last index (inclusive) and sum."""

    first: np.ndarray
    last: np.ndarray
    score: np.ndarray


def find_maximal_segments(values: np.ndarray, sequence_ids: np.ndarray) -> Segments:
    """Return the maximal segments of integer ``values``, grouped by ascending ``sequence_ids``.

    A segment is maximal if all its proper subsegments score lower and no segment containing it has
    that property. It must start and end on a positive value, so only those are visited.
    """
    positive_idx = np.flatnonzero(values > 0)
    prefix_sums = np.cumsum(values, dtype=np.int64)[positive_idx]
    candidates = (
        positive_idx,
        prefix_sums - values[positive_idx],
        prefix_sums,
        is_run_start(sequence_ids[positive_idx]),
    )
    # Each entry holds the first and last index, the prefix sums before and after the segment, and
    # the position of the nearest earlier entry with a lower starting prefix sum.
    stack: list[tuple[int, int, int, int, int]] = []
    stack_base = 0
    for last, start_sum, end_sum, is_sequence_start in zip(
        *(column.tolist() for column in candidates)
    ):
        if is_sequence_start:
            stack_base = len(stack)
        first, prev_idx = last, len(stack) - 1
        while True:
            while prev_idx >= stack_base and stack[prev_idx][2] >= start_sum:
                prev_idx = stack[prev_idx][4]
            if prev_idx < stack_base or stack[prev_idx][3] >= end_sum:
                break
            merge_idx = prev_idx
            first, _, start_sum, _, prev_idx = stack[merge_idx]
            del stack[merge_idx:]
        stack.append((first, last, start_sum, end_sum, prev_idx))
    first, last, start_sum, end_sum, _ = np.array(stack, np.int64).reshape(-1, 5).T
    return Segments(first, last, end_sum - start_sum)
