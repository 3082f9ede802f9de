"""Suffix sorting to a fixed depth by bucket-pointer refinement (Schürmann and Stoye, 2007)."""

from __future__ import annotations

import numpy as np

from authlens.llm.arrays import concat_ranges, runs, stable_argsort
from authlens.llm.texts import TextBuffer

_INITIAL_GRAM = 5


def find_equal_prefix_buckets(
    texts: TextBuffer, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Find the suffixes that share their first ``depth`` bytes with another suffix.

    Returns those suffixes in lexicographic order and the bucket id of each. Suffixes are first
    bucketed by their leading bytes, and a pointer array maps each one to its bucket. A bucket is
    refined by sorting on the pointers of the suffixes that follow its common prefix. Those pointers
    were refined in the previous round, so the prefix length doubles each time. Suffixes in
    singleton buckets, or too close to the end of their text, are dropped from later rounds.
    """
    prefix_len = min(_INITIAL_GRAM, depth)
    suffixes = concat_ranges(texts.starts, np.maximum(texts.sizes - prefix_len + 1, 0))
    text_ends = np.repeat(
        (texts.starts + texts.sizes).astype(np.int32), texts.sizes + 1
    )
    sort_keys = texts.eight_grams()[suffixes].byteswap() >> (64 - 8 * prefix_len)
    pointers = np.zeros(len(texts.data), np.int32)
    positions = np.arange(len(suffixes))
    while True:
        order = stable_argsort(sort_keys)
        suffixes = suffixes.take(order)
        starts, sizes = runs(sort_keys.take(order))
        # A bucket's id is its first position in the suffix array, which later splits never change.
        pointers[suffixes] = buckets = np.repeat(positions.take(starts), sizes)
        offset = min(prefix_len, depth - prefix_len)
        active = np.repeat(sizes > 1, sizes) & (
            suffixes + prefix_len + offset <= text_ends[suffixes]
        )
        active = np.flatnonzero(active)
        suffixes = suffixes[active]
        buckets = buckets[active]
        positions = positions[active]
        if not offset:
            return suffixes, buckets
        sort_keys = buckets * len(pointers) + pointers.take(suffixes + offset)
        prefix_len = prefix_len + offset
