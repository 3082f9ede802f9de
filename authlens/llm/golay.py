"""Blocking keys for 64-bit fingerprints: any pair within Hamming distance four shares a key.

A fingerprint is split into three segments, each treated as a word of the perfect Golay (23, 12, 7)
code. Four bit errors either leave a segment intact, or put exactly one error in two of them:

- An intact segment has the same codeword index and syndrome in both fingerprints.
- Of two segments one bit apart, one has even weight and decodes to its nearest codeword, at most
  three bits away. The other has odd weight and is list-decoded to all codewords within four bits
  (one or six), which include that codeword. Two such segments supply 24 bits of a key. The
  remaining segment has at most two errors, so one of its thirds is intact and adds seven more bits.

This yields about 92 keys per fingerprint and fewer than one collision per 200,000 unrelated pairs.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np

MAX_DISTANCE = 4

# Generator polynomial, codeword length and number of check bits.
_GENERATOR = 0b110001110101
_LENGTH = 23
_CHECK_BITS = 11
# Bit offset and width of each segment.
_SEGMENTS = ((0, 22), (22, 21), (43, 21))
# Bit offset and mask of each third of a segment.
_THIRDS = ((0, 0x7F), (7, 0x7F), (14, 0xFF))


def compute_syndromes(words: np.ndarray) -> np.ndarray:
    """Return each 23-bit word modulo the generator polynomial; zero for a valid codeword."""
    for bit in range(_LENGTH - 1, _CHECK_BITS - 1, -1):
        words = words ^ (words >> bit & 1) * (_GENERATOR << (bit - _CHECK_BITS))
    return words


class GolayKeys:
    """Key generator using a table of each syndrome's error patterns (up to 4 bits, by weight)."""

    def __init__(self):
        error_bits = (
            bits for weight in range(5) for bits in combinations(range(_LENGTH), weight)
        )
        patterns = np.array([sum(1 << bit for bit in bits) for bits in error_bits])
        self._errors = np.zeros((1 << _CHECK_BITS, 6), np.int64)
        self._listed = np.zeros(1 << _CHECK_BITS, np.int64)
        for pattern, syndrome in zip(patterns, compute_syndromes(patterns)):
            self._errors[syndrome, self._listed[syndrome]] = pattern
            self._listed[syndrome] += 1

    def of(self, fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return all blocking keys as parallel arrays of fingerprint index and key."""
        families, decoded = [], []
        for offset, width in _SEGMENTS:
            segment = fingerprints >> offset & ((1 << width) - 1)
            syndrome = compute_syndromes(segment)
            indices = (segment[:, None] ^ self._errors[syndrome]) >> _CHECK_BITS
            n_candidates = np.where(
                np.bitwise_count(segment) & 1, self._listed[syndrome], 1
            )
            decoded.append((indices, np.arange(6) < n_candidates[:, None], segment))
            families.append(
                (np.arange(len(segment)), indices[:, 0] << _CHECK_BITS | syndrome)
            )
        for remaining_index, (_, _, remaining) in enumerate(decoded):
            first, first_valid, _ = decoded[remaining_index - 2]
            second, second_valid, _ = decoded[remaining_index - 1]
            row, i, j = np.nonzero(first_valid[:, :, None] & second_valid[:, None, :])
            prefix = first[row, i] << 12 | second[row, j]
            families += [
                (row, prefix << 8 | remaining[row] >> shift & mask)
                for shift, mask in _THIRDS
            ]
        rows = np.concatenate([row for row, _ in families])
        keys = np.concatenate(
            [family << 32 | key for family, (_, key) in enumerate(families)]
        )
        return rows, keys
