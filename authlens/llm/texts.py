"""Vectorized word splitting and hashing over the UTF-8 bytes of a batch of texts."""

from __future__ import annotations

from collections.abc import Iterable
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from authlens.llm.arrays import Batches, runs, splitmix64

# Translation tables that map each byte to a class; a word is a run of a single non-zero class.
# LETTERS covers ASCII alphanumerics and all non-ASCII characters.
NOT_SPACE = bytes(not bytes([byte]).isspace() for byte in range(256))
LETTERS = bytes(byte > 127 or bytes([byte]).isalnum() for byte in range(256))
LETTERS_OR_SYMBOLS = bytes(map(sum, zip(NOT_SPACE, LETTERS)))

_ROW_OVERHEAD_BYTES = 256
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def split_batches_by_size(
    batches: Iterable[pa.RecordBatch], max_bytes: int = 1 << 20
) -> Batches:
    """Split batches on row boundaries into slices with about ``max_bytes`` of ``text`` each."""
    for batch in batches:
        sizes = (
            pc.binary_length(batch["text"]).fill_null(0).to_numpy()
            + _ROW_OVERHEAD_BYTES
        )
        for start, length in zip(*runs((np.cumsum(sizes) - sizes) // max_bytes)):
            yield batch.slice(start, length)


def to_utf8_bytes(column: pa.Array | pa.ChunkedArray) -> list[bytes]:
    """Return the UTF-8 bytes of each text, treating nulls as empty."""
    return column.cast(pa.large_binary()).fill_null(b"").to_pylist()


class TextBuffer:
    """Texts concatenated into one byte buffer, with a space before and after each."""

    def __init__(self, texts: Iterable[bytes]):
        texts = list(texts)
        self.data = b" ".join([b"", *texts, b" " * 16])
        self.bytes = np.frombuffer(self.data, np.uint8)
        self.sizes = np.fromiter(map(len, texts), np.int64, len(texts))
        self.starts = np.cumsum(self.sizes + 1) - self.sizes

    def __len__(self) -> int:
        return len(self.sizes)

    def words(self, table: bytes = NOT_SPACE) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end byte offsets of each word."""
        classes = np.frombuffer(self.data.translate(table), np.uint8)
        boundaries = np.flatnonzero(classes[1:] != classes[:-1])
        if max(table) == 1:
            return boundaries[0::2] + 1, boundaries[1::2] + 1
        start_indices = np.flatnonzero(classes[boundaries + 1])
        return boundaries[start_indices] + 1, boundaries[start_indices + 1] + 1

    def counts(self, positions: np.ndarray) -> np.ndarray:
        """Count the ``positions`` in each text. Positions must be sorted ascending."""
        return np.diff(np.searchsorted(positions, self.starts), append=len(positions))

    def owners(self, positions: np.ndarray) -> np.ndarray:
        """Map each of the ascending ``positions`` to the index of the text that contains it."""
        return np.repeat(np.arange(len(self)), self.counts(positions))

    def eight_grams(self) -> np.ndarray:
        """Return a sliding 8-byte window over the buffer as little-endian uint64 values."""
        return np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return a 64-bit hash of each span. Hashing is vectorized for spans up to 16 bytes."""
        grams, lengths = self.eight_grams(), ends - starts
        head = grams[starts] & _LOW_BYTE_MASKS.take(lengths, mode="clip")
        hashes = splitmix64(head + lengths.view(np.uint64) * 0x9E3779B97F4A7C15)
        over_8 = np.flatnonzero(lengths > 8)
        tail = grams[starts[over_8] + 8] & _LOW_BYTE_MASKS.take(
            lengths[over_8] - 8, mode="clip"
        )
        hashes[over_8] = splitmix64(hashes[over_8] ^ tail)
        over_16 = over_8[lengths[over_8] > 16]
        hashes[over_16] = self.xxh64(starts[over_16], ends[over_16])
        return hashes

    def xxh64(self, starts: np.ndarray, ends: np.ndarray, seed: int = 0) -> np.ndarray:
        """Return the XXH64 hash of each span."""
        hashes = map(xxhash.xxh64_intdigest, self.spans(starts, ends), repeat(seed))
        return np.fromiter(hashes, np.uint64, len(starts))

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> Iterable[bytes]:
        return map(
            self.data.__getitem__, map(slice, memoryview(starts), memoryview(ends))
        )


def hash_ngrams(
    text_indices: np.ndarray, word_hashes: np.ndarray, n: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash of each word n-gram that does not cross a text boundary."""
    hashes = word_hashes
    for offset in range(1, n):
        hashes = splitmix64(hashes[:-1] * 3 + word_hashes[offset:])
    in_same_text = text_indices[: len(hashes)] == text_indices[n - 1 :]
    return text_indices[n - 1 :][in_same_text], hashes[in_same_text]


def hash_to_term_ids(hashes: np.ndarray, bits: int) -> np.ndarray:
    """Map each hash to one of ``2 ** bits`` term ids."""
    return (hashes >> (64 - bits)).view(np.int64)


def count_term_frequencies(
    text_indices: np.ndarray, hashes: np.ndarray, bits: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct (text index, term id) pairs and the frequency of each."""
    pairs = text_indices << bits | hash_to_term_ids(hashes, bits)
    pairs = pairs.astype(np.min_scalar_type(pairs.max(initial=1 << 16)))
    pairs.sort()
    starts, counts = runs(pairs)
    distinct_pairs = pairs[starts].astype(np.int64)
    return distinct_pairs >> bits, distinct_pairs & ((1 << bits) - 1), counts
