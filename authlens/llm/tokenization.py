"""Batch tokenization with a per-worker cache, so each distinct word is tokenized only once.

Word-level caching is valid for a lowercasing BPE whose tokens never span whitespace, or a letter
and its trailing punctuation. Other tokenizers are detected with a probe text and fall back to
encoding full texts.
"""

from __future__ import annotations

import re
from itertools import chain

import numpy as np
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from authlens.llm.arrays import lengths_to_offsets, concat_ranges
from authlens.llm.texts import TextBuffer

# Trailing punctuation that is split off a word.
_PUNCTUATION = b".,;:!?"
_IS_PUNCTUATION = np.isin(np.arange(256), list(_PUNCTUATION))
# Words of lowercase Latin-1 letters, which normalisation and pre-tokenization leave unchanged.
_PLAIN_WORD = re.compile("[a-zß-öø-ÿ]+")
_PROBE_TEXT = "It's 2025, Señor:  a b.\nC... d!? é, J̌; straße: x y! 日本? don't\tstop"


class WordBatch:
    """The lowercased words of a batch of texts, with trailing punctuation split off."""

    def __init__(self, raw_texts: list[bytes]):
        self.raw = raw_texts
        self.texts = texts = TextBuffer(map(_lower_case, raw_texts))
        self.starts, self.ends = texts.words()
        punctuated = np.flatnonzero(
            _IS_PUNCTUATION.take(texts.bytes.take(self.ends - 1))
        )
        lead_byte, last_byte = (
            texts.bytes.take(self.ends[punctuated] - offset) for offset in (3, 2)
        )
        follows_latin1 = (lead_byte == 0xC3) & (last_byte >= 0x9F) & (last_byte != 0xB7)
        self.marked = punctuated[
            (last_byte >= ord("a")) & (last_byte <= ord("z")) | follows_latin1
        ]
        self.ends[self.marked] -= 1
        self.marks = texts.bytes.take(self.ends[self.marked])
        self.hashes = texts.hashes(self.starts, self.ends)
        self.per_text = texts.counts(self.starts)


def _lower_case(text: bytes) -> bytes:
    """Lowercase ASCII letters, unless combining marks or special tokens could make case matter."""
    preserve_case = b"\xcc" in text or b"\xcd" in text or b"<" in text and b"<|" in text
    return text if preserve_case else text.lower()


class TokenEncoder:
    """Encodes texts with a serialized ``tokenizers`` tokenizer, without adding special tokens."""

    def __init__(self, tokenizer_json: str, cache_bits: int = 21):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._cache_bits = cache_bits
        self._forget(cache_bits)
        self._mark_ids = np.zeros(256, np.uint32)
        self._mark_ids[list(_PUNCTUATION)] = [
            sum(ids) for ids in self._whole(list(_PUNCTUATION.decode()))
        ]
        probe_ids, _ = self._by_word(WordBatch([_PROBE_TEXT.encode()]))
        self.works_by_word = probe_ids.tolist() == self._whole([_PROBE_TEXT])[0]

    def encode(self, words: WordBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count of each text."""
        if self.works_by_word:
            return self._by_word(words)
        return _flatten_token_ids(
            self._whole([text.decode(errors="replace") for text in words.raw])
        )

    def _whole(self, texts: list[str]) -> list[list[int]]:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [encoding.ids for encoding in encodings]

    def _by_word(self, words: WordBatch) -> tuple[np.ndarray, np.ndarray]:
        slots = self._slots_of(words.hashes | 1)
        cache_misses = np.flatnonzero(self._entries.take(slots) == 0)
        new_slots, first_indices = np.unique(slots[cache_misses], return_index=True)
        spans = words.texts.spans(
            words.starts[cache_misses[first_indices]],
            words.ends[cache_misses[first_indices]],
        )
        self._learn(
            new_slots,
            np.array([span.decode(errors="replace") for span in spans], object),
        )

        entries = self._entries.take(slots)
        lengths = entries & 0xFFFFFFFF
        lengths[words.marked] += 1
        ids = self._pool.take(concat_ranges(entries >> 32, lengths))
        offsets = lengths_to_offsets(lengths)
        ids[offsets[words.marked + 1] - 1] = self._mark_ids[words.marks]
        return ids, np.diff(offsets[lengths_to_offsets(words.per_text)])

    def _learn(self, slots: np.ndarray, words: np.ndarray) -> None:
        is_plain = np.array(
            [_PLAIN_WORD.fullmatch(word) is not None for word in words], bool
        )
        self._store(slots[~is_plain], self._whole(words[~is_plain].tolist()))
        if is_plain.any():
            pre_tokenize = ByteLevel(
                add_prefix_space=False, use_regex=False
            ).pre_tokenize_str
            byte_level_words = pre_tokenize("-".join(words[is_plain]))[0][0].split("-")
            word_tokens = map(self._tokenizer.model.tokenize, byte_level_words)
            self._store(
                slots[is_plain],
                [[token.id for token in tokens] for tokens in word_tokens],
            )

    def _store(self, slots: np.ndarray, token_ids: list[list[int]]) -> None:
        ids, lengths = _flatten_token_ids(token_ids)
        end = self._pooled + len(ids)
        if end >= len(self._pool):
            self._pool = np.resize(self._pool, 2 * end)
        self._pool[self._pooled : end] = ids
        self._entries[slots] = (
            self._pooled + lengths_to_offsets(lengths)[:-1]
        ) << 32 | lengths
        self._pooled, self._known = end, self._known + len(slots)

    def _slots_of(self, keys: np.ndarray) -> np.ndarray:
        """Find or allocate each key's slot by linear probing, resetting the cache if it is full."""
        if self._known + len(keys) > 0.7 * len(self._keys) or self._pooled > 4 * len(
            self._keys
        ):
            self._forget(max(self._cache_bits, len(keys).bit_length() + 1))
        slot_mask = len(self._keys) - 1
        slots = (keys >> 1).view(np.int64) & slot_mask
        pending = np.flatnonzero(self._keys.take(slots) != keys)
        while len(pending):
            to_insert = pending[self._keys[slots[pending]] == 0]
            self._keys[slots[to_insert]] = keys[to_insert]
            pending = pending[self._keys[slots[pending]] != keys[pending]]
            slots[pending] = (slots[pending] + 1) & slot_mask
        return slots

    def _forget(self, bits: int) -> None:
        # Each entry packs a word's offset into the token id pool (never 0) and its token count.
        self._keys, self._entries = np.zeros(1 << bits, np.uint64), np.zeros(
            1 << bits, np.int64
        )
        self._pool, self._pooled, self._known = np.zeros(1024, np.uint32), 1, 0


def _flatten_token_ids(token_ids: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    lengths = np.fromiter(map(len, token_ids), np.int64, len(token_ids))
    return (
        np.fromiter(chain.from_iterable(token_ids), np.uint32, lengths.sum()),
        lengths,
    )
