"""Test the executor-side kernels against simple reference implementations."""

import math
import os
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from authlens.llm import arrays, bundles, golay, seating
from authlens.llm.embedding_duplicates import QuantisedVectors
from authlens.llm.kdtree import KdTree
from authlens.llm.nearest_neighbours import chi_square_quantile
from authlens.llm.quality import FtrlOptimizer
from authlens.llm.segments import find_maximal_segments
from authlens.llm.suffix_buckets import find_equal_prefix_buckets
from authlens.llm.texts import TextBuffer
from authlens.llm.tokenization import TokenEncoder, WordBatch
from tests.llm.corpus import generate_text

hypothesis_settings = settings(deadline=None, max_examples=150)


@hypothesis_settings
@given(st.lists(st.binary(max_size=60), min_size=1, max_size=8))
def test_word_hashes_are_equal_only_for_equal_words(raw_texts):
    texts = TextBuffer(raw_texts + raw_texts[::-1])
    spans = texts.words()
    words = list(texts.spans(*spans))
    assert words == [
        word for text in raw_texts + raw_texts[::-1] for word in text.split()
    ]
    hashes = texts.hashes(*spans).tolist()
    assert len(set(words)) == len(set(hashes)) == len(set(zip(words, hashes)))


@hypothesis_settings
@given(
    st.lists(st.sampled_from([0, 1, 2, 2**63, 2**64 - 1]) | st.integers(0, 2**64 - 1))
)
def test_distinct_hashes_and_compression_round_trip(values):
    hashes = np.array(values, np.uint64)
    distinct, inverse_indices = arrays.distinct_hashes(hashes)
    assert (
        distinct.tolist() == sorted(set(values))
        and distinct[inverse_indices].tolist() == values
    )
    assert (
        bundles.decompress_array(bundles.compress_array(hashes), np.uint64).tolist()
        == values
    )


def test_rebatch_by_group_does_not_split_groups():
    keys = np.repeat(np.arange(30), np.arange(30) % 11)
    batches = [pa.record_batch({"key": chunk}) for chunk in np.array_split(keys, 40)]
    rebatched = [
        batch["key"].to_pylist()
        for batch in arrays.rebatch_by_group(batches, "key", min_rows=5)
    ]
    assert sum(rebatched, []) == keys.tolist()
    assert (
        sum(len(set(batch)) for batch in rebatched) == len(set(keys))
        and len(rebatched) > 10
    )


def reference_maximal_segments(values):
    spans = list(combinations(range(len(values) + 1), 2))

    def is_proper_subspan(inner, outer):
        return inner != outer and outer[0] <= inner[0] and inner[1] <= outer[1]

    scores = {span: sum(values[slice(*span)]) for span in spans}
    candidates = [
        span
        for span in spans
        if scores[span]
        > max(
            [0, *(scores[other] for other in spans if is_proper_subspan(other, span))]
        )
    ]
    return [
        (*span, scores[span])
        for span in candidates
        if not any(is_proper_subspan(span, other) for other in candidates)
    ]


@hypothesis_settings
@given(st.lists(st.lists(st.integers(-4, 4), max_size=12), min_size=1, max_size=3))
def test_find_maximal_segments_matches_reference(sequences):
    lengths = np.array([len(values) for values in sequences])
    sequence_ids = np.repeat(np.arange(len(sequences)), lengths)
    first_indices, last_indices, scores = find_maximal_segments(
        np.array(sum(sequences, []), np.int64), sequence_ids
    )
    assert list(zip(first_indices, last_indices + 1, scores)) == [
        (offset + start, offset + end, total)
        for offset, values in zip(arrays.lengths_to_offsets(lengths), sequences)
        for start, end, total in reference_maximal_segments(values)
    ]


@hypothesis_settings
@given(
    st.lists(st.text("ab ", max_size=40), min_size=1, max_size=5), st.integers(1, 24)
)
def test_buckets_group_suffixes_by_prefix_in_sorted_order(raw_texts, depth):
    texts = TextBuffer(
        text.encode() for text in [*raw_texts, raw_texts[0][2:] + raw_texts[-1]]
    )
    prefixes = {
        start + offset: texts.data[start + offset : start + offset + depth]
        for start, size in zip(texts.starts, texts.sizes)
        for offset in range(size - depth + 1)
    }
    counts = Counter(prefixes.values())
    suffixes, buckets = find_equal_prefix_buckets(texts, depth)
    actual = [prefixes[suffix] for suffix in suffixes]
    assert actual == sorted(
        prefix for prefix in prefixes.values() if counts[prefix] > 1
    )
    assert len(set(zip(actual, buckets))) == len(set(actual)) == len(set(buckets))


def test_fingerprints_within_hamming_distance_four_share_a_golay_key():
    flipped_bits = (
        bits for weight in range(5) for bits in combinations(range(64), weight)
    )
    error_masks = np.array(
        [sum(1 << bit for bit in bits) for bits in flipped_bits], np.uint64
    ).view(np.int64)
    fingerprints = np.random.default_rng(1).integers(-(2**63), 2**63, len(error_masks))
    golay_keys = golay.GolayKeys()
    for batch in np.array_split(np.arange(len(error_masks)), 40):
        original, flipped = (
            golay_keys.of(values)
            for values in (
                fingerprints[batch],
                fingerprints[batch] ^ error_masks[batch],
            )
        )
        shared_keys = np.intersect1d(
            original[0] << 40 | original[1],
            flipped[0] << 40 | flipped[1],
            assume_unique=True,
        )
        assert arrays.is_run_start(shared_keys >> 40).sum() == len(batch)


def test_random_fingerprints_have_low_key_collision_rate():
    fingerprints = np.random.default_rng(2).integers(-(2**63), 2**63, 20_000)
    _, keys = golay.GolayKeys().of(fingerprints)
    _, bucket_sizes = np.unique(keys, return_counts=True)
    assert len(keys) < 93 * len(fingerprints)
    assert (bucket_sizes * (bucket_sizes - 1)).sum() < len(fingerprints) ** 2 / 200_000


@pytest.mark.parametrize("dimensions", [2, 64, 1500])
def test_quantised_upper_bounds_are_valid_and_tight(dimensions):
    vectors = np.random.default_rng(3).standard_t(4, (200, dimensions))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    slack = (
        QuantisedVectors(vectors).upper_bounds(np.arange(200), np.arange(200))
        - vectors @ vectors.T
    )
    assert slack.min() >= 0 and np.median(slack) < 0.05


def test_kdtree_bounding_box_distance_is_a_lower_bound():
    points, queries = np.split(
        np.random.default_rng(4).standard_normal((540, 3)), [500]
    )
    tree = KdTree(points, 4)
    min_squared_distances = [
        ((queries[:, None] - points[leaf]) ** 2).sum(2).min(1) for leaf in tree.leaves
    ]
    assert (
        tree.squared_distances(queries) <= np.transpose(min_squared_distances)
    ).all()
    assert (tree.squared_distances(queries) > 0).mean() > 0.9
    assert all(
        (tree.leaf_of(points[leaf]) == index).all()
        for index, leaf in enumerate(tree.leaves)
    )


def test_chi_square_quantiles_match_published_tables():
    assert chi_square_quantile(0.99, 12) == pytest.approx(26.217, abs=1e-3)
    assert chi_square_quantile(0.95, 1) == pytest.approx(3.841, abs=1e-3)


def test_ftrl_without_regularisation_matches_adagrad():
    ftrl = FtrlOptimizer(alpha=0.5, beta=1.0, l1=0.0, l2=0.0)
    rng = np.random.default_rng(5)
    state = np.zeros((2, 6))
    weights = np.zeros(6)
    squared_gradients = np.zeros(6)
    for _ in range(50):
        features = rng.permutation(6)[:3]
        values = rng.random(3)
        label = rng.integers(2)
        ftrl.learn(state, features, values, label)
        gradient = (1 / (1 + math.exp(-weights[features] @ values)) - label) * values
        squared_gradients[features] += gradient**2
        weights[features] -= 0.5 / (1 + np.sqrt(squared_gradients[features])) * gradient
    assert ftrl.weights(state) == pytest.approx(weights)
    assert not FtrlOptimizer(l1=1e6).weights(state).any()


@pytest.mark.parametrize(
    "customers, rate", [(2, 0.3), (7, 2.0), (200, 0.01), (600, 3.0), (600, 900.0)]
)
def test_sampled_table_counts_follow_conditional_distribution(customers, rate):
    table_counts = np.arange(customers + 1)
    log_weights = seating.log_stirling(0.8, customers)[
        customers
    ] + table_counts * math.log(rate)
    probabilities = np.exp(log_weights - np.logaddexp.reduce(log_weights))
    mean = probabilities @ table_counts
    samples = seating.sample_table_counts(
        np.full(5000, customers), np.full(5000, rate), 0.8, np.random.default_rng(6)
    )
    assert 1 <= samples.min() and samples.max() <= customers
    assert samples.mean() == pytest.approx(mean, rel=0.05)
    assert samples.std() == pytest.approx(
        math.sqrt(probabilities @ (table_counts - mean) ** 2), rel=0.2
    )


def test_generalised_stirling_numbers_match_known_values():
    assert np.exp(seating.log_stirling(0.25, 3)[3]) == pytest.approx(
        [0, 0.75 * 1.75, 3 * 0.75, 1]
    )


def load_tokenizer(name):
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


@pytest.mark.parametrize(
    "name, by_word", [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)]
)
def test_encoder_ids_match_reference_tokenizer(name, by_word):
    tokenizer = load_tokenizer(name)
    rng = random.Random(7)
    # Use a tiny cache to force frequent cache resets.
    encoder = TokenEncoder(tokenizer.to_str(), cache_bits=8)
    assert encoder.works_by_word == by_word
    fragments = [*"aAJsté×÷ßÉİΣς1.,!?;:'-=<日 \t\n\x1c\x85\xa0 ̸́̌᷀", "'ll"]
    fragments += ["<|endoftext|>", "<|ENDOFTEXT|>", "word", ". ", "é."]
    for _ in range(40):
        texts = [
            "".join(rng.choices(fragments, k=rng.randint(0, 12))) for _ in range(50)
        ]
        texts += [generate_text(rng, 100), "x" * 500]
        ids, lengths = encoder.encode(WordBatch([text.encode() for text in texts]))
        actual = [
            text_ids.tolist() for text_ids in np.split(ids, np.cumsum(lengths)[:-1])
        ]
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert dict(zip(texts, actual)) == dict(zip(texts, expected))
