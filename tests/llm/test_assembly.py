"""Tests for source mixing and sequence packing."""

import os
import random
from collections import Counter, defaultdict
from itertools import accumulate, pairwise

import numpy as np
import pytest
from tokenizers import Tokenizer

from authlens.llm.mixing import apportion, mix_sources, build_mixed_documents
from authlens.llm.packing import pack_documents
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_clashing_columns,
    split_words,
)

TOKENIZER_PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def reference_apportionment(votes, capacities, house_seats):
    seats = [0] * len(votes)
    for _ in range(house_seats):
        eligible_parties = [
            party
            for party, capacity in enumerate(capacities)
            if seats[party] < capacity
        ]
        seats[
            max(
                eligible_parties,
                key=lambda party: votes[party] / (2 * seats[party] + 1),
            )
        ] += 1
    return seats


def test_apportion_matches_sainte_lague_reference(spark):
    rng, rows, expected = random.Random(1), [], {}
    for house in range(300):
        votes = [
            rng.choice([0, 1, 1, 3, 10, rng.randrange(1000)])
            for _ in range(rng.randrange(15))
        ]
        votes, house_seats = [*votes, 5], rng.choice([0, 1, 7, rng.randrange(300)])
        capacities = [
            -(-vote * house_seats // sum(votes)) + house % 2 * 999 for vote in votes
        ]
        rows += [
            (house, house_seats, party, *values)
            for party, values in enumerate(zip(votes, capacities))
        ]
        seats = reference_apportionment(votes, capacities, house_seats)
        expected |= {(house, party): count for party, count in enumerate(seats)}
    schema = "house int, house_seats long, party int, votes long, capacity long"
    actual = apportion(spark.createDataFrame(rows, schema).coalesce(3)).collect()
    assert {(row.house, row.party): row.seats for row in actual} == expected


def reference_targets(sizes, weight_pattern):
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {
        source: weight_pattern[rank % len(weight_pattern)]
        for rank, source in enumerate(sources)
    }
    capped_targets = {}
    while True:
        words_per_weight = (sum(sizes.values()) - sum(capped_targets.values())) / sum(
            weights.values()
        )
        over_cap = [
            source
            for source in weights
            if weights[source] * words_per_weight > 3 * sizes[source]
        ]
        if not over_cap:
            return capped_targets | {
                source: weight * words_per_weight for source, weight in weights.items()
            }
        for source in over_cap:
            capped_targets[source] = 3 * sizes[source]
            del weights[source]


@pytest.fixture(scope="module")
def sourced():
    rng = random.Random(2)
    doc_counts = {
        "": 2,
        "B": 40,
        "a": 150,
        "b": 25,
        "é": 9,
        "￮": 30,
        "\U0001f600": 20,
        None: 30,
    }
    texts = [
        (generate_text(rng, rng.randint(1, 200)), source)
        for source, n in doc_counts.items()
        for _ in range(n)
    ]
    texts += [
        *((text, "a") for text in EDGE_CASE_TEXTS),
        (None, "wordless"),
        (generate_text(rng, 9000), "B"),
    ]
    rows = [(index, *text) for index, text in enumerate(texts)]
    return [*rows, rows[5], (None, *texts[6])]


def test_mixing_approximates_capped_targets_regardless_of_partitioning(spark, sourced):
    docs = with_clashing_columns(documents(spark, sourced))
    mix_df = mix_sources(docs, (5, 2, 1), shard_docs=16)
    assert not any(
        keyword in mix_df._jdf.queryExecution().toString()
        for keyword in ("Python", "Arrow")
    )
    rows = mix_df.collect()
    sizes = Counter()
    sampled_words = Counter()
    for row in rows:
        assert (
            row.size == len(split_words(row.document.text))
            and 0 <= row.taken <= 3 * row.size
        )
        sizes[row.document.source] += row.size
        sampled_words[row.document.source] += row.taken
    targets = reference_targets(sizes, (5, 2, 1))
    assert (
        len(rows) == len(sourced) and targets[""] == sampled_words[""] == 3 * sizes[""]
    )
    for row in rows:
        source = row.document.source
        assert (row.source_size, row.target) == (
            sizes[source],
            pytest.approx(targets[source]),
        )
        assert abs(sampled_words[source] - row.target) <= 4

    mixed_docs = build_mixed_documents(docs.repartition(5), (5, 2, 1), shard_docs=16)
    assert mixed_docs.dtypes == docs.dtypes
    word_count_diffs = Counter()
    for row in rows:
        word_count_diffs[row.document.doc_id] += row.taken
    for row in mixed_docs.collect():
        word_count_diffs[row.doc_id] -= len(split_words(row.text))
        assert row.text in sourced[6 if row.doc_id is None else row.doc_id][1]
    assert not any(word_count_diffs.values())


def test_named_weights_exclude_unlisted_sources(spark, sourced):
    mix_df = mix_sources(
        documents(spark, sourced), {"a": 3, None: 1}, share=0.1, seed=9
    )
    sampled_words = dict(
        mix_df.groupBy("document.source")
        .sum("taken")
        .filter("`sum(taken)` > 0")
        .collect()
    )
    total_words = sum(len(split_words(text)) for _, text, _ in sourced)
    assert sampled_words == pytest.approx(
        {"a": 0.075 * total_words, None: 0.025 * total_words}, abs=1
    )


def assemble_sequences(segments):
    sequences = defaultdict(list)
    for segment in sorted(segments, key=lambda segment: segment.offset):
        sequences[segment.sequence_id].append(segment)
    return sequences.values()


def test_packing_preserves_all_tokens_in_contiguous_sequences(spark, sourced):
    rows = [*sourced, *[(-1, "the same row again and again " * 50, "a")] * 150]
    docs = with_clashing_columns(documents(spark, rows))
    segments = pack_documents(
        docs, TOKENIZER_PATH, end_id=2, window=256, shard_bytes=60_000
    ).collect()

    tokenizer = Tokenizer.from_file(TOKENIZER_PATH)
    tokens_by_doc = defaultdict(list)
    for segment in sorted(segments, key=lambda segment: segment.start):
        ids = tokens_by_doc[segment.doc_id, segment.row_id, segment.doc_tokens]
        assert (segment.start, segment.length) == (
            len(ids),
            len(segment.ids) // 4,
        ) and segment.length
        ids += np.frombuffer(segment.ids, "<u4").tolist()
    assert all(len(ids) == total for (_, _, total), ids in tokens_by_doc.items())
    assert Counter((key[0], *ids) for key, ids in tokens_by_doc.items()) == Counter(
        (doc_id, *tokenizer.encode(text or "", add_special_tokens=False).ids, 2)
        for doc_id, text, _ in rows
    )
    sequence_lengths = []
    for sequence in assemble_sequences(segments):
        *offsets, end = accumulate((segment.length for segment in sequence), initial=0)
        assert [segment.offset for segment in sequence] == offsets and end <= 256
        sequence_lengths.append(end)
    assert np.mean(sequence_lengths) > 0.98 * 256


def test_packing_groups_documents_by_topic_and_separates_duplicates(spark):
    rng = random.Random(3)
    topics = [
        [f"{prefix}{suffix}" for suffix in "abcdefghijklmnop"]
        for prefix in "qrstuvwxyz"
    ]
    rows = [
        (
            index,
            generate_text(rng, 10) + " " + " ".join(rng.sample(topics[index % 10], 8)),
        )
        for index in range(300)
    ]
    segments = pack_documents(
        documents(spark, rows * 2), TOKENIZER_PATH, end_id=2, window=160
    ).collect()
    adjacent_pairs = [
        pair
        for sequence in assemble_sequences(segments)
        for pair in pairwise(segment.doc_id for segment in sequence)
    ]
    assert np.mean([left % 10 == right % 10 for left, right in adjacent_pairs]) > 0.8
    assert np.mean([left == right for left, right in adjacent_pairs]) < 0.01
