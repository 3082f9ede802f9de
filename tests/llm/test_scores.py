"""Test the scoring models on held-out texts. All texts, including the insults, are synthetic."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from authlens.llm.language_model import fit_language_model, score_documents
from authlens.llm.quality import fit_quality_model, filter_by_quality, score_quality
from authlens.llm.toxicity import fit_toxicity_model, score_toxicity
from authlens.llm.training import sample_labelled_documents
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_clashing_columns,
    split_words,
)

LABELS_SCHEMA = "doc_id long, label int"
TOXIC_WORDS = ["grobnak", "Sniffgurt", "blargh!", "wuzzle”"]


def test_sample_respects_limit_and_excludes_duplicates_and_invalid_labels(spark):
    rng = random.Random(1)
    texts = [generate_text(rng, 30) for _ in range(8)]
    docs_df = documents(spark, enumerate([*texts, texts[0], texts[0] + " "]))
    label_rows = [(0, 1), (0, 1), (1, 0), (1, 1), (2, None), (3, 7), (None, 1), (99, 1)]
    labels_df = spark.createDataFrame(
        [*label_rows, *((index, 1) for index in range(4, 10))], LABELS_SCHEMA
    )
    sampled = [
        row.text.strip()
        for row in sample_labelled_documents(docs_df, labels_df, 100).collect()
    ]
    assert sorted(sampled) == sorted([texts[0], *texts[4:]])
    assert sample_labelled_documents(docs_df, labels_df, 1).count() == 1


def test_detects_all_toxic_passages_regardless_of_text_length(spark):
    rng = random.Random(2)

    def make_text(is_toxic):
        words = generate_text(rng, rng.randint(40, 200)).split() + rng.choices(
            TOXIC_WORDS, k=3 * is_toxic
        )
        return " ".join(rng.sample(words, len(words)))

    labels = [int(index % 5 == 0) for index in range(500)]
    toxic_passage = " ".join(TOXIC_WORDS * 2)
    long_text = " ".join(
        [
            generate_text(rng, 30_000),
            toxic_passage,
            generate_text(rng, 30_000),
            toxic_passage,
        ]
    )
    rows = [
        *enumerate([*map(make_text, labels), long_text, *EDGE_CASE_TEXTS]),
        (None, long_text),
        (500, long_text),
    ]
    docs_df = with_clashing_columns(documents(spark, rows))
    labels_df = spark.createDataFrame(
        [*enumerate(labels[:350]), (501, 0), (502, 0)], LABELS_SCHEMA
    )
    scored = score_toxicity(docs_df, fit_toxicity_model(docs_df, labels_df)).collect()

    assert len(scored) == len(rows) and all(0 <= row.score <= 1 for row in scored)
    by_id = {row.doc_id: row for row in scored}
    assert (
        np.mean([(by_id[n].score >= 0.5) == labels[n] for n in range(350, 500)]) >= 0.98
    )
    assert [passage[:2] for passage in by_id[500].passages] == [
        (30_000, 8),
        (60_008, 8),
    ]
    assert by_id[500].score == by_id[None].score > 0.5
    assert all(by_id[501 + index].score < 0.1 for index in range(len(EDGE_CASE_TEXTS)))


def test_toxicity_flags_unseen_inflections_but_not_repeated_mild_words(spark):
    rng = random.Random(6)

    def make_text(is_toxic, suffix_chars="bcdfghjk"):
        insults = [
            "grobn" + "".join(rng.choices(suffix_chars, k=4))
            for _ in range(3 * is_toxic)
        ]
        mild_words = ["referee"] * (rng.random() < (0.9 if is_toxic else 0.4))
        return " ".join([generate_text(rng, 60), *insults, *mild_words])

    labels = [int(index % 4 == 0) for index in range(400)]
    held_out_texts = [make_text(1, "wxyz"), make_text(0) + " referee" * 300]
    docs_df = documents(spark, enumerate([*map(make_text, labels), *held_out_texts]))
    model = fit_toxicity_model(
        docs_df, spark.createDataFrame(list(enumerate(labels)), LABELS_SCHEMA)
    )
    scores = dict(score_toxicity(docs_df, model).select("doc_id", "score").collect())
    assert scores[400] > 0.5 > scores[401]


def test_quality_model_trains_across_shards_and_filter_preserves_schema(spark):
    rng = random.Random(3)
    corruptions = [
        "{}###".format,
        lambda word: word.upper() + "!!",
        lambda word: " ".join([word] * 9),
    ]

    def make_text(is_high_quality):
        words = generate_text(rng, rng.randint(30, 120)).split()
        return " ".join(
            words if is_high_quality else map(rng.choice(corruptions), words)
        )

    labels = [int(index % 4 > 0) for index in range(600)]
    rows = [
        *enumerate(
            [*map(make_text, labels), generate_text(rng, 50_000), *EDGE_CASE_TEXTS]
        ),
        (None, None),
    ]
    docs_df = with_clashing_columns(documents(spark, rows))
    labels_df = spark.createDataFrame(
        [*enumerate(labels[:400]), (601, 0)], LABELS_SCHEMA
    )
    model = fit_quality_model(docs_df, labels_df, shard_examples=150)
    scores = dict(score_quality(docs_df, model).select("doc_id", "score").collect())

    assert len(scores) == len(rows) and all(
        0 <= score <= 1 for score in scores.values()
    )
    assert (
        np.mean([(scores[index] >= 0.3) == labels[index] for index in range(400, 600)])
        >= 0.98
    )
    assert scores[600] > 0.5 and scores[601] == scores[602] == scores[None]
    assert np.count_nonzero(model.weights) < 5000
    filtered_df = filter_by_quality(docs_df, model, 0.3)
    assert filtered_df.dtypes == docs_df.dtypes
    assert {row.doc_id for row in filtered_df.collect()} == {
        doc_id for doc_id in scores if scores[doc_id] >= 0.3
    }


def generate_markov_text(rng):
    """Generate text from a 12-word Markov chain that usually advances to the next word."""
    state, words = rng.randrange(12), []
    for _ in range(rng.randint(5, 60)):
        state = (state + 1) % 12 if rng.random() < 0.9 else rng.randrange(12)
        words.append(rng.choice(["w", "W"]) + str(state))
    return " ".join(words)


@pytest.fixture(scope="module")
def trained(spark):
    rng = random.Random(4)
    texts = [*(generate_markov_text(rng) for _ in range(150)), *EDGE_CASE_TEXTS]
    docs_df = with_clashing_columns(documents(spark, enumerate(texts)))
    counts = Counter(token for text in texts for token in [*split_words(text), None])
    return fit_language_model(docs_df, burn_in=1, samples=2, cell_bytes=4000), counts


def test_language_model_has_exact_counts_and_beats_unigram_baseline(spark, trained):
    (model, counts), rng = trained, random.Random(5)
    assert (model.tokens, model.vocabulary) == (counts.total(), len(counts))
    texts = [
        *(generate_markov_text(rng) for _ in range(30)),
        *EDGE_CASE_TEXTS,
        "w3 unheard w4",
        "w1 w2 " * 40_000,
    ]
    rows = [*enumerate(texts), (0, texts[0]), (None, texts[0])]
    scored = score_documents(
        documents(spark, rows), model, block_bytes=50_000, waves=2
    ).collect()

    assert Counter(row.doc_id for row in scored) == Counter(
        doc_id for doc_id, _ in rows
    )
    for row in scored:
        token_counts = [
            counts[token] for token in [*split_words(texts[row.doc_id or 0]), None]
        ]
        unigram_score = sum(
            math.log10((count + 1) / (counts.total() + len(counts) + 1))
            for count in token_counts
        )
        assert (row.n_tokens, row.n_known) == (
            len(token_counts),
            np.count_nonzero(token_counts),
        )
        assert (
            row.base_score == pytest.approx(unigram_score, rel=1e-9)
            and -math.inf < row.score < 0
        )
    markov_rows = [row for row in scored if (row.doc_id or 0) < 30]
    assert sum(row.score for row in markov_rows) > 0.4 * sum(
        row.base_score for row in markov_rows
    )
    assert len({row.score for row in scored if not row.doc_id}) == 1


def test_language_model_probabilities_sum_to_one(spark, trained):
    model, counts = trained
    words = [*filter(None, counts), "unheard"]
    texts = [f"{first} {second}" for first in ["", *words] for second in words]
    scored = score_documents(documents(spark, enumerate([*texts, ""])), model).collect()
    *probs, empty_prob = (10**row.score for row in sorted(scored))
    one_word_probs, two_word_probs = np.split(np.reshape(probs, (-1, len(words))), [1])
    # One- and two-word probabilities determine those of all longer texts, which sum as a
    # geometric series.
    series_sum = np.linalg.inv(np.eye(len(words)) - two_word_probs / one_word_probs.T)
    assert empty_prob + (one_word_probs @ series_sum).sum() == pytest.approx(
        1, abs=1e-4
    )
