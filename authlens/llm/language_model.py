"""Score texts with a hierarchical Pitman-Yor bigram language model (Teh, 2006).

Each context (the previous token) has its own Chinese restaurant process, which backs off to a
shared parent process and then to a uniform base distribution. Predictive probabilities are averaged
over several Gibbs samples of the seating arrangement; see :mod:`authlens.llm.restaurants`.

The model stores every training word and bigram, keyed by 64-bit hash, and is never broadcast or
collected. Instead, each block of documents sends lookup requests for its distinct keys to the model
shards.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from authlens.llm.arrays import (
    Batches,
    distinct_hashes,
    lengths_to_offsets,
    is_run_start,
    stable_argsort,
)
from authlens.llm.bundles import (
    BUNDLE_SCHEMA,
    build_response_bundles,
    bundle_records,
    unbundle_records,
    hash_to_shard,
    decompress_array,
)
from authlens.llm.restaurants import (
    PAIR_DTYPE,
    RestaurantFranchise,
    PitmanYorPrior,
    hash_pairs,
    word_entry_dtype,
)
from authlens.llm.steps import step_table
from authlens.llm.texts import TextBuffer, split_batches_by_size, to_utf8_bytes
from authlens.operators.joins import union_by_name

# End-of-text token, also used as the context of a text's first token.
_BOUNDARY_TOKEN = 0
# Estimated size of a row excluding its text, used when sizing blocks.
_ROW_OVERHEAD_BYTES = 16
_TOKENS_PER_CHUNK = 1 << 15
_SCORES_SCHEMA = (
    "doc_id long, n_tokens long, n_known long, base_score double, score double"
)


@dataclass(frozen=True)
class Predictor:
    """Small set of model parameters sent to every task; arrays have one value per Gibbs sample."""

    word_shards: int
    cells: int
    prior: PitmanYorPrior
    parent_total: np.ndarray
    parent_novelty: np.ndarray

    def probabilities(
        self,
        words: np.ndarray,
        contexts: np.ndarray,
        tokens: np.ndarray,
        pair_weights: np.ndarray,
    ) -> np.ndarray:
        """Return probabilities averaged over samples; contexts and tokens index into ``words``."""
        parent_probs = (words["weight"] + self.parent_novelty) / self.parent_total
        backoff_weights = self.prior.concentration + self.prior.discount * words[
            "tables"
        ].astype(float)
        backoff_mass = np.empty(len(tokens))
        for start in range(0, len(tokens), _TOKENS_PER_CHUNK):
            chunk = slice(start, start + _TOKENS_PER_CHUNK)
            factors = backoff_weights.take(contexts[chunk], axis=0), parent_probs.take(
                tokens[chunk], axis=0
            )
            backoff_mass[chunk] = (
                np.einsum("ij,ij->i", *factors) / parent_probs.shape[1]
            )
        denominators = self.prior.concentration + words["count"]
        return (pair_weights + backoff_mass) / denominators.take(contexts)


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model. ``entries`` has one row per word shard, then one per bigram shard (cell)."""

    entries: DataFrame
    predictor: Predictor
    tokens: int
    vocabulary: int


def fit_language_model(
    docs: DataFrame,
    burn_in: int = 2,
    samples: int = 3,
    concentration: float = 10.0,
    parent: PitmanYorPrior = PitmanYorPrior(discount=0.5, concentration=10.0),
    cell_bytes: int = 4 << 20,
    seed: int = 0,
) -> LanguageModel:
    """Fit the model on each ``text``, tokenised as ASCII-lowercased words plus an end token.

    The bigram discount is estimated from the numbers of bigrams that occur once and twice. Null
    text is treated as empty, duplicate rows are all counted, and empty input gives an empty model.
    The result is deterministic for the same texts and seed, regardless of partitioning.
    """
    if samples < 1 or burn_in < 0:
        raise ValueError("the model needs at least one sample")
    pair_shards = _estimate_size_bytes(docs) // cell_bytes + 1
    word_shards = pair_shards // 3 + 1

    def count_pairs(batches: Batches) -> Batches:
        for batch in split_batches_by_size(batches, cell_bytes):
            tokens, _ = _tokenize(pa.table(batch))
            contexts = np.roll(tokens, 1)
            keys, inverse = distinct_hashes(hash_pairs(contexts, tokens))
            pairs = np.empty(len(keys), PAIR_DTYPE)
            pairs["context"][inverse], pairs["word"][inverse] = contexts, tokens
            pairs["count"], shard_ids = np.bincount(inverse), hash_to_shard(
                keys, pair_shards
            )
            # Cluster equal contexts within each shard to improve shuffle compression.
            order = stable_argsort(
                shard_ids << 16 | (pairs["context"] >> 48).view(np.int64)
            )
            yield from bundle_records(0, shard_ids, pairs.take(order)).to_batches()

    franchise = RestaurantFranchise(
        docs.select("text").mapInArrow(count_pairs, BUNDLE_SCHEMA), word_shards
    )
    discount = (franchise.once + 1) / (franchise.once + 2 * franchise.twice + 2)
    prior = PitmanYorPrior(min(max(discount, 0.05), 0.95), concentration)
    for sweep in range(burn_in + samples):
        franchise.sweep(prior, parent, samples, [seed, sweep])

    word_entries = franchise.word_entries(parent, samples, [seed, burn_in + samples])
    pair_entries = franchise.pair_entries(prior).withColumn(
        "shard", F.col("shard") + word_shards
    )
    entries = step_table(union_by_name(word_entries, pair_entries))
    franchise.discard()
    sum_exprs = (
        F.sum(F.col(name)[index])
        for name in ("customers", "tables")
        for index in range(samples)
    )
    customers, tables = np.reshape(
        [total or 0 for total in entries.agg(*sum_exprs).first()], (2, -1)
    )
    base_mass = (parent.concentration + parent.discount * tables) / (
        franchise.vocabulary + 1
    )
    predictor = Predictor(
        word_shards, pair_shards, prior, parent.concentration + customers, base_mass
    )
    entries = entries.drop("customers", "tables")
    return LanguageModel(entries, predictor, franchise.tokens, franchise.vocabulary)


def score_documents(
    docs: DataFrame, model: LanguageModel, block_bytes: int = 5 << 20, waves: int = 3
) -> DataFrame:
    """Score the full text of each document, returning one row per input row.

    The columns are ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training), ``base_score``
    (log10 probability under an add-one smoothed unigram model), ``score`` (under ``model``) and
    ``perplexity``. Null or empty text is scored as a single end token. Ids may be null or
    duplicated, identical texts get the same score, other columns are ignored, and empty input gives
    empty output. Blocks are scored in ``waves`` sequential passes, which reduces peak scratch disk
    usage without affecting the result.
    """
    predictor = model.predictor
    smoothed_total = model.tokens + model.vocabulary + 1
    num_blocks = _estimate_size_bytes(docs) // block_bytes + 1
    block_id = F.pmod(F.xxhash64("doc_id", "text"), F.lit(num_blocks)).alias("block")
    texts = docs.select(F.col("doc_id").cast("long"), "text", block_id)

    def score_wave(wave: int) -> DataFrame:
        by_block = texts.filter(F.col("block") % waves == wave).groupBy("block")
        requests = by_block.applyInArrow(
            lambda rows: _build_lookup_requests(rows, predictor), BUNDLE_SCHEMA
        )
        responses = (
            requests.groupBy("shard")
            .cogroup(model.entries.groupBy("shard"))
            .applyInArrow(
                lambda bundles, entries: _lookup_entries(bundles, entries, predictor),
                BUNDLE_SCHEMA,
            )
        )
        return by_block.cogroup(responses.groupBy("sender")).applyInArrow(
            lambda rows, bundles: _compute_scores(
                rows, bundles, predictor, smoothed_total
            ),
            _SCORES_SCHEMA,
        )

    scores = union_by_name(
        *(step_table(score_wave(wave)) for wave in range(min(waves, num_blocks)))
    )
    return scores.withColumn(
        "perplexity", F.pow(10.0, -F.col("score") / F.col("n_tokens"))
    )


def _estimate_size_bytes(docs: DataFrame) -> int:
    return (
        docs.agg(
            F.sum(F.zeroifnull(F.octet_length("text")) + _ROW_OVERHEAD_BYTES)
        ).first()[0]
        or 0
    )


def _tokenize(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated token hashes of all texts and the token count of each text."""
    tokens, token_counts = [], []
    for batch in split_batches_by_size(rows.to_batches(), 1 << 18):
        texts = TextBuffer(text.lower() for text in to_utf8_bytes(batch["text"]))
        starts, ends = texts.words()
        word_counts = texts.counts(starts)
        tokens.append(
            np.insert(
                texts.hashes(starts, ends), np.cumsum(word_counts), _BOUNDARY_TOKEN
            )
        )
        token_counts.append(word_counts + 1)
    return np.concatenate(tokens), np.concatenate(token_counts)


def _build_lookup_requests(rows: pa.Table, predictor: Predictor) -> pa.Table:
    tokens, _ = _tokenize(rows)
    words = np.sort(tokens)
    pairs = np.sort(hash_pairs(np.roll(tokens, 1), tokens))
    words = words[is_run_start(words)]
    pairs = pairs[is_run_start(pairs)]
    shard_ids = hash_to_shard(words, predictor.word_shards), hash_to_shard(
        pairs, predictor.cells
    )
    shard_ids = np.concatenate([shard_ids[0], predictor.word_shards + shard_ids[1]])
    return bundle_records(
        rows["block"][0].as_py(), shard_ids, np.concatenate([words, pairs])
    )


def _lookup_entries(
    requests: pa.Table, entries: pa.Table, predictor: Predictor
) -> pa.Table:
    """Look up the model entry for each requested key; unknown keys get an all-zero entry."""
    if not len(requests):
        return requests
    is_word_shard = requests["shard"][0].as_py() < predictor.word_shards
    dtype = (
        word_entry_dtype(len(predictor.parent_total)) if is_word_shard else np.float32
    )
    lookup_keys = unbundle_records(requests, np.uint64)
    if not len(entries):
        return build_response_bundles(
            requests, np.uint64, np.zeros(len(lookup_keys), dtype)
        )
    (entry,) = entries.to_pylist()
    values = np.append(decompress_array(entry["values"], dtype), np.zeros(1, dtype))
    indices = pc.index_in(
        lookup_keys, pa.array(decompress_array(entry["keys"], np.uint64))
    ).fill_null(-1)
    return build_response_bundles(requests, np.uint64, values.take(indices.to_numpy()))


def _compute_scores(
    rows: pa.Table, responses: pa.Table, predictor: Predictor, smoothed_total: int
) -> pa.Table:
    tokens, n_tokens = _tokenize(rows)
    responses = responses.sort_by("shard")
    first_pair_row = np.searchsorted(
        responses["shard"].to_numpy(), predictor.word_shards
    )
    words = unbundle_records(
        responses[:first_pair_row], word_entry_dtype(len(predictor.parent_total))
    )
    _, pair_indices = distinct_hashes(hash_pairs(np.roll(tokens, 1), tokens))
    pair_weights = unbundle_records(responses[first_pair_row:], np.float32)[
        pair_indices
    ]
    _, tokens = distinct_hashes(tokens)
    probabilities = predictor.probabilities(
        words, np.roll(tokens, 1), tokens, pair_weights
    )

    def sum_per_doc(values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, lengths_to_offsets(n_tokens)[:-1])

    return pa.table(
        {
            "doc_id": rows["doc_id"],
            "n_tokens": n_tokens,
            "n_known": sum_per_doc((words["count"] > 0).take(tokens)),
            "base_score": sum_per_doc(
                np.log10((words["count"] + 1) / smoothed_total).take(tokens)
            ),
            "score": sum_per_doc(np.log10(probabilities)),
        }
    )
