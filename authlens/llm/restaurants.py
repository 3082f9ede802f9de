"""Blocked Gibbs sampler for a Chinese restaurant franchise over the bigrams of a corpus.

Each context word is a restaurant whose customers are the words that follow it, and each of its
tables is a customer of the shared parent restaurant. Pairs are hash-partitioned into *cells* and
words into *shards*, so even the most frequent word is spread over all tasks. In each sweep:

1. The cells send their per-word table counts to the shards.
2. The shards resample the parent's seating, then sample its probabilities and each restaurant's
   auxiliary variable.
3. Conditioned on those, the cells resample the table counts of all their dishes at once.

A pair that occurs once always has exactly one table, so it is counted up front and excluded from
the sweeps.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from authlens.llm.arrays import Batches, distinct_hashes, splitmix64, stable_argsort
from authlens.llm.bundles import (
    BUNDLE_SCHEMA,
    build_response_bundles,
    bundle_records,
    compress_array,
    unbundle_records,
    hash_to_shard,
    decompress_array,
)
from authlens.llm.seating import sample_table_counts
from authlens.llm.steps import create_loop_table

PAIR_DTYPE = np.dtype([("context", "u8"), ("word", "u8"), ("count", "u4")])
# Per word: its token count, the tables in its restaurant, and the tables serving it in any restaurant.
_WORD_STATS_DTYPE = np.dtype(
    [("word", "u8"), ("count", "i8"), ("tables", "i8"), ("served", "i8")]
)
_DRAW_DTYPE = np.dtype([("restaurant", "f4"), ("dish", "f4")])
# A dictionary-encoded pair: context and word are indices into the cell's sorted word array.
_DISH_DTYPE = np.dtype([("context", "i4"), ("word", "i4"), ("count", "i8")])

_CELL_SCHEMA = (
    "cell long, words binary, dishes binary, once long, twice long, tables long"
)
_SEATED_CELL_SCHEMA = f"{_CELL_SCHEMA}, seatings array<binary>, parent_tables long"
ENTRIES_SCHEMA = "shard long, keys binary, values binary"


def hash_pairs(contexts: np.ndarray, words: np.ndarray) -> np.ndarray:
    return splitmix64(contexts * 3 + words)


def word_entry_dtype(num_samples: int) -> np.dtype:
    """Return the dtype for a word's count and its per-sample table count and parent weight."""
    return np.dtype(
        [
            ("count", "i8"),
            ("tables", "f4", (num_samples,)),
            ("weight", "f4", (num_samples,)),
        ]
    )


@dataclass(frozen=True)
class PitmanYorPrior:
    """The parameters of a Pitman-Yor process."""

    discount: float
    concentration: float

    def draw_rate(
        self, tables: np.ndarray | int, rng: np.random.Generator
    ) -> np.ndarray:
        """Sample the new-table weight via the auxiliary variable that decouples the dishes."""
        return self.discount * rng.gamma(self.concentration / self.discount + tables)


class RestaurantFranchise:
    """Sampler state (counts and current seating), materialized on shared storage."""

    def __init__(self, pairs: DataFrame, num_shards: int):
        """Initialize from ``pairs``: bundles of ``PAIR_DTYPE`` records, sharded by pair hash."""
        self._shards = num_shards
        self._cells = create_loop_table(
            pairs.groupBy("shard").applyInArrow(_count_cell_pairs, _CELL_SCHEMA)
        )
        cells = self._cells.rows
        partial_stats = _flat_map_rows(
            cells,
            lambda cell: _compute_static_word_stats(cell, num_shards),
            BUNDLE_SCHEMA,
        )
        self._census = create_loop_table(
            partial_stats.groupBy("shard").applyInArrow(
                _merge_word_stats,
                "shard long, census binary, vocabulary long, tokens long",
            )
        )
        self._seated = create_loop_table(
            _flat_map_rows(cells, _init_seating, _SEATED_CELL_SCHEMA)
        )
        self.vocabulary, self.tokens = _sum_columns(
            self._census.rows, "vocabulary", "tokens"
        )
        self.once, self.twice, self._tables = _sum_columns(
            cells, "once", "twice", "tables"
        )
        self._parent_tables = self.vocabulary

    def sweep(
        self,
        prior: PitmanYorPrior,
        parent_prior: PitmanYorPrior,
        num_samples: int,
        seed: list[int],
    ) -> None:
        """Run one Gibbs sweep, retaining the last ``num_samples`` seatings."""
        new_table_rate = self._novelty(parent_prior, seed)
        normalizer = parent_prior.concentration + self._tables

        def sample_shard(
            key: tuple, word_stats: pa.Table, seating_stats: pa.Table
        ) -> pa.Table:
            rng = np.random.default_rng([*seed, 1, key[0].as_py()])
            _, word_idx, (tables,), (served,) = _aggregate_word_totals(
                word_stats, seating_stats, 1
            )
            parent_tables = sample_table_counts(
                served, np.full(len(served), new_table_rate), parent_prior.discount, rng
            )
            draws = np.empty(len(served), _DRAW_DTYPE)
            draws["restaurant"] = prior.draw_rate(tables, rng)
            dish_weights = rng.gamma(served - parent_prior.discount * parent_tables)
            draws["dish"] = (dish_weights + new_table_rate) / normalizer
            responses = build_response_bundles(
                seating_stats, _seating_stats_dtype(1), draws[word_idx]
            )
            # Route the shard's parent table count to sentinel cell -1, where the counts are summed.
            subtotal = bundle_records(
                -1, np.array([key[0].as_py()]), parent_tables.sum(keepdims=True)
            )
            return pa.concat_tables([responses, subtotal])

        def resample_cell(key: tuple, cells: pa.Table, responses: pa.Table) -> pa.Table:
            if key[0].as_py() < 0:
                cell = {
                    "cell": -1,
                    "parent_tables": unbundle_records(responses, np.int64).sum(),
                }
                return pa.Table.from_pylist([cell], cells.schema)
            (cell,), draws = cells.to_pylist(), unbundle_records(
                responses.sort_by("shard"), _DRAW_DTYPE
            )
            rng = np.random.default_rng([*seed, 2, cell["cell"]])
            dishes = _decode_dishes(cell)
            rates = draws["restaurant"][dishes["context"]].astype(float)
            rates *= draws["dish"][dishes["word"]]
            tables = sample_table_counts(dishes["count"], rates, prior.discount, rng)
            cell["seatings"] = [*cell["seatings"], compress_array(tables)][
                -num_samples:
            ]
            cell["tables"] = cell["once"] + tables.sum()
            return pa.Table.from_pylist([cell], cells.schema)

        responses = (
            self._with_reports(1)
            .applyInArrow(sample_shard, BUNDLE_SCHEMA)
            .groupBy("sender")
        )
        cogrouped = self._seating().groupBy("cell").cogroup(responses)
        self._seated.advance(cogrouped.applyInArrow(resample_cell, _SEATED_CELL_SCHEMA))
        self._tables, self._parent_tables = _sum_columns(
            self._seated.rows, "tables", "parent_tables"
        )

    def word_entries(
        self, parent_prior: PitmanYorPrior, num_samples: int, seed: list[int]
    ) -> DataFrame:
        """Return each shard's :func:`word_entry_dtype` values and parent customer/table counts."""
        new_table_rate = self._novelty(parent_prior, seed)

        def build_entries(
            key: tuple, word_stats: pa.Table, seating_stats: pa.Table
        ) -> pa.Table:
            rng = np.random.default_rng([*seed, 1, key[0].as_py()])
            static_stats, _, tables, served = _aggregate_word_totals(
                word_stats, seating_stats, num_samples
            )
            rates = np.full(len(static_stats), new_table_rate)
            parent_tables = np.array(
                [
                    sample_table_counts(row, rates, parent_prior.discount, rng)
                    for row in served
                ]
            )
            values = np.empty(len(static_stats), word_entry_dtype(num_samples))
            values["count"], values["tables"] = static_stats["count"], tables.T
            values["weight"] = (served - parent_prior.discount * parent_tables).T
            totals = {
                "customers": served.sum(axis=1),
                "tables": parent_tables.sum(axis=1),
            }
            return _row(
                shard=key[0],
                keys=compress_array(static_stats["word"]),
                values=compress_array(values),
                **totals,
            )

        schema = f"{ENTRIES_SCHEMA}, customers array<long>, tables array<long>"
        return self._with_reports(num_samples).applyInArrow(build_entries, schema)

    def pair_entries(self, prior: PitmanYorPrior) -> DataFrame:
        """Return, per cell, each pair's weight: ``count - discount * mean table count``."""

        def build_entries(cell: dict) -> pa.Table:
            words = decompress_array(cell["words"], np.uint64)
            dishes = _decode_dishes(cell)
            tables = np.ones(len(dishes))
            tables[dishes["count"] > 1] = _decode_seatings(
                cell, len(cell["seatings"])
            ).mean(axis=0)
            keys, inverse = distinct_hashes(
                hash_pairs(words[dishes["context"]], words[dishes["word"]])
            )
            weights = np.bincount(inverse, dishes["count"] - prior.discount * tables)
            return _row(
                shard=cell["cell"],
                keys=compress_array(keys),
                values=compress_array(weights.astype(np.float32)),
            )

        cells_with_seatings = self._cells.rows.join(
            self._seating().select("cell", "seatings"), "cell"
        )
        return _flat_map_rows(cells_with_seatings, build_entries, ENTRIES_SCHEMA)

    def discard(self) -> None:
        for table in (self._cells, self._census, self._seated):
            table.discard()

    def _seating(self) -> DataFrame:
        return self._seated.rows.filter("cell >= 0")

    def _novelty(self, parent_prior: PitmanYorPrior, seed: list[int]) -> float:
        """Sample the per-word weight of a new parent table.

        The base distribution is uniform over the vocabulary plus one unknown word.
        """
        rate = parent_prior.draw_rate(self._parent_tables, np.random.default_rng(seed))
        return float(rate) / (self.vocabulary + 1)

    def _with_reports(self, num_samples: int):
        num_shards = self._shards
        seating_stats = _flat_map_rows(
            self._seating(),
            lambda cell: _compute_seating_stats(cell, num_shards, num_samples),
            BUNDLE_SCHEMA,
        )
        return self._census.rows.groupBy("shard").cogroup(
            seating_stats.groupBy("shard")
        )


def _flat_map_rows(
    df: DataFrame, func: Callable[[dict], pa.Table], schema: str
) -> DataFrame:
    def map_batches(batches: Batches) -> Batches:
        for batch in batches:
            for index in range(len(batch)):
                yield from func(batch.slice(index, 1).to_pylist()[0]).to_batches()

    return df.mapInArrow(map_batches, schema)


def _row(**values: object) -> pa.Table:
    return pa.Table.from_pylist([values])


def _sum_columns(df: DataFrame, *columns: str) -> list[int]:
    return [total or 0 for total in df.groupBy().sum(*columns).first()]


def _sum_by_index(indices: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    return np.bincount(indices, values, size).astype(np.int64)


def _decode_dishes(cell: dict) -> np.ndarray:
    return decompress_array(cell["dishes"], _DISH_DTYPE)


def _decode_seatings(cell: dict, num_samples: int) -> np.ndarray:
    return np.array(
        [
            decompress_array(seating, np.int64)
            for seating in cell["seatings"][-num_samples:]
        ]
    )


def _encode_dishes(
    contexts: np.ndarray, words: np.ndarray, counts: np.ndarray
) -> dict[str, bytes]:
    """Encode pairs sorted by context. The sort is stable, so any subset keeps its order."""
    distinct_words, inverse = distinct_hashes(np.concatenate([contexts, words]))
    dishes = np.empty(len(counts), _DISH_DTYPE)
    (dishes["context"], dishes["word"]), dishes["count"] = np.split(inverse, 2), counts
    return {
        "words": compress_array(distinct_words),
        "dishes": compress_array(dishes.take(stable_argsort(dishes["context"]))),
    }


def _count_cell_pairs(key: tuple, bundles: pa.Table) -> pa.Table:
    pairs = unbundle_records(bundles, PAIR_DTYPE)
    keys, inverse = distinct_hashes(hash_pairs(pairs["context"], pairs["word"]))
    counts = _sum_by_index(inverse, pairs["count"], len(keys))
    pair_idx = np.empty(len(keys), np.int64)
    pair_idx[inverse] = np.arange(len(pairs))
    encoded = _encode_dishes(
        pairs["context"][pair_idx], pairs["word"][pair_idx], counts
    )
    totals = {
        "once": (counts == 1).sum(),
        "twice": (counts == 2).sum(),
        "tables": len(keys),
    }
    return _row(cell=key[0], **encoded, **totals)


def _init_seating(cell: dict) -> pa.Table:
    words = decompress_array(cell["words"], np.uint64)
    dishes = _decode_dishes(cell)
    dishes = dishes[dishes["count"] > 1]
    cell |= _encode_dishes(
        words[dishes["context"]], words[dishes["word"]], dishes["count"]
    )
    return _row(
        **cell,
        seatings=[compress_array(np.ones(len(dishes), np.int64))],
        parent_tables=0,
    )


def _compute_static_word_stats(cell: dict, num_shards: int) -> pa.Table:
    """Compute the seating-independent word stats: token counts and tables of singleton pairs."""
    words = decompress_array(cell["words"], np.uint64)
    dishes = _decode_dishes(cell)
    stats = np.empty(len(words), _WORD_STATS_DTYPE)
    is_singleton = dishes["count"] == 1
    stats["word"], stats["count"] = words, _sum_by_index(
        dishes["word"], dishes["count"], len(words)
    )
    stats["tables"] = _sum_by_index(dishes["context"], is_singleton, len(words))
    stats["served"] = _sum_by_index(dishes["word"], is_singleton, len(words))
    return bundle_records(cell["cell"], hash_to_shard(words, num_shards), stats)


def _merge_word_stats(key: tuple, bundles: pa.Table) -> pa.Table:
    partial_stats = unbundle_records(bundles, _WORD_STATS_DTYPE)
    words, inverse = distinct_hashes(np.ascontiguousarray(partial_stats["word"]))
    word_stats = np.empty(len(words), _WORD_STATS_DTYPE)
    word_stats["word"] = words
    for field in ("count", "tables", "served"):
        word_stats[field] = _sum_by_index(inverse, partial_stats[field], len(words))
    return _row(
        shard=key[0],
        census=compress_array(word_stats),
        vocabulary=len(words),
        tokens=word_stats["count"].sum(),
    )


def _seating_stats_dtype(num_samples: int) -> np.dtype:
    return np.dtype(
        [
            ("word", "u8"),
            ("tables", "i8", (num_samples,)),
            ("served", "i8", (num_samples,)),
        ]
    )


def _compute_seating_stats(cell: dict, num_shards: int, num_samples: int) -> pa.Table:
    words = decompress_array(cell["words"], np.uint64)
    dishes = _decode_dishes(cell)
    stats = np.empty(len(words), _seating_stats_dtype(num_samples))
    stats["word"] = words
    for sample, tables in enumerate(_decode_seatings(cell, num_samples)):
        stats["tables"][:, sample] = _sum_by_index(
            dishes["context"], tables, len(words)
        )
        stats["served"][:, sample] = _sum_by_index(dishes["word"], tables, len(words))
    return bundle_records(cell["cell"], hash_to_shard(words, num_shards), stats)


def _aggregate_word_totals(
    word_stats: pa.Table, bundles: pa.Table, num_samples: int
) -> tuple[np.ndarray, ...]:
    """Combine a shard's static word stats with the seating stats received from the cells.

    Returns the static stats, the word index of each received record, and the per-sample
    ``tables`` and ``served`` totals of each word.
    """
    static_stats = decompress_array(word_stats["census"][0].as_py(), _WORD_STATS_DTYPE)
    seating_stats = unbundle_records(bundles, _seating_stats_dtype(num_samples))
    word_idx = np.searchsorted(
        np.ascontiguousarray(static_stats["word"]), seating_stats["word"]
    )
    tables, served = (
        static_stats[field]
        + np.array(
            [
                _sum_by_index(word_idx, sample, len(static_stats))
                for sample in seating_stats[field].T
            ]
        )
        for field in ("tables", "served")
    )
    return static_stats, word_idx, tables, served
