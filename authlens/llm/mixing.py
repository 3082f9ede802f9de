"""Mix sources to target weights by Sainte-Laguë apportionment, using only built-in expressions.

The mix consists of blocks with equal word counts. Blocks are allocated to the sources with the
highest quotients ``target / (2 * blocks + 1)``, then to each source's shards in the same way.
Each shard treats its documents, in seeded order, as a circular sequence of blocks and selects its
quota of consecutive blocks from a seeded starting block. As a result, nothing repeats until its
whole shard has been used, and at most two documents per shard are truncated.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from authlens.llm.documents import WHITESPACE_PATTERN, WORD_PATTERN, word_count
from authlens.llm.steps import step_table
from authlens.operators.joins import join_summary
from authlens.operators.ordering import with_sequential_ids

Weights = Mapping[str | None, float] | Sequence[float]

_MIN_BLOCKS_PER_SOURCE = 1000


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    share: float = 1.0,
    max_epochs: int = 3,
    block_words: int = 2048,
    shard_docs: int = 4096,
    seed: int = 0,
    carry: Sequence[str] = ("*",),
) -> DataFrame:
    """Compute how much of each document goes into a mix of ``share`` times the corpus word count.

    ``weights`` is either a mapping from ``source`` to weight (unlisted sources get zero) or a
    sequence cycled over the sources in code-point order, nulls last. Each target is capped at
    ``max_epochs`` times the source size, and the excess is redistributed by weight. Blocks have
    ``block_words`` words, or fewer if the average source would otherwise get under 1,000 blocks.

    Returns one row per input row: ``document`` (a struct of the ``carry`` columns, regardless of
    their names), ``size`` (its word count), ``source_size``, ``target``, ``taken`` (words selected,
    including repeats) and ``excerpts`` (``skip`` and ``words`` for each time it is selected). A null
    source is treated as its own source, and a null text has zero words. Duplicate rows and null ids
    count like any other row. Ties between quotients go to the earlier source or shard. The mix is
    deterministic for a given seed, and empty input produces empty output.
    """
    sized_docs = step_table(
        docs.select(
            F.struct(*carry).alias("document"),
            # Non-null join key that preserves the sort order of the sources.
            F.coalesce(F.concat(F.lit("0"), "source"), F.lit("1")).alias("origin"),
            word_count("text").alias("size"),
            F.xxhash64(F.lit(seed), "doc_id", "text").alias("draw"),
        )
    )
    sources = sized_docs.groupBy("origin").agg(
        F.sum("size").alias("source_size"),
        F.ceil(F.count("*") / shard_docs).alias("shards"),
    )
    sources = with_sequential_ids(sources, "rank", ["origin"]).withColumn(
        "weight", _source_weight(weights)
    )
    sources = step_table(_with_target_words(sources, share, max_epochs))
    target_words, n_sources = sources.agg(
        F.zeroifnull(F.sum("target")), F.count("*")
    ).first()
    target_words = round(target_words)
    block_size = max(
        1,
        min(block_words, target_words // (_MIN_BLOCKS_PER_SOURCE * max(n_sources, 1))),
    )

    def block_capacity(words_col: str) -> Column:
        return F.expr(
            f"({words_col} * {max_epochs} + {block_size - 1}) div {block_size}"
        ).alias("capacity")

    source_allocations = apportion(
        sources.select(
            F.lit(0).alias("house"),
            F.lit(round(target_words / block_size)).cast("long").alias("house_seats"),
            F.col("rank").alias("party"),
            F.col("target").alias("votes"),
            block_capacity("source_size"),
        )
    )
    sharded_docs = sized_docs.join(sources, "origin").withColumn(
        "shard", F.pmod("draw", "shards")
    )
    shard_sizes = sharded_docs.groupBy(
        F.col("rank").alias("house"), F.col("shard").alias("party")
    ).agg(F.sum("size").alias("votes"))
    source_quotas = source_allocations.select(
        F.col("party").alias("house"), F.col("seats").alias("house_seats")
    )
    shard_allocations = apportion(
        shard_sizes.select("*", block_capacity("votes")).join(source_quotas, "house")
    )
    shard_quotas = shard_allocations.selectExpr(
        "house AS rank", "party AS shard", "votes AS ring", "seats AS quota"
    )
    return _intersect_selected_blocks(
        sharded_docs.join(step_table(shard_quotas), ["rank", "shard"]),
        block_size,
        max_epochs,
        seed,
    )


def build_mixed_documents(
    docs: DataFrame, weights: Weights, **options: float
) -> DataFrame:
    """Return each row of ``docs`` once for every time :func:`mix_sources` selects it.

    Repeated rows keep their ``doc_id``. For a partial excerpt, ``text`` holds only the selected words.
    """
    words = F.regexp_extract_all(
        "document.text", F.lit(f"{WORD_PATTERN}{WHITESPACE_PATTERN}*"), 0
    )
    excerpt_text = F.array_join(F.slice(words, F.col("skip") + 1, F.col("words")), "")
    text = F.when(F.col("words") == F.col("size"), F.col("document.text")).otherwise(
        excerpt_text
    )
    return (
        mix_sources(docs, weights, **options)
        .select("document", "size", F.inline("excerpts"))
        .select(F.col("document").withField("text", text).alias("document"))
        .select("document.*")
    )


def apportion(parties: DataFrame) -> DataFrame:
    """Add ``seats``: each party's share of its house's seats by the Sainte-Laguë method.

    ``parties`` has ``house``, ``house_seats``, ``party``, ``votes`` and ``capacity``, which must be
    at least the party's proportional share. Rounding changes a share by at most half a seat, so all
    but about one seat per party are guaranteed, and only quotients for contested seats are ranked.
    """
    parties = step_table(parties)
    house_totals = parties.groupBy("house").agg(
        F.sum("votes").alias("all"), F.count("*").alias("rivals")
    )

    def rounded_share(margin: Column) -> Column:
        share = F.try_divide("votes", "all") * (F.col("house_seats") + margin)
        return F.least(F.greatest(F.floor(share + 0.5), F.lit(0)), "capacity")

    margin = F.col("rivals") / 2 + 1
    # When large parties reach capacity, the remaining seats can go to any party below its share.
    max_seats = F.greatest(rounded_share(margin), rounded_share(F.lit(0)) + 1)
    seat_bounds = step_table(
        join_summary(parties, house_totals, ["house"]).withColumns(
            {"sure": rounded_share(-margin), "possible": F.least(max_seats, "capacity")}
        )
    )
    quotients = (
        seat_bounds.filter("votes > 0 AND possible > sure")
        .withColumn("held", F.explode(F.sequence("sure", F.col("possible") - 1)))
        .select(
            "house",
            "party",
            (F.col("votes") / (2 * F.col("held") + 1)).alias("quotient"),
        )
    )
    ranked_quotients = with_sequential_ids(
        quotients, "position", ["house", F.desc("quotient"), "party"]
    )
    first_positions = ranked_quotients.groupBy("house").agg(
        F.min("position").alias("first")
    )
    remaining_seats = seat_bounds.groupBy("house").agg(
        (F.max("house_seats") - F.sum("sure")).alias("vacant")
    )
    extra_seats = (
        join_summary(
            ranked_quotients, first_positions.join(remaining_seats, "house"), ["house"]
        )
        .filter("position - first < vacant")
        .groupBy("house", "party")
        .count()
    )
    seats = (F.col("sure") + F.zeroifnull("count")).alias("seats")
    return seat_bounds.join(extra_seats, ["house", "party"], "left").select(
        *parties.columns, seats
    )


def _source_weight(weights: Weights) -> Column:
    if any(
        value < 0
        for value in (weights.values() if isinstance(weights, Mapping) else weights)
    ):
        raise ValueError("weights cannot be negative")
    if isinstance(weights, Mapping):
        source_keys = F.lit(
            ["1" if source is None else f"0{source}" for source in weights]
        )
        weight_map = F.map_from_arrays(
            source_keys, F.lit([float(value) for value in weights.values()])
        )
        return F.zeroifnull(F.try_element_at(weight_map, "origin"))
    weight_cycle = F.lit([float(value) for value in weights])
    return weight_cycle[((F.col("rank") - 1) % len(weights)).cast("int")]


def _with_target_words(sources: DataFrame, share: float, max_epochs: int) -> DataFrame:
    """Add ``target``, increasing the words per unit of weight until no more sources hit their cap."""
    max_words = F.col("source_size") * max_epochs
    weight = F.col("weight")
    words_per_weight, prev_n_capped = 0.0, None
    while True:
        is_capped = weight * words_per_weight >= max_words
        total_words, n_capped, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.count_if(is_capped),
            F.zeroifnull(F.sum(F.when(is_capped, max_words))),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        if n_capped == prev_n_capped or not uncapped_weight:
            return sources.withColumn(
                "target", F.least(weight * words_per_weight, max_words.cast("double"))
            )
        words_per_weight = max(
            words_per_weight, (share * total_words - capped_words) / uncapped_weight
        )
        prev_n_capped = n_capped


def _intersect_selected_blocks(
    sharded_docs: DataFrame, block_size: int, max_epochs: int, seed: int
) -> DataFrame:
    """Intersect each document's word range with the selected blocks, for each pass over its shard."""
    shard_window = Window.partitionBy("rank", "shard").orderBy("draw", "size")
    cumulative_words = F.sum("size").over(
        shard_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    n_blocks = F.greatest(F.expr(f"ring div {block_size}"), F.lit(1))
    start = F.pmod(F.xxhash64(F.lit(seed), "origin", "shard"), n_blocks) * block_size
    length = F.least(F.col("quota") * block_size, F.col("ring") * max_epochs)

    def build_excerpt(epoch: Column) -> Column:
        relative_start = F.col("start") - F.col("offset") - epoch * F.col("ring")
        skip = F.greatest(relative_start, F.lit(0))
        stop = F.least(relative_start + F.col("length"), "size")
        return F.struct(skip.alias("skip"), (stop - skip).alias("words"))

    excerpts = F.transform(F.sequence(F.lit(0), F.lit(max_epochs)), build_excerpt)
    selected_words = F.aggregate(
        "excerpts.words", F.lit(0).cast("long"), lambda total, words: total + words
    )
    return (
        sharded_docs.withColumns(
            {
                "offset": cumulative_words - F.col("size"),
                "start": start,
                "length": length,
            }
        )
        .withColumn(
            "excerpts", F.filter(excerpts, lambda excerpt: excerpt["words"] > 0)
        )
        .select(
            "document",
            "size",
            "source_size",
            "target",
            selected_words.alias("taken"),
            "excerpts",
        )
    )
