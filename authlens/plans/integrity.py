"""Detect tampering, replayed rows and data loss in the login table, and report clock skew."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from authlens.functions.clock import day_column, round_to_second, to_seconds
from authlens.functions.logins import integrity_hash
from authlens.functions.text import first_matching_label
from authlens.operators.joins import union_by_name
from authlens.operators.ordering import with_running_totals
from authlens.rules import BRUTE_FORCE_RULE, Rule
from authlens.schema import Table
from authlens.session import materialize

LOG_SEALS = Table(
    "log_seals",
    {
        "day": "date",
        "logins": "bigint",
        "first_log_id": "bigint",
        "last_log_id": "bigint",
        "previous_seal": "string",
        "seal": "string",
    },
)

# Each block holds at most 2^17 blocks of the previous level; the top level splits ids by sign.
_ID_BLOCK_BITS = (12, 29, 46, 63)


def with_log_hash(logins: DataFrame) -> DataFrame:
    """Compute ``log_hash`` for every login, overwriting any client-supplied value."""
    return logins.withColumn("log_hash", integrity_hash())


def verify_log_hash(logins: DataFrame) -> DataFrame:
    """Check each login against its stored hash; ``verdict`` is ok, mismatch or missing."""
    stored_hash = F.col("log_hash")
    verdict_conditions = {
        "missing": stored_hash.isNull(),
        "ok": stored_hash == integrity_hash(),
    }
    return logins.select(
        "log_id", first_matching_label(verdict_conditions, "mismatch").alias("verdict")
    )


def find_duplicate_logins(logins: DataFrame) -> DataFrame:
    """Find groups of logins that match on every column covered by the integrity hash."""
    return (
        logins.groupBy("user_id", "ip_address", "event_time", "status")
        .agg(
            F.count("*").alias("copies"),
            F.min("log_id").alias("first_log_id"),
            F.max("log_id").alias("last_log_id"),
            F.count_distinct("log_hash").alias("stored_hashes"),
        )
        .filter("copies > 1")
    )


def find_log_id_gaps(logins: DataFrame) -> DataFrame:
    """Find gaps in the ``log_id`` sequence, with the ids and times of the logins on either side.

    Ids are compared within blocks, then blocks within larger blocks, and so on. Each window
    partition holds only one block's direct children, and only the first level shuffles every login.
    """
    id_ranges = logins.select("log_id", "event_time", "log_id", "event_time").toDF(
        "first_id", "first_time", "last_id", "last_time"
    )
    adjacent_pairs = []
    for bits in _ID_BLOCK_BITS:
        block = F.shiftright("first_id", bits)
        window = Window.partitionBy(block).orderBy("first_id")
        adjacent_pairs.append(
            id_ranges.select(
                F.lag("last_id").over(window).alias("after_log_id"),
                F.col("first_id").alias("before_log_id"),
                F.lag("last_time").over(window).alias("after_time"),
                F.col("first_time").alias("before_time"),
            )
        )
        id_ranges = id_ranges.groupBy(block).agg(
            F.min("first_id").alias("first_id"),
            F.min_by("first_time", "first_id").alias("first_time"),
            F.max("last_id").alias("last_id"),
            F.max_by("last_time", "last_id").alias("last_time"),
        )
    sign_boundary_pair = id_ranges.selectExpr(
        "min(last_id)",
        "max(first_id)",
        "min_by(last_time, last_id)",
        "max_by(first_time, first_id)",
    )
    return (
        union_by_name(*adjacent_pairs)
        .union(sign_boundary_pair)
        .filter("try_add(after_log_id, 1) < before_log_id")
        .withColumn("missing", F.expr("before_log_id - 1 - after_log_id"))
        .select("after_log_id", "before_log_id", "missing", "after_time", "before_time")
    )


def _compute_daily_digests(logins: DataFrame, secret: str) -> DataFrame:
    """Compute each day's login count, id range and order-independent digest.

    The digest sums four 64-bit words derived from each row's SHA-256, so it supports partial
    aggregation before the shuffle and no task has to process a whole day.
    """
    # Length-prefix the address so that the encoding is unambiguous even if it contains "|".
    fields = (
        "log_id",
        "user_id",
        to_seconds("event_time"),
        F.length("ip_address"),
        "ip_address",
    )
    row_hash = F.sha2(F.concat_ws("|", F.lit(secret), *fields, "status"), 256)
    word_sums = (
        F.sum(F.xxhash64(F.lit(word_index), "_hash").cast("decimal(28,0)")).cast(
            "string"
        )
        for word_index in range(4)
    )
    return (
        logins.select("log_id", day_column("event_time"), row_hash.alias("_hash"))
        .groupBy("day")
        .agg(
            F.count("*").alias("logins"),
            F.min("log_id").alias("first_log_id"),
            F.max("log_id").alias("last_log_id"),
            F.concat_ws("|", "day", F.count("*"), *word_sums).alias("digest"),
        )
    )


def _compute_seal(previous_seal: Column, digest: Column) -> Column:
    return F.sha2(F.concat_ws("|", previous_seal, digest), 256)


def daily_log_seals(
    logins: DataFrame, secret: str = "", existing_seals: DataFrame | None = None
) -> DataFrame:
    """Build a hash chain with one seal per day, covering that day's logins and the previous seal.

    Unlike row hashes, seals detect deleted rows and edits whose hash was recomputed. If a
    ``secret`` is set, it is needed to craft changes that leave a seal intact. If
    ``existing_seals`` is given, only later days are sealed, continuing from the latest seal.
    """
    initial_seal = F.lit(None).cast("string")
    if existing_seals is not None and (
        latest := existing_seals.orderBy(F.desc("day")).first()
    ):
        logins = logins.filter(day_column("event_time") > latest.day)
        initial_seal = F.lit(latest.seal)

    def append_seal(seals: Column, day: Column) -> Column:
        return F.array_append(
            seals, _compute_seal(F.element_at(seals, -1), day["digest"])
        )

    def with_seals(day: Column, index: Column) -> Column:
        seals = F.col("seals")
        return day.withField("previous_seal", seals[index]).withField(
            "seal", seals[index + 1]
        )

    # The collected array stays small: it has one element per calendar day.
    return (
        _compute_daily_digests(logins, secret)
        .agg(F.sort_array(F.collect_list(F.struct("*"))).alias("days"))
        .withColumn("seals", F.aggregate("days", F.array(initial_seal), append_seal))
        .select(F.inline(F.transform("days", with_seals)))
        .drop("digest")
    )


def verify_seals(logins: DataFrame, seals: DataFrame, secret: str = "") -> DataFrame:
    """Check each day against its stored seal: intact, altered, emptied, unsealed or unlinked.

    Each seal is recomputed from the stored ``previous_seal``, so an altered day does not affect
    the ``verdict`` of other days. A day is unlinked if its ``previous_seal`` differs from the
    preceding seal in the table, because a seal was removed or replaced.
    """
    # An unpartitioned window is safe here: there is only one row per calendar day.
    seals = seals.withColumn("seal_before", F.lag("seal").over(Window.orderBy("day")))
    days = seals.join(
        _compute_daily_digests(logins, secret).select("day", "digest"), "day", "full"
    )
    verdict_conditions = {
        "unsealed": F.col("seal").isNull(),
        "emptied": F.col("digest").isNull(),
        "altered": F.col("seal")
        != _compute_seal(F.col("previous_seal"), F.col("digest")),
        "unlinked": F.expr("NOT previous_seal <=> seal_before"),
    }
    return days.select(
        "day", first_matching_label(verdict_conditions, "intact").alias("verdict")
    )


def clock_skew_report(feed: DataFrame, rule: Rule = BRUTE_FORCE_RULE) -> DataFrame:
    """Summarize how many seconds ``event_time`` lags ``ingest_time``, per ingestion day.

    ``stale`` attempts are older than the rule's lookback. ``ahead`` allows one second for rounding.
    ``p99_lag`` is exact, computed from a cumulative histogram of the lags.
    """
    attempts = (
        feed.select("attempt_id", "ingest_time", "event_time")
        .dropna()
        .distinct()
        .withColumn("event_time", round_to_second("event_time"))
    )
    lag = (to_seconds("ingest_time") - to_seconds("event_time")).alias("lag")
    histogram = materialize(
        attempts.groupBy(day_column("ingest_time"), lag).agg(
            F.count("*").alias("n"),
            F.count_if(day_column("event_time") != day_column("ingest_time")).alias(
                "other_day"
            ),
        )
    )
    cumulative = with_running_totals(
        histogram, ["day"], ["lag"], {"within": F.col("n")}
    )
    # Small enough to broadcast: there is only one row per calendar day.
    daily_totals = F.broadcast(
        histogram.groupBy("day").agg(F.sum("n").alias("attempts"))
    )

    def count_attempts_if(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("n")).otherwise(0))

    return (
        cumulative.join(daily_totals, "day")
        .groupBy("day", "attempts")
        .agg(
            count_attempts_if(F.col("lag") > rule.lookback).alias("stale"),
            count_attempts_if(F.col("lag") < -1).alias("ahead"),
            F.sum("other_day").alias("other_day"),
            F.min("lag").alias("min_lag"),
            F.min(F.when(F.expr("100 * within >= 99 * attempts"), F.col("lag"))).alias(
                "p99_lag"
            ),
            F.max("lag").alias("max_lag"),
        )
    )
