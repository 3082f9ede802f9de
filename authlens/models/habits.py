"""Per-account behavioural baselines: failure rate, login hours and source IP addresses."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from authlens.functions.clock import day_column
from authlens.functions.logins import failed
from authlens.operators.joins import join_summary

_HOURS_PER_BAND = 4
_HOUR_BAND_EXPR = f"int(hour(event_time) div {_HOURS_PER_BAND})"
_HOUR_BAND_COLUMNS = [f"from_hour_{hour}" for hour in range(0, 24, _HOURS_PER_BAND)]
COUNT_COLUMNS = ["attempts", "failures", *_HOUR_BAND_COLUMNS]

# Prior probabilities of a login status, hour band and address for an account with no history.
_STATUS_PRIOR = 0.5
_BAND_PRIOR = 1 / len(_HOUR_BAND_COLUMNS)
_ADDRESS_PRIOR = 0.05


def aggregate_habit_counts(attempts: DataFrame, time_col: str) -> DataFrame:
    """Aggregate ``COUNT_COLUMNS`` by account, IP address and day of ``time_col``."""
    return attempts.groupBy("user_id", "ip_address", day_column(time_col)).agg(
        F.count("*").alias("attempts"),
        F.count_if(failed()).alias("failures"),
        *(
            F.expr(f"count_if({_HOUR_BAND_EXPR} = {index}) AS {name}")
            for index, name in enumerate(_HOUR_BAND_COLUMNS)
        ),
    )


@dataclass(frozen=True)
class HabitModel:
    """Scores a login attempt by its surprisal, in bits, given the account's earlier days.

    Attributes:
        half_life_days: Half-life of the exponential decay applied to past attempts.
        memory_days: Lookback window; older attempts are ignored.
        outlier_bits: Minimum score for an attempt to be flagged as an outlier.
        min_baseline: Minimum baseline weight an account needs before outliers are flagged.
    """

    half_life_days: float = 14.0
    memory_days: int = 90
    outlier_bits: float = 14.0
    min_baseline: float = 5.0

    def score(
        self, attempts: DataFrame, habit_counts: DataFrame, time_col: str
    ) -> DataFrame:
        """Add ``baseline_weight``, ``score`` and ``is_outlier``.

        ``habit_counts`` is the output of :func:`aggregate_habit_counts` over both the history and
        ``attempts``. An attempt's own day is excluded, so an attack cannot skew its own baseline.
        """
        dated_attempts = attempts.withColumn("today", day_column(time_col))

        def add_scoring_days(counts: DataFrame, keys: list[str]) -> DataFrame:
            # Both sides are already aggregated by day, so hot keys do not skew this join.
            return counts.join(dated_attempts.select(*keys, "today").distinct(), keys)

        return self.score_against(
            attempts, *self._baselines(habit_counts, add_scoring_days), time_col
        )

    def baselines_on(
        self, habit_counts: DataFrame, scoring_date: date
    ) -> tuple[DataFrame, DataFrame]:
        """Return the account and (account, address) baselines that apply on ``scoring_date``."""
        return self._baselines(
            habit_counts,
            lambda counts, _: counts.withColumn("today", F.lit(scoring_date)),
        )

    def score_against(
        self,
        attempts: DataFrame,
        account_baselines: DataFrame,
        address_baselines: DataFrame,
        time_col: str,
    ) -> DataFrame:
        """Like :meth:`score`, but use precomputed baselines for the attempts' days."""
        dated_attempts = attempts.withColumn("today", day_column(time_col))
        joined = join_summary(
            dated_attempts, account_baselines, ["user_id", "today"], "left"
        )
        joined = join_summary(
            joined, address_baselines, ["user_id", "ip_address", "today"], "left"
        )

        weight = F.col("attempts")
        failures = F.col("failures")
        smoothed_counts = (
            F.when(failed(), failures).otherwise(weight - failures) + _STATUS_PRIOR,
            F.array(*_HOUR_BAND_COLUMNS)[F.expr(_HOUR_BAND_EXPR)] + _BAND_PRIOR,
            F.col("visits") + _ADDRESS_PRIOR,
        )
        surprisal = sum(F.log2((weight + 1) / count) for count in smoothed_counts)
        meets_threshold = F.col("score") >= self.outlier_bits
        return (
            joined.fillna(0.0, [*COUNT_COLUMNS, "visits"])
            .select(
                *attempts.columns,
                weight.alias("baseline_weight"),
                surprisal.alias("score"),
            )
            .withColumn(
                "is_outlier",
                meets_threshold & (F.col("baseline_weight") >= self.min_baseline),
            )
        )

    def _baselines(
        self,
        habit_counts: DataFrame,
        add_scoring_days: Callable[[DataFrame, list[str]], DataFrame],
    ) -> tuple[DataFrame, DataFrame]:
        """Sum the decayed counts of earlier days per key and ``today`` from ``add_scoring_days``."""
        age_days = F.date_diff("today", "day")
        decay = F.pow(0.5, age_days / self.half_life_days)

        def sum_with_decay(
            counts: DataFrame, keys: list[str], value_cols: list[str]
        ) -> DataFrame:
            return (
                add_scoring_days(counts, keys)
                .filter(age_days.between(1, self.memory_days))
                .groupBy(*keys, "today")
                .agg(*(F.sum(F.col(name) * decay).alias(name) for name in value_cols))
            )

        daily_counts = habit_counts.groupBy("user_id", "day").agg(
            *(F.sum(name).alias(name) for name in COUNT_COLUMNS)
        )
        visits = habit_counts.withColumnRenamed("attempts", "visits")
        account_baselines = sum_with_decay(daily_counts, ["user_id"], COUNT_COLUMNS)
        return account_baselines, sum_with_decay(
            visits, ["user_id", "ip_address"], ["visits"]
        )
