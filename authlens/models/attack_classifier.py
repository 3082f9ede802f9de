"""Predict the probability that a login is part of an attack, using analyst reviews as labels."""

from __future__ import annotations

from datetime import datetime
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from authlens.functions.clock import DAY, HOUR, MINUTE, timestamp_ntz_lit, to_seconds
from authlens.functions.logins import failed, is_successful_login
from authlens.functions.text import first_matching_label
from authlens.operators.joins import join_summary
from authlens.operators.windows import TrailingCount, with_trailing_counts
from authlens.plans.backtests import labels
from authlens.session import materialize, materialize_as_table
from authlens.sources.manifests import get_current_version_path, new_edition

# Features available at login time. Each one is crossed with the outcome (failure or success),
# because the same history means different things for the two.
_FEATURE_EXPRS = (
    "1",
    "ln(1 + user_failures_10min)",
    "ln(1 + user_failures_day)",
    "ln(1 + user_successes_day)",
    "ln(1 + address_failures_hour)",
    "ln(1 + address_failures_day)",
    "ln(1 + address_successes_day)",
    "address_failures_day / (address_failures_day + address_successes_day + 1)",
    "ln(1 + known_for)",
    "ln(1 + trusted_for)",
    "int(trusted_for > 0)",
)


class EvaluationMetrics(NamedTuple):
    """Holdout class counts and ROC AUC. ``auc`` is ``None`` unless both classes are present."""

    attacks: int
    harmless: int
    auc: float | None


def build_login_features(logins: DataFrame) -> DataFrame:
    """Compute point-in-time features for each login, using no logins with a later event time."""
    user_counts = {
        "user_failures_10min": TrailingCount(failed(), 10 * MINUTE),
        "user_failures_day": TrailingCount(failed(), DAY),
        "user_successes_day": TrailingCount(is_successful_login(), DAY),
    }
    address_counts = {
        "address_failures_hour": TrailingCount(failed(), HOUR),
        "address_failures_day": TrailingCount(failed(), DAY),
        "address_successes_day": TrailingCount(is_successful_login(), DAY),
    }
    event_seconds = to_seconds("event_time")
    join_keys = ["user_id", "ip_address"]
    first_times = logins.groupBy(*join_keys).agg(
        F.min(event_seconds).alias("first_seen"),
        F.min(F.when(is_successful_login(), event_seconds)).alias("first_success"),
    )
    with_counts = with_trailing_counts(
        logins, {"user_id": user_counts, "ip_address": address_counts}
    )
    return join_summary(with_counts, first_times, join_keys).select(
        "log_id",
        "event_time",
        failed().alias("failed"),
        (event_seconds - F.col("first_seen")).alias("known_for"),
        # Clamp to 0 so that a future first success is treated the same as no success.
        F.greatest(event_seconds - F.col("first_success"), F.lit(0)).alias(
            "trusted_for"
        ),
        *user_counts,
        *address_counts,
    )


def build_labelled_examples(
    logins: DataFrame, reviews: DataFrame, split_at: datetime
) -> DataFrame:
    """Return each login's features, nullable ``label`` and ``subset`` (train, test or unlabelled)."""
    subset_conditions = {
        "unlabelled": F.col("is_attack").isNull(),
        "train": F.col("event_time") < timestamp_ntz_lit(split_at),
    }
    examples = materialize_as_table(
        build_login_features(logins)
        .join(labels(reviews), "log_id", "left")
        .withColumn("subset", first_matching_label(subset_conditions, "test"))
        .drop("event_time")
    )
    features = (
        F.expr(f"double(if({outcome}, {feature_expr}, 0))")
        for outcome in ("failed", "NOT failed")
        for feature_expr in _FEATURE_EXPRS
    )
    label = F.col("is_attack").cast("double")
    vector = array_to_vector(F.array(*features))
    return examples.select(
        "log_id", "subset", label.alias("label"), vector.alias("features")
    )


def train(examples: DataFrame) -> LogisticRegressionModel:
    """Fit a regularised logistic regression on the ``train`` subset."""
    # One all-zero example per class acts as a prior and keeps the fit well defined when there are
    # few labels or only one class.
    zero_vector = array_to_vector(F.array_repeat(F.lit(0.0), 2 * len(_FEATURE_EXPRS)))
    prior_df = examples.sparkSession.range(2, numPartitions=1).select(
        F.expr("double(id)"), zero_vector
    )
    train_df = (
        examples.filter("subset = 'train'").select("label", "features").union(prior_df)
    )
    train_df = materialize(train_df.hint("rebalance"))
    return LogisticRegression(regParam=0.003, maxIter=30).fit(train_df)


def save_model(spark: SparkSession, model: LogisticRegressionModel, root: str) -> None:
    """Save ``model`` as the current version under ``root``."""
    with new_edition(spark, root) as version_path:
        model.save(version_path)


def load_model(spark: SparkSession, root: str) -> LogisticRegressionModel:
    """Load the most recently saved model under ``root``."""
    return LogisticRegressionModel.load(get_current_version_path(spark, root))


def score(model: LogisticRegressionModel, examples: DataFrame) -> DataFrame:
    """Replace ``features`` with ``score``, the predicted attack probability from 0 to 1."""
    passthrough_cols = [name for name in examples.columns if name != "features"]
    attack_probability = vector_to_array(F.col("probability"))[1]
    return model.transform(examples).select(
        *passthrough_cols, attack_probability.alias("score")
    )


def evaluate_holdout(scored: DataFrame) -> EvaluationMetrics:
    """Compute class counts and the area under the ROC curve on the ``test`` subset."""
    test_df = scored.filter("subset = 'test'")
    n_attacks, n_benign = test_df.selectExpr(
        "count_if(label = 1)", "count_if(label = 0)"
    ).first()
    if not (n_attacks and n_benign):
        return EvaluationMetrics(n_attacks, n_benign, None)
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="score")
    return EvaluationMetrics(n_attacks, n_benign, evaluator.evaluate(test_df))
