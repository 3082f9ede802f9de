"""Jobs that train and apply machine learning models."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from authlens.jobs.common import SNAPSHOT_TIME, log, read, read_tables, overwrite_table
from authlens.models import attack_classifier
from authlens.models.address_clusters import cluster_addresses, compute_cluster_centres
from authlens.models.user_anomalies import score_account_days
from authlens.models.volume_forecast import forecast_week
from authlens.schema import LOGIN_REVIEWS, LOGINS
from authlens.session import new_scratch_path

# The last week of stored data is held out for model evaluation.
HOLDOUT_START = SNAPSHOT_TIME - timedelta(weeks=1)


def classify_attack_logins(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    split_at: datetime = HOLDOUT_START,
) -> DataFrame:
    """Train an attack classifier on analyst labels, save it, and score every login.

    Labelled logins from ``split_at`` onwards form the holdout set, whose metrics are logged.
    """
    model_dir = model_dir or new_scratch_path(spark, "attack-model")
    logins_df, reviews_df = read_tables(spark, data_dir, LOGINS, LOGIN_REVIEWS)
    examples_df = attack_classifier.build_labelled_examples(
        logins_df, reviews_df, split_at
    )
    attack_classifier.save_model(spark, attack_classifier.train(examples_df), model_dir)
    scored_df = attack_classifier.score(
        attack_classifier.load_model(spark, model_dir), examples_df
    )
    log.info("on held-out logins: %s", attack_classifier.evaluate_holdout(scored_df))
    return scored_df.select("log_id", "subset", "score")


def score_user_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an unsupervised anomaly score for each account and day."""
    return score_account_days(read(spark, data_dir, LOGINS))


def cluster_ip_behaviour(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Cluster source IP addresses by behaviour, and write each cluster's centre and size.

    The clusters separate home and office gateway traffic from password spraying and guessing.
    """
    clustered_df = cluster_addresses(read(spark, data_dir, LOGINS))
    overwrite_table(
        compute_cluster_centres(clustered_df), "address_clusters", store_dir
    )
    return clustered_df


def forecast_hourly_logins(
    spark: SparkSession,
    data_dir: str,
    start: datetime = HOLDOUT_START,
    history_weeks: int = 3,
) -> DataFrame:
    """Forecast one week of hourly successful login counts from the preceding weeks.

    A count far below the forecast suggests an outage; one far above it suggests a traffic spike.
    """
    logins_df = read(
        spark, data_dir, LOGINS, since=start - timedelta(weeks=history_weeks)
    )
    return forecast_week(logins_df, start, history_weeks)
