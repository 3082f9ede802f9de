"""Evaluate the machine learning jobs on held-out data."""

from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pytest

from authlens.jobs import learning, live
from authlens.jobs.learning import HOLDOUT_START
from authlens.models.attack_classifier import build_login_features, load_model
from authlens.models.habits import HabitModel, aggregate_habit_counts
from authlens.models.volume_forecast import forecast_week
from authlens.schema import LOGIN_REVIEWS, LOGINS
from tests.awkward import SNAPSHOT_TIME, make_edge_case_tables
from tests.helpers import make_df, read_records, collect_rows, write_tables
from tests.planted import make_attack_scenario_tables
from tests.sequential import area_under_roc, surprise


@pytest.fixture(scope="module", params=["sample", "planted"])
def folder(request, sample_dir, tmp_path_factory):
    if request.param == "sample":
        return sample_dir("sf0.1")
    return write_tables(
        tmp_path_factory.mktemp("planted"), make_attack_scenario_tables()
    )


@pytest.fixture(scope="module")
def logins(folder):
    return read_records(folder, LOGINS)


@pytest.fixture(scope="module")
def labels(folder):
    reviews = sorted(
        read_records(folder, LOGIN_REVIEWS), key=lambda row: row["review_id"]
    )
    return {
        row["log_id"]: row["is_attack"]
        for row in reviews
        if row["is_attack"] is not None
    }


def test_classifier_ranks_held_out_attacks_first(
    spark, folder, logins, labels, tmp_path
):
    scored = collect_rows(learning.classify_attack_logins(spark, folder, str(tmp_path)))
    holdout_ids = {
        row["log_id"] for row in logins if row["event_time"] >= HOLDOUT_START
    }
    assert len(scored) == len(logins) and all(0 <= score <= 1 for _, _, score in scored)
    test_scores = {log_id: score for log_id, split, score in scored if split == "test"}
    assert test_scores.keys() == holdout_ids & labels.keys()
    assert (
        area_under_roc((score, labels[log_id]) for log_id, score in test_scores.items())
        >= 0.9
    )
    assert load_model(spark, str(tmp_path)).numFeatures > 0


def test_features_do_not_leak_future_logins(spark):
    logins = make_edge_case_tables()[LOGINS]
    past_logins = [
        row
        for row in logins
        if row["event_time"] <= SNAPSHOT_TIME - timedelta(seconds=900)
    ]
    all_features, past_features = (
        collect_rows(build_login_features(make_df(spark, LOGINS, rows)))
        for rows in (logins, past_logins)
    )
    assert len(past_features) == len(past_logins) and set(past_features) < set(
        all_features
    )


def test_anomaly_scores_rank_attack_days_first(spark, folder, logins, labels):
    logins_by_user_day = defaultdict(list)
    for row in logins:
        logins_by_user_day[row["user_id"], row["event_time"].date()].append(row)
    scored = collect_rows(learning.score_user_anomalies(spark, folder))
    labeled_scores = []
    assert [row[:2] for row in scored] == sorted(logins_by_user_day)
    for user_id, day, *counts, score in scored:
        rows = logins_by_user_day[user_id, day]
        failures = sum(row["status"] == "failure" for row in rows)
        assert counts == [len(rows), failures, len({row["ip_address"] for row in rows})]
        if day_labels := [
            labels[row["log_id"]] for row in rows if row["log_id"] in labels
        ]:
            labeled_scores.append((score, any(day_labels)))
    assert area_under_roc(labeled_scores) >= 0.8


def test_clusters_have_low_inertia_and_centroids_are_written(spark, folder, tmp_path):
    rows = collect_rows(learning.cluster_ip_behaviour(spark, folder, str(tmp_path)))
    counts = np.array([row[1:4] for row in rows])
    cluster_ids = np.array([row[4] for row in rows])
    features = np.column_stack([np.log(counts[:, :2]), counts[:, 2] / counts[:, 0]])
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    centroids = np.array(
        [features[cluster_ids == cluster_id].mean(axis=0) for cluster_id in range(5)]
    )
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (
        squared_distances[np.arange(len(rows)), cluster_ids].sum()
        <= 0.45 * (features**2).sum()
    )
    assert (squared_distances.argmin(axis=1) == cluster_ids).mean() >= 0.98

    centroids_df = spark.read.parquet(*map(str, tmp_path.rglob("*.parquet")))
    assert collect_rows(centroids_df, "cluster_id", "addresses") == sorted(
        Counter(cluster_ids.tolist()).items()
    )


def test_forecast_beats_mean_baseline(spark, folder, logins):
    success_times = (row["event_time"] for row in logins if row["status"] == "success")
    hourly_counts = Counter(time.replace(minute=0, second=0) for time in success_times)
    hours = [HOLDOUT_START + timedelta(hours=n) for n in range(-21 * 24, 7 * 24)]
    baseline = np.mean([hourly_counts[hour] for hour in hours[:-168]])

    rows = collect_rows(learning.forecast_hourly_logins(spark, folder))
    assert [row[:2] for row in rows] == [
        (hour, hourly_counts[hour]) for hour in hours[-168:]
    ]
    actual, predicted = np.array([row[1:] for row in rows]).T
    assert np.abs(predicted - actual).mean() <= 0.6 * np.abs(baseline - actual).mean()


def test_forecast_does_not_leak_data_from_the_forecast_week(spark):
    logins = make_edge_case_tables()[LOGINS]
    start = SNAPSHOT_TIME - timedelta(days=1)
    past_logins = [row for row in logins if row["event_time"] < start]
    with_future, without_future = (
        collect_rows(
            forecast_week(make_df(spark, LOGINS, rows), start),
            "hour_start",
            "predicted",
        )
        for rows in (logins, past_logins)
    )
    assert with_future == without_future


def test_habit_model_ranks_attacks_first(spark, folder, labels):
    logins_df = spark.read.parquet(f"{folder}/logins.parquet")
    scored_df = HabitModel().score(
        logins_df, aggregate_habit_counts(logins_df, "event_time"), "event_time"
    )
    scores = dict(collect_rows(scored_df, "log_id", "score"))
    labeled_scores = [
        (scores[log_id], label) for log_id, label in labels.items() if log_id in scores
    ]
    assert area_under_roc(labeled_scores) >= 0.8


def test_streaming_scores_match_sequential_reference(spark, tmp_path):
    tables = make_edge_case_tables()
    result = live.stream_adaptive_anomalies(
        spark, write_tables(tmp_path, tables), deliveries=3
    )
    attempts = [row.asDict() for row in result.collect()]
    history = [(row["event_time"].date(), row) for row in tables[LOGINS]]
    history += [(row["ingest_time"].date(), row) for row in attempts]
    assert len(attempts) == len({row["attempt_id"] for row in attempts}) > 500
    expected = [surprise(row, history) for row in attempts]
    assert [row["score"] for row in attempts] == pytest.approx(expected)


def test_streaming_outliers_meet_precision_and_recall_thresholds(spark, sample_dir):
    folder = sample_dir("sf0.01")
    reviews = collect_rows(
        spark.read.parquet(f"{folder}/feed_reviews.parquet").dropna()
    )
    attempt_labels = {attempt_id: is_attack for _, attempt_id, is_attack in reviews}
    outliers_df = live.stream_adaptive_anomalies(spark, folder).filter("is_outlier")
    outlier_labels = [
        attempt_labels[key]
        for (key,) in collect_rows(outliers_df, "attempt_id")
        if key in attempt_labels
    ]
    assert (
        np.mean(outlier_labels) >= 0.9
        and sum(outlier_labels) >= sum(attempt_labels.values()) / 3
    )
