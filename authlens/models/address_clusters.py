"""Cluster source IPs by behaviour to separate homes, gateways, password spraying and brute force."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from authlens.functions.logins import failed
from authlens.session import materialize, run_concurrently

_FEATURE_EXPRS = {
    "log_logins": "ln(logins)",
    "log_users_tried": "ln(users_tried)",
    "failure_rate": "failures / logins",
}


def _standardise_features(addresses: DataFrame) -> Column:
    """Build a feature vector scaled to zero mean and unit variance. Constant features become 0."""
    feature_cols = [F.expr(expr) for expr in _FEATURE_EXPRS.values()]
    stats = addresses.agg(
        *(F.array(F.avg(col), F.stddev_pop(col)) for col in feature_cols)
    ).first()
    scaled = (
        (col - mean) / stddev if stddev else F.lit(0.0)
        for col, (mean, stddev) in zip(feature_cols, stats)
    )
    return array_to_vector(F.array(*scaled)).alias("features")


def cluster_addresses(
    logins: DataFrame, n_clusters: int = 5, n_init: int = 3
) -> DataFrame:
    """Return each IP address with its counts and k-means ``cluster_id``.

    Most addresses have identical features, so the model is fitted on weighted distinct points.
    Outliers such as gateways and scanners can skew the initial centroids, so the lowest-cost model
    from ``n_init`` runs is kept.
    """
    addresses = materialize(
        logins.groupBy("ip_address").agg(
            F.count("*").alias("logins"),
            F.count_distinct("user_id").alias("users_tried"),
            F.count_if(failed()).alias("failures"),
        )
    )
    if addresses.isEmpty():
        return addresses.withColumn("cluster_id", F.lit(0))
    features = _standardise_features(addresses)
    points = addresses.groupBy("logins", "users_tried", "failures").count()
    points = materialize(points.select(features, "count"))

    def fit(seed: int) -> KMeansModel:
        column_params = {"weightCol": "count", "predictionCol": "cluster_id"}
        return KMeans(k=n_clusters, seed=seed, maxIter=100, **column_params).fit(points)

    models = run_concurrently(logins.sparkSession, fit, range(n_init))
    model = min(models, key=lambda model: model.summary.trainingCost)
    return model.transform(addresses.select("*", features)).drop("features")


def compute_cluster_centres(clustered: DataFrame) -> DataFrame:
    """Return each cluster's number of ``addresses`` and its centroid in unscaled feature space."""
    means = (F.avg(F.expr(expr)).alias(name) for name, expr in _FEATURE_EXPRS.items())
    return clustered.groupBy("cluster_id").agg(F.count("*").alias("addresses"), *means)
