"""Tests for scans, shuffles and task balance, including when one key holds a third of all rows."""

import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from authlens.functions.clock import DAY
from authlens.jobs import get_all_jobs
from authlens.operators.joins import join_labels, join_summary
from authlens.operators.salting import MIN_ROWS_SETTING
from authlens.plans import detection, integrity, trends, views
from authlens.schema import ALERTS, IP_BLACKLIST, LOGIN_BACKUP, LOGINS, USER_ACCOUNTS
from authlens.sources.tables import get_table_path
from authlens.workflows.loading import ingest_logins
from tests.helpers import (
    make_alert,
    time_at,
    to_multiset,
    populate_store,
    make_login,
    user,
)
from tests.traffic import make_random_logins

NUM_PARTITIONS = 16
ROWS = 120_000

# SQL expressions for the event time offset, in seconds, of the skewed account and IP address.
SKEW_PATTERNS = {"one second": "0", "one storm": "id % 1200", "all month": "id * 20"}

PLANS = {
    "event-time rule": detection.bruteforce_alerts,
    "arrival rule": lambda logins: detection.detect_arrival_time_alerts(
        logins.selectExpr("*", "log_id AS attempt_id", "event_time AS ingest_time")
    ),
    "trailing counts": trends.fail_trend_failures,
    "recent history": views.fail_spike,
}


def make_skewed_logins(spark, skewed_offset_expr):
    """Generate synthetic failed logins, a third of them from one account and IP address."""
    offset_expr = f"if(id % 3 = 0, {skewed_offset_expr}, id * 20)"
    return spark.range(ROWS, numPartitions=8).selectExpr(
        "id AS log_id",
        "if(id % 3 = 0, 0, id % 9000) AS user_id",
        f"TIMESTAMP_NTZ '2025-03-01' + make_dt_interval(0, 0, 0, {offset_expr}) AS event_time",
        "string(user_id) AS ip_address",
        "'failure' AS status",
    )


def get_max_task_size(df):
    # Hash every column so that the optimizer cannot prune the work being measured.
    tasks_df = df.select(
        F.spark_partition_id().alias("task"), F.hash("*").alias("digest")
    )
    sizes = tasks_df.groupBy("task").agg(F.count("*"), F.max("digest")).collect()
    return max(size for _, size, _ in sizes)


@pytest.fixture
def like_a_cluster(settings):
    settings(
        {
            "spark.sql.shuffle.partitions": NUM_PARTITIONS,
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
            MIN_ROWS_SETTING: "100",
        }
    )


@pytest.mark.parametrize("shape", SKEW_PATTERNS)
@pytest.mark.parametrize("plan", PLANS)
def test_no_task_gets_half_of_a_skewed_key(spark, like_a_cluster, plan, shape):
    assert (
        get_max_task_size(PLANS[plan](make_skewed_logins(spark, SKEW_PATTERNS[shape])))
        < ROWS / 6
    )


def test_join_summary_splits_skewed_partitions(spark, like_a_cluster):
    logins_df = make_skewed_logins(spark, SKEW_PATTERNS["all month"])
    totals_df = logins_df.groupBy("user_id").count()
    assert get_max_task_size(logins_df.join(totals_df, "user_id")) >= ROWS / 3
    assert get_max_task_size(join_summary(logins_df, totals_df, ["user_id"])) < ROWS / 6


def make_accounts(spark):
    return spark.range(9000).selectExpr(
        "id AS user_id", "string(id) AS username", "-id AS new_id"
    )


def count_files_per_scan(df, table):
    """Run the query and return the number of files read by each scan of ``table``."""
    df.collect()
    files_by_scan = {}
    nodes = [df._jdf.queryExecution().executedPlan()]
    while nodes:
        node = nodes.pop()
        node_type = node.getClass().getSimpleName()
        if node_type == "AdaptiveSparkPlanExec":
            nodes.append(node.executedPlan())
        elif node_type.endswith("QueryStageExec"):
            nodes.append(node.plan())
        elif node_type.startswith("Reused"):
            nodes.append(node.child())
        elif (
            node_type == "FileSourceScanExec"
            and f"/{table.name}" in node.relation().inputFiles()[0]
        ):
            files_by_scan[node.id()] = node.metrics().apply("numFiles").value()
        for subplans in (node.children(), node.subqueries()):
            nodes += [subplans.apply(index) for index in range(subplans.size())]
    return list(files_by_scan.values())


def test_time_bounded_queries_prune_date_partitions(spark, store):
    days = range(29)
    logins = [
        make_login(n, n * DAY, status=("success", "failure")[n % 2]) for n in days
    ]
    alerts = [make_alert(n, n, n * DAY) for n in days]
    populate_store(
        store,
        {USER_ACCOUNTS: [user(1)], LOGINS: logins, ALERTS: alerts, IP_BLACKLIST: []},
    )

    def get_min_files_read(job, table, **options):
        return min(
            count_files_per_scan(
                get_all_jobs()[job](spark, store.root, **options), table
            )
        )

    now = time_at(27 * DAY + 300)
    assert get_min_files_read("recent_failures", LOGINS, as_of=now) == 2
    assert get_min_files_read("alerts_since", ALERTS, as_of=now) == 2
    assert [
        get_min_files_read("current_watchlist", table, as_of=now)
        for table in (LOGINS, ALERTS)
    ] == [2, 2]
    assert (
        get_min_files_read("forecast_hourly_logins", LOGINS, start=now, history_weeks=1)
        == 9
    )
    statement = "SELECT * FROM logins_by_day WHERE dated = '2025-03-20'"
    assert (
        get_min_files_read(
            "analyst_sql", LOGINS, store_dir=store.root, statement=statement
        )
        == 1
    )


@pytest.mark.parametrize("plan", [trends.fail_trend_failures, trends.spike_flags])
def test_trends_scan_logins_at_most_three_times(store, plan):
    populate_store(store, {LOGINS: make_random_logins(1)})
    # Scans that run eagerly, before the DataFrame is returned, do not appear in its plan.
    has_eager_scan = plan is trends.spike_flags
    assert (
        has_eager_scan + len(count_files_per_scan(plan(store.read(LOGINS)), LOGINS))
        <= 3
    )


def test_top_offenders_scan_logins_once(store, monkeypatch):
    populate_store(store, {LOGINS: make_random_logins(1)})
    recorded_dfs = []
    original_materialize = trends.materialize_as_table

    def spy_materialize(df):
        recorded_dfs.append(df)
        return original_materialize(df)

    monkeypatch.setattr(trends, "materialize_as_table", spy_materialize)
    recorded_dfs.append(trends.daily_top_offenders(store.read(LOGINS)))
    assert sum(len(count_files_per_scan(df, LOGINS)) for df in recorded_dfs) == 1


def test_ingest_checkpoints_the_feed_once(spark, store, sample_dir, monkeypatch):
    feed_df = spark.read.parquet(f"{sample_dir('sf0.001')}/login_feed.parquet")
    populate_store(store, {USER_ACCOUNTS: [user(1)], LOGINS: [make_login(7, 0)]})
    checkpointed_dfs = []
    original_checkpoint = type(feed_df).checkpoint

    def spy_checkpoint(df):
        checkpointed_dfs.append(df)
        return original_checkpoint(df)

    monkeypatch.setattr(type(feed_df), "checkpoint", spy_checkpoint)
    report = ingest_logins(store, feed_df)
    assert len(checkpointed_dfs) == 1 and report.accepted and report.rejected
    ids = sorted(row.log_id for row in report.appended.collect())
    assert ids == list(range(8, 8 + report.accepted))


def get_shuffle_schemas(df):
    """Return the schema of every shuffle exchange in the query's physical plan."""
    schemas = []
    nodes = [df._jdf.queryExecution().executedPlan()]
    while nodes:
        node = nodes.pop()
        node_type = node.getClass().getSimpleName()
        if node_type == "AdaptiveSparkPlanExec":
            nodes.append(node.executedPlan())
        elif node_type == "ShuffleExchangeExec":
            schemas.append(node.schema().catalogString())
        nodes += [
            node.children().apply(index) for index in range(node.children().size())
        ]
    return schemas


def test_restore_shuffles_full_rows_only_for_the_write(
    spark, settings, tmp_path, monkeypatch
):
    logins_df = make_skewed_logins(spark, SKEW_PATTERNS["all month"])
    tampered_status = F.expr("if(log_id % 1000 = 1, 'success', status)")
    tampered_df = logins_df.filter("log_id >= 5000").withColumn(
        "status", tampered_status
    )
    tables = {
        USER_ACCOUNTS: make_accounts(spark),
        LOGINS: integrity.with_log_hash(tampered_df),
        LOGIN_BACKUP: logins_df.filter("log_id < 100000"),
    }
    for table, df in tables.items():
        df.write.parquet(get_table_path(str(tmp_path), table))
    # Simulate a large store, where neither the accounts nor per-login verdicts can be broadcast.
    settings({"spark.sql.autoBroadcastJoinThreshold": "16k"})
    shuffle_schemas, original_parquet = [], DataFrameWriter.parquet

    def spy_parquet(writer, path):
        shuffle_schemas.extend(get_shuffle_schemas(writer._df))
        original_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_parquet)
    result = get_all_jobs()["restore_logins"](spark, str(tmp_path))
    shuffle_schemas += get_shuffle_schemas(result)
    counts = dict(result.groupBy("action").count().collect())
    assert counts == {
        "reinserted": 5000,
        "reverted": 95,
        "kept": 94_905,
        "unverified": 20_000,
    }
    assert sum("log_hash" in schema for schema in shuffle_schemas) == 1
    # The other two shuffles are the two sides of the join that compares logins with the backup.
    assert sum("ip_address" in schema for schema in shuffle_schemas) == 3


@pytest.mark.parametrize("more", [[], [(None, "b", 1)], [(0, "b", 1)], [(1, "a", 1)]])
def test_packed_label_join_matches_plain_join(spark, more):
    ids = [-(2**63), *range(-70, 140), 2**40, 2**63 - 1]
    label_values = [("a", None), ("a", 1), ("b", None), (None, None), ("a", None)]
    records = [(n, *label_values[n % 5]) for n in ids] + more
    labels_df = spark.createDataFrame(records, "id bigint, kind string, detail int")
    df = labels_df.filter("id IS DISTINCT FROM 7").selectExpr(
        "id", "string(id) AS text"
    )
    joined_df = join_labels(df, labels_df, "id", {"kind": "a", "detail": None})
    assert to_multiset(joined_df.collect()) == to_multiset(
        df.join(labels_df, "id").collect()
    )


@pytest.mark.parametrize(
    "job, column", [("security_overview", "event_time"), ("daily_stats", "day")]
)
def test_views_are_sorted_newest_first(spark, sample_dir, job, column):
    values = [
        row[column]
        for row in get_all_jobs()[job](spark, sample_dir("sf0.001")).collect()
    ]
    assert values == sorted(values, reverse=True)


@pytest.mark.parametrize(
    "job, pushed",
    [
        ("bruteforce_alerts", "EqualTo(status,failure)"),
        ("security_overview", ""),
    ],
)
def test_filters_are_pushed_down_and_hash_column_is_pruned(
    spark, settings, sample_dir, job, pushed
):
    settings({"spark.sql.maxMetadataStringLength": "2000"})
    result = get_all_jobs()[job](spark, sample_dir("sf0.001"))
    plan = result._jdf.queryExecution().executedPlan().toString()
    scans = re.findall(r"logins\.parquet.*PushedFilters: (.*), ReadSchema: (.*)", plan)
    assert scans and all(
        pushed in filters and "log_hash" not in read_schema
        for filters, read_schema in scans
    )
