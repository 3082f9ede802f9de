from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from authlens.functions.clock import DAY
from authlens.schema import ALERTS, LOGINS, USER_ACCOUNTS
from authlens.sources.manifests import ConcurrentWrite
from authlens.sources.store import Append, Replace, Rewrite, Store
from authlens.sources.tables import get_table_path
from tests.helpers import (
    make_alert,
    time_at,
    make_failures_at,
    populate_store,
    make_df,
    make_login,
    user,
    collect_values,
    write_tables,
)


def test_failed_commit_leaves_tables_unchanged(spark, store):
    populate_store(store, {LOGINS: make_failures_at(0)})
    failing_df = make_df(spark, ALERTS, [make_alert(1, 1, 0)]).repartition(1)
    failing_df = failing_df.withColumn(
        "severity", F.raise_error("disk full").cast("string")
    )
    with pytest.raises(Exception, match="disk full"):
        store.commit(
            Append(LOGINS, make_df(spark, LOGINS, [make_login(2, 1)])),
            Append(ALERTS, failing_df),
        )
    assert collect_values(Store(spark, store.root).read(LOGINS), "log_id") == [1]


def test_reader_keeps_snapshot_until_refresh(spark, store):
    populate_store(store, {USER_ACCOUNTS: [user(1)]})
    reader = Store(spark, store.root)
    populate_store(store, {USER_ACCOUNTS: [user(2)]})
    assert collect_values(reader.read(USER_ACCOUNTS), "user_id") == [1]
    assert collect_values(reader.refresh().read(USER_ACCOUNTS), "user_id") == [2]


def test_concurrent_write_is_rejected(spark, store):
    second_writer = Store(spark, store.root)
    populate_store(store, {USER_ACCOUNTS: [user(1)]})
    with pytest.raises(ConcurrentWrite):
        populate_store(second_writer, {USER_ACCOUNTS: [user(2)]})
    assert collect_values(second_writer.refresh().read(USER_ACCOUNTS), "user_id") == [1]


def test_writers_conflict_only_on_accessed_tables(spark, store):
    unrelated_writer = Store(spark, store.root)
    dependent_writer = Store(spark, store.root)
    dependent_writer.read(USER_ACCOUNTS)
    populate_store(store, {USER_ACCOUNTS: [user(1)]})
    populate_store(unrelated_writer, {ALERTS: [make_alert(1, None, 0)]})
    with pytest.raises(ConcurrentWrite):
        populate_store(dependent_writer, {LOGINS: make_failures_at(0)})
    row_counts = [
        store.refresh().read(table).count() for table in (USER_ACCOUNTS, ALERTS, LOGINS)
    ]
    assert row_counts == [1, 1, 0]


def test_incremental_reads_prune_older_files(spark, store):
    populate_store(store, {LOGINS: make_failures_at(0, DAY, 2 * DAY, 2 * DAY + 1)})
    store.commit(Append(LOGINS, make_df(spark, LOGINS, [make_login(9, 0)])))
    since_df = store.read(LOGINS, since=time_at(2 * DAY + 1))
    after_id_df = store.read(LOGINS, after_id=4)
    assert (collect_values(since_df, "log_id"), len(since_df.inputFiles())) == ([4], 1)
    assert (collect_values(after_id_df, "log_id"), len(after_id_df.inputFiles())) == (
        [9],
        1,
    )


def test_rewrite_preserves_unaffected_partitions(store):
    populate_store(
        store,
        {
            ALERTS: [
                make_alert(1, 1, 0),
                make_alert(2, 1, DAY),
                make_alert(3, 1, DAY),
                make_alert(4, 1, None),
            ]
        },
    )
    files_before = set(store.read(ALERTS).inputFiles())
    delete_condition = F.col("alert_id").isin(2, 4)
    affected_df = store.read(ALERTS).filter(delete_condition)
    store.commit(Rewrite(ALERTS, lambda df: df.filter(~delete_condition), affected_df))
    assert collect_values(store.read(ALERTS), "alert_id") == [1, 3]
    assert len(files_before & set(store.read(ALERTS).inputFiles())) == 1


@pytest.mark.parametrize(
    "table, record", [(USER_ACCOUNTS, user), (LOGINS, lambda n: make_login(n, n))]
)
def test_small_appends_are_compacted(spark, store, monkeypatch, table, record):
    monkeypatch.setattr("authlens.sources.folders.FOLDERS_PER_PILE", 3)
    populate_store(store, {table: map(record, range(100))})
    initial_files = set(store.read(table).inputFiles())
    for n in range(100, 105):
        store.commit(Append(table, make_df(spark, table, [record(n)])))

    files = set(store.read(table).inputFiles())
    assert initial_files < files and len({Path(file).parent for file in files}) == 3
    assert collect_values(store.read(table), table.id_column) == list(range(105))
    assert collect_values(store.read(table, after_id=102), table.id_column) == [
        103,
        104,
    ]


def test_attached_files_are_never_modified(spark, store, tmp_path):
    source_path = Path(
        get_table_path(
            write_tables(tmp_path / "in", {LOGINS: make_failures_at(0, 1)}), LOGINS
        )
    )
    original_bytes = source_path.read_bytes()
    store.attach({LOGINS: str(source_path)})
    assert (store.last_id(LOGINS), store.last_id(ALERTS)) == (2, 0)
    store.commit(Replace(LOGINS, store.read(LOGINS).filter("log_id = 1")))
    assert (collect_values(store.read(LOGINS), "log_id"), store.last_id(LOGINS)) == (
        [1],
        1,
    )
    assert source_path.read_bytes() == original_bytes


def test_round_trip_with_glob_characters_in_path_and_extreme_timestamps(
    spark, tmp_path
):
    timestamps = [
        datetime(1, 1, 1),
        datetime(1500, 3, 1, 12),
        datetime(9999, 12, 31, 23, 59, 59),
    ]
    store = Store(spark, str(tmp_path / "my store [1]{a}*"))
    populate_store(
        store,
        {
            LOGINS: [
                make_login(n, 0) | {"event_time": ts} for n, ts in enumerate(timestamps)
            ]
        },
    )
    assert (
        collect_values(Store(spark, store.root).read(LOGINS), "event_time")
        == timestamps
    )
