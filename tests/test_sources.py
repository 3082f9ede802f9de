"""Tests for CSV export, JDBC and schema enforcement. All addresses and credentials are fake."""

from pathlib import Path

import pytest

from authlens.schema import LOGINS
from authlens.sources import database
from authlens.sources.csv_export import EXPORTED_LOGINS, export_logins, read_export
from authlens.sources.database import Database, DatabaseUnavailable
from authlens.sources.tables import SchemaMismatch, enforce_schema, read_table
from tests.awkward import ADDRESSES
from tests.helpers import (
    make_failures_at,
    make_df,
    make_login,
    collect_rows,
    collect_values,
)

HEADER = b"log_id,user_id,event_time,ip_address,status\r\n"
EDGE_CASE_STRINGS = [
    *ADDRESSES,
    "two\nlines",
    "cr\r\nlf",
    "back\\slash\\",
    '"',
    "  ",
    "NULL",
    "#1",
]


def make_edge_case_logins(spark):
    """Build logins with 64-bit IDs, special characters, nulls and times in the DST gap and overlap."""
    offsets = (600, 20_563_200)
    records = (
        make_login(2**62 + n, offsets[n % 2], n, text)
        for n, text in enumerate(EDGE_CASE_STRINGS)
    )
    return make_df(
        spark, LOGINS, [*records, make_login(1, 0, status="", processed=1, log_hash="")]
    )


def read_export_files(export):
    return [path.read_bytes() for path in Path(export.folder).glob("*.csv")]


def test_export_conforms_to_rfc_4180(spark, tmp_path):
    logins = [
        make_login(1, 600),
        make_login(2, 0, 1, 'a, "b"'),
        make_login(3, 0, 1, ""),
        make_login(4, 0, 1, " é "),
    ]
    export = export_logins(make_df(spark, LOGINS, logins).coalesce(1), str(tmp_path))
    assert export.rows == 4
    assert read_export_files(export) == [
        HEADER
        + b"1,1,2025-03-09 02:05:00,192.0.2.1,failure\r\n"
        + b'2,1,2025-03-09 01:55:00,"a, ""b""",failure\r\n'
        + b"3,1,2025-03-09 01:55:00,,failure\r\n"
        + "4,1,2025-03-09 01:55:00, é ,failure\r\n".encode()
    ]


def test_export_round_trips(spark, tmp_path):
    logins_df = make_edge_case_logins(spark).repartition(3)
    export = export_logins(logins_df, str(tmp_path))
    assert all(content.startswith(HEADER) for content in read_export_files(export))
    assert collect_rows(read_export(spark, str(tmp_path))) == collect_rows(
        logins_df, *EXPORTED_LOGINS.columns
    )


def test_repeated_export_has_no_duplicates_and_preserves_unrelated_files(
    spark, tmp_path
):
    (tmp_path / "notes.txt").write_text("someone else's")
    for offsets in [(0,), (0, 1)]:
        export_logins(make_df(spark, LOGINS, make_failures_at(*offsets)), str(tmp_path))
    assert collect_values(
        spark.read.csv(str(tmp_path / "current"), header=True), "log_id"
    ) == ["1", "2"]
    assert (tmp_path / "notes.txt").exists()


def test_export_refuses_to_overwrite_unrelated_directory(spark, tmp_path):
    (tmp_path / "current").mkdir()
    with pytest.raises(FileExistsError):
        export_logins(make_df(spark, LOGINS, []), str(tmp_path))


def test_empty_export_has_header_and_replaces_previous_export(spark, tmp_path):
    export_logins(make_df(spark, LOGINS, make_failures_at(0)), str(tmp_path))
    export = export_logins(make_df(spark, LOGINS, []), str(tmp_path))
    assert (export.rows, read_export_files(export)) == (0, [HEADER])
    assert read_export(spark, str(tmp_path)).isEmpty()


def test_database_append_round_trips_without_duplicates(spark):
    logins_df = make_edge_case_logins(spark)
    db = Database.embedded(spark)
    db.append(LOGINS, logins_df.filter("user_id < 5"))
    db.append(LOGINS, logins_df)
    assert db.read(LOGINS).dtypes == logins_df.dtypes
    assert collect_rows(db.read(LOGINS)) == collect_rows(logins_df)


def test_database_append_recovers_when_a_committed_task_is_retried(spark, monkeypatch):
    logins_df = make_edge_case_logins(spark)
    db = Database.embedded(spark)
    original_write = Database._write
    db.append(LOGINS, logins_df.limit(0))

    def write_subset_twice(self, table, df):
        monkeypatch.setattr(Database, "_write", original_write)
        original_write(self, table, df.filter("user_id < 5"))
        original_write(self, table, df.coalesce(1))

    monkeypatch.setattr(Database, "_write", write_subset_twice)
    db.append(LOGINS, logins_df)
    assert collect_rows(db.read(LOGINS)) == collect_rows(logins_df)


def test_unreachable_database_raises_without_leaking_password(spark, settings):
    settings({f"{database.SETTINGS_PREFIX}url": "jdbc:nothing:logins?password=made-up"})
    with pytest.raises(DatabaseUnavailable, match="cannot reach") as exc_info:
        Database.from_settings(spark).read(LOGINS)
    assert "made-up" not in str(exc_info.value)


def test_embedded_database_is_rejected_on_a_cluster(spark, monkeypatch):
    monkeypatch.setattr(database, "is_single_process", lambda _: False)
    with pytest.raises(DatabaseUnavailable, match="executors cannot see"):
        Database.from_settings(spark)


@pytest.mark.parametrize("file_format", ["orc", "json"])
def test_other_formats_are_read_with_declared_schema(spark, tmp_path, file_format):
    logins_df = make_edge_case_logins(spark)
    path = str(tmp_path / "logins")
    logins_df.write.save(path, file_format)
    assert collect_rows(read_table(spark, LOGINS, path, file_format)) == collect_rows(
        logins_df
    )


def test_schema_mismatch_lists_every_invalid_column(spark):
    invalid_df = make_df(spark, LOGINS, []).selectExpr(
        "* EXCEPT (status, log_id)", "1 AS log_id"
    )
    with pytest.raises(
        SchemaMismatch, match="log_id is int, expected bigint; status is missing"
    ):
        enforce_schema(invalid_df, LOGINS)
