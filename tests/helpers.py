"""Build small test tables and collect results. All names, addresses and hashes are synthetic."""

import uuid
from collections import Counter
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from authlens import schema
from authlens.sources.store import Replace

INPUT_TABLES = [
    table for table in vars(schema).values() if isinstance(table, schema.Table)
]

# Five minutes before the DST gap in the test session's time zone.
START_TIME = datetime(2025, 3, 9, 1, 55)
DEFAULT_IP_ADDRESS = "192.0.2.1"

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "tinyint": pa.int8(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
}


def time_at(offset_seconds):
    return (
        None
        if offset_seconds is None
        else START_TIME + timedelta(seconds=offset_seconds)
    )


def user(user_id, username=None):
    return {
        "user_id": user_id,
        "username": username or f"user{user_id}",
        "password_hash": "x",
    }


def make_login(
    log_id,
    offset_seconds,
    user_id=1,
    ip_address=DEFAULT_IP_ADDRESS,
    status="failure",
    **overrides,
):
    fields = {"user_id": user_id, "ip_address": ip_address, "status": status}
    return {
        "log_id": log_id,
        "event_time": time_at(offset_seconds),
        **fields,
        **overrides,
    }


def make_attempt(
    attempt_id,
    offset_seconds,
    user_id=1,
    ip_address=DEFAULT_IP_ADDRESS,
    status="failure",
    **overrides,
):
    fields = {"user_id": user_id, "ip_address": ip_address, "status": status}
    timestamps = {
        "ingest_time": time_at(offset_seconds),
        "event_time": time_at(offset_seconds),
    }
    return {"attempt_id": attempt_id, **timestamps, **fields, **overrides}


def make_alert(
    alert_id,
    log_id,
    offset_seconds,
    alert_type="Brute Force Login Attempt",
    **overrides,
):
    fields = {"log_id": log_id, "alert_type": alert_type, "severity": "high"}
    return {
        "alert_id": alert_id,
        "created_at": time_at(offset_seconds),
        **fields,
        **overrides,
    }


def make_failures_at(*offsets):
    return [
        make_login(log_id, offset) for log_id, offset in enumerate(offsets, start=1)
    ]


def _to_arrow_table(table, records):
    fields = [(name, _ARROW_TYPES[dtype]) for name, dtype in table.columns.items()]
    return pa.Table.from_pylist(list(records), pa.schema(fields))


def make_df(spark, table, records):
    """Create a DataFrame with the schema of ``table`` from dicts; missing columns are null."""
    return spark.createDataFrame(_to_arrow_table(table, records), table.ddl)


def populate_store(store, contents):
    """Overwrite tables in the store from a ``{table: records}`` mapping."""
    store.commit(
        *(
            Replace(t, make_df(store.spark, t, records))
            for t, records in contents.items()
        )
    )


def write_tables(directory, contents, but=()):
    """Write all input tables except ``but`` as Parquet; those not in ``contents`` are empty."""
    Path(directory).mkdir(exist_ok=True)
    for table in set(INPUT_TABLES).difference(but):
        pq.write_table(
            _to_arrow_table(table, contents.get(table, [])),
            f"{directory}/{table.name}.parquet",
        )
    return str(directory)


def write_stream_file(directory, table, records):
    """Atomically add a Parquet file to a streaming source directory."""
    directory.mkdir(exist_ok=True)
    name = f"{uuid.uuid4().hex}.parquet"
    pq.write_table(_to_arrow_table(table, records), directory / f"_{name}")
    return (directory / f"_{name}").rename(directory / name)


def read_records(directory, table):
    return pq.read_table(f"{directory}/{table.name}.parquet").to_pylist()


def connect_duckdb(directory):
    """Return a DuckDB connection with a view for every input table in ``directory``."""
    connection = duckdb.connect()
    for table in INPUT_TABLES:
        connection.read_parquet(f"{directory}/{table.name}.parquet").create_view(
            table.name
        )
    return connection


def to_multiset(rows):
    """Convert rows to a multiset, rounding floats so that summation order does not matter."""
    return Counter(
        tuple(round(v, 10) if isinstance(v, float) else v for v in row) for row in rows
    )


def collect_rows(df, *columns):
    """Collect the rows of a DataFrame as sorted tuples, nulls first."""
    rows = map(tuple, (df.select(*columns) if columns else df).collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def collect_values(df, column):
    return [value for (value,) in collect_rows(df, column)]
