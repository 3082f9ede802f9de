"""Table definitions for the four store tables and their input feeds."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

RUN_TIME = "<run time>"


@dataclass(frozen=True, eq=False)
class Table:
    """A table's name, schema, partitioning and validation rules.

    Attributes:
        columns: Ordered mapping of column name to Spark type.
        id_column: The monotonically increasing id column, if any.
        time_column: The timestamp column used to filter for recent rows.
        by_day: Whether the store partitions the table by the date of ``time_column``.
        checks: SQL predicates matching invalid rows, keyed by rejection reason, in priority order.
        defaults: Values for columns missing from the input; ``RUN_TIME`` means the run timestamp.
    """

    name: str
    columns: Mapping[str, str]
    id_column: str | None = None
    time_column: str | None = None
    by_day: bool = False
    checks: Mapping[str, str] = field(default_factory=dict)
    defaults: Mapping[str, object] = field(default_factory=dict)

    @property
    def ddl(self) -> str:
        return ", ".join(f"{name} {dtype}" for name, dtype in self.columns.items())

    def pick(self, *names: str) -> dict[str, str]:
        """Return the definitions of the given columns, for reuse in a related table."""
        return {name: self.columns[name] for name in names}


USER_ACCOUNTS = Table(
    "user_accounts",
    {"user_id": "bigint", "username": "string", "password_hash": "string"},
    id_column="user_id",
    checks={
        "missing_username": "username IS NULL",
        "long_username": "length(username) > 50",
        "missing_password": "password_hash IS NULL",
        "long_password": "length(password_hash) > 255",
    },
)

LOGINS = Table(
    "logins",
    {
        "log_id": "bigint",
        "user_id": "bigint",
        "event_time": "timestamp_ntz",
        "ip_address": "string",
        "status": "string",
        "processed": "tinyint",
        "log_hash": "string",
    },
    id_column="log_id",
    time_column="event_time",
    by_day=True,
    checks={
        "missing_user": "user_id IS NULL",
        "negative_user": "user_id < 0",
        "missing_time": "event_time IS NULL",
        "missing_address": "ip_address IS NULL",
        "long_address": "length(ip_address) > 45",
        "missing_status": "status IS NULL",
        "bad_status": "lower(status) NOT IN ('success', 'failure')",
    },
    defaults={"processed": 0},
)

ALERTS = Table(
    "alerts",
    {
        "alert_id": "bigint",
        "log_id": "bigint",
        "alert_type": "string",
        "severity": "string",
        "description": "string",
        "created_at": "timestamp_ntz",
    },
    id_column="alert_id",
    time_column="created_at",
    by_day=True,
    checks={
        "missing_type": "alert_type IS NULL",
        "long_type": "length(alert_type) > 50",
        "bad_severity": "lower(severity) NOT IN ('low', 'medium', 'high')",
    },
    defaults={
        "log_id": None,
        "severity": "low",
        "description": None,
        "created_at": RUN_TIME,
    },
)

IP_BLACKLIST = Table(
    "ip_blacklist",
    {
        "ip_id": "bigint",
        "ip_address": "string",
        "reason": "string",
        "date_added": "timestamp_ntz",
    },
    id_column="ip_id",
    checks={
        "missing_address": "ip_address IS NULL",
        "long_address": "length(ip_address) > 45",
        "long_reason": "length(reason) > 255",
    },
    defaults={"reason": None, "date_added": RUN_TIME},
)

STORE_TABLES = (USER_ACCOUNTS, LOGINS, ALERTS, IP_BLACKLIST)

# The collector assigns attempt_id and ingest_time; the other columns are client-reported.
ATTEMPT_COLUMNS = {
    "attempt_id": "bigint",
    "ingest_time": "timestamp_ntz",
    **LOGINS.pick("user_id", "event_time", "ip_address", "status"),
}

# Raw login attempts. Delivery is at-least-once, so duplicates are possible.
LOGIN_FEED = Table(
    "login_feed",
    {**ATTEMPT_COLUMNS, "client_hash": "string"},
    id_column="attempt_id",
    time_column="ingest_time",
)

LOGIN_LINES = Table(
    "login_lines", {"line_id": "bigint", "line": "string"}, id_column="line_id"
)

USER_FEED = Table(
    "user_feed",
    {"signup_id": "bigint", **USER_ACCOUNTS.pick("username", "password_hash")},
    id_column="signup_id",
)

ALERT_FEED = Table(
    "alert_feed",
    {
        "report_id": "bigint",
        **ALERTS.pick("log_id", "alert_type", "severity", "description"),
    },
    id_column="report_id",
)

BLACKLIST_FEED = Table(
    "blacklist_feed",
    {"entry_id": "bigint", **IP_BLACKLIST.pick("ip_address", "reason", "date_added")},
    id_column="entry_id",
)

PURGE_REQUESTS = Table(
    "purge_requests",
    {"request_id": "bigint", "user_id": "bigint", "log_id": "bigint"},
    id_column="request_id",
)

USER_ID_CHANGES = Table(
    "user_id_changes",
    {"change_id": "bigint", "old_user_id": "bigint", "new_user_id": "bigint"},
    id_column="change_id",
)

# Analyst labels for stored logins; the latest review of a login takes precedence.
LOGIN_REVIEWS = Table(
    "login_reviews",
    {"review_id": "bigint", "log_id": "bigint", "is_attack": "boolean"},
    id_column="review_id",
)

# A trusted earlier snapshot of the logins, without their hashes.
LOGIN_BACKUP = Table(
    "login_backup",
    LOGINS.pick("log_id", "user_id", "event_time", "ip_address", "status"),
    id_column="log_id",
)
