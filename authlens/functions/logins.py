"""Column expressions for login records."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def failed() -> Column:
    return F.col("status") == "failure"


def is_successful_login() -> Column:
    return F.col("status") == "success"


def login_sort_key() -> Column:
    """Return a sort key that orders logins by event time, breaking ties by ``log_id``."""
    return F.struct("event_time", "log_id")


def integrity_hash() -> Column:
    """Return the hex SHA-256 of ``user_id|ip_address|YYYY-MM-DD HH:MM:SS|status``.

    The result is null if any field is null.
    """
    sep = F.lit("|")
    user_id = F.col("user_id").cast("string")
    event_time = F.col("event_time").cast("string")
    return F.sha2(
        F.concat(user_id, sep, "ip_address", sep, event_time, sep, "status"), 256
    )
