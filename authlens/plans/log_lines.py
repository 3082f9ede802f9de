"""Parse text logs whose lines read ``Inserted → time | username | address | status``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from authlens.functions.logins import failed
from authlens.functions.text import first_matching_label, name_key
from authlens.operators.bursts import verdict, with_rule_flags
from authlens.operators.joins import flag_matches, join_summary
from authlens.rules import BRUTE_FORCE_RULE, Rule
from authlens.schema import LOGINS
from authlens.session import materialize

# Log line format.
_PREFIX = "Inserted → "
_SEPARATOR = r" \| "
_TIMESTAMP_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
)


def split_lines(lines: DataFrame) -> DataFrame:
    """Split ``line`` into four columns, lowercasing the IP address and status without trimming.

    All four are null if the line is malformed. ``event_time`` is also null for invalid timestamps.
    """
    line = F.col("line")
    payload = F.when(line.startswith(_PREFIX), F.substr(line, F.lit(len(_PREFIX) + 1)))
    parts = F.when(F.size("_parts") == 4, F.col("_parts"))
    timestamp, username, ip_address, status = (parts[index] for index in range(4))
    fields = {
        "event_time": F.when(
            timestamp.rlike(_TIMESTAMP_PATTERN), timestamp.try_cast("timestamp_ntz")
        ),
        "username": username,
        "ip_address": F.lower(ip_address),
        "status": F.lower(status),
    }
    # Wrap the split in a generator to block predicate pushdown. A filter pushed below a plain
    # projection would repeat the split for every field it references.
    split_once = F.explode(F.array(F.split(payload, _SEPARATOR)))
    return lines.withColumn("_parts", split_once).withColumns(fields).drop("_parts")


def first_failed_check(*checks: str) -> Column:
    """Return the first of ``checks`` that the fields from :func:`split_lines` fail, or null."""
    failure_conditions = {
        "format": "username IS NULL",
        "time": LOGINS.checks["missing_time"],
        "address": LOGINS.checks["long_address"],
        "status": LOGINS.checks["bad_status"],
        "user": LOGINS.checks["missing_user"],
    }
    return first_matching_label(
        {check: F.expr(failure_conditions[check]) for check in checks}
    )


def parse_login_lines(lines: DataFrame, users: DataFrame) -> DataFrame:
    """Parse each line into login columns, or set ``reject_reason`` if it is invalid.

    Username matching is case- and accent-insensitive.
    """
    parsed = split_lines(lines)
    # This comparison is expensive, so run it once per distinct username instead of once per line.
    usernames = (
        parsed.select("username").distinct().withColumn("_name", name_key("username"))
    )
    user_lookup = (
        usernames.join(
            users.select("user_id", name_key("username").alias("_name")), "_name"
        )
        .groupBy("username")
        .agg(F.min("user_id").alias("user_id"))
    )
    reason = first_failed_check("format", "time", "address", "status", "user")
    validated = join_summary(parsed, user_lookup, ["username"], "left").withColumn(
        "reject_reason", reason
    )
    login_columns = (
        F.when(F.col("reject_reason").isNull(), F.col(name)).alias(name)
        for name in ("user_id", "event_time", "ip_address", "status")
    )
    return validated.select(*lines.columns, *login_columns, "reject_reason")


def find_attacked_usernames(
    lines: DataFrame, users: DataFrame, rule: Rule = BRUTE_FORCE_RULE
) -> DataFrame:
    """Run the brute-force rule on raw log lines, keyed by lowercased username.

    This also detects attacks on usernames without an account, whose lines never become logins.
    """
    failures = materialize(
        split_lines(lines)
        .filter(failed() & F.col("event_time").isNotNull())
        .select("line_id", "event_time", F.lower("username").alias("name"))
    )
    is_triggered = F.col(verdict(rule))
    username_stats = (
        with_rule_flags(failures, ["name"], [rule], tie="line_id")
        .groupBy("name")
        .agg(
            F.count("*").alias("failures"),
            F.count_if(is_triggered).alias("alerts"),
            F.min(F.when(is_triggered, F.col("event_time"))).alias("first_alert"),
        )
    )
    known_usernames = users.select(F.lower("username").alias("name")).distinct()
    return flag_matches(username_stats, known_usernames, ["name"], "known")
