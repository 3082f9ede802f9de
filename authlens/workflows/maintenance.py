"""Delete, restore and renumber stored rows while preserving referential integrity."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from authlens.functions.text import first_matching_label
from authlens.operators.constraints import (
    validate_key_changes,
    find_orphan_keys,
    remap_keys,
)
from authlens.operators.joins import flag_matches, union_by_name
from authlens.operators.ordering import with_sequential_ids
from authlens.plans.integrity import with_log_hash
from authlens.schema import (
    ALERTS,
    LOGIN_BACKUP,
    LOGINS,
    USER_ACCOUNTS,
    USER_ID_CHANGES,
    Table,
)
from authlens.session import materialize, materialize_as_table
from authlens.sources.store import Append, Replace, Rewrite, Store
from authlens.workflows.intake import Intake, filter_unseen

ID_CHANGE_INTAKE = Intake("user_id_changes", USER_ID_CHANGES)
REJECTED_ID_CHANGES = Table(
    "refused_id_changes",
    {**USER_ID_CHANGES.pick("old_user_id", "new_user_id"), "reject_reason": "string"},
)
LOG_ID_MAPPING = Table("log_id_mapping", {"old_log_id": "bigint", "log_id": "bigint"})
OVERWRITTEN_LOGINS = Table("overwritten_logins", LOGINS.columns)
UNRESTORABLE_LOGINS = Table(
    "unrestorable_logins", LOGIN_BACKUP.columns, id_column="log_id"
)


class PurgeReport(NamedTuple):
    """Counts of the rows deleted by a purge."""

    deleted_logins: int
    deleted_alerts: int


def purge_logins(store: Store, requests: DataFrame) -> PurgeReport:
    """Delete logins by ``log_id`` and cascade to their alerts; blacklist entries are kept."""
    requested_df = store.read(LOGINS).join(
        requests.select("log_id").distinct(), "log_id", "left_semi"
    )
    logins = materialize_as_table(requested_df.select("log_id", "event_time"))
    alerts = store.read(ALERTS).join(logins, "log_id", "left_semi")

    def drop_purged(df: DataFrame) -> DataFrame:
        return df.join(logins.select("log_id"), "log_id", "left_anti")

    store.commit(
        Rewrite(LOGINS, drop_purged, logins), Rewrite(ALERTS, drop_purged, alerts)
    )
    return PurgeReport(logins.count(), alerts.count())


def purge_users(store: Store, requests: DataFrame) -> DataFrame:
    """Delete the requested accounts that have no logins and return each ``user_id``'s outcome."""
    users = store.read(USER_ACCOUNTS)
    login_counts = (
        store.read(LOGINS).groupBy("user_id").agg(F.count("*").alias("logins"))
    )
    requested_df = (
        requests.select("user_id")
        .dropna()
        .distinct()
        .join(login_counts, "user_id", "left")
    )
    outcome = first_matching_label(
        {"unknown": ~F.col("known"), "refused": F.col("logins") > 0}, "deleted"
    )
    outcomes_df = flag_matches(
        requested_df.fillna(0, "logins"), users, ["user_id"], "known"
    )
    outcomes_df = materialize(
        outcomes_df.select("user_id", "logins", outcome.alias("outcome"))
    )

    remaining_users = users.join(
        outcomes_df.filter("outcome = 'deleted'"), "user_id", "left_anti"
    )
    store.commit(Replace(USER_ACCOUNTS, remaining_users))
    return flag_matches(
        outcomes_df, store.read(USER_ACCOUNTS), ["user_id"], "still_present"
    )


def restore_logins(store: Store, backup: DataFrame) -> DataFrame:
    """Restore edited and deleted logins from a trusted backup and return each login's ``action``.

    A login is kept, reverted (see ``changed_columns``), reinserted, or unverified if it is missing
    from the backup. Overwritten versions are archived for auditing, and backup rows without a
    matching account are quarantined.
    """
    value_columns = [name for name in LOGIN_BACKUP.columns if name != "log_id"]
    # Materialize unknown users and reverted ids as tables so the optimizer knows they are small.
    unknown_users = find_orphan_keys(backup, store.read(USER_ACCOUNTS), "user_id")
    unknown_users = materialize_as_table(
        unknown_users.selectExpr("missing_id AS user_id")
    )
    backup = flag_matches(backup, unknown_users, ["user_id"], "unknown_user")
    has_account = F.expr("user_id IS NOT NULL AND NOT unknown_user")
    trusted_df = backup.filter(has_account).select(
        "log_id", F.struct(*value_columns).alias("trusted")
    )
    # Prune the hash: it dominates the row size and is only needed to archive overwritten rows.
    current_logins = store.read(LOGINS)
    stored_df = current_logins.select(
        "log_id", F.struct(*value_columns, "processed").alias("stored")
    )

    column_diffs = (
        F.when(F.col(f"stored.{name}") != F.col(f"trusted.{name}"), name)
        for name in value_columns
    )
    changed_columns = F.nullif(F.concat_ws(",", *column_diffs), F.lit(""))
    action_conditions = {
        "reinserted": F.isnull("stored"),
        "unverified": F.isnull("trusted"),
        "kept": F.isnull("changed_columns"),
    }
    needs_repair = F.col("action").isin("reverted", "reinserted")
    diff_df = materialize_as_table(
        stored_df.join(trusted_df, "log_id", "full")
        .withColumn("changed_columns", changed_columns)
        .withColumn("action", first_matching_label(action_conditions, "reverted"))
        .withColumns(
            {side: F.when(needs_repair, F.col(side)) for side in ("stored", "trusted")}
        )
    )
    reverted_ids = materialize_as_table(
        diff_df.filter("action = 'reverted'").select("log_id")
    )
    # Ids may be duplicated, so compare the full rows again to find which ones were edited.
    originals_df = materialize_as_table(
        trusted_df.join(reverted_ids, "log_id", "left_semi")
    )
    overwritten_df = materialize_as_table(
        current_logins.select("log_id", F.struct("*").alias("stored"))
        .join(originals_df, "log_id")
        .filter(changed_columns.isNotNull())
        .select("stored.*")
    )
    processed = F.expr("if(action = 'reverted', stored.processed, 0Y) AS processed")
    restored_df = with_log_hash(
        diff_df.filter(needs_repair).select("log_id", "trusted.*", processed)
    )

    def upsert_restored(logins: DataFrame) -> DataFrame:
        return union_by_name(
            logins.join(reverted_ids, "log_id", "left_anti"), restored_df
        )

    unrestorable_df = backup.filter(~has_account)
    store.commit(
        Rewrite(
            LOGINS, upsert_restored, touching=union_by_name(overwritten_df, restored_df)
        ),
        Append(OVERWRITTEN_LOGINS, overwritten_df),
        Append(
            UNRESTORABLE_LOGINS,
            filter_unseen(store, UNRESTORABLE_LOGINS, unrestorable_df),
        ),
    )
    return diff_df.select("log_id", "action", "changed_columns")


def rekey_users(store: Store, changes: DataFrame) -> None:
    """Update account ids and cascade them to logins; unsafe changes are rejected and recorded.

    ``log_hash`` is not recomputed, so an audit shows which logins were changed. Each request is
    validated only once; otherwise a rerun would apply those whose new id has since become free.
    """
    id_columns = ("old_user_id", "new_user_id")
    changes = filter_unseen(store, ID_CHANGE_INTAKE.receipts, changes)
    users = store.read(USER_ACCOUNTS)
    logins = store.read(LOGINS)
    validated_df = materialize_as_table(
        validate_key_changes(changes, users, "user_id", *id_columns)
    )
    mapping = validated_df.filter("reject_reason IS NULL")

    def remap_user_ids(df: DataFrame) -> DataFrame:
        return remap_keys(df, "user_id", mapping, *id_columns)

    affected_logins = logins.join(
        mapping.selectExpr("old_user_id AS user_id"), "user_id", "left_semi"
    )
    store.commit(
        Replace(USER_ACCOUNTS, remap_user_ids(users)),
        Rewrite(LOGINS, remap_user_ids, touching=affected_logins),
        Append(REJECTED_ID_CHANGES, validated_df.filter("reject_reason IS NOT NULL")),
        Append(ID_CHANGE_INTAKE.receipts, changes),
    )


def renumber_logins(store: Store) -> None:
    """Renumber logins from 1 in event-time order, update their alerts, and save the id mapping."""
    column_renames = {"log_id": "old_log_id"}
    logins = with_sequential_ids(
        store.read(LOGINS).withColumnsRenamed(column_renames),
        "log_id",
        ["event_time", "old_log_id"],
    )
    mapping = logins.select(*LOG_ID_MAPPING.columns)
    alerts = (
        store.read(ALERTS)
        .withColumnsRenamed(column_renames)
        .join(mapping, "old_log_id", "left")
    )
    store.commit(
        Replace(LOGINS, logins),
        Replace(ALERTS, alerts),
        Replace(LOG_ID_MAPPING, mapping),
    )
