"""A Parquet table store with atomic multi-table commits.

A login, its alert and the resulting blacklist entry must become visible together, and a restarted
job must not write duplicates. Plain Parquet appends guarantee neither, so every write goes to a new
folder and a single manifest tracks the folders of all tables.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from authlens.functions.clock import timestamp_ntz_lit, seconds_at
from authlens.schema import Table
from authlens.session import apply_default_settings, run_concurrently
from authlens.sources.folders import (
    DataFolder,
    get_partition_days,
    select_folders_to_compact,
    read_folders,
    write_folders,
)
from authlens.sources.manifests import ConcurrentWrite, ManifestLog
from authlens.sources.tables import enforce_schema


class Append(NamedTuple):
    """Append ``rows`` to a table."""

    table: Table
    rows: DataFrame


class Replace(NamedTuple):
    """Overwrite the entire table with ``rows``."""

    table: Table
    rows: DataFrame


class Rewrite(NamedTuple):
    """Rewrite the affected date partitions with ``change``, leaving other partitions untouched.

    ``touching`` must contain the table's time column for every row being modified or inserted.
    ``change`` may also receive unaffected rows, and must return those unchanged.
    """

    table: Table
    change: Callable[[DataFrame], DataFrame]
    touching: DataFrame


Change = Append | Replace | Rewrite
_FoldersByTable = dict[str, list[DataFolder]]

_LISTENERS: dict[tuple[str, str], Callable[[], None]] = {}


class Store:
    """A snapshot of the tables under ``root`` as of the last open, refresh or commit.

    Jobs can share a store through optimistic concurrency control. A commit raises
    :class:`ConcurrentWrite` if another writer has changed a table that this one read or writes.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        apply_default_settings(spark)
        self.spark = spark
        self.root = root.rstrip("/")
        self.version = 0
        self.progress: dict[str, int] = {}
        self._tables: _FoldersByTable = {}
        self._relied_on: set[str] = set()
        self._manifests = ManifestLog(spark, root)
        self.refresh()

    def refresh(self) -> Store:
        """Load the latest snapshot, including commits from other sessions or streams."""
        version = self._manifests.latest_version()
        if version != self.version:
            manifest = self._manifests.read(version)
            tables = {
                name: [DataFolder(**folder) for folder in folders]
                for name, folders in manifest["tables"].items()
            }
            self._move_to(version, tables, manifest["progress"])
        return self

    @property
    def uri(self) -> str:
        """The fully qualified root URI, identical for every client of this store."""
        return self._manifests.qualified(self.root)

    def on_commit(self, listener: Callable[[], None]) -> None:
        """Call ``listener`` after each batch or streaming commit to this store in this app."""
        _LISTENERS[self.spark.sparkContext.applicationId, self.uri] = listener

    def has(self, table: Table) -> bool:
        """Return whether ``table`` has been written or attached."""
        return table.name in self._tables

    def is_up_to_date(self, derived: Table, source: Table) -> bool:
        """Return whether ``derived`` was written with or after the last change to ``source``."""
        return self.has(derived) and self._changed_in(derived.name) >= self._changed_in(
            source.name
        )

    def read(
        self,
        table: Table,
        *,
        since: datetime | None = None,
        after_id: int | None = None,
        dated: bool = False,
    ) -> DataFrame:
        """Read the table, optionally filtered by ``since`` or ``after_id``, skipping older files.

        If ``dated`` is true, a table partitioned by day keeps its ``dated`` partition column.
        """
        folders, predicate = self._folders(table), F.lit(True)
        if since is not None:
            # Prune by folder statistics: timestamp_ntz filters are not pushed down to Parquet, and
            # daily partitions are too coarse for streaming reads.
            min_second = seconds_at(since)
            folders = [
                f
                for f in folders
                if f.last_second is None or f.last_second >= min_second
            ]
            predicate &= F.col(table.time_column) >= timestamp_ntz_lit(since)
            if table.by_day:
                predicate &= F.col("dated") >= timestamp_ntz_lit(since).cast("date")
        if after_id is not None:
            folders = [f for f in folders if f.last_id is None or f.last_id > after_id]
            predicate &= F.col(table.id_column) > after_id
        df = read_folders(self.spark, self.root, table, folders).filter(predicate)
        return df if dated else df.drop("dated")

    def last_id(self, table: Table) -> int:
        """Return the maximum stored id, or 0 if there is none. New rows are numbered after it."""
        folders = self._folders(table)
        for index, folder in enumerate(folders):
            # Scan attached data once for its maximum id; the next commit persists the result.
            if folder.last_id is None:
                (max_id,) = (
                    self._scan(table, [folder]).agg(F.max(table.id_column)).first()
                )
                folders[index] = folder._replace(last_id=max_id)
        return max((f.last_id for f in folders if f.last_id is not None), default=0)

    def attach(self, paths: Mapping[Table, str]) -> None:
        """Register external Parquet data with tables without copying it. It is never modified."""
        updated_tables = {}
        for table, path in paths.items():
            folder = DataFolder(self._manifests.qualified(path), attached=True)
            updated_tables[table.name] = [*self._folders(table), folder]
        self._update(updated_tables, {})

    def commit(
        self, *changes: Change, progress: Mapping[str, int] | None = None
    ) -> None:
        """Write ``changes`` in parallel and commit them atomically with ``progress`` markers."""
        self._update(self._write_all(changes), progress or {})

    def start_over(self, *replacements: Replace) -> None:
        """Reset the store to ``replacements``, dropping all other tables and progress markers."""
        self._publish(self._write_all(replacements), {})

    def _folders(self, table: Table) -> list[DataFolder]:
        self._relied_on.add(table.name)
        return self._tables.get(table.name, [])

    def _scan(self, table: Table, folders: Sequence[DataFolder]) -> DataFrame:
        return read_folders(self.spark, self.root, table, folders).drop("dated")

    def _changed_in(self, table_name: str) -> int:
        return self.progress.get(f"changed/{table_name}", 0)

    def _write_all(self, changes: Sequence[Change]) -> _FoldersByTable:
        table_names = [change.table.name for change in changes]
        if len(set(table_names)) < len(table_names):
            raise ValueError(f"a commit takes one change per table, got {table_names}")
        return dict(
            zip(table_names, run_concurrently(self.spark, self._write, changes))
        )

    def _write(self, change: Change) -> list[DataFolder]:
        """Write the data files for one change and return the table's updated folder list."""
        table = change.table
        current = self._folders(change.table)
        if isinstance(change, Replace):
            superseded, df = current, change.rows
        elif isinstance(change, Append):
            superseded, df = select_folders_to_compact(current), change.rows
            if superseded:
                df = (
                    enforce_schema(df, table)
                    .union(self._scan(table, superseded))
                    .hint("rebalance")
                )
        elif affected_days := get_partition_days(table, change.touching):
            superseded = [
                folder
                for folder in current
                if not folder.day or folder.day in affected_days
            ]
            df = change.change(self._scan(table, superseded))
        else:
            return current
        retained = [folder for folder in current if folder not in superseded]
        if isinstance(change, Rewrite) and table.id_column and retained:
            # Partitions from one write share a last_id, which may have come from a rewritten row.
            (max_id,) = self._scan(table, retained).agg(F.max(table.id_column)).first()
            retained = [
                folder._replace(last_id=min(folder.last_id, max_id))
                for folder in retained
            ]
        return retained + write_folders(self.root, table, df)

    def _update(
        self, updated_tables: _FoldersByTable, progress: Mapping[str, int]
    ) -> None:
        read_versions = {name: self._changed_in(name) for name in self._relied_on}
        while True:
            try:
                return self._publish(
                    {**self._tables, **updated_tables}, {**self.progress, **progress}
                )
            except ConcurrentWrite:
                self.refresh()
                if any(
                    self._changed_in(name) != version
                    for name, version in read_versions.items()
                ):
                    raise

    def _publish(self, tables: _FoldersByTable, progress: dict[str, int]) -> None:
        version = self.version + 1
        changed_tables = (
            name
            for name, folders in tables.items()
            if folders != self._tables.get(name)
        )
        progress = progress | {f"changed/{name}": version for name in changed_tables}
        serialized_tables = {
            name: [f._asdict() for f in folders] for name, folders in tables.items()
        }
        self._manifests.publish(
            version, {"tables": serialized_tables, "progress": progress}
        )
        self._move_to(version, tables, progress)
        if listener := _LISTENERS.get(
            (self.spark.sparkContext.applicationId, self.uri)
        ):
            listener()

    def _move_to(
        self, version: int, tables: _FoldersByTable, progress: dict[str, int]
    ) -> None:
        self.version, self._tables, self.progress = version, tables, progress
        self._relied_on = set()
