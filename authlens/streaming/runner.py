"""Apply each micro-batch of a stream to a store exactly once."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from authlens.schema import Table
from authlens.session import filled_settings, materialize, new_scratch_path
from authlens.sources.manifests import ConcurrentWrite
from authlens.sources.store import Append, Change, Store

log = logging.getLogger(__name__)

BatchHandler = Callable[[Store, DataFrame], Sequence[Change]]

_STATE_SETTINGS = {
    # Use RocksDB because keyed state can outgrow an executor's heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def start_batch_commit_stream(
    stream: DataFrame,
    store: Store,
    name: str,
    batch_handler: BatchHandler,
    every: str | None,
    output_mode: str = "append",
    stateful: bool = False,
) -> StreamingQuery:
    """Start a query that commits the changes ``batch_handler`` returns for each micro-batch.

    The batch ID is recorded in the commit, so a batch replayed after a restart is skipped. Batches
    of a ``stateful`` stream are materialized exactly once, even when skipped, because Spark only
    saves their state when they are evaluated.
    """

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        if stateful:
            batch_df = materialize(batch_df)
        progress_key = (
            f"{name}/{spark.sparkContext.getLocalProperty('sql.streaming.queryId')}"
        )
        current_store = Store(spark, store.root)
        while current_store.progress.get(progress_key, -1) < batch_id:
            try:
                current_store.commit(
                    *batch_handler(current_store, batch_df),
                    progress={progress_key: batch_id},
                )
            except ConcurrentWrite:
                log.info(
                    "%s: its tables changed during batch %d; redoing it", name, batch_id
                )

    writer = stream.writeStream.outputMode(output_mode).foreachBatch(commit_batch)
    writer = writer.trigger(**_trigger_options(every))
    with filled_settings(store.spark, _STATE_SETTINGS if stateful else {}):
        return writer.start(checkpointLocation=f"{store.root}/_streams/{name}")


def build_journal_append(
    store: Store, journal: Table, table: Table, df: DataFrame
) -> Append:
    """Return the change that appends ``df`` to ``journal`` for downstream consumers.

    The rows must have just been assigned the next IDs of ``table``. The journal has its own
    ``position`` sequence because the IDs of purged rows can be reused.
    """
    id_offset = store.last_id(journal) - store.last_id(table)
    return Append(
        journal, df.withColumn("position", F.col(table.id_column) + id_offset)
    )


def start_journal_consumer(
    store: Store,
    journal: Table,
    name: str,
    batch_handler: Callable[[Store, Store, DataFrame], Sequence[Change]],
    every: str | None,
) -> StreamingQuery:
    """Process each new journal entry exactly once, committing the changes from ``batch_handler``.

    The handler receives the store, a separate snapshot of it, and the new entries. Reads from the
    snapshot cannot cause commit conflicts, so the upstream stage can keep appending concurrently.
    """
    progress_key = f"{name}/{journal.name}"

    def process_new_entries(snapshot: Store) -> None:
        current_store = Store(snapshot.spark, snapshot.root)
        latest_position = snapshot.last_id(journal)
        while (
            committed_position := current_store.progress.get(progress_key, 0)
        ) < latest_position:
            try:
                changes = batch_handler(
                    current_store,
                    snapshot,
                    snapshot.read(journal, after_id=committed_position),
                )
                current_store.commit(*changes, progress={progress_key: latest_position})
            except ConcurrentWrite:
                log.info(
                    "%s: its tables changed after entry %d; redoing it",
                    name,
                    committed_position,
                )

    return run_periodically(store, process_new_entries, every)


def run_periodically(
    store: Store, action: Callable[[Store], None], every: str | None
) -> StreamingQuery:
    """Call ``action`` with the latest version of the store on each trigger.

    The tick stream has no state to recover, so its checkpoint goes to a scratch path.
    """
    ticks = (
        store.spark.readStream.format("rate-micro-batch")
        .option("rowsPerBatch", 1)
        .load()
    )
    writer = ticks.writeStream.foreachBatch(
        lambda batch_df, _: action(Store(batch_df.sparkSession, store.root))
    )
    checkpoint_path = new_scratch_path(store.spark, "ticks")
    return writer.trigger(**_trigger_options(every)).start(
        checkpointLocation=checkpoint_path
    )


def _trigger_options(every: str | None) -> dict[str, str | bool]:
    return {"processingTime": every} if every else {"availableNow": True}
