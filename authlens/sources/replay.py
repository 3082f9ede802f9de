"""Replay historical tables through a streaming query in time order, for backtests and backfills."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from authlens.functions.clock import to_seconds
from authlens.schema import Table
from authlens.sources.manifests import (
    get_current_version_path,
    has_published_version,
    new_edition,
)
from authlens.sources.tables import build_file_stream_reader, escape_glob


def replay_as_streams(
    source_dfs: Mapping[Table, DataFrame],
    staging_dir: str,
    start_query: Callable[..., StreamingQuery],
    num_batches: int,
) -> None:
    """Replay each source in consecutive batches, split on its table's time column.

    For each batch, ``start_query`` is called with one stream per source. It must return a query
    that processes the available data and stops, so each batch also resumes from the checkpoint.
    Batches are written to ``staging_dir`` only once; rerunning a replay delivers no duplicates.
    """
    spark = next(iter(source_dfs.values())).sparkSession
    if not has_published_version(spark, staging_dir):
        with new_edition(spark, staging_dir) as version_dir:
            for table, df in source_dfs.items():
                batched_df = df.withColumn(
                    "delivery", _assign_delivery_index(df, table, num_batches)
                )
                batched_df.write.partitionBy("delivery").parquet(
                    f"{version_dir}/{table.name}"
                )

    version_dir = escape_glob(get_current_version_path(spark, staging_dir))
    for batch_count in range(1, num_batches + 1):
        partition_glob = f"delivery={{{','.join(map(str, range(batch_count)))}}}"
        streams = (
            build_file_stream_reader(spark)
            .schema(table.ddl)
            .parquet(f"{version_dir}/{table.name}/{partition_glob}")
            for table in source_dfs
        )
        start_query(*streams).awaitTermination()


def _assign_delivery_index(df: DataFrame, table: Table, num_batches: int) -> Column:
    """Bucket rows by time quantile into an index below ``num_batches``, null timestamps first."""
    seconds = F.coalesce(to_seconds(table.time_column), F.lit(0))
    quantiles = [index / num_batches for index in range(num_batches)]
    boundaries = df.agg(F.percentile_approx(seconds, quantiles, 100)).first()[0] or []
    return sum(
        ((seconds >= boundary).cast("int") for boundary in boundaries[1:]), F.lit(0)
    )
