"""Write table data to new Parquet folders, and read selected folders back."""

from __future__ import annotations

import uuid
from collections import defaultdict
from collections.abc import Sequence
from math import log10
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from authlens.functions.clock import DAY, to_seconds
from authlens.operators.joins import union_by_name
from authlens.schema import Table
from authlens.sources.tables import enforce_schema, empty_table, escape_glob

FOLDERS_PER_PILE = 16
_SMALL_FOLDER_ROWS = 10**8


class DataFolder(NamedTuple):
    """A folder of table files, with upper bounds on row count, timestamp and id where known.

    ``path`` is relative to the store root, unless the folder is ``attached`` external data.
    """

    path: str
    attached: bool = False
    rows: int | None = None
    day: str | None = None
    last_second: int | None = None
    last_id: int | None = None


def write_folders(root: str, table: Table, df: DataFrame) -> list[DataFolder]:
    """Write ``df`` to a new folder under ``root``, partitioned by day if ``table.by_day``."""
    relative_path = f"{table.name}/written={uuid.uuid4().hex}"
    path = f"{root}/{relative_path}"
    df = enforce_schema(df, table)
    observation = Observation()
    metrics = [F.count("*").alias("rows")]
    if table.id_column:
        metrics.append(F.max(table.id_column).alias("last_id"))
    if table.time_column:
        metrics.append(
            F.zeroifnull(to_seconds(F.max(table.time_column))).alias("last_second")
        )

    if not table.by_day:
        df.observe(observation, *metrics).write.parquet(path)
        return (
            [DataFolder(relative_path, **observation.get)]
            if observation.get["rows"]
            else []
        )

    def pair_with_day_end(day: Column) -> Column:
        return F.struct(day.cast("string"), to_seconds(day) + (DAY - 1))

    metrics.append(F.transform(F.collect_set("dated"), pair_with_day_end).alias("days"))
    # Rebalancing avoids small files while still splitting a skewed day across many tasks.
    df = df.select("*", _partition_date(table)).hint("rebalance", "dated")
    df.observe(observation, *metrics).write.partitionBy("dated").parquet(path)
    stats = observation.get
    days = sorted(stats.pop("days"))
    max_second = stats.pop("last_second")
    return [
        DataFolder(
            f"{relative_path}/dated={day}",
            day=day,
            last_second=min(day_end, max_second),
            **stats,
        )
        for day, day_end in days
    ]


def read_folders(
    spark: SparkSession, root: str, table: Table, folders: Sequence[DataFolder]
) -> DataFrame:
    """Read ``folders`` with the table's declared schema.

    Tables partitioned by day also include the ``dated`` column, which enables partition pruning.
    """

    def resolve_paths(selected: Sequence[DataFolder]) -> list[str]:
        return [
            escape_glob(f.path if f.attached else f"{root}/{f.path}") for f in selected
        ]

    partitioned = [f for f in folders if f.day]
    unpartitioned = [f for f in folders if not f.day]
    dfs = []
    if partitioned:
        reader = spark.read.schema(f"{table.ddl}, written string, dated date")
        df = reader.option("basePath", f"{root}/{table.name}").parquet(
            *resolve_paths(partitioned)
        )
        dfs.append(df.select(*table.columns, "dated"))
    if unpartitioned or not partitioned:
        reader = spark.read.schema(table.ddl)
        df = (
            reader.parquet(*resolve_paths(unpartitioned))
            if unpartitioned
            else empty_table(spark, table)
        )
        dfs.append(
            df.select(
                *table.columns, *([_partition_date(table)] if table.by_day else [])
            )
        )
    return union_by_name(*dfs)


def get_partition_days(table: Table, df: DataFrame) -> set[str]:
    """Return the distinct partition dates of the rows in ``df``."""
    days_df = df.select(_partition_date(table)).distinct().selectExpr("string(dated)")
    return {day for (day,) in days_df.collect()}


def select_folders_to_compact(folders: Sequence[DataFolder]) -> list[DataFolder]:
    """Return the small folders due for compaction, so streaming writes do not accumulate millions.

    Compaction is size-tiered: only similarly sized folders merge, which limits write amplification.
    """
    tiers = defaultdict(list)
    for folder in folders:
        if not folder.attached and folder.rows < _SMALL_FOLDER_ROWS:
            tiers[folder.day, int(log10(folder.rows))].append(folder)
    return [
        folder
        for tier in tiers.values()
        if len(tier) >= FOLDERS_PER_PILE
        for folder in tier
    ]


def _partition_date(table: Table) -> Column:
    """Return the ``dated`` partition column; null timestamps map to 0001-01-01."""
    return F.expr(f"coalesce(date({table.time_column}), DATE '0001-01-01') AS dated")
