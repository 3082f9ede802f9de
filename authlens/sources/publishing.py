"""Publish files to a stable path for external tools that cannot read store manifests.

Consumers read ``<root>/current``. Output is written to a hidden staging directory and renamed into
place once complete, so they never see partial output or a mix of versions. The previous version is
archived under ``<root>/_earlier``, and nothing else under ``root`` is modified.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from authlens.sources.tables import escape_glob

_PUBLISHED_MARKER = "_PUBLISHED"


def get_published_path(root: str) -> str:
    """Return the path of the latest published output under ``root``."""
    return f"{root.rstrip('/')}/current"


@contextmanager
def publication(spark: SparkSession, root: str) -> Iterator[str]:
    """Yield a staging directory that is moved to :func:`get_published_path` on success."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
    root = root.rstrip("/")
    write_id = uuid.uuid4().hex
    fs = hadoop_path(root).getFileSystem(
        spark._jsparkSession.sessionState().newHadoopConf()
    )
    current_dir = get_published_path(root)
    staging_dir = f"{root}/_drafts/{write_id}"
    if fs.exists(hadoop_path(current_dir)) and not fs.exists(
        hadoop_path(f"{current_dir}/{_PUBLISHED_MARKER}")
    ):
        raise FileExistsError(
            f"{current_dir} is not a publication, and will not be replaced"
        )

    def move(source: str, target: str) -> None:
        fs.mkdirs(hadoop_path(target).getParent())
        if fs.exists(hadoop_path(target)) or not fs.rename(
            hadoop_path(source), hadoop_path(target)
        ):
            raise OSError(f"cannot move {source} to {target}")

    yield staging_dir
    fs.createNewFile(hadoop_path(f"{staging_dir}/{_PUBLISHED_MARKER}"))
    if fs.exists(hadoop_path(current_dir)):
        move(current_dir, f"{root}/_earlier/{write_id}")
    move(staging_dir, current_dir)


def publish_table(df: DataFrame, root: str) -> DataFrame:
    """Publish ``df`` as Parquet and read it back from the published path."""
    spark = df.sparkSession
    with publication(spark, root) as staging_dir:
        df.write.parquet(staging_dir)
    return spark.read.schema(df.schema).parquet(escape_glob(get_published_path(root)))
