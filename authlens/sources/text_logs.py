"""Read and write UTF-8 text logs. Files must be complete on arrival and immutable afterwards."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from authlens.sources.tables import build_file_stream_reader, escape_glob


def list_log_files(spark: SparkSession, log_dir: str) -> DataFrame:
    """Return the ``path`` of every non-empty file in ``log_dir``, without opening any of them."""
    return spark.read.format("binaryFile").load(escape_glob(log_dir)).select("path")


def read_lines(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read the given files or directories into a single ``line`` column."""
    return spark.read.text([escape_glob(path) for path in paths]).toDF("line")


def read_line_stream(
    spark: SparkSession, log_dir: str, max_bytes: int | None = None
) -> DataFrame:
    """Stream the files arriving in ``log_dir`` as a single ``line`` column."""
    return (
        build_file_stream_reader(spark, max_bytes)
        .text(escape_glob(log_dir))
        .toDF("line")
    )


def write_lines(lines_df: DataFrame, log_dir: str) -> None:
    """Append the ``line`` column of an archived log to ``log_dir`` as text files."""
    lines_df.select("line").write.mode("append").text(log_dir)
