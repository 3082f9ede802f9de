"""Export logins to CSV for reporting tools."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from authlens.schema import LOGINS, Table
from authlens.sources.publishing import publication, get_published_path
from authlens.sources.tables import escape_glob

EXPORTED_LOGINS = Table(
    "exported_logins",
    LOGINS.pick("log_id", "user_id", "event_time", "ip_address", "status"),
)

# RFC 4180: header row, minimal quoting, embedded quotes doubled, whitespace preserved.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
}


class ExportResult(NamedTuple):
    folder: str
    rows: int


def export_logins(logins_df: DataFrame, root: str) -> ExportResult:
    """Write logins as CSV with CRLF line endings, replacing the export in ``<root>/current``."""
    observation = Observation()
    export_df = logins_df.select(*EXPORTED_LOGINS.columns).observe(
        observation, F.count("*").alias("rows")
    )
    with publication(logins_df.sparkSession, root) as staging_dir:
        export_df.write.options(**_CSV_OPTIONS).csv(staging_dir, lineSep="\r\n")
    return ExportResult(get_published_path(root), observation.get["rows"])


def read_export(spark: SparkSession, root: str) -> DataFrame:
    """Read the current export. Exports have no nulls, so empty fields are read as empty strings."""
    reader = spark.read.schema(EXPORTED_LOGINS.ddl).options(
        **_CSV_OPTIONS, mode="FAILFAST"
    )
    export_df = reader.csv(escape_glob(get_published_path(root)), multiLine=True)
    return export_df.fillna("")
