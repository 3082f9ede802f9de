"""Read from and append to relational database tables over JDBC."""

from __future__ import annotations

import logging
import tempfile
from collections.abc import Iterator, Mapping
from contextlib import closing, contextmanager
from dataclasses import dataclass, field
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from authlens.schema import Table
from authlens.session import is_single_process, materialize
from authlens.sources.tables import enforce_schema

log = logging.getLogger(__name__)

SETTINGS_PREFIX = "spark.authlens.jdbc."

# JDBC converts timestamps through the JVM time zone, which shifts values that fall in a daylight
# saving gap or overlap. Transfer them as strings instead.
_JDBC_TYPE_OVERRIDES = {"timestamp_ntz": "string"}
_MAX_APPEND_ATTEMPTS = 3


class DatabaseUnavailable(ConnectionError):
    """No database is configured, or it cannot be reached."""


@dataclass(frozen=True)
class Database:
    """A JDBC database. ``connections`` caps the number of concurrent task connections."""

    spark: SparkSession
    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    @classmethod
    def from_settings(cls, spark: SparkSession) -> Database:
        """Return the database at ``spark.authlens.jdbc.url``, or an embedded one if it is unset.

        ``spark.authlens.jdbc.connections`` limits parallelism. Other settings with that prefix,
        such as ``user`` and ``password``, become connection properties.
        """
        settings = {
            name.removeprefix(SETTINGS_PREFIX): value
            for name, value in spark.conf.getAll.items()
            if name.startswith(SETTINGS_PREFIX)
        }
        if "url" not in settings:
            return cls.embedded(spark)
        url = settings.pop("url")
        max_connections = int(settings.pop("connections", cls.connections))
        return cls(spark, url, settings, max_connections)

    @classmethod
    def embedded(cls, spark: SparkSession) -> Database:
        """Create an embedded Derby database in the driver JVM, inaccessible to other processes."""
        if not is_single_process(spark):
            raise DatabaseUnavailable(
                f"executors cannot see an embedded database; set {SETTINGS_PREFIX}url"
            )
        derby_dir = tempfile.mkdtemp(prefix="authlens-derby-")
        system = spark._jvm.java.lang.System
        system.getProperties().putIfAbsent(
            "derby.stream.error.file", f"{derby_dir}/derby.log"
        )
        return cls(spark, f"jdbc:derby:{derby_dir}/database;create=true")

    def append(self, table: Table, df: DataFrame) -> None:
        """Insert rows of ``df`` whose id is not already present, creating the table if needed.

        A task can commit and then be lost before reporting success. Its retry violates the primary
        key instead of inserting duplicates, and the append resumes with the remaining rows.
        """
        df = _cast_for_jdbc(enforce_schema(df, table), table)
        is_new = self._create(table, df)
        for attempt in range(1, _MAX_APPEND_ATTEMPTS + 1):
            if attempt > 1 or not is_new:
                existing_ids_df = self.read(table).select(table.id_column)
                df = materialize(df.join(existing_ids_df, table.id_column, "left_anti"))
            try:
                self._write(
                    table, df.repartitionByRange(self.connections, table.id_column)
                )
                return
            except Py4JJavaError:
                if attempt == _MAX_APPEND_ATTEMPTS:
                    raise
                log.warning(
                    "appending to %s failed; resuming with the missing rows", table.name
                )

    def read(self, table: Table) -> DataFrame:
        """Read the full table with its declared schema, in parallel partitions by id range."""
        with self._connection() as connection:
            quoted_id = _quote_identifier(connection, table.id_column)
            bounds_query = (
                f"SELECT MIN({quoted_id}), MAX({quoted_id}) FROM {table.name}"
            )
            with closing(
                connection.createStatement().executeQuery(bounds_query)
            ) as result:
                result.next()
                min_id = result.getLong(1)
                max_id = result.getLong(2)
        string_fields = [
            f"{name} string"
            for name, dtype in table.columns.items()
            if dtype in _JDBC_TYPE_OVERRIDES
        ]
        options = {
            "fetchsize": "10000",
            "customSchema": ", ".join(string_fields),
            **self.properties,
        }
        df = self.spark.read.jdbc(
            self.url,
            table.name,
            table.id_column,
            min_id,
            max_id,
            self.connections,
            properties=options,
        )
        return df.select(
            *(F.col(name).cast(dtype) for name, dtype in table.columns.items())
        )

    def _create(self, table: Table, df: DataFrame) -> bool:
        """Create the table and its primary key if missing, and return whether it was created."""
        with self._connection() as connection:
            statement = connection.createStatement()
            try:
                statement.execute(f"SELECT 1 FROM {table.name} WHERE 1 = 0")
                return False
            except Py4JJavaError:
                # Use a literal so Spark declares the column NOT NULL, as a primary key requires.
                self._write(
                    table, df.limit(0).withColumn(table.id_column, F.expr("0L"))
                )
            quoted_id = _quote_identifier(connection, table.id_column)
            statement.execute(f"ALTER TABLE {table.name} ADD PRIMARY KEY ({quoted_id})")
            return True

    def _write(self, table: Table, df: DataFrame) -> None:
        options = {"batchsize": "10000", **self.properties}
        df.write.jdbc(self.url, table.name, "append", options)

    @contextmanager
    def _connection(self) -> Iterator[Any]:
        java = self.spark._jvm.java
        properties = java.util.Properties()
        for name, value in self.properties.items():
            properties.setProperty(name, value)
        try:
            connection = java.sql.DriverManager.getConnection(self.url, properties)
        except Py4JJavaError as error:
            # Redact the URL, which may contain a password.
            cause = str(error.java_exception.getMessage()).replace(
                self.url, "the configured URL"
            )
            raise DatabaseUnavailable(f"cannot reach the database: {cause}") from None
        with closing(connection):
            yield connection


def _quote_identifier(connection: Any, name: str) -> str:
    quote = connection.getMetaData().getIdentifierQuoteString()
    return f"{quote}{name}{quote}"


def _cast_for_jdbc(df: DataFrame, table: Table) -> DataFrame:
    dtypes = {
        name: _JDBC_TYPE_OVERRIDES.get(dtype, dtype)
        for name, dtype in table.columns.items()
    }
    return df.select(*(F.col(name).cast(dtype) for name, dtype in dtypes.items()))
