"""Initialize a store and expose its tables and views to Spark SQL."""

from __future__ import annotations

import re
import threading
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from authlens.operators.joins import union_with_tag
from authlens.plans import views
from authlens.schema import ALERTS, LOGINS, STORE_TABLES, USER_ACCOUNTS, Table
from authlens.session import run_concurrently
from authlens.sources.publishing import publication
from authlens.sources.store import Replace, Store
from authlens.sources.tables import enforce_schema

# Session config key that records the version and URI of the store backing the temp views.
_PUBLISHED_STORE_SETTING = "spark.authlens.publishedStore"
_REFRESH_LOCK = threading.Lock()

_METADATA_STATEMENT_PATTERN = re.compile(
    r"\s*(DESC|DESCRIBE|EXPLAIN|SHOW)\s", re.IGNORECASE
)
_SQL_TOKEN_PATTERN = re.compile(
    r"""(?P<comment>--[^\n]*|/\*.*?\*/)|'(\\.|[^'\\])*'|"(\\.|[^"\\])*"|`[^`]*`|\w+|\S""",
    re.DOTALL,
)
# Match the plan nodes for reflect, java_method, try_reflect and TRANSFORM, whatever the SQL syntax.
_UNSAFE_PLAN_PATTERN = re.compile(
    r'"class":"[\w.]+\.(CallMethodViaReflection|TryReflect|ScriptTransformation)"'
)

VIEWS = {
    "vw_security_overview": (views.security_overview, (LOGINS, ALERTS, USER_ACCOUNTS)),
    "vw_fail_trend": (views.fail_trend, (LOGINS,)),
    "vw_fail_spike": (views.fail_spike, (LOGINS,)),
    "vw_daily_stats": (views.daily_stats, (LOGINS,)),
}


def initialize_store(store: Store, sources: Mapping[Table, DataFrame]) -> None:
    """Overwrite the store with the four tables in ``sources`` and register them as temp views.

    Schemas are validated first, so a missing or mistyped column fails before anything is written.
    """
    store.start_over(
        *[
            Replace(table, enforce_schema(sources[table], table))
            for table in STORE_TABLES
        ]
    )
    publish(store)


def publish(store: Store) -> None:
    """Register the tables and views as temp views that refresh on every commit to ``store``.

    ``logins_by_day`` and ``alerts_by_day`` add the ``dated`` column; filtering on it prunes the
    partitions of other days.
    """
    spark = store.spark
    table_dfs = {table: store.read(table) for table in STORE_TABLES}
    for table, df in table_dfs.items():
        df.createOrReplaceTempView(table.name)
        if table.by_day:
            store.read(table, dated=True).createOrReplaceTempView(
                f"{table.name}_by_day"
            )
    for name, (build_view, input_tables) in VIEWS.items():
        build_view(
            *(table_dfs[table] for table in input_tables)
        ).createOrReplaceTempView(name)
    spark.conf.set(_PUBLISHED_STORE_SETTING, f"{store.version} {store.uri}")
    store.on_commit(partial(refresh_names, spark))


def refresh_names(spark: SparkSession) -> None:
    """Re-register the temp views if any process has changed the underlying store."""
    with _REFRESH_LOCK:
        version, _, root = spark.conf.get(_PUBLISHED_STORE_SETTING, "").partition(" ")
        if root and (store := Store(spark, root)).version != int(version):
            publish(store)


def export_views(store: Store, root: str) -> dict[str, int]:
    """Export all views to Parquet from a single store version and return their row counts."""

    def write_view(name: str) -> int:
        (build_view, input_tables), observation = VIEWS[name], Observation()
        df = build_view(*map(store.read, input_tables)).observe(
            observation, F.count("*").alias("rows")
        )
        df.write.parquet(f"{output_dir}/{name}")
        return observation.get["rows"]

    with publication(store.spark, root) as output_dir:
        return dict(zip(VIEWS, run_concurrently(store.spark, write_view, VIEWS)))


def list_published_objects(spark: SparkSession) -> DataFrame:
    """Return the kind, row count and column count of the tables and views from :func:`publish`."""
    kinds = {table.name: "table" for table in STORE_TABLES} | dict.fromkeys(
        VIEWS, "view"
    )

    def get_object_stats(name: str) -> DataFrame:
        df = spark.table(name)
        return df.select(
            F.lit(kinds[name]).alias("kind"),
            F.count("*").alias("row_count"),
            F.lit(len(df.columns)).alias("column_count"),
        )

    return union_with_tag("name", {name: get_object_stats(name) for name in kinds})


def run_sql(
    spark: SparkSession, statement: str, parameters: dict | list | None = None
) -> DataFrame:
    """Run a read-only statement, binding ``:name`` or ``?`` parameters strictly as values.

    ``DESCRIBE``, ``EXPLAIN`` and ``SHOW`` run directly. Other statements are wrapped in a subquery
    so that only queries parse, and are rejected if they would call JVM methods or run scripts.
    """
    refresh_names(spark)
    tokens = [
        match
        for match in _SQL_TOKEN_PATTERN.finditer(statement)
        if not match["comment"]
    ]
    while tokens and tokens[-1][0] == ";":
        statement = statement[: tokens.pop().start()]
    if _METADATA_STATEMENT_PATTERN.match(statement):
        return spark.sql(statement, parameters)
    result = spark.sql(f"SELECT * FROM (\n{statement}\n)", parameters)
    if _UNSAFE_PLAN_PATTERN.search(result._jdf.queryExecution().analyzed().toJSON()):
        raise PermissionError(
            "a statement may neither call JVM methods nor run scripts"
        )
    return result
