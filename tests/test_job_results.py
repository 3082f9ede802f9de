"""Check job results against reference SQL, and plan scalability, on sample, edge-case and empty data."""

import re
from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple

import pytest
from pyspark.sql import DataFrameWriter

from authlens.jobs import get_all_jobs
from authlens.jobs.statements import get_job_sql
from authlens.schema import IP_BLACKLIST, LOGINS
from tests.awkward import make_edge_case_tables
from tests.helpers import to_multiset, connect_duckdb, write_tables

JOBS = get_all_jobs()
STATEMENTS = {name: sql for name, job in JOBS.items() if (sql := get_job_sql(job))}

SQL_TYPES = {"string": "VARCHAR", "int": "INTEGER", "timestamp_ntz": "TIMESTAMP"}
UNSCALABLE_OPERATORS = (
    r"CartesianProduct|BroadcastNestedLoopJoin|EvalPython|InPandas|InArrow"
)

RUNNING_JOB_PROPERTY = "authlens.tests.job"
EARLIER_PLANS = defaultdict(list)


def get_physical_plan(df):
    return df._jdf.queryExecution().sparkPlan().toString()


@pytest.fixture(scope="module")
def recorded_plans(spark):
    """Record the plan of every DataFrame a job writes or checkpoints, including in threads and streams."""

    def with_plan_recording(action, get_df):
        def wrapper(self, *args, **kwargs):
            job = spark.sparkContext.getLocalProperty(RUNNING_JOB_PROPERTY)
            EARLIER_PLANS[job].append(get_physical_plan(get_df(self)))
            return action(self, *args, **kwargs)

        return wrapper

    df_class = type(spark.range(0))
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            df_class,
            "checkpoint",
            with_plan_recording(df_class.checkpoint, lambda df: df),
        )
        for name in ("parquet", "csv", "text"):
            action = getattr(DataFrameWriter, name)
            patch.setattr(
                DataFrameWriter,
                name,
                with_plan_recording(action, lambda writer: writer._df),
            )
        yield


class JobResult(NamedTuple):
    types: list
    rows: list
    plan: str


class JobRunner:
    """Run jobs on one input directory, concurrently because planning dominates small jobs."""

    def __init__(self, spark, kind, folder, job_names, executor):
        self.kind, self.folder = kind, folder
        self._pending = {
            name: executor.submit(self._run, spark, name) for name in job_names
        }

    def _run(self, spark, name):
        spark.sparkContext.setLocalProperty(RUNNING_JOB_PROPERTY, name)
        result = JOBS[name](spark, self.folder)
        plans = [*EARLIER_PLANS.pop(name, []), get_physical_plan(result)]
        return JobResult(result.dtypes, result.collect(), "\n".join(plans))

    def __getitem__(self, name):
        return self._pending[name].result()


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def runs(request, spark, sample_dir, tmp_path_factory, recorded_plans):
    kind = request.param
    if kind == "sample":
        folder = sample_dir("sf0.001")
    else:
        tables = make_edge_case_tables() if kind == "awkward" else {}
        folder = write_tables(tmp_path_factory.mktemp(kind), tables)
    callspecs = (getattr(item, "callspec", None) for item in request.session.items)
    job_names = {
        spec.params["job"]
        for spec in callspecs
        if spec and spec.params.get("runs") == kind
    }
    with ThreadPoolExecutor(6) as executor:
        yield JobRunner(spark, kind, folder, sorted(job_names), executor)
        executor.shutdown(cancel_futures=True)


@pytest.mark.parametrize("job", sorted(STATEMENTS))
def test_job_matches_reference_sql(runs, job):
    result = runs[job]
    expected = connect_duckdb(runs.folder).sql(STATEMENTS[job])
    actual_schema = [
        (name, SQL_TYPES.get(dtype, dtype.upper())) for name, dtype in result.types
    ]
    assert actual_schema == list(zip(expected.columns, map(str, expected.types)))
    assert to_multiset(result.rows) == to_multiset(expected.fetchall())


@pytest.mark.parametrize("job", sorted(JOBS))
def test_job_runs_with_a_scalable_plan(runs, job):
    # The ordered replay of interdependent IP addresses is the only step meant to run in Python.
    assert not re.search(
        UNSCALABLE_OPERATORS, runs[job].plan.replace("MapInArrow replay(", "")
    )
    if runs.kind == "awkward":
        assert runs[
            job
        ].rows, "the awkward tables should give every job something to find"
