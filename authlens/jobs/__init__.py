"""Ready-to-run jobs. Each takes ``(spark, data_dir)`` and returns its result as a DataFrame.

``data_dir`` contains one ``<table>.parquet`` per input table and is never modified. Jobs that write
also take ``store_dir``; if it is omitted, they create a store in the session's shared directory.
Read-only jobs also accept a store as their ``data_dir``.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

JOB_MODULES = (
    "loading",
    "detection",
    "reports",
    "audit",
    "maintenance",
    "threats",
    "estimates",
    "learning",
    "live",
)


def get_all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all job functions keyed by name, in ``JOB_MODULES`` order."""
    modules = (
        import_module(f"{__name__}.{module_name}") for module_name in JOB_MODULES
    )
    return {
        name: job
        for module in modules
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and name[0] != "_"
    }
