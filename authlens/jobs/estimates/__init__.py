"""Jobs that compute approximate results from sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from authlens.jobs.common import read, read_tables, overwrite_table
from authlens.schema import IP_BLACKLIST, LOGINS
