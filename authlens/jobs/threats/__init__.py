"""Threat analysis jobs: attack patterns, sources, targets and the links between them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from authlens.jobs.common import read, read_tables
from authlens.schema import ALERTS, IP_BLACKLIST, LOGINS, USER_ACCOUNTS
