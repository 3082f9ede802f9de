import os
from itertools import count
from pathlib import Path

import pytest

from authlens.operators.salting import MIN_ROWS_SETTING
from authlens.session import build_session
from authlens.sources.manifests import ManifestLog
from authlens.sources.store import Store


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "4",
        # AQE would coalesce tiny inputs into one partition, leaving partition boundaries untested.
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        # Lower the salting threshold so that tiny inputs still have hot keys.
        MIN_ROWS_SETTING: "16",
        # This zone's DST gap falls within the test data; results must not depend on the time zone.
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir():
    """Return a function that maps a scale factor such as ``"sf0.01"`` to its sample directory."""
    root = Path(os.environ["TEST_DATA_DIR"])
    return lambda scale: str(root / scale)


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture
def settings(spark):
    """Override Spark session settings for the duration of one test."""
    original_values = {}

    def override(values):
        for name, value in values.items():
            original_values.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield override
    for name, value in original_values.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def stop_once(monkeypatch):
    """Simulate a single job failure just before or just after a manifest is published."""
    original_publish = ManifestLog.publish

    def inject_failure(after_publishing=False, skip=0):
        call_counter = count()

        def failing_publish(*args):
            should_fail = next(call_counter) == skip
            if after_publishing or not should_fail:
                original_publish(*args)
            if should_fail:
                raise InterruptedError("stopped by the test")

        monkeypatch.setattr(ManifestLog, "publish", failing_publish)
        return pytest.raises(Exception, match="stopped by the test")

    return inject_failure
