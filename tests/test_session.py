from pathlib import Path
from unittest.mock import Mock

import pytest

from authlens import session
from tests.helpers import collect_values


def stub_session_without_checkpoint_dir(master):
    """Return a mock SparkSession, since a process cannot start a second real one."""
    spark, checkpoint_dirs = Mock(), [None]
    spark.conf.get.return_value = None
    spark.sparkContext = Mock(
        master=master,
        setCheckpointDir=checkpoint_dirs.append,
        getCheckpointDir=lambda: checkpoint_dirs[-1],
    )
    return spark


def test_scratch_path_uses_configured_checkpoint_dir():
    spark = stub_session_without_checkpoint_dir("yarn")
    spark.conf.get.side_effect = {session.CHECKPOINT_DIR_SETTING: "hdfs:///shared/"}.get
    assert session.new_scratch_path(spark, "step").startswith(
        "hdfs:///shared/authlens/step-"
    )


def test_intermediate_results_are_materialized_in_checkpoint_dir(spark):
    table_df = session.materialize_as_table(spark.range(3))
    assert all(
        session.get_checkpoint_dir(spark) in path for path in table_df.inputFiles()
    )

    checkpoint_dir = Path(spark.sparkContext.getCheckpointDir().removeprefix("file:"))
    existing_paths = set(checkpoint_dir.iterdir())
    materialized_df = session.materialize(table_df)
    assert set(checkpoint_dir.iterdir()) - existing_paths
    assert collect_values(materialized_df, "id") == [0, 1, 2]


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_configured_checkpoint_dir(master):
    with pytest.raises(ValueError, match=session.CHECKPOINT_DIR_SETTING):
        session.get_checkpoint_dir(stub_session_without_checkpoint_dir(master))


def test_local_mode_creates_and_reuses_temp_checkpoint_dir():
    spark = stub_session_without_checkpoint_dir("local[2]")
    checkpoint_dir = session.get_checkpoint_dir(spark)
    assert (
        Path(checkpoint_dir).is_dir()
        and session.get_checkpoint_dir(spark) == checkpoint_dir
    )


def test_default_settings_apply_temporarily_and_only_to_unset_keys(spark, settings):
    settings({"made.up.given": "user"})
    with session.filled_settings(
        spark, {"made.up.given": "ours", "made.up.unset": "ours"}
    ):
        assert spark.conf.get("made.up.given") == "user"
        assert spark.conf.get("made.up.unset") == "ours"
    assert spark.conf.get("made.up.unset", None) is None
