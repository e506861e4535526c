from pathlib import Path
from unittest.mock import Mock

import pytest

from heedwise import workspace
from heedwise.errors import ConfigError


def test_spill_writes_to_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        checkpoint_dir in path for path in workspace.spill(spark.range(3)).inputFiles()
    )


def test_checkpoint_dir_is_required_on_cluster():
    mock_spark = Mock()
    mock_spark.conf.get.return_value = None
    mock_spark.sparkContext.getCheckpointDir.return_value = None
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(ConfigError, match="spark.checkpoint.dir"):
        workspace.get_checkpoint_dir(mock_spark)


def test_scratch_folder_is_removed_without_affecting_sibling_dirs(spark):
    sibling_df = workspace.spill(spark.range(3))
    with workspace.scratch_folder(spark, "test") as scratch_dir:
        workspace.spill(spark.range(3), f"{scratch_dir}/rows")
    assert not Path(scratch_dir).exists()
    assert sibling_df.count() == 3
