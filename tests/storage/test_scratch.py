from pathlib import Path
from unittest.mock import Mock

import pytest

from rowtide.storage.scratch import ScratchSpace, get_shared_folder


def test_intermediate_tables_are_stored_in_checkpoint_dir(spark):
    scratch = ScratchSpace(spark)
    saved_df = scratch.save(spark.range(3))
    files = [Path(uri.removeprefix("file://")) for uri in saved_df.inputFiles()]
    assert saved_df.count() == 3
    assert all(
        file.is_relative_to(spark.conf.get("spark.checkpoint.dir")) for file in files
    )

    scratch.drop(saved_df)
    assert not any(file.exists() for file in files)


def test_cluster_without_checkpoint_dir_is_rejected():
    mock_spark = Mock()
    mock_spark.sparkContext.master = "yarn"
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(mock_spark)
