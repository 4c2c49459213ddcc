from pathlib import Path
from types import SimpleNamespace

import pytest

from ledgerlake.sources.scratch import (
    CHECKPOINT_DIR_KEY,
    materialize,
    new_scratch_path,
    temporary_folder,
)


def test_materialize_writes_to_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(spark.conf.get(CHECKPOINT_DIR_KEY) in file for file in files)


def test_temporary_folder_cleanup_preserves_other_scratch_data(spark):
    retained_df = materialize(spark.range(3))
    with temporary_folder(spark) as folder:
        assert materialize(spark.range(5), folder).count() == 5
    assert not Path(folder).exists()
    assert retained_df.count() == 3


def test_checkpoint_dir_is_required_on_a_cluster():
    cluster = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        new_scratch_path(cluster)
