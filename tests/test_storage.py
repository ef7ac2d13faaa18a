from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace

import pytest

from yearbook import storage
from yearbook.errors import UnsafeLocationError


def make_fake_session(master, **settings):
    return SimpleNamespace(
        conf=settings,
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )


def test_shared_folder_uses_configured_checkpoint_dir():
    assert (
        storage.get_shared_folder(
            make_fake_session("yarn", **{"spark.checkpoint.dir": "hdfs:///shared/"})
        )
        == "hdfs:///shared"
    )


@pytest.mark.parametrize("cluster", ["yarn", "local-cluster[2,1,1024]"])
def test_temp_folder_fallback_is_allowed_only_in_local_mode(cluster):
    assert Path(storage.get_shared_folder(make_fake_session("local[2]"))).is_dir()
    with pytest.raises(UnsafeLocationError, match="spark.checkpoint.dir"):
        storage.get_shared_folder(make_fake_session(cluster))


def test_checkpoints_are_written_to_shared_folder(spark):
    def list_checkpoints():
        return set(Path(spark.conf.get("spark.checkpoint.dir")).glob("*/rdd-*"))

    existing_checkpoints = list_checkpoints()
    assert storage.materialize(spark.range(3)).count() == 3
    assert len(list_checkpoints() - existing_checkpoints) == 1
