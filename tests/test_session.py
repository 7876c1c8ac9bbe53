"""Where jobs write: the shared folder rules."""

from __future__ import annotations

import pytest

from aeroframe.session import shared_dir


class FakeConf:
    def __init__(self, values):
        self.values = values

    def get(self, key, default=None):
        return self.values.get(key, default)


class FakeContext:
    def __init__(self, master, conf):
        self.master = master
        self._conf = FakeConf(conf)
        self.checkpoint = None

    def getConf(self):
        return self._conf

    def getCheckpointDir(self):
        return self.checkpoint

    def setCheckpointDir(self, path):
        self.checkpoint = path


class FakeSession:
    """Stands in for a SparkSession: only the parts the folder rules read."""

    def __init__(self, master, conf):
        self.sparkContext = FakeContext(master, conf)
        self.conf = FakeConf({})


def test_configured_folder_is_used_and_becomes_the_checkpoint_folder():
    s = FakeSession("yarn", {"spark.checkpoint.dir": "hdfs:///shared/run/"})
    assert shared_dir(s) == "hdfs:///shared/run"
    assert s.sparkContext.checkpoint == "hdfs:///shared/run/"


def test_local_session_without_a_folder_gets_a_fresh_one():
    s = FakeSession("local[8]", {})
    first = shared_dir(s)
    assert first and s.sparkContext.checkpoint == first


def test_cluster_session_without_a_folder_is_refused():
    with pytest.raises(RuntimeError):
        shared_dir(FakeSession("yarn", {}))
