"""The shared checkpoint folder is taken from the session, never invented on a cluster."""

from __future__ import annotations

import pytest

from txnguard import session


class _Conf:
    def __init__(self, values):
        self.values = values

    def get(self, key, default=None):
        return self.values.get(key, default)

    def set(self, key, value):
        self.values[key] = value


class _Context:
    def __init__(self, master, checkpoint=None):
        self.master, self.checkpoint = master, checkpoint

    def getCheckpointDir(self):
        return self.checkpoint

    def setCheckpointDir(self, path):
        self.checkpoint = path


class _Session:
    def __init__(self, master, values=None, checkpoint=None):
        self.conf = _Conf(dict(values or {}))
        self.sparkContext = _Context(master, checkpoint)


def test_cluster_without_checkpoint_folder_is_refused():
    with pytest.raises(RuntimeError):
        session.checkpoint_root(_Session("yarn"))


def test_named_folder_is_used_as_is():
    fake = _Session("yarn", {"spark.checkpoint.dir": "hdfs://shared/ckpt/"})
    assert session.checkpoint_root(fake) == "hdfs://shared/ckpt"
    assert fake.sparkContext.checkpoint == "hdfs://shared/ckpt/"
    assert session.scratch_path(fake, "job").startswith("hdfs://shared/ckpt/txnguard/job-")


def test_local_session_without_folder_gets_its_own():
    fake = _Session("local[2]")
    root = session.checkpoint_root(fake)
    assert root and fake.conf.get("spark.checkpoint.dir") == root
