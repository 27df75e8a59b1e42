"""The shared folder comes from the session, and is the same for every job and every restart."""

from __future__ import annotations

from types import SimpleNamespace

import pytest

from flowlens.functions import storage


class Context(SimpleNamespace):
    """The parts of a Spark context that the storage helpers use."""

    def getCheckpointDir(self):
        return self.folder

    def setCheckpointDir(self, folder):
        self.folder = f"{folder}/of-this-session"


def session(master, folder=None, **conf):
    return SimpleNamespace(conf=conf, sparkContext=Context(master=master, folder=folder))


def test_cluster_without_a_shared_folder_is_refused():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.checkpoint_dir(session("spark://host:7077"))


def test_folder_is_the_same_for_every_call_and_session():
    first = session("spark://host:7077", "/shared/checkpoints/first-session")
    again = session("spark://host:7077", "/shared/checkpoints/second-session")
    found = {storage.checkpoint_dir(s) for s in (first, first, again)}
    assert found == {"/shared/checkpoints"}
    assert storage.checkpoint_dir(session("spark://host:7077", **{"spark.checkpoint.dir": "hdfs:///c"})) == "hdfs:///c"


def test_local_session_gets_a_scratch_folder_once():
    local = session("local[2]")
    assert storage.checkpoint_dir(local) == storage.checkpoint_dir(local)
