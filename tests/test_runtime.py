"""Tests for shared directory resolution and concurrent Spark actions."""

import threading
from pathlib import Path
from unittest.mock import Mock

import pytest

from fleetgauge.runtime import run_concurrently, shared_folder


def session(master, checkpoint_dir):
    context = Mock(master=master, **{"getCheckpointDir.return_value": None})
    context.setCheckpointDir.side_effect = lambda path: setattr(
        context.getCheckpointDir, "return_value", path
    )
    return Mock(sparkContext=context, conf={"spark.checkpoint.dir": checkpoint_dir})


@pytest.mark.parametrize("master", ["yarn", "local[8]"])
def test_shared_folder_uses_configured_checkpoint_dir(master):
    assert shared_folder(session(master, "hdfs:///shared/")) == "hdfs:///shared"


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_folder(session(master, None))


def test_local_session_reuses_one_temp_dir(tmp_path, monkeypatch):
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    local_session = session("local[2]", None)
    assert shared_folder(local_session) == shared_folder(local_session)
    assert list(tmp_path.iterdir()) == [Path(shared_folder(local_session))]


def test_actions_run_concurrently_and_preserve_result_order(spark):
    barrier = threading.Barrier(2, timeout=30)

    def wait_and_return(result):
        barrier.wait()
        return result

    assert run_concurrently(
        spark, lambda: wait_and_return("a"), lambda: wait_and_return("b")
    ) == ["a", "b"]


def test_exception_propagates_after_other_actions_complete(spark):
    counts = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: counts.append(spark.range(5).count())
        )
    assert counts == [5]
