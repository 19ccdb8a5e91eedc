"""Tests for checkpoint directory resolution and concurrent step execution."""

from __future__ import annotations

import tempfile
import time
from pathlib import Path
from unittest.mock import Mock

import pytest

from strataledger.session import run_concurrently, get_checkpoint_dir


def create_mock_session(master: str, conf: dict[str, str]) -> Mock:
    context = Mock(master=master, getCheckpointDir=lambda: None)
    return Mock(conf=conf, sparkContext=context)


def test_uses_configured_checkpoint_dir():
    spark = create_mock_session("yarn", {"spark.checkpoint.dir": "hdfs:///shared"})
    assert get_checkpoint_dir(spark) == "hdfs:///shared"
    spark.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared")


def test_cluster_requires_configured_checkpoint_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(create_mock_session("yarn", {}))


def test_local_session_defaults_to_temp_checkpoint_dir(monkeypatch, tmp_path):
    monkeypatch.setattr(tempfile, "tempdir", str(tmp_path))
    assert (
        Path(get_checkpoint_dir(create_mock_session("local[2]", {}))).parent == tmp_path
    )


def test_run_concurrently_waits_for_all_steps_before_raising(spark):
    completed = []

    def run_slow_step() -> None:
        time.sleep(0.3)
        completed.append(True)

    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, [lambda: 1 / 0, run_slow_step])
    assert completed
