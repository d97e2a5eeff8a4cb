"""Shared fixtures: one local Spark session and the test data folders."""

from __future__ import annotations

import os
import sys
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parents[1]))

from carecycle.session import build_session


def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


def data_dir(name: str) -> str:
    """A scale folder (``sf0.001``...) or the small folder of odd rows next to them."""
    path = data_root() / name
    if not path.exists():
        pytest.skip(f"no test data folder {name}")
    return str(path)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session("local[4]", shuffle_partitions=4, app_name="carecycle-tests")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("checkpoints")))
    yield session
    session.stop()
