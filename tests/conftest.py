"""Shared fixtures: one local Spark session and the test-data folders.

``TEST_DATA_DIR`` names the folder that holds ``sf0.001``, ``sf0.01``,
``sf0.1`` and ``odd`` (a small copy of the tables with NULLs, repeated rows
and repeated keys).
"""

from __future__ import annotations

import os
import tempfile

import pytest

from eurotally.session import build_session


def data_dir(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", shuffle_partitions=8,
                            conf={"spark.driver.memory": "4g"})
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="eurotally-test-ckpt-"))
    yield session
    session.stop()


@pytest.fixture
def scratch():
    """A fresh folder per test for written tables and stream checkpoints."""
    return tempfile.mkdtemp(prefix="eurotally-test-")
