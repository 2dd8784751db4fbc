"""Shared fixtures: one local Spark session and the test data folders.

The folder that holds ``sf0.001``, ``sf0.01``, ``sf0.1`` and ``odd`` comes from the
``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from lossweave.session import build_session


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="lossweave-tests-")
    session = build_session(
        "local[4]", "lossweave-tests", shuffle_partitions=8,
        extra_conf={"spark.sql.warehouse.dir": os.path.join(scratch, "warehouse"),
                    "spark.checkpoint.dir": os.path.join(scratch, "checkpoints"),
                    "lossweave.output.dir": os.path.join(scratch, "out"),
                    "spark.driver.memory": "4g"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd_dir():
    return os.path.join(data_root(), "odd")
