"""Shared fixtures: one local Spark session and the test table folders.

The folder holding ``sf0.001``, ``sf0.01`` and ``sf0.1`` comes from the
``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import os

import pytest

from ledgerlens.session import build_session, checkpoint_dir


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[8]", shuffle_partitions=8, app_name="ledgerlens-tests")
    checkpoint_dir(session)
    yield session


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_root(data_dir) -> str:
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="session")
def tiny_root(data_dir) -> str:
    return os.path.join(data_dir, "sf0.001")
