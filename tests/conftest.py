"""Shared fixtures: one local Spark session and the test data folder."""

from __future__ import annotations

import os

import pytest

from dbpulse.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[8]", app_name="dbpulse-tests", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1 (from TEST_DATA_DIR)."""
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root.rstrip("/")
