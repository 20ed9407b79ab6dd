"""Shared fixtures: one local Spark session, the test-table folders, and a
DuckDB connection over the same Parquet files."""

from __future__ import annotations

import os
import tempfile

import pytest

from pitchframe.session import build_session, ensure_checkpoint_dir


def _data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def data_root() -> str:
    return _data_root()


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[8]", shuffle_partitions=8, app_name="pitchframe-tests")
    ensure_checkpoint_dir(session, tempfile.mkdtemp(prefix="pitchframe-tests-"))
    yield session


@pytest.fixture(scope="session")
def scratch(spark) -> str:
    """A fresh folder for stored tables written by one test session."""
    return tempfile.mkdtemp(prefix="pitchframe-store-")
