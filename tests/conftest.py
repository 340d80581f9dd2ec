"""Shared pytest fixtures."""

import os
from pathlib import Path

import pytest

from ebbline import get_session
from ebbline.plans import ordered, quantiles, sizing


@pytest.fixture(scope="session")
def spark():
    session = get_session(
        "local[*]", {"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "6g"}
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(params=["plans for small data", "plans for large data"])
def either_plan(request, monkeypatch):
    """Run a test twice: with default size limits, and with limits that force every operator's distributed plan."""
    if request.param == "plans for large data":
        monkeypatch.setattr(ordered, "ROWS_PER_SLICE", 3)
        monkeypatch.setattr(quantiles, "MAX_VALUES_IN_MEMORY", 0)
        monkeypatch.setattr(sizing, "MAX_BROADCAST_BYTES", 0)
