"""Shared fixtures: one local Spark session and the test data folder.

``TEST_DATA_DIR`` names the folder holding the catalog sizes ``sf0.001``, ``sf0.01`` and
``sf0.1`` (and the ``odd`` catalog with nulls and repeated rows); it has no default.
"""

from __future__ import annotations

import os

import pytest

from vellum.session import build_session


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    checkpoints = tmp_path_factory.mktemp("checkpoints")
    session = build_session("local[*]", 8, app_name="vellum-tests",
                            extra={"spark.checkpoint.dir": str(checkpoints)})
    yield session
