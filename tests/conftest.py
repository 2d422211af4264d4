"""Shared fixtures: one local Spark session and the test-data folders.

The folder holding ``sf0.001``, ``sf0.01`` and ``sf0.1`` comes from ``TEST_DATA_DIR``."""

from __future__ import annotations

import os
import tempfile

import pytest

from larkspur.session import build_session, has_work_root


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_dir) -> str:
    return f"{data_dir}/sf0.01"


@pytest.fixture(scope="session")
def odd(data_dir) -> str:
    return f"{data_dir}/odd"


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", "larkspur-tests", {
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.warehouse.dir": tempfile.mkdtemp(prefix="larkspur-warehouse-"),
    })
    session.sparkContext.setLogLevel("ERROR")
    if not has_work_root(session):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="larkspur-tests-"))
    yield session


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="larkspur-test-")
