"""Shared fixtures: one local Spark session and the test table folders."""

from __future__ import annotations

import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))

from skyfold.session import build_session


@pytest.fixture(scope="session")
def spark():
    ckpt = tempfile.mkdtemp(prefix="skyfold-test-ckpt-")
    session = build_session("local[*]", "skyfold-tests", 8,
                            {"spark.checkpoint.dir": ckpt, "spark.driver.memory": "8g"})
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_tables():
    import support

    return support.data_dir("sf0.001")


@pytest.fixture(scope="session")
def odd_tables():
    import support

    return support.data_dir("odd")


@pytest.fixture()
def scratch(tmp_path):
    return str(tmp_path)
