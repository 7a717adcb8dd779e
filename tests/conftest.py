"""Shared pytest fixtures."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from clearwell import local_session
from clearwell.scale.scratch import scratch_scope
from clearwell.settings import BROADCAST_BYTES, GROUP_ROWS, configured
from tests.events import event_log_settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {"spark.driver.memory": "4g", "spark.sql.shuffle.partitions": "4"}
    settings |= event_log_settings(tmp_path_factory.mktemp("events"))
    settings |= {
        "spark.sql.maxMetadataStringLength": "400",
        "spark.sql.ui.explainMode": "simple",
    }
    session = local_session(os.cpu_count(), settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(autouse=True)
def own_scratch():
    with scratch_scope():
        yield


@pytest.fixture
def oversized(spark):
    """Treat groups of a few dozen rows as too large for one task, and disable broadcasting."""
    with configured(spark, {GROUP_ROWS.key: 24, BROADCAST_BYTES.key: 0}):
        yield


@pytest.fixture(params=["ordinary", "oversized"])
def any_size(request):
    """Run a test with both the default query plans and those for very large or skewed data."""
    if request.param == "oversized":
        request.getfixturevalue("oversized")
