from __future__ import annotations

import os
from pathlib import Path

import pytest

from faresift.runtime import session_builder
from tests.tables import write_edge_case_tables


@pytest.fixture(scope="session")
def spark():
    session = (
        session_builder("tests")
        .master("local[*]")
        .config("spark.driver.memory", "6g")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configured(spark):
    """Yield a function that overrides Spark config values for the duration of one test."""
    original_conf = {}

    def set_conf(key: str, value: str) -> None:
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def as_if_large(configured):
    """Disable partition coalescing and auto-broadcast joins so small tables get large-table plans."""
    configured("spark.sql.adaptive.coalescePartitions.enabled", "false")
    configured("spark.sql.autoBroadcastJoinThreshold", "-1")


def sample_data_dir(scale: str) -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"set TEST_DATA_DIR to the folder that holds {scale}", pytrace=False
        )
    return Path(os.environ["TEST_DATA_DIR"]) / scale


@pytest.fixture(scope="session")
def small() -> Path:
    return sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium() -> Path:
    return sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward(small, tmp_path_factory) -> Path:
    return write_edge_case_tables(small, tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def shared_output(tmp_path_factory) -> Path:
    """Return a shared output directory so that jobs can reuse prepared training sets."""
    return tmp_path_factory.mktemp("output")
