"""Shared fixtures for the SparkSession and the raw table directories."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import SparkSession

from crashlake.session import build_session
from tests import hostile


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configure(spark):
    """Override Spark config options for one test and restore them on teardown."""
    original_conf = {}

    def set_options(options: dict[str, object]) -> None:
        for name, value in options.items():
            original_conf.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, str(value))

    yield set_options
    for name, value in original_conf.items():
        spark.conf.set(name, value)


def get_test_data_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return f"{os.environ['TEST_DATA_DIR']}/{scale}"


@pytest.fixture(scope="session")
def small_dir() -> str:
    return get_test_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return get_test_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_dir() -> str:
    return get_test_data_dir("sf0.1")


@pytest.fixture(scope="session")
def hostile_dir(medium_dir, tmp_path_factory) -> str:
    output_dir = tmp_path_factory.mktemp("hostile")
    hostile.write_tables(medium_dir, output_dir)
    return str(output_dir)
