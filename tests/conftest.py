"""Shared fixtures for the Spark session and test datasets."""

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from ratewright import Warehouse, build_session
from tests import samples


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    conf = {"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "4g"}
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture(scope="session")
def data_folder() -> str:
    if not (folder := os.environ.get("TEST_DATA_DIR")):
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1."
        )
    return folder


@pytest.fixture(scope="session")
def small_book(data_folder) -> str:
    return os.path.join(data_folder, "sf0.001")


@pytest.fixture(scope="session")
def medium_book(data_folder) -> str:
    return os.path.join(data_folder, "sf0.01")


@pytest.fixture(scope="session")
def many_regions_book(tmp_path_factory) -> str:
    return samples.write_tables(
        tmp_path_factory.mktemp("regions"), samples.make_many_region_tables()
    )


@pytest.fixture(scope="session")
def hostile_book(tmp_path_factory) -> str:
    return samples.write_tables(
        tmp_path_factory.mktemp("hostile"), samples.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def claim_free_book(tmp_path_factory) -> str:
    tables = {**samples.make_edge_case_tables(), "raw_claims": [], "claim_feed": []}
    return samples.write_tables(tmp_path_factory.mktemp("claim_free"), tables)


@pytest.fixture(scope="session")
def empty_book(tmp_path_factory) -> str:
    return samples.write_tables(tmp_path_factory.mktemp("empty"), {})
