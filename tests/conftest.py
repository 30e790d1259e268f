import os
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from tests import made_up
from tillwatch.session import build_session
from tillwatch.sources.tables import ParquetTable


def get_sample_data_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    temp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "tillwatch tests",
        {
            "spark.master": "local[4]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "4",
            "spark.checkpoint.dir": str(temp_dir / "shared"),
            "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
            # Use a zone with daylight saving time to expose results that depend on the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_data() -> str:
    return get_sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_data() -> str:
    return get_sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_data() -> str:
    return get_sample_data_dir("sf0.1")


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory) -> str:
    return made_up.write_input_tables(
        tmp_path_factory.mktemp("awkward"), made_up.generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory) -> str:
    return made_up.write_input_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def new_table(spark, tmp_path) -> Callable[[str], ParquetTable]:
    return lambda name: ParquetTable(spark, str(tmp_path / name))
