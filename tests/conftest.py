from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from policybook.session import create_session
from tests.books import make_edge_case_book, make_extreme_value_book, make_clean_book
from tests.support import NO_BROADCAST_CONF, new_session, sample_folder, write_source


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
    }
    session = create_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def large(spark: SparkSession) -> SparkSession:
    """Return a session that treats every table as too large to broadcast."""
    return new_session(spark, NO_BROADCAST_CONF)


@pytest.fixture(scope="session")
def sample() -> str:
    return sample_folder("sf0.01")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_source(
        tmp_path_factory.mktemp("awkward"), files=2, **make_edge_case_book()
    )


@pytest.fixture(scope="session")
def extreme(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_source(tmp_path_factory.mktemp("extreme"), **make_extreme_value_book())


@pytest.fixture(scope="session")
def tidy(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_source(tmp_path_factory.mktemp("tidy"), **make_clean_book())


@pytest.fixture(scope="session")
def empty(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_source(tmp_path_factory.mktemp("empty"))
