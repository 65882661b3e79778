import os

import pytest

from cupel.session import build_session, get_local_settings
from cupel.sources.warehouse import Warehouse
from tests import made_up


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        **get_local_settings(8),
        "spark.driver.memory": "3g",
        # On small test datasets, the JVM's optimising JIT compiler costs more time than it saves.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def warehouse(spark):
    return Warehouse.scratch(spark, "test")


def get_test_data_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"set TEST_DATA_DIR to the folder that holds {scale_factor}", pytrace=False
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


@pytest.fixture(scope="session")
def small_dir():
    return get_test_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return get_test_data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    """Write all four source tables with edge cases: nulls, blanks, duplicates, ties and late-arriving rows."""
    return made_up.write_sources(tmp_path_factory.mktemp("odd"), rows=400)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return made_up.write_sources(tmp_path_factory.mktemp("empty"), rows=0)
