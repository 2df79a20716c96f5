import os
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from shelfgap.session import build_session
from tests.rough_tables import write_corrupted_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    session = build_session(
        "shelfgap tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
            # Results must not depend on the session time zone, so test in one with daylight saving time.
            "spark.sql.session.timeZone": "America/Los_Angeles",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


def data_dir_for_scale(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"Set TEST_DATA_DIR to the folder that holds {scale}.", pytrace=False
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def small_dir() -> str:
    return data_dir_for_scale("sf0.001")


@pytest.fixture(scope="session")
def data_dir() -> str:
    return data_dir_for_scale("sf0.01")


@pytest.fixture(scope="session")
def rough_dir(data_dir: str, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a directory of the standard tables with extra nulls, duplicates, hot keys and invalid timestamps."""
    output_dir = tmp_path_factory.mktemp("rough")
    write_corrupted_tables(data_dir, output_dir)
    return str(output_dir)


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[str, str], None]]:
    """Override session settings for one test."""
    original_settings = {}

    def set_conf(key: str, value: str) -> None:
        original_settings.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_settings.items():
        spark.conf.set(key, value)


@pytest.fixture
def many_partitions(configure: Callable[[str, str], None]) -> None:
    """Disable AQE partition coalescing so that groups span partition boundaries, as they do at scale."""
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
