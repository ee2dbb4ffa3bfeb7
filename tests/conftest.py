import os
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from skystrata.runtime.session import session_builder
from skystrata.runtime.settings import Setting

pytest.register_assert_rewrite("tests.comparing")


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    session = (
        session_builder()
        .master("local[4]")
        .config("spark.driver.memory", "4g")
        # Tests run many short jobs, which the JVM's optimizing compiler only slows down.
        .config(
            "spark.driver.extraJavaOptions",
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        )
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", "2")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("checkpoints")))
        # Use a large, fractional-hour UTC offset to expose any dependence on the session time zone.
        .config("spark.sql.session.timeZone", "Asia/Kathmandu")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> str:
    """Return the folder that holds the sample tables at several scales."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[Setting, int], None]]:
    """Override library settings for one test."""
    overridden_keys = []

    def override_setting(setting: Setting, value: int) -> None:
        overridden_keys.append(setting.name)
        spark.conf.set(setting.name, str(value))

    yield override_setting
    for name in overridden_keys:
        spark.conf.unset(name)
