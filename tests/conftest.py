import os

import pytest

from lexloom.session import create_session
from tests.support import MULTI_PARTITION_CONF


@pytest.fixture(scope="session")
def spark():
    conf = {
        "spark.default.parallelism": "4",
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.memory": "6g",
        # The tests run thousands of short stages, where the C2 JIT compiler costs more time than it saves.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        # A fractional-hour UTC offset exposes timestamp arithmetic that depends on the session time zone.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    }
    session = create_session("local[8]", conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark session config for the duration of the test."""
    original_conf = {}

    def override_conf(overrides):
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield override_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def scattered(settings):
    settings(MULTI_PARTITION_CONF)


@pytest.fixture(scope="session")
def sample():
    """Return the sample dataset path for end-to-end query tests. TEST_SAMPLE overrides the default, sf0.01."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return os.path.join(
        os.environ["TEST_DATA_DIR"], os.environ.get("TEST_SAMPLE", "sf0.01")
    )
