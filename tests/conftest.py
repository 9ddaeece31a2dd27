import os

import pytest

from lotwatch.session import build_session, session_setting
from lotwatch.sources.store import MarketStore
from tests.odd_market import generate_edge_case_tables, write_tables

pytest.register_assert_rewrite("tests.comparison")

# The tests run many tiny jobs, which finish sooner when the JVM uses only the C1 JIT compiler.
FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        # Retry each failed task once, to mimic task retries on a cluster.
        "local[*,2]",
        {
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.driver.extraJavaOptions": FAST_STARTUP_JVM_OPTIONS,
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            # A half-hour UTC offset and a March DST change expose results that depend on the session time zone.
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("odd"), generate_edge_case_tables(seed=1)
    )


@pytest.fixture
def large_tables(spark):
    """Disable automatic broadcast joins so that Spark plans queries as it would for large tables."""
    with session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        yield


@pytest.fixture
def store(spark, tmp_path):
    return MarketStore(spark, str(tmp_path / "store"))
