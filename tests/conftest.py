"""Shared pytest fixtures for the Spark session and test data directories."""

import os
import threading
from pathlib import Path

import pytest

from tallyward.schemas import SCHEMAS
from tallyward.session import get_session, settings
from tallyward.sources.warehouse import Warehouse
from tests.awkward import generate_edge_case_tables
from tests.support import LARGE_SCALE_CONF, write_tables

INJECTED_FAILURE_COUNT = 15
FAILURE_INTERVAL_SECONDS = 0.4


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    session = get_session(
        # Allow one retry per task, since a cluster would also retry failed tasks.
        "local[4,2]",
        {
            "spark.sql.shuffle.partitions": "4",
            # Use a zone with a DST transition within the test data to expose timezone-dependent results.
            "spark.sql.session.timeZone": "America/New_York",
            # Run in-memory DataFrames through codegen and task execution, like file-backed tables.
            "spark.sql.optimizer.excludedRules": "org.apache.spark.sql.catalyst.optimizer.ConvertToLocalRelation",
            "spark.stage.maxConsecutiveAttempts": "100",
            "spark.checkpoint.dir": str(temp_dir / "shared"),
            "spark.sql.warehouse.dir": str(temp_dir / "catalog"),
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": f"-XX:+UseParallelGC -Dderby.stream.error.file={temp_dir}/derby.log",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def at_scale(spark):
    with settings(spark, LARGE_SCALE_CONF):
        yield


@pytest.fixture
def many_tasks(spark, at_scale):
    """Use more shuffle partitions and disable AQE coalescing so task skew can be measured."""
    conf = {
        "spark.sql.shuffle.partitions": "24",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, conf):
        yield


@pytest.fixture(params=["small", "at_scale"])
def at_any_scale(request):
    if request.param == "at_scale":
        request.getfixturevalue("at_scale")


@pytest.fixture
def losing_executors(spark):
    """Simulate executor loss by periodically dropping all shuffle output and cached blocks."""
    jsc = spark.sparkContext._jsc
    stop_event = threading.Event()
    spark_env = jsc.sc().env()

    def inject_failures():
        for _ in range(INJECTED_FAILURE_COUNT):
            if stop_event.wait(FAILURE_INTERVAL_SECONDS):
                return
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
            for rdd_id in list(jsc.getPersistentRDDs()):
                spark_env.blockManager().master().removeRdd(rdd_id, False)

    injector_thread = threading.Thread(target=inject_failures)
    injector_thread.start()
    yield
    stop_event.set()
    injector_thread.join()


def get_test_data_dir(scale):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"set TEST_DATA_DIR to the folder that holds {scale}", pytrace=False
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


@pytest.fixture(scope="session")
def sample_dir():
    return get_test_data_dir("sf0.001")


@pytest.fixture(scope="session")
def larger_dir():
    return get_test_data_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), **dict.fromkeys(SCHEMAS, ()))


@pytest.fixture
def target(tmp_path):
    return str(tmp_path / "target")


@pytest.fixture
def warehouse(spark, target):
    return Warehouse(spark, target)
