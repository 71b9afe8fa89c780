import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tallystream.session import BROADCAST_BYTES, ROWS_PER_KEY, get_spark, session_conf
from tests.awkward import generate_edge_case_rows
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    conf = {
        "spark.master": "local[*]",
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.default.parallelism": "3",
        # The tests run many tiny jobs whose runtime is dominated by compiling generated code.
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.ui.showConsoleProgress": "false",
        # A UTC offset of +05:45 exposes any result that depends on the time zone.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    }
    session = get_spark("tallystream-tests", conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_tables() -> str:
    return _get_test_data_dir("sf0.001")


@pytest.fixture(scope="session")
def larger_tables() -> str:
    return _get_test_data_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_tables(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_rows(seed=1)
    )


@pytest.fixture
def output(tmp_path: Path) -> str:
    return str(tmp_path / "job output")


@pytest.fixture
def as_if_large(spark: SparkSession) -> Iterator[None]:
    """Force the large-data code paths on small inputs: disable broadcasts, salt keys and use many range partitions."""
    conf = {
        BROADCAST_BYTES: "-1",
        ROWS_PER_KEY: "10",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_conf(spark, conf):
        yield


def _get_test_data_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01.",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)
