import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from stratamart.operators.salting import MIN_ROWS_PER_SALT_SETTING
from stratamart.queries.context import WAREHOUSE_SETTING
from stratamart.session import build_session
from stratamart.sources import files
from stratamart.sources.warehouse import Warehouse
from tests.support import Crash


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            # Tests spend more time on query planning than on execution, so the C1 JIT compiler suits them best.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.sql.codegen.cache.maxEntries": "5000",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def strained(spark) -> SparkSession:
    """A session that forces large-scale plans on small data: salted keys, no auto-broadcast, no AQE coalescing."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    session.conf.set("spark.sql.shuffle.partitions", 3)
    session.conf.set(MIN_ROWS_PER_SALT_SETTING, 3)
    return session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def in_warehouse(spark, warehouse) -> SparkSession:
    """A session whose queries write their tables to, and resume from, the test's warehouse."""
    session = spark.newSession()
    session.conf.set(WAREHOUSE_SETTING, warehouse.root)
    return session


@pytest.fixture
def crash_at(monkeypatch):
    """Return a function that injects a crash at the nth subsequent ledger entry, between a batch's write and commit."""
    original_publish = files.publish_text
    remaining_calls = [0]

    def publish_or_crash(*args):
        remaining_calls[0] -= 1
        if remaining_calls[0] == 0:
            raise Crash
        original_publish(*args)

    monkeypatch.setattr(files, "publish_text", publish_or_crash)
    return lambda n: remaining_calls.__setitem__(0, n)
