import os

import pytest

from lendmart.session import build_session
from lendmart.warehouse import loads
from lendmart.warehouse.store import Warehouse
from tests.awkward import generate_edge_case_tables
from tests.support import write_landing


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    tmp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "lendmart-tests",
        {
            # Allow one retry per task, so tests can simulate executor loss.
            "spark.master": "local[*,2]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_dir / "catalog"),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setSystemProperty(
        "derby.stream.error.file", str(tmp_dir / "derby.log")
    )
    return session


@pytest.fixture(scope="session")
def sample_landing() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_landing(tmp_path_factory) -> str:
    return write_landing(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_landing(tmp_path_factory) -> str:
    return write_landing(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session")
def landings(sample_landing, awkward_landing, empty_landing) -> list[str]:
    return [sample_landing, awkward_landing, empty_landing]


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def dated_warehouse(warehouse) -> Warehouse:
    """Return an empty warehouse with the default calendar loaded."""
    loads.load_calendar(warehouse)
    return warehouse


@pytest.fixture
def configure(spark):
    """Override Spark session config for the duration of a test."""
    original_conf = {}

    def set_conf(settings: dict[str, str]) -> None:
        for name, value in settings.items():
            original_conf.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        spark.conf.set(name, value)


@pytest.fixture
def as_if_large(configure, monkeypatch):
    """Force the large-data code paths by disabling broadcast joins and partition coalescing."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    monkeypatch.setattr("lendmart.operators.joins.BROADCAST_BYTES", -1)
