"""Shared fixtures for the Spark session and test data."""

from collections.abc import Iterator

import pytest
from hypothesis import settings
from pyspark.sql import SparkSession

from farelane.operators import joins, ordering
from farelane.session import build_session
from farelane.workspace import Workspace
from tests.awkward import write_edge_case_tables
from tests.support import data_folder

settings.register_profile("spark", deadline=None, derandomize=True)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Create a session in a time zone with daylight saving time. Results must not depend on the time zone."""
    spark_conf = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def workspace(spark: SparkSession) -> Workspace:
    return Workspace.create(spark, "test")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a directory with multi-file copies of the smallest tables, with edge-case rows and a hot key added."""
    data_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(data_folder("sf0.001"), data_dir)
    return str(data_dir)


@pytest.fixture
def as_if_large(monkeypatch: pytest.MonkeyPatch) -> None:
    """Lower the size thresholds so that small inputs exercise the code paths for large data."""
    monkeypatch.setattr(joins, "BROADCAST_BYTES", -1)
    monkeypatch.setattr(ordering, "ROWS_PER_RANGE", 25)
    monkeypatch.setattr(ordering, "MAX_SECTIONS", 40)
    monkeypatch.setattr(ordering, "MAX_SPANS", 5)
