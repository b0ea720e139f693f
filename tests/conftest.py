import os
from pathlib import Path

import pytest

from foldwise.operators import lookup, models, neighbours
from foldwise.runtime.session import build_session
from tests.awkward import generate_edge_case_rows, write_tables


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
    }
    # Use four cores and allow two attempts per task so that tests can inject a task failure.
    session = build_session("local[4,2]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_tables() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def medium_tables() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(params=["sf0.01", pytest.param("sf0.1", marks=pytest.mark.slow)])
def learning_tables(request) -> str:
    """Return the path to tables large enough to evaluate model quality."""
    return str(Path(os.environ["TEST_DATA_DIR"], request.param))


@pytest.fixture(scope="session")
def awkward_tables(spark, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), generate_edge_case_rows())


@pytest.fixture(scope="session")
def empty_tables(spark, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def settings(spark):
    """Override the Spark session config for one test and restore it afterwards."""
    original_conf = {}

    def set_conf(name: str, value) -> None:
        original_conf.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, str(value))

    yield set_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def as_if_huge(settings, monkeypatch):
    """Lower the size thresholds so that small tables exercise the large-table code paths."""
    settings("spark.sql.autoBroadcastJoinThreshold", -1)
    settings("spark.sql.adaptive.coalescePartitions.enabled", False)
    settings("spark.sql.execution.arrow.maxRecordsPerBatch", 37)
    monkeypatch.setattr(lookup, "MIN_SLICE_ROWS", 5)
    monkeypatch.setattr(neighbours, "CELL_BYTES", 3000)
    monkeypatch.setattr(models, "SHELF_BYTES", 300)
