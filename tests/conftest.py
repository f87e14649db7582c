import os

import pytest
from pyspark.sql import SparkSession

from tests import datasets
from txnscore.cli import SESSION_DEFAULTS


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Local SparkSession that retries failed tasks, as a cluster would."""
    session = (
        SparkSession.builder.master("local[*, 2]")
        .config(map=SESSION_DEFAULTS)
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        # Use a zone with a 30-minute DST shift to expose any dependence on the session time zone.
        .config("spark.sql.session.timeZone", "Australia/Lord_Howe")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tiny_dir():
    """Data directory with 500 transactions."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def sample_dir():
    """Data directory with 5,000 transactions."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def hostile_dir(tmp_path_factory):
    """Data directory with small tables of edge cases."""
    return datasets.write_tables(
        tmp_path_factory.mktemp("hostile"), datasets.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """Data directory with stored models and empty data tables."""
    return datasets.write_tables(
        tmp_path_factory.mktemp("empty"), datasets.make_model_tables()
    )


@pytest.fixture(scope="session")
def one_class_dir(tmp_path_factory):
    """Data directory with the edge-case tables, excluding fraudulent transactions."""
    return datasets.write_tables(
        tmp_path_factory.mktemp("one-class"), datasets.make_tables_without_fraud()
    )
