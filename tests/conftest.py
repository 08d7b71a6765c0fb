import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests import awkward_data
from tests.support import write_all_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a local SparkSession in a non-UTC time zone to catch code that assumes UTC."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/Sao_Paulo")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("checkpoints")))
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("catalog")))
        .config("spark.driver.memory", "6g")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root():
    """Return the root directory of the sample datasets."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root):
    """Return the path of a sample dataset large enough for model training."""
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """Return a directory of synthetic tables with ties, duplicates and malformed values."""
    return write_all_tables(tmp_path_factory.mktemp("awkward"), **awkward_data.TABLES)
