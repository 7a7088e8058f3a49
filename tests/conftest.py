import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from tillbook.session import RECOMMENDED_CONF, STORAGE_CONF


def data_root() -> str:
    """Folder holding the sf0.001, sf0.01, sf0.1 and odd table sets."""
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.exit("TEST_DATA_DIR must name the folder holding the test table sets", returncode=2)
    return root


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="tillbook-test-")
    builder = SparkSession.builder.master("local[*]").appName("tillbook-tests")
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    session = (
        builder.config("spark.sql.shuffle.partitions", "8")
        .config(STORAGE_CONF, f"{scratch}/storage")
        .config("spark.checkpoint.dir", f"{scratch}/checkpoints")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    session.conf.set(STORAGE_CONF, f"{scratch}/storage")
    yield session


@pytest.fixture(scope="session")
def odd_dir():
    return f"{data_root()}/odd"


@pytest.fixture(scope="session")
def sf_small():
    return f"{data_root()}/sf0.01"


@pytest.fixture(scope="session")
def sf_tiny():
    return f"{data_root()}/sf0.001"
