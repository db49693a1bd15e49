import os
from pathlib import Path

import pytest

from termloom.plans.frames import literal_frame
from termloom.settings import create_session_builder
from tests.support import ZERO_SIZE_LIMITS_CONF, configured


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a local SparkSession that retries a failed task once, to mimic task retries on a cluster."""
    session = (
        create_session_builder("termloom tests")
        .master("local[*, 2]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("checkpoints")))
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.driver.memory", "4g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def table(spark):
    """Return a factory that builds a DataFrame from a schema and rows."""
    return lambda schema, rows: literal_frame(spark, rows, schema)


@pytest.fixture
def nothing_fits(spark):
    """Set the size limits to zero so that small test data exercises the large-data code paths."""
    with configured(spark, ZERO_SIZE_LIMITS_CONF):
        yield


@pytest.fixture(params=["small", "large"])
def any_size(request):
    """Run a test twice: with the default size limits, and with table and model broadcasts disabled."""
    if request.param == "large":
        request.getfixturevalue("nothing_fits")
