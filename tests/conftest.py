import os
from pathlib import Path

import pytest

from instep.operators.skew import BROADCAST_ROWS_SETTING, HOT_KEY_ROWS_SETTING
from instep.session import local_session
from instep.warehouse import Warehouse
from tests.built_tables import build_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a shared SparkSession in a time zone with daylight saving, to expose time zone dependencies."""
    session = local_session(
        **{
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.driver.memory": "6g",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def configure(spark):
    """Yield a function that overrides a Spark config value for the duration of one test."""
    original_conf = {}

    def override_conf(key, value):
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield override_conf
    for key, value in reversed(original_conf.items()):
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture(params=["whole keys", "sliced keys"])
def slicing(request, configure):
    """Run a test twice: with the defaults, and with a very low hot-key threshold and lookup broadcasts disabled."""
    if request.param == "sliced keys":
        configure(HOT_KEY_ROWS_SETTING, 2)
        configure(BROADCAST_ROWS_SETTING, 0)


@pytest.fixture(scope="session", params=["built", "sf0.01", "odd"])
def data_dir(request, spark, data_root, tmp_path_factory):
    """Return a dataset path: generated edge cases, standard tables, or their optional variant with nulls and duplicates."""
    if request.param == "built":
        folder = tmp_path_factory.mktemp("tables")
        build_tables(spark, folder)
        return str(folder)
    if request.param == "odd" and not (data_root / "odd").is_dir():
        pytest.skip("this data folder has no odd tables")
    return str(data_root / request.param)


@pytest.fixture
def warehouse(spark):
    return Warehouse.scratch(spark)
