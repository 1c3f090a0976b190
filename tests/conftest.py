import logging
import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from pricetide.session import SESSION_TUNING
from pricetide.sources.bucket import Bucket
from pricetide.sources.store import Store
from tests.support import odd_data


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .appName("pricetide-tests")
        .config(map=SESSION_TUNING)
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.ui.explainMode", "simple")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_data() -> Path:
    """The directory containing the sample datasets ``sf0.001``, ``sf0.01`` and ``sf0.1``."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the sample datasets")
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("odd")
    odd_data.write(folder)
    return str(folder)


@pytest.fixture(scope="session", params=["sample", "odd"])
def data_dir(request) -> str:
    """A dataset directory, parametrized over the sample and edge-case datasets."""
    if request.param == "odd":
        return request.getfixturevalue("odd_dir")
    return str(request.getfixturevalue("sample_data") / "sf0.001")


@pytest.fixture
def store(spark, tmp_path) -> Store:
    """An empty store in a directory whose name needs escaping."""
    return Store(spark, str(tmp_path / "store [1] 5%"))


@pytest.fixture
def bucket(spark, tmp_path) -> Bucket:
    """An empty bucket in a directory whose name needs escaping."""
    folder = tmp_path / "bucket [1] 5%"
    folder.mkdir()
    return Bucket(spark, str(folder))


@pytest.fixture
def reported(caplog):
    """A function that returns the args of captured log records with a given message prefix."""
    caplog.set_level(logging.INFO, logger="pricetide")
    return lambda prefix: [
        record.args for record in caplog.records if record.msg.startswith(prefix)
    ]
