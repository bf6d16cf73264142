import os
from pathlib import Path

import pytest

from convoqa.session import LARGE_INPUT_SETTING, build_session
from convoqa.sources.folder import DataFolder
from convoqa.sources.namespace import Namespace
from convoqa.sources.tables import CUES, RUBRIC
from tests import odd_tables
from tests.building import write_data_folder


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.driver.memory": "6g",
        "spark.log.level": "ERROR",
    }
    return build_session("local[*]", settings)


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return write_data_folder(tmp_path_factory.mktemp("odd"), odd_tables.ROWS_BY_TABLE)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_data_folder(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session")
def odd(spark, odd_dir) -> DataFolder:
    return DataFolder(spark, odd_dir)


@pytest.fixture(scope="session")
def cues(odd):
    return odd.read(CUES)


@pytest.fixture(scope="session")
def rubrics(odd):
    return odd.read(RUBRIC)


@pytest.fixture
def configure(spark):
    """Yield a function that overrides Spark settings for the duration of one test."""
    original_conf = {}

    def set_conf(settings: dict[str, str]) -> None:
        for name, value in settings.items():
            original_conf.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        spark.conf.unset(name)
        if value is not None:
            spark.conf.set(name, value)


@pytest.fixture
def as_if_large(configure):
    """Force the large-input code paths and disable automatic broadcast joins for the small test tables."""
    configure({LARGE_INPUT_SETTING: "0", "spark.sql.autoBroadcastJoinThreshold": "-1"})


@pytest.fixture
def namespace(spark, tmp_path) -> Namespace:
    return Namespace(spark, tmp_path / "namespace")
