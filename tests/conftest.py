from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Sequence
from functools import partial

import pytest
from pyspark.sql import DataFrame, SparkSession

from celeiro.lakehouse.store import Lakehouse
from celeiro.operators.frames import small_table
from celeiro.plain_sql import load_statements
from celeiro.plans.ingest import ingest
from celeiro.session import CHECKPOINT_SETTING, build_session
from celeiro.sources.feeds import Landing
from tests.hostile import write_corrupted_copy

pytest.register_assert_rewrite("tests.support")


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    settings = {
        CHECKPOINT_SETTING: str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.shuffle.partitions": "8",
        # Use a non-UTC zone to verify that results do not depend on the session time zone.
        "spark.sql.session.timeZone": "America/Sao_Paulo",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def frame(spark) -> Callable[[Iterable[Sequence[object]], str], DataFrame]:
    return partial(small_table, spark)


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test."""
    original_settings = {}

    def override_settings(settings: dict[str, object]) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, str(value))

    yield override_settings
    for key, value in original_settings.items():
        spark.conf.set(key, value)


@pytest.fixture
def lake(spark, tmp_path) -> Lakehouse:
    return Lakehouse(spark, str(tmp_path / "lake"))


@pytest.fixture(scope="session")
def sql() -> dict[str, str]:
    return load_statements()


def _sample_folder(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def tiny_landing() -> str:
    return _sample_folder("sf0.001")


@pytest.fixture(scope="session")
def sample_landing() -> str:
    return _sample_folder("sf0.01")


@pytest.fixture(scope="session")
def large_landing() -> str:
    return _sample_folder("sf0.1")


@pytest.fixture(scope="session")
def hostile_landing(sample_landing, tmp_path_factory) -> str:
    landing_dir = tmp_path_factory.mktemp("hostile")
    write_corrupted_copy(sample_landing, landing_dir)
    return str(landing_dir)


@pytest.fixture(scope="session")
def sample_lake(spark, sample_landing) -> Lakehouse:
    """Ingest the sample feeds once into a lakehouse shared by read-only tests."""
    lake = Lakehouse(spark)
    assert ingest(Landing(spark, sample_landing), lake).status == "SUCCESS"
    return lake
