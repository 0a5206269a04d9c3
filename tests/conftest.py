"""Shared fixtures. ``TEST_DATA_DIR`` must point to the sample data, with one subdirectory per scale factor."""

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from offblock.models.families import LINEAR
from offblock.models.fitting import fit_model
from offblock.models.training_table import TrainingTable
from offblock.plans.lookups import SMALL_TABLE_SETTING
from offblock.plans.workspace import snapshot
from offblock.session import get_session
from offblock.sources.tables import read_tables
from tests import builders

pytest.register_assert_rewrite("tests.comparison")


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    """Yield a local SparkSession that allows four attempts per task, matching the cluster default."""
    session = get_session("local[*,4]", {"spark.sql.shuffle.partitions": "8"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return builders.write_tables(
        tmp_path_factory.mktemp("awkward"), **builders.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return builders.write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def sample_table(spark: SparkSession, sample_dir: str) -> TrainingTable:
    table = TrainingTable.build(*read_tables(spark, sample_dir, "flights", "planes"))
    return TrainingTable(snapshot(table.rows), table.encoder)


@pytest.fixture(scope="session")
def model_path(
    sample_table: TrainingTable, tmp_path_factory: pytest.TempPathFactory
) -> str:
    model_dir = str(tmp_path_factory.mktemp("model"))
    fit_model(sample_table, LINEAR).save(model_dir)
    return model_dir


@pytest.fixture
def configure(spark: SparkSession) -> Iterator:
    """Yield a function that overrides session settings, and restore the originals after the test."""
    original_settings = {}

    def apply_settings(settings: dict[str, object]) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, str(value))

    yield apply_settings
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def nothing_is_small(configure) -> None:
    """Treat every table as too large to broadcast or to process in a single task."""
    configure(
        {
            SMALL_TABLE_SETTING: -1,
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
