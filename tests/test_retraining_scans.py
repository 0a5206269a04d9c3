"""Test that retraining reads the history in place and prunes report columns the model does not need."""

from dataclasses import replace

import pytest
from pyspark.sql import DataFrameWriter

from offblock.jobs.retrain import retrain
from offblock.models.families import DECISION_TREE
from offblock.models.fitting import fit_model
from offblock.models.training_table import TrainingTable
from offblock.operators.merging import initialize_history, merge_reports
from offblock.sources.tables import read_tables, table_path
from tests.builders import flight, make_plane, report, write_tables

N_FLIGHTS = 200
DECISION_STUMP = replace(DECISION_TREE, tuned={"max_depth": 1, "max_bins": 32})


@pytest.fixture
def data_dir(tmp_path):
    reports = [
        report(1, 0, "correction", arrdelay=30),
        report(2, N_FLIGHTS, "final", year=2024),
    ]
    return write_tables(
        tmp_path,
        flights=map(flight, range(N_FLIGHTS)),
        planes=[make_plane(1)],
        flight_reports=reports,
    )


def test_retraining_does_not_materialize_history_or_unused_columns(
    spark, data_dir, tmp_path, monkeypatch
):
    model_dir = str(tmp_path / "model")
    written_dfs = []
    fit_model(
        TrainingTable.build(*read_tables(spark, data_dir, "flights", "planes")),
        DECISION_STUMP,
    ).save(model_dir)

    def spy_write_parquet(writer, path, write=DataFrameWriter.parquet, **options):
        write(writer, path, **options)
        written_dfs.append(spark.read.parquet(path))

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_write_parquet)
    source_paths = (
        table_path(data_dir, name) for name in ("flights", "flight_reports", "planes")
    )
    models_df = retrain(spark, *source_paths, model_dir, str(tmp_path / "log"))

    assert [row.n_train for row in models_df.collect()] == [N_FLIGHTS] * 2
    assert written_dfs and all(
        df.count() < N_FLIGHTS and "airtime" not in df.columns for df in written_dfs
    )


@pytest.mark.usefixtures("nothing_is_small")
def test_shuffled_merge_is_materialized_to_avoid_recomputation(spark, data_dir):
    flights, reports = read_tables(spark, data_dir, "flights", "flight_reports")
    merged_df = merge_reports(initialize_history(flights, ["arrdelay"]), reports)

    assert not set(merged_df.inputFiles()) & set(flights.inputFiles())
    assert sorted(merged_df.groupBy("merge_action", "arrdelay").count().collect()) == [
        ("inserted", 8, 1),
        ("kept", 8, N_FLIGHTS - 1),
        ("updated", 30, 1),
    ]
