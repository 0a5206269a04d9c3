"""End-to-end tests for batch job outputs, reruns and failure recovery."""

import bz2
import json
import re
from dataclasses import replace
from functools import reduce

import numpy as np
import pytest
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, raise_error

from offblock.errors import MissingOutputError
from offblock.jobs import score, workflow
from offblock.jobs.explore import explore
from offblock.jobs.history import update_history
from offblock.models.delay_model import DelayModel
from offblock.models.families import DECISION_TREE, LINEAR
from offblock.models.scoring import predict_scorable
from offblock.models.training_table import TrainingTable
from offblock.operators.merging import (
    initialize_history,
    find_changed_records,
    merge_reports,
    iter_merged_slices,
    get_latest_reports,
)
from offblock.plans.workspace import snapshot
from offblock.queries import exploration_sql, quality_sql
from offblock.schema import RECORD_COLUMNS
from offblock.sources import files
from offblock.sources.tables import read_table, read_tables, table_path
from tests.builders import to_csv_text, flight, make_dataframe, report, write_tables
from tests.comparison import assert_matches_sql, assert_same_rows, get_executed_plan

SHALLOW_DECISION_TREE = replace(
    DECISION_TREE,
    grid={"max_depth": (1, 2), "max_bins": (32,)},
    tuned={"max_depth": 1, "max_bins": 32},
)


@pytest.fixture
def paths(sample_dir):
    return {
        name: table_path(sample_dir, name)
        for name in ("flights", "planes", "flight_reports")
    }


def get_part_file_mtimes(folder):
    return {path: path.stat().st_mtime_ns for path in folder.rglob("part-*")}


def test_loaded_model_remains_usable_after_directory_overwrite(
    spark, sample_dir, model_path, tmp_path
):
    reports, planes = read_tables(spark, sample_dir, "flight_reports", "planes")
    DelayModel.load(spark, model_path).save(str(tmp_path))
    loaded_model = DelayModel.load(spark, str(tmp_path))
    loaded_model.save(str(tmp_path))
    before, after = (
        predict_scorable(reports, planes, m)
        for m in (loaded_model, DelayModel.load(spark, str(tmp_path)))
    )
    assert_same_rows(
        before.select("report_id", "prediction"),
        after.select("report_id", "prediction"),
    )


def test_predict_takeoffs_accepts_unlabelled_input_and_keeps_unscorable_rows(
    spark, sample_dir, paths, model_path, tmp_path
):
    reports = read_table(spark, sample_dir, "flight_reports").where(
        col("arrdelay").between(-119, 299)
    )
    reports.withColumn("kind", lit("takeoff")).drop(
        "arrdelay", "arrtime"
    ).write.parquet(str(tmp_path / "takeoffs"))

    predictions = score.predict_takeoffs(
        spark, model_path, str(tmp_path / "takeoffs"), paths["planes"], str(tmp_path)
    )

    labelled_result = score.score_reports(
        spark, model_path, paths["flight_reports"], paths["planes"], str(tmp_path)
    )
    output_cols = ["report_id", "plane_id", "prediction"]
    input_cols = ["report_id", "depdelay"]
    assert_same_rows(
        predictions.where("scorable").select(output_cols),
        labelled_result.predictions.select(output_cols).distinct(),
    )
    assert_same_rows(
        predictions.select(input_cols).distinct(), reports.select(input_cols).distinct()
    )
    unscorable = predictions.where("NOT scorable").toPandas()
    assert unscorable.prediction.isna().all() and set(unscorable.plane_id.isna()) == {
        True,
        False,
    }


def test_scoring_fails_on_missing_model_or_unwritable_output(
    spark, paths, model_path, tmp_path
):
    inputs = paths["flight_reports"], paths["planes"]
    with pytest.raises(MissingOutputError, match="no finished model"):
        score.score_reports(spark, str(tmp_path / "nowhere"), *inputs, str(tmp_path))
    (tmp_path / "occupied").write_text("")
    with pytest.raises(Exception, match="occupied"):
        score.score_reports(spark, model_path, *inputs, str(tmp_path / "occupied"))


def test_merge_is_order_independent_and_idempotent(spark, tmp_path):
    def merge(batch_name, reports):
        data_dir = write_tables(
            tmp_path / batch_name,
            flights=[flight(1), flight(2)],
            flight_reports=reports,
        )
        sources = table_path(data_dir, "flights"), table_path(
            data_dir, "flight_reports"
        )
        history = update_history(spark, *sources, str(tmp_path / "history"))
        assert set(history.columns) > set(RECORD_COLUMNS)
        return sorted(
            history.select(
                "flight_id", "report_id", "merge_action", "arrdelay"
            ).collect()
        )

    first_batch = [
        report(12, 2, "correction", hours=9, arrdelay=None),
        report(13, 3, "final"),
        report(14, 4, "takeoff"),
    ]
    second_batch = [
        report(19, 2, "final", hours=1),
        report(15, 3, "correction", arrdelay=30),
    ]
    merge("first", first_batch)

    expected = [(1, None, "kept", 8), (2, 12, "updated", None), (3, 15, "inserted", 30)]
    assert merge("second", second_batch) == expected
    assert merge("again", first_batch + second_batch + second_batch) == expected


def test_merge_rewrites_only_changed_partitions_and_recovers_from_interruption(
    spark, tmp_path, monkeypatch
):
    def merge(*reports):
        data_dir = write_tables(
            tmp_path / "in",
            flights=list(map(flight, range(40))),
            flight_reports=reports,
        )
        sources = table_path(data_dir, "flights"), table_path(
            data_dir, "flight_reports"
        )
        return update_history(
            spark, *sources, str(tmp_path / "history"), flights_per_range=10
        )

    def simulate_interruption(spark, folder, original_withdraw=files.withdraw):
        if files.read_manifest_if_committed(spark, folder):
            next((tmp_path / "history/flights/id_range=3").glob("part-*")).unlink()
            raise InterruptedError
        original_withdraw(spark, folder)

    merge()
    initial_mtimes = get_part_file_mtimes(tmp_path / "history/flights")
    merge(report(1, 25, "correction", arrdelay=99))
    changed_files = (
        get_part_file_mtimes(tmp_path / "history/flights").items()
        ^ initial_mtimes.items()
    )
    assert {path.parent.name for path, _ in changed_files} == {"id_range=2"}

    mtimes_before_rerun = get_part_file_mtimes(tmp_path / "history")
    merge(report(1, 25, "correction", arrdelay=99))
    assert get_part_file_mtimes(tmp_path / "history") == mtimes_before_rerun

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(files, "withdraw", simulate_interruption)
        merge(report(2, 35, "final", arrdelay=77))
    merged = (
        merge(report(2, 35, "final", arrdelay=77))
        .select("flight_id", "arrdelay")
        .collect()
    )
    assert sorted(merged) == [(n, {25: 99, 35: 77}.get(n, 8)) for n in range(40)]


@pytest.mark.usefixtures("nothing_is_small")
def test_large_merge_does_not_shuffle_history(spark):
    history = snapshot(
        initialize_history(
            make_dataframe(spark, "flights", list(map(flight, range(300))))
        )
    )
    reports = make_dataframe(
        spark, "flight_reports", [report(n, 4 * n, "correction") for n in range(100)]
    )
    changes = snapshot(find_changed_records(history, get_latest_reports(reports)))
    slices = list(iter_merged_slices(history, changes, most_ids=30))
    assert len(slices) == 3 and not any(
        re.search(r"\bExchange", get_executed_plan(df)) for df in slices
    )
    assert_same_rows(reduce(DataFrame.union, slices), merge_reports(history, reports))


def test_failed_save_preserves_previous_table_and_model(
    spark, sample_table, model_path, tmp_path
):
    model = DelayModel.load(spark, model_path)
    failing_df = sample_table.encoder.dictionaries.withColumn(
        "label", raise_error("stopped").cast("string")
    )
    for name, artifact in {"table": sample_table, "model": model}.items():
        artifact.save(str(tmp_path / name))
        with pytest.raises(Exception, match="stopped"):
            replace(
                artifact, encoder=replace(artifact.encoder, dictionaries=failing_df)
            ).save(str(tmp_path / name))

    loaded_df = TrainingTable.load(spark, str(tmp_path / "table")).rows
    predictions = DelayModel.load(spark, str(tmp_path / "model")).predict(loaded_df)
    assert_same_rows(
        predictions.drop("features"), model.predict(sample_table.rows).drop("features")
    )


def test_rerun_with_fewer_datasets_and_new_best_model_excludes_stale_metrics(
    spark, sample_dir, paths, tmp_path
):
    first_workflow = workflow.Workflow(
        spark, *paths.values(), str(tmp_path / "out"), [LINEAR]
    )
    first_workflow.run()
    read_table(spark, sample_dir, "flight_reports").where(
        "dataset = '2024-03'"
    ).write.parquet(str(tmp_path / "march"))
    second_workflow = replace(
        first_workflow,
        reports_path=str(tmp_path / "march"),
        families=[SHALLOW_DECISION_TREE],
    )
    second_workflow.run()
    assert second_workflow.metrics().select("dataset", "model").collect() == [
        ("2024-03", "decision_tree")
    ]


def test_quoted_and_unquoted_csv_produce_same_metrics(
    spark, sample_dir, paths, model_path, tmp_path
):
    records = [
        row.asDict()
        for row in read_table(spark, sample_dir, "flight_reports").collect()
    ]
    plain_csv = to_csv_text(records)
    lines = [
        '"held, ""late""", "' + line.replace(",", '","') + '"'
        for line in plain_csv.splitlines()
    ]
    lines[1::3] = [f'say "hi,{line}' for line in plain_csv.splitlines()[1::3]]
    (tmp_path / "plain.csv").write_text(plain_csv)
    (tmp_path / "quoted.csv").write_text("\n".join(lines))

    def collect_metrics(**options):
        metrics_df = score.score_files(
            spark,
            model_path,
            [f"{tmp_path}/*.csv"],
            paths["planes"],
            str(tmp_path),
            **options,
        )
        return metrics_df.orderBy("file_path").drop("file_id", "file_path").collect()

    expected, misparsed = collect_metrics()
    assert expected.n_scored > 0 and misparsed.status == "missing_columns"
    assert (
        list(map(tuple, collect_metrics(quoted=True)))
        == [pytest.approx(tuple(expected))] * 2
    )


def test_explore_writes_all_report_tables(spark, sample_dir, paths, tmp_path):
    explore(spark, paths["flights"], str(tmp_path))
    for name, sql in {
        "missing_profile": quality_sql.MISSING_PROFILE,
        "missing_distance_routes": quality_sql.MISSING_DISTANCE_ROUTES,
        "calendar_counts": exploration_sql.CALENDAR_COUNT_BANDS,
        "delay_summary": exploration_sql.DESCRIBE_ARRIVAL_DELAY,
        "delay_density": exploration_sql.DELAY_DENSITY_CURVE,
        "segment_means": exploration_sql.SEGMENT_MEAN_DELAY,
        "factor_means": exploration_sql.FACTOR_MEAN_DELAY,
        "box_stats": exploration_sql.DELAY_BOX_STATS,
        "rank_tests": exploration_sql.CALENDAR_RANK_TESTS,
    }.items():
        assert_matches_sql(spark.read.parquet(str(tmp_path / name)), sql, sample_dir)
