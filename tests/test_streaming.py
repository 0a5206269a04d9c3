"""Test streaming jobs with out-of-order input across several micro-batches, a restart and a batch replay."""

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from offblock.models.delay_model import DelayModel
from offblock.models.scoring import predict_scorable
from offblock.queries import ingestion_sql, streams_sql
from offblock.schema import TABLES
from offblock.sources.tables import read_table, read_tables, table_path
from offblock.streaming.forecasts import TakeoffOutcomes, TakeoffScoring
from offblock.streaming.intake import CsvIntake, LatestReports, ReportEncoding
from offblock.streaming.monitoring import BaselineErrors, DailyDelays
from offblock.streaming.runtime import read_stream
from tests.builders import to_arrow_table, report, write_tables
from tests.comparison import assert_matches_sql, assert_same_rows


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture
def deliver(spark, tmp_path, configure):
    """Stream a table to a job as three shuffled files, deleting the second batch's commit to force a replay."""
    configure({"spark.sql.shuffle.partitions": 2})

    def run_with_replay(job, data_dir, table_name="flight_reports"):
        table = pq.read_table(Path(data_dir, f"{table_name}.parquet"))
        shuffled_indices = random.Random(3).sample(
            range(table.num_rows), table.num_rows
        )
        input_dir = tmp_path / "inbox"
        input_dir.mkdir()

        def write_and_process(*batch_ids):
            for batch_id in batch_ids:
                pq.write_table(
                    table.take(shuffled_indices[batch_id::3]),
                    input_dir / f"{batch_id}.parquet",
                )
            return job.catch_up(
                read_stream(
                    spark, str(input_dir), TABLES[table_name], files_per_batch=1
                )
            )

        write_and_process(0, 1)
        commits_dir = Path(job.output, "checkpoint", "commits")
        for commit_file in [commits_dir / "1", *commits_dir.glob("*1.crc*")]:
            commit_file.unlink()
        return write_and_process(2)

    return run_with_replay


def test_csv_ingestion(spark, awkward_dir, output, deliver):
    job = CsvIntake(spark, output, read_table(spark, awkward_dir, "upload_files"))
    assert_matches_sql(
        deliver(job, awkward_dir, "upload_lines"),
        streams_sql.STREAM_INGEST_CSV,
        awkward_dir,
    )
    assert_matches_sql(job.rows.read(), ingestion_sql.INGEST_CSV_FILES, awkward_dir)


def test_report_encoding(spark, awkward_dir, output, deliver):
    job = ReportEncoding(
        spark, output, *read_tables(spark, awkward_dir, "planes", "label_maps")
    )
    assert_matches_sql(
        deliver(job, awkward_dir), streams_sql.STREAM_ENCODE_REPORTS, awkward_dir
    )
    assert {row.status for row in job.encoded.read().collect()} == {"ok"}
    assert {row.status for row in job.quarantine.read().collect()} == {
        "unknown_plane",
        "unseen_label",
    }


def test_latest_reports(spark, awkward_dir, output, deliver):
    latest_df = deliver(LatestReports(spark, output), awkward_dir).select(
        "flight_id", "report_id", "arrdelay"
    )
    expected_sql = f"SELECT flight_id, report_id, arrdelay FROM ({streams_sql.STREAM_LATEST_REPORTS})"
    assert_matches_sql(latest_df, expected_sql, awkward_dir)


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        pytest.param(
            BaselineErrors, streams_sql.STREAM_ERROR_METRICS, id="baseline_errors"
        ),
        pytest.param(DailyDelays, streams_sql.STREAM_DAILY_DELAY, id="daily_delays"),
        pytest.param(
            TakeoffOutcomes, streams_sql.STREAM_TAKEOFF_OUTCOMES, id="takeoff_outcomes"
        ),
    ],
)
def test_stateful_jobs(spark, awkward_dir, output, deliver, job, sql):
    assert_matches_sql(deliver(job(spark, output), awkward_dir), sql, awkward_dir)


def test_takeoff_scoring_equals_batch_scoring(
    spark, sample_dir, model_path, output, deliver
):
    reports, planes = read_tables(spark, sample_dir, "flight_reports", "planes")
    streamed_df = deliver(TakeoffScoring(spark, output, planes, model_path), sample_dir)
    takeoffs = reports.filter(col("kind") == "takeoff").distinct()
    batch_df = predict_scorable(takeoffs, planes, DelayModel.load(spark, model_path))
    assert not streamed_df.isEmpty()
    assert_same_rows(
        streamed_df,
        batch_df.withColumn("depdelay", col("depdelay").cast("int")).select(
            *streamed_df.columns
        ),
    )


def test_running_job_processes_new_files_and_preserves_session_conf(
    spark, tmp_path, output
):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    job = LatestReports(spark, output)
    original_conf = spark.conf.getAll
    query = job.start(
        read_stream(spark, str(input_dir), TABLES["flight_reports"]),
        interval="100 milliseconds",
    )
    try:
        assert spark.conf.getAll == original_conf
        assert job.read().isEmpty()
        pq.write_table(
            to_arrow_table("flight_reports", [report(1, 7, "takeoff")]),
            input_dir / ".arriving",
        )
        (input_dir / ".arriving").rename(input_dir / "first.parquet")
        query.processAllAvailable()
        assert job.read().select("flight_id", "kind").collect() == [(7, "takeoff")]
    finally:
        query.stop()


def test_duplicate_burst_is_reduced_before_stateful_deduplication(
    spark, tmp_path, output
):
    pq.write_table(
        to_arrow_table("flight_reports", [report(1, 7, "final")] * 30_000),
        tmp_path / "flood.parquet",
    )
    job = DailyDelays(spark, output)
    query = job.start(
        read_stream(spark, str(tmp_path / "flood.parquet"), TABLES["flight_reports"])
    )
    query.awaitTermination()

    [dedupe_operator] = [
        state
        for state in query.lastProgress.stateOperators
        if state.operatorName == "dedupe"
    ]
    assert dedupe_operator.customMetrics["numDroppedDuplicateRows"] < 10
    assert job.read().first().n_reports == 1


def test_salted_join_distributes_skewed_flight_across_tasks(spark, tmp_path, output):
    reports = [
        report(n, 7, "takeoff" if n % 2 else "final", hours=n % 5 / 10, depdelay=n)
        for n in range(300)
    ]
    reports += [report(900, 8, "takeoff"), report(901, 8, "final")]
    data_dir = write_tables(tmp_path / "in", flight_reports=reports)
    stream = read_stream(
        spark, table_path(data_dir, "flight_reports"), TABLES["flight_reports"]
    )

    pairs_df = TakeoffOutcomes(spark, output, rows_per_salt=20).catch_up(stream)

    assert_matches_sql(pairs_df, streams_sql.STREAM_TAKEOFF_OUTCOMES, data_dir)
    rows_per_task = [
        row["count"]
        for row in pairs_df.groupBy("_metadata.file_name").count().collect()
    ]
    assert max(rows_per_task) < 0.3 * sum(rows_per_task)
