"""Queries that run a streaming job over all available input and return its stored results.

Rerunning a query with the same ``output`` resumes from its checkpoint and processes only new files.
"""

from pyspark.sql import DataFrame, SparkSession

from offblock.queries.common import resolve_output_path, train_and_save_scoring_model
from offblock.schema import TABLES
from offblock.sources.tables import read_table, read_tables, table_path
from offblock.streaming.forecasts import TakeoffOutcomes, TakeoffScoring
from offblock.streaming.intake import CsvIntake, LatestReports, ReportEncoding
from offblock.streaming.monitoring import BaselineErrors, DailyDelays
from offblock.streaming.runtime import read_stream


def stream_ingest_csv(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Parse incoming CSV lines into a typed table and return ingestion statistics per file."""
    job = CsvIntake(
        spark,
        resolve_output_path(spark, output, "csv_intake"),
        read_table(spark, data_dir, "upload_files"),
    )
    return job.catch_up(_read_table_stream(spark, data_dir, "upload_lines"))


def stream_encode_reports(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Enrich and encode incoming reports, and return both the encoded and the quarantined rows."""
    lookups = read_tables(spark, data_dir, "planes", "label_maps")
    job = ReportEncoding(
        spark, resolve_output_path(spark, output, "report_encoding"), *lookups
    )
    return job.catch_up(_read_table_stream(spark, data_dir, "flight_reports"))


def stream_latest_reports(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert takeoff, landing and correction reports, keeping the latest record for each flight."""
    job = LatestReports(spark, resolve_output_path(spark, output, "latest_reports"))
    return job.catch_up(_read_table_stream(spark, data_dir, "flight_reports")).select(
        *(
            "flight_id",
            "report_id",
            "kind",
            "reported_at",
            "uniquecarrier",
            "origin",
            "dest",
        ),
        *("depdelay", "arrdelay", "cancelled", "diverted"),
    )


def stream_error_metrics(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally update per-carrier baseline error metrics from landing reports."""
    job = BaselineErrors(spark, resolve_output_path(spark, output, "baseline_errors"))
    return job.catch_up(_read_table_stream(spark, data_dir, "flight_reports"))


def stream_daily_delay(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Aggregate daily mean delay and counts of flights, cancellations and extreme delays by event time."""
    job = DailyDelays(spark, resolve_output_path(spark, output, "daily_delays"))
    return job.catch_up(_read_table_stream(spark, data_dir, "flight_reports"))


def stream_takeoff_outcomes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Join each baseline prediction made at takeoff to the subsequent landing report and compute its error."""
    job = TakeoffOutcomes(spark, resolve_output_path(spark, output, "takeoff_outcomes"))
    return job.catch_up(_read_table_stream(spark, data_dir, "flight_reports"))


def stream_score_takeoffs(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train and save a gradient-boosted tree model, then use it to score incoming takeoff reports."""
    planes = read_table(spark, data_dir, "planes")
    model_path = train_and_save_scoring_model(spark, data_dir, output)
    job = TakeoffScoring(
        spark, resolve_output_path(spark, output, "takeoff_scoring"), planes, model_path
    )
    return job.catch_up(_read_table_stream(spark, data_dir, "flight_reports"))


def _read_table_stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_stream(spark, table_path(data_dir, name), TABLES[name])
