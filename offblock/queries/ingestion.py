"""Ingestion queries: validate and parse uploaded CSV files, and upsert reports into the flight history."""

from pyspark.sql import DataFrame, SparkSession

from offblock.jobs.history import update_history
from offblock.operators import csv_checks, csv_lines
from offblock.queries.common import resolve_output_path
from offblock.sources.tables import table_path
from offblock.sources.uploads import read_upload_tables


def validate_input_files(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Check that each upload is readable, is non-empty and has the columns required for scoring.

    With ``strict``, a failed check raises an error that names the file and the check.
    """
    validation_df = csv_checks.validate_files(*read_upload_tables(spark, data_dir))
    if strict:
        csv_checks.require_valid(validation_df)
    return validation_df


def ingest_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each uploaded data line into a typed flight record, mapping fields by its file's header.

    Use ``offblock.sources.uploads.read_flight_files`` to do the same from CSV file paths.
    """
    return csv_lines.parse_typed_rows(*read_upload_tables(spark, data_dir))


def infer_csv_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each upload's column types, with and without null marker handling."""
    return csv_checks.infer_column_types(*read_upload_tables(spark, data_dir))


def csv_cast_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values and cast failures separately, per upload and numeric model column."""
    return csv_checks.count_cast_failures(*read_upload_tables(spark, data_dir))


def upsert_flight_reports(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert final reports and corrections into the history, and return each stored flight with its merge action."""
    source_paths = table_path(data_dir, "flights"), table_path(
        data_dir, "flight_reports"
    )
    return update_history(
        spark, *source_paths, resolve_output_path(spark, output, "history")
    ).select(
        *(
            "flight_id",
            "report_id",
            "merge_action",
            "year",
            "month",
            "dayofmonth",
            "uniquecarrier",
            "tailnum",
        ),
        *("origin", "dest", "depdelay", "arrdelay", "cancelled", "diverted"),
    )
