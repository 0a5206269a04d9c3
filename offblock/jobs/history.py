"""Incrementally upsert final reports and corrections into the flight history.

The history is a plain Parquet table, range-partitioned by ``flight_id``. Each run rewrites only the
partitions with changed records. They are staged in ``pending`` before being copied into the table, so
the next run can complete an interrupted commit.
"""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr
from pyspark.sql.types import LongType, StructField, StructType

from offblock.operators.merging import (
    initialize_history,
    find_changed_records,
    iter_merged_slices,
    get_latest_reports,
)
from offblock.plans.writing import lean_partitioned_writes
from offblock.schema import FLIGHT_HISTORY
from offblock.sources import files
from offblock.sources.tables import read_flights, read_reports

FLIGHTS_PER_RANGE = 1_000_000

_MAX_RANGES = 20_000
_STORED_SCHEMA = StructType([*FLIGHT_HISTORY, StructField("id_range", LongType())])


def update_history(
    spark: SparkSession,
    flights_path: str,
    reports_path: str,
    history_path: str,
    flights_per_range: int = FLIGHTS_PER_RANGE,
) -> DataFrame:
    """Upsert the reports into the history at ``history_path`` and return the stored table.

    The first run bootstraps from the flights and sets the partition range width. Later runs update the
    stored history, skipping the write if nothing changed. An interrupted run is safe to retry.
    """
    table_path = files.join_path(history_path, "flights")
    staging_path = files.join_path(history_path, "pending")
    with lean_partitioned_writes(spark):
        latest_reports = get_latest_reports(read_reports(spark, reports_path))
        manifest = files.read_manifest_if_committed(spark, history_path)
        if manifest is None:
            history = initialize_history(read_flights(spark, flights_path))
            with files.publishing(spark, history_path) as manifest:
                manifest["range_width"] = _compute_range_width(
                    history, latest_reports, flights_per_range
                )
                _write_merged(
                    history,
                    find_changed_records(history, latest_reports),
                    table_path,
                    manifest["range_width"],
                )
        else:
            _commit_pending_partitions(spark, staging_path, table_path)
            _stage_pending_partitions(
                _read(spark, table_path),
                latest_reports,
                staging_path,
                manifest["range_width"],
            )
            _commit_pending_partitions(spark, staging_path, table_path)
    return _read(spark, table_path).drop("id_range")


def _stage_pending_partitions(
    history: DataFrame, latest_reports: DataFrame, staging_path: str, width: int
) -> None:
    def collect_id_ranges(df: DataFrame) -> list[int]:
        return [row[0] for row in df.select(_id_range(width)).distinct().collect()]

    changes = find_changed_records(
        history.filter(col("id_range").isin(collect_id_ranges(latest_reports))),
        latest_reports,
    )
    if changed_ranges := collect_id_ranges(changes):
        with files.publishing(history.sparkSession, staging_path) as manifest:
            _write_merged(
                history.filter(col("id_range").isin(changed_ranges)).drop("id_range"),
                changes,
                staging_path,
                width,
            )
            manifest["ranges"] = changed_ranges


def _commit_pending_partitions(
    spark: SparkSession, staging_path: str, table_path: str
) -> None:
    if files.read_manifest_if_committed(spark, staging_path):
        writer = _read(spark, staging_path).write.option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.parquet(table_path, mode="overwrite", partitionBy="id_range")
        files.withdraw(spark, staging_path)


def _write_merged(
    history: DataFrame, changes: DataFrame, folder: str, width: int
) -> None:
    for index, slice_df in enumerate(iter_merged_slices(history, changes)):
        writer = slice_df.withColumn("id_range", _id_range(width)).write.option(
            "partitionOverwriteMode", "static"
        )
        writer.parquet(
            folder, mode="append" if index else "overwrite", partitionBy="id_range"
        )


def _compute_range_width(
    history: DataFrame, latest_reports: DataFrame, flights_per_range: int
) -> int:
    """Compute the partition range width from the density of flight ids, which may be sparse."""
    ids = history.select("flight_id").union(latest_reports.select("flight_id"))
    count, min_id, max_id = ids.agg(
        F.count("*"), F.min("flight_id"), F.max("flight_id")
    ).first()
    n_ranges = min(math.ceil(count / flights_per_range), _MAX_RANGES)
    return min(
        max(flights_per_range, (max_id - min_id) // n_ranges if count else 0), 2**62
    )


def _id_range(width: int) -> Column:
    return expr(f"flight_id div {width}L")


def _read(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(_STORED_SCHEMA).parquet(folder)
