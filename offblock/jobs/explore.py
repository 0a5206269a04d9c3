"""Exploratory analysis of arrival delays, written as a directory of small Parquet tables."""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, min_by, struct

from offblock.operators import delay_study
from offblock.operators.breakdowns import compute_bands_from_counts
from offblock.operators.cleaning import filter_operated
from offblock.operators.profiling import missing_profile
from offblock.operators.routes import find_routes_missing_distance
from offblock.plans.concurrency import map_concurrently
from offblock.schema import RECORD_COLUMNS
from offblock.sources import files
from offblock.sources.tables import read_flights


def explore(spark: SparkSession, flights_path: str, report_path: str) -> DataFrame:
    """Overwrite the analysis tables in ``report_path`` and return a single-row summary of key findings.

    All delay and calendar tables are derived from a single scan. The two missing-value tables each read
    only the columns they need.
    """
    flights = read_flights(spark, flights_path)
    delay_counts, date_counts, total_count = delay_study.compute_flight_counts(flights)
    builders: dict[str, Callable[[], DataFrame]] = {
        "missing_profile": lambda: missing_profile(
            filter_operated(flights), RECORD_COLUMNS, ["year"]
        ),
        "missing_distance_routes": lambda: find_routes_missing_distance(
            filter_operated(flights)
        ),
        "calendar_counts": lambda: compute_bands_from_counts(date_counts),
        "delay_summary": lambda: delay_study.delay_summary(delay_counts),
        "delay_density": lambda: delay_study.compute_density_curves(delay_counts),
        "extreme_delays": lambda: delay_study.compute_outlier_share(delay_counts),
        "segment_means": lambda: delay_study.segment_means(delay_counts),
        "factor_means": lambda: delay_study.factor_means(delay_counts),
        "box_stats": lambda: delay_study.compute_calendar_box_stats(delay_counts),
        "rank_tests": lambda: delay_study.run_calendar_rank_tests(delay_counts),
    }

    def write_table(name: str, df: DataFrame) -> DataFrame:
        path = files.join_path(report_path, name)
        df.write.parquet(path, mode="overwrite")
        return spark.read.schema(df.schema).parquet(path)

    tables = dict(
        zip(
            builders,
            map_concurrently(
                spark, lambda name: write_table(name, builders[name]()), builders
            ),
        )
    )
    return write_table(
        "findings", _summarize_findings(total_count, delay_counts, tables)
    )


def _summarize_findings(
    total_count: DataFrame, delay_counts: DataFrame, tables: dict[str, DataFrame]
) -> DataFrame:
    """Union the findings, each a DataFrame with at most one row, and aggregate them into a single row."""
    trimmed = tables["delay_summary"].filter(col("stage") == "trimmed")

    def find_most_delayed(segment: str) -> DataFrame:
        most_delayed = min_by(segment, struct(-col("mean_delay"), segment))
        return delay_study.compute_mean_delay_by(delay_counts, segment).agg(
            most_delayed.alias(f"worst_{segment}")
        )

    def get_h_statistic(factor: str) -> DataFrame:
        return (
            tables["rank_tests"]
            .filter(col("factor") == factor)
            .select(col("h").alias(f"h_{factor}"))
        )

    findings = [
        total_count,
        trimmed.select(col("n_flights").alias("n_analysed")),
        tables["extreme_delays"].select(col("pct_above").alias("pct_above_300")),
        trimmed.select("mean_delay", "median_delay"),
        *map(find_most_delayed, ("season", "day_part")),
        *map(get_h_statistic, delay_study.CALENDAR_FACTORS),
    ]
    combined = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), findings
    )
    return combined.agg(*(F.max(name).alias(name) for name in combined.columns))
