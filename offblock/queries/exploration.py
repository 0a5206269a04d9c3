"""Exploratory queries on the distribution of arrival delay and the factors associated with it."""

from pyspark.sql import DataFrame, SparkSession

from offblock.jobs.explore import explore
from offblock.operators import breakdowns, delay_study
from offblock.operators.planes import build_model_rows
from offblock.operators.rank_tests import kruskal_wallis
from offblock.queries.common import resolve_output_path
from offblock.schema import CATEGORY_INPUTS, LABEL
from offblock.sources.tables import read_table, read_tables, table_path


def exploration_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the full exploratory analysis, write its tables and return the key findings."""
    return explore(
        spark,
        table_path(data_dir, "flights"),
        resolve_output_path(spark, output, "report"),
    )


def calendar_count_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count flights by month, day of month and weekday, flagging counts over one standard deviation from the mean."""
    return breakdowns.compute_count_bands(read_table(spark, data_dir, "flights"))


def describe_arrival_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact arrival delay statistics, including quartiles, before and after trimming outliers."""
    return delay_study.delay_summary(_read_observations(spark, data_dir))


def extreme_delay_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the yearly count of flights outside the delay bounds and the share above the upper bound."""
    return delay_study.compute_outlier_share(
        _read_observations(spark, data_dir), "year"
    )


def segment_mean_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean arrival delay for each combination of weekend flag, season and day part."""
    return delay_study.segment_means(_read_observations(spark, data_dir))


def factor_mean_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean arrival delay grouped separately by weekend flag, season and each day-part flag."""
    return delay_study.factor_means(_read_observations(spark, data_dir))


def delay_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact quartiles, whiskers and outlier counts of arrival delay by month and by weekday."""
    return delay_study.compute_calendar_box_stats(_read_observations(spark, data_dir))


def delay_density_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the smoothed density of arrival delay at 100 points, before and after trimming outliers."""
    return delay_study.compute_density_curves(_read_observations(spark, data_dir))


def calendar_rank_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether arrival delay differs by month and by weekday."""
    return delay_study.run_calendar_rank_tests(_read_observations(spark, data_dir))


def category_rank_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether arrival delay in the training data differs by origin, carrier, plane model and engine type."""
    model_df = build_model_rows(*read_tables(spark, data_dir, "flights", "planes"))
    return kruskal_wallis(model_df, [*CATEGORY_INPUTS, "planeenginetype"], LABEL)


def carrier_mean_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean arrival delay per carrier for completed flights with a known aircraft."""
    return breakdowns.summarize_by_carrier(
        *read_tables(spark, data_dir, "flights", "planes")
    )


def route_delay_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact arrival delay statistics, including quartiles, for each directed route."""
    return breakdowns.summarize_by_route(read_table(spark, data_dir, "flights"))


def approx_origin_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return arrival delay quartiles in whole minutes for each origin and month, including hub airports."""
    return breakdowns.summarize_by_origin_and_month(
        read_table(spark, data_dir, "flights")
    )


def haul_delay_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize duration, speed and arrival delay for short-, medium- and long-haul flights by day part."""
    return breakdowns.summarize_by_haul(read_table(spark, data_dir, "flights"))


def plane_age_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize arrival and departure delay by aircraft age and engine type."""
    return breakdowns.summarize_by_plane_age(
        *read_tables(spark, data_dir, "flights", "planes")
    )


def holiday_delay_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare arrival delay on holidays with non-holidays in the same month."""
    return breakdowns.measure_holiday_effect(
        *read_tables(spark, data_dir, "flights", "holidays")
    )


def _read_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    return delay_study.build_observations(read_table(spark, data_dir, "flights"))
