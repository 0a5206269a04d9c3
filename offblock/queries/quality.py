"""Data quality queries: profile missing data and audit the effects of cleaning, joining and encoding."""

from pyspark.sql import DataFrame, SparkSession

from offblock.operators import audits, cleaning, planes, profiling, routes
from offblock.operators.derived import with_route
from offblock.schema import MEASURE_COLUMNS, RECORD_COLUMNS
from offblock.sources.tables import read_table, read_tables

_FLIGHT_IDENTITY = (
    "flight_id",
    "year",
    "month",
    "dayofmonth",
    "uniquecarrier",
    "flightnum",
    "origin",
    "dest",
)


def preview_flights(spark: SparkSession, data_dir: str, count: int = 5) -> DataFrame:
    """Return the first ``count`` flights by ``flight_id``, excluding columns known only after landing."""
    flights_df = cleaning.drop_landing_columns(read_table(spark, data_dir, "flights"))
    return cleaning.limit_by_key(flights_df, "flight_id", count)


def missing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage of missing values per column and year for operated flights."""
    return profiling.missing_profile(
        _read_operated_flights(spark, data_dir), RECORD_COLUMNS, ["year"]
    )


def find_uninformative_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find columns that are all-null or constant within a year. ``informative_flights`` drops these columns."""
    return profiling.detect_uninformative_columns(
        _read_operated_flights(spark, data_dir), RECORD_COLUMNS, ["year"]
    )


def informative_flights(
    spark: SparkSession, data_dir: str, year: int | None
) -> DataFrame:
    """Return operated flights for ``year``, dropping columns that are all-null or constant in that year."""
    flights_df = _read_operated_flights(spark, data_dir)
    return profiling.drop_uninformative_columns(
        flights_df.filter(flights_df["year"].eqNullSafe(year)), RECORD_COLUMNS
    )


def approx_describe_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute count, mean, stddev, min, max and approximate quartiles for the label and numeric predictors."""
    return profiling.describe_columns(
        _read_operated_flights(spark, data_dir), MEASURE_COLUMNS
    )


def approx_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of each categorical column per year, to size dictionaries and tree bins."""
    flights_df = with_route(read_table(spark, data_dir, "flights"))
    counts_df = profiling.estimate_cardinality(
        flights_df, ["uniquecarrier", "origin", "dest", "tailnum", "route"], ["year"]
    )
    return counts_df.withColumnRenamed("column_name", "category")


def missing_distance_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find routes with null distances and count the values available for imputation in each direction."""
    return routes.find_routes_missing_distance(_read_operated_flights(spark, data_dir))


def missing_distance_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return operated flights with a null distance."""
    flights_df = cleaning.filter_missing(
        _read_operated_flights(spark, data_dir), "distance"
    )
    return flights_df.select(*_FLIGHT_IDENTITY, "crselapsedtime", "arrdelay")


def impute_route_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing distances for operated flights from the same route, falling back to the reverse route."""
    imputed_df = routes.impute_distance(_read_operated_flights(spark, data_dir))
    return imputed_df.select(
        "flight_id", "origin", "dest", "distance", "distance_source"
    )


def route_flights(
    spark: SparkSession, data_dir: str, route: cleaning.Route = ("QHB", "ZEL")
) -> DataFrame:
    """Return operated flights for the given (origin, destination) pair."""
    flights_df = cleaning.filter_by_route(
        _read_operated_flights(spark, data_dir), route
    )
    return flights_df.select(
        *_FLIGHT_IDENTITY, "crsdeptime", "distance", "depdelay", "arrdelay"
    )


def plane_join_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tail numbers whose flights are dropped or duplicated by the join to the aircraft registry."""
    return planes.find_join_key_issues(
        *read_tables(spark, data_dir, "flights", "planes")
    )


def training_row_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the flights remaining per year after each cleaning step that builds the training table."""
    return audits.compute_training_funnel(
        *read_tables(spark, data_dir, "flights", "planes")
    )


def zero_fill_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of zero-filled training values per numeric feature and the effect on its mean."""
    return audits.measure_zero_fill_effect(
        *read_tables(spark, data_dir, "flights", "planes")
    )


def unseen_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find carriers, origins and plane models in new reports that are missing from the existing dictionaries."""
    return audits.find_unseen_labels(
        *read_tables(spark, data_dir, "flight_reports", "planes", "label_maps")
    )


def scoring_row_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records that scoring with the existing dictionaries would drop, by dataset and reason."""
    return audits.count_scoring_exclusions(
        *read_tables(spark, data_dir, "flight_reports", "planes", "label_maps")
    )


def _read_operated_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.filter_operated(read_table(spark, data_dir, "flights"))
