"""Join flights to the aircraft registry."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, isnull, try_subtract, when

from offblock.operators.cleaning import all_not_null, filter_for_training
from offblock.plans.lookups import join_lookup


def filter_usable_planes(planes: DataFrame) -> DataFrame:
    """Drop registry entries containing nulls and parse ``plane_year``, which is null unless it has four digits."""
    year = col("planeyear")
    return planes.dropna().select(
        "plane_id",
        "tailnum",
        "planemodel",
        "planeenginetype",
        when(year.rlike(r"^[0-9]{4}\z"), year.cast("int")).alias("plane_year"),
    )


def with_planes(flights: DataFrame, planes: DataFrame, how: str = "inner") -> DataFrame:
    """Join flights to usable registry entries on tail number and add ``plane_age``.

    Duplicate tail numbers produce one row per entry. Unmatched flights are dropped unless
    ``how`` is ``left``. The age is not validated.
    """
    joined = join_lookup(flights, filter_usable_planes(planes), "tailnum", how)
    return joined.withColumn("plane_age", try_subtract("year", "plane_year"))


def build_model_rows(flights: DataFrame, planes: DataFrame) -> DataFrame:
    """Build training rows by joining each eligible flight to every usable registry entry for its aircraft."""
    return with_planes(filter_for_training(flights), planes)


def find_join_key_issues(flights: DataFrame, planes: DataFrame) -> DataFrame:
    """Return tail numbers that do not match exactly one usable registry entry, with the reason.

    Both sides are aggregated by tail number before the join to avoid skew: a placeholder shared by
    a third of all flights is reduced to one row.
    """
    flight_counts = flights.groupBy("tailnum").agg(count("*").alias("n_flights"))
    registry_counts = planes.groupBy("tailnum").agg(
        count("*").alias("n_entries"),
        count_if(all_not_null(planes.columns)).alias("n_complete"),
    )
    problem = (
        when(isnull("tailnum"), "no_tailnum")
        .when(col("n_entries") == 0, "not_listed")
        .when(col("n_complete") == 0, "incomplete")
        .otherwise("repeated")
    )
    return (
        join_lookup(flight_counts, registry_counts, "tailnum", "left")
        .fillna(0, ["n_entries", "n_complete"])
        .filter(col("n_complete") != 1)
        .select(
            "tailnum", problem.alias("problem"), "n_flights", "n_entries", "n_complete"
        )
    )
