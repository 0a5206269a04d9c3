"""Flight counts and delay statistics by calendar dimension, carrier, airport, haul, aircraft and holiday."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count_distinct,
    isnotnull,
    sqrt,
    try_divide,
    when,
)

from offblock.functions.aggregates import sum_or_zero
from offblock.operators import histograms
from offblock.operators.cleaning import (
    all_not_null,
    filter_for_analysis,
    filter_completed,
    in_model_range,
    filter_labelled,
    filter_for_training,
)
from offblock.operators.delay_study import DELAY_STAT_ALIASES
from offblock.operators.derived import (
    with_day_part,
    with_durations,
    with_holidays,
    with_route,
)
from offblock.operators.planes import with_planes
from offblock.operators.reshaping import unpivot_levels
from offblock.schema import CLOCK_COLUMNS, LABEL

CALENDAR_DIMENSIONS = ("month", "dayofmonth", "dayofweek")


def compute_count_bands(
    flights: DataFrame, dimensions: Sequence[str] = CALENDAR_DIMENSIONS
) -> DataFrame:
    """Count labelled flights per dimension level and compare to a band of one standard deviation around the mean.

    A count outside its dimension's band suggests uneven coverage. Results are sorted by dimension and level.
    """
    return compute_bands_from_counts(
        filter_labelled(flights)
        .groupBy(*dimensions)
        .agg(F.count("*").alias("n_flights")),
        dimensions,
    )


def compute_bands_from_counts(
    grouped_counts: DataFrame, dimensions: Sequence[str] = CALENDAR_DIMENSIONS
) -> DataFrame:
    """Like ``compute_count_bands``, but use pre-aggregated ``n_flights`` for each combination of levels."""
    levels_df = unpivot_levels(grouped_counts, dimensions, "dimension")
    counts_df = levels_df.groupBy("dimension", "level").agg(
        sum_or_zero(col("n_flights")).alias("n_flights")
    )

    # Use exact arithmetic because a count can fall exactly on the band boundary; with two levels, both always do.
    count = col("n_flights").cast("decimal(38,0)")
    dimension_stats_df = counts_df.groupBy("dimension").agg(
        F.count("*").alias("n_levels"),
        F.sum(count).alias("total"),
        (F.sum(count * count) * F.count("*") - F.sum(count) * F.sum(count)).alias(
            "scatter"
        ),
    )
    mean = col("total").cast("double") / col("n_levels")
    stddev = sqrt("scatter") / col("n_levels")
    scaled_deviation = count * col("n_levels") - col("total")
    return (
        counts_df.join(broadcast(dimension_stats_df), "dimension")
        .select(
            *counts_df.columns,
            mean.alias("mean_count"),
            stddev.alias("stddev_count"),
            (mean - stddev).alias("band_low"),
            (mean + stddev).alias("band_high"),
            (scaled_deviation * scaled_deviation > col("scatter")).alias(
                "outside_band"
            ),
        )
        .orderBy("dimension", "level")
    )


def summarize_by_carrier(flights: DataFrame, planes: DataFrame) -> DataFrame:
    """Compute the mean delay per carrier for completed flights with a known aircraft."""
    joined_df = with_planes(filter_completed(flights).filter(in_model_range()), planes)
    return joined_df.groupBy("uniquecarrier").agg(
        F.count("*").alias("n_flights"), avg(LABEL).alias("mean_delay")
    )


def summarize_by_route(flights: DataFrame) -> DataFrame:
    """Compute the delay count, mean, standard deviation, min, max and interpolated quartiles per directed route."""
    return _summarize_delay_distribution(
        with_route(flights.filter(all_not_null(["origin", "dest"]))), ["route"]
    )


def summarize_by_origin_and_month(flights: DataFrame) -> DataFrame:
    """Compute discrete delay quartiles (observed whole-minute values) per origin and month."""
    keys = ["origin", "month"]
    summary_df = _summarize_delay_distribution(flights, keys, interpolate=False)
    return summary_df.select(*keys, "n_flights", "q1", "median_delay", "q3")


def summarize_by_haul(flights: DataFrame) -> DataFrame:
    """Compute mean duration, delay and speed per haul and day part for flights with no null ``CLOCK_COLUMNS``."""
    enriched_df = with_day_part(
        with_durations(filter_for_analysis(flights).filter(all_not_null(CLOCK_COLUMNS)))
    )
    return enriched_df.groupBy("haul", "day_part").agg(
        F.count("*").alias("n_flights"),
        avg("flight_duration").alias("mean_duration"),
        avg(LABEL).alias("mean_delay"),
        avg("flight_speed").alias("mean_speed"),
    )


def summarize_by_plane_age(flights: DataFrame, planes: DataFrame) -> DataFrame:
    """Compute mean arrival and departure delays per engine type and aircraft age, including unknown ages."""
    aircraft_totals_df = (
        filter_for_training(flights)
        .groupBy("tailnum", "year")
        .agg(
            F.count("*").alias("n_flights"),
            F.sum(LABEL).alias("arrival_minutes"),
            F.count("depdelay").alias("n_departures"),
            F.sum("depdelay").alias("departure_minutes"),
        )
    )
    return (
        with_planes(aircraft_totals_df, planes)
        .groupBy("planeenginetype", "plane_age")
        .agg(
            F.sum("n_flights").alias("n_flights"),
            count_distinct("tailnum").alias("n_planes"),
            (F.sum("arrival_minutes") / F.sum("n_flights")).alias("mean_delay"),
            try_divide(F.sum("departure_minutes"), F.sum("n_departures")).alias(
                "mean_depdelay"
            ),
        )
    )


def measure_holiday_effect(flights: DataFrame, holidays: DataFrame) -> DataFrame:
    """Compare the mean delay on holidays and non-holidays within each month.

    Flights are pre-aggregated by day, so dates are built and looked up once per day instead of once per flight.
    """
    daily_totals_df = (
        filter_for_analysis(flights)
        .groupBy("year", "month", "dayofmonth")
        .agg(F.count("*").alias("n_flights"), F.sum(LABEL).alias("minutes"))
    )

    def conditional_sum(column: str, is_holiday: int) -> Column:
        condition = isnotnull("flight_date") & (col("is_holiday") == is_holiday)
        return sum_or_zero(when(condition, col(column)))

    def mean_delay(is_holiday: int) -> Column:
        return try_divide(
            conditional_sum("minutes", is_holiday),
            conditional_sum("n_flights", is_holiday),
        )

    return (
        with_holidays(daily_totals_df, holidays)
        .groupBy("year", "month")
        .agg(
            conditional_sum("n_flights", 1).alias("n_holiday"),
            conditional_sum("n_flights", 0).alias("n_ordinary"),
            mean_delay(1).alias("mean_holiday_delay"),
            mean_delay(0).alias("mean_ordinary_delay"),
        )
        .filter(col("n_holiday") + col("n_ordinary") > 0)
        .withColumn(
            "difference", col("mean_holiday_delay") - col("mean_ordinary_delay")
        )
    )


def _summarize_delay_distribution(
    flights: DataFrame, keys: Sequence[str], interpolate: bool = True
) -> DataFrame:
    """Compute delay statistics per group from a histogram.

    Trimmed delays have at most 421 distinct values, so histogram size is bounded even for skewed keys.
    """
    histogram_df = histograms.build_histogram(filter_for_analysis(flights), keys, LABEL)
    summary_df = histograms.summarize_histogram(
        histograms.with_cumulative_counts(histogram_df, keys, bounded=True),
        keys,
        interpolate,
    )
    return summary_df.withColumnsRenamed(DELAY_STAT_ALIASES)
