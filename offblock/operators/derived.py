"""Derive feature columns from a flight's date, clock times and airports."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, lit
from pyspark.sql.types import FloatType, ShortType

from offblock.functions import calendar, clock, schedule
from offblock.operators import dictionaries
from offblock.operators.cleaning import (
    Route,
    filter_for_analysis,
    cast_columns,
    drop_landing_columns,
    exclude_routes,
)
from offblock.plans.lookups import join_lookup

CODED_CATEGORIES = ("uniquecarrier", "origin", "dest", "season", "route")

# Constant within a year of operated flights, or not recorded at all in the early years.
_EXCLUDED_COLUMNS = ("year", "tailnum", "taxiout", "cancelled", "cancellationcode")

_CLOCK_MINUTES = {
    "deptime": "dep_minutes",
    "crsdeptime": "crs_dep_minutes",
    "crsarrtime": "crs_arr_minutes",
}

_NARROW_TYPES = {
    **dict.fromkeys(
        ("month", "dayofmonth", "dayofweek", "flightnum", "crselapsedtime"), ShortType()
    ),
    **dict.fromkeys(("arrdelay", "depdelay", "distance"), FloatType()),
}


def with_clock_minutes(flights: DataFrame) -> DataFrame:
    """Add ``dep_minutes``, ``crs_dep_minutes`` and ``crs_arr_minutes`` as minutes since midnight."""
    return flights.withColumns(
        {
            new: clock.minutes_since_midnight(col(old))
            for old, new in _CLOCK_MINUTES.items()
        }
    )


def with_route(flights: DataFrame) -> DataFrame:
    return flights.withColumn("route", schedule.route(col("origin"), col("dest")))


def with_day_part(flights: DataFrame) -> DataFrame:
    """Add ``day_part`` based on the actual departure time."""
    df = flights.withColumn("day_part", clock.minutes_since_midnight(col("deptime")))
    return df.withColumn("day_part", calendar.day_part(col("day_part")))


def with_weekend_and_season(flights: DataFrame) -> DataFrame:
    return flights.withColumns(
        {
            "is_weekend": calendar.is_weekend(col("dayofweek")),
            "season": calendar.season(col("month")),
        }
    )


def with_holidays(flights: DataFrame, holidays: DataFrame) -> DataFrame:
    """Add ``flight_date`` and ``is_holiday``. Holiday dates are deduplicated to avoid join fan-out."""
    holiday_dates = holidays.select(
        col("holiday_date").alias("flight_date"), lit(1).alias("is_holiday")
    )
    date = calendar.flight_date(col("year"), col("month"), col("dayofmonth"))
    joined = join_lookup(
        flights.withColumn("flight_date", date),
        holiday_dates.distinct(),
        "flight_date",
        "left",
    )
    return joined.withColumn("is_holiday", isnotnull("is_holiday").cast("tinyint"))


def with_durations(flights: DataFrame, wrap: bool = True) -> DataFrame:
    """Add clock times in minutes, ``departure_delay``, ``flight_duration``, ``flight_speed`` and ``haul``.

    ``raw_departure_delay`` and ``raw_duration`` ignore midnight rollover. With ``wrap=False`` the other
    columns do too, matching older analyses, so overnight flights have a negative duration.
    """
    actual_dep, sched_dep, sched_arr = map(col, _CLOCK_MINUTES.values())
    time_diffs = {
        "raw_departure_delay": actual_dep - sched_dep,
        "departure_delay": (
            schedule.departure_delay(actual_dep, sched_dep)
            if wrap
            else actual_dep - sched_dep
        ),
        "raw_duration": sched_arr - sched_dep,
        "flight_duration": (
            schedule.flight_duration(sched_arr, sched_dep)
            if wrap
            else sched_arr - sched_dep
        ),
    }
    duration = col("flight_duration")
    speed = schedule.flight_speed(col("distance"), duration)
    df = with_clock_minutes(flights).withColumns(time_diffs)
    return df.withColumns({"flight_speed": speed, "haul": schedule.haul(duration)})


def with_category_codes(flights: DataFrame) -> DataFrame:
    """Add ``<category>_code`` for each of ``CODED_CATEGORIES``: the label's alphabetical index, or -1 for null."""
    flights_with_season = with_weekend_and_season(flights)
    combinations = with_route(
        flights_with_season.select(
            "uniquecarrier", "origin", "dest", "season"
        ).distinct()
    )
    codes = dictionaries.index_alphabetically(
        dictionaries.count_labels(combinations, CODED_CATEGORIES)
    )
    df = with_route(flights_with_season)
    renames = {
        dictionaries.index_column(category): f"{category}_code"
        for category in CODED_CATEGORIES
    }
    return (
        dictionaries.encode(df, codes, CODED_CATEGORIES)
        .fillna(-1, list(renames))
        .withColumnsRenamed(renames)
    )


def build_analysis_table(
    flights: DataFrame, excluded_routes: Iterable[Route] = (), wrap: bool = True
) -> DataFrame:
    """Build the exploratory analysis table: filtered flights with downcast types and 13 derived columns.

    Columns unknown at takeoff are dropped, except the arrival delay. Clock times are formatted as strings.
    Use ``excluded_routes`` to drop routes with unrecoverable data; see ``with_durations`` for ``wrap``.
    """
    df = drop_landing_columns(
        exclude_routes(filter_for_analysis(flights), excluded_routes)
    ).drop(*_EXCLUDED_COLUMNS)
    flags = calendar.day_part_flags(col("dep_minutes")) | schedule.haul_flags(
        col("flight_duration")
    )
    formatted_times = {
        name: clock.format_minutes(col(minutes))
        for name, minutes in _CLOCK_MINUTES.items()
    }
    enriched = (
        df.transform(with_weekend_and_season)
        .transform(with_durations, wrap)
        .withColumns(flags | formatted_times)
        .transform(with_route)
        .drop(*_CLOCK_MINUTES.values(), "haul", "raw_departure_delay", "raw_duration")
    )
    return cast_columns(enriched, _NARROW_TYPES)
