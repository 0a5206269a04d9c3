"""Calendar and time-of-day features for flights."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    date_add,
    date_from_unix_date,
    dayofmonth,
    floor,
    last_day,
    lit,
    make_date,
    unix_seconds,
    when,
)

# Start hour (inclusive) and end hour (exclusive) of each day part.
DAY_PARTS = {
    "Morning": (0, 12),
    "Afternoon": (12, 18),
    "Evening": (18, 21),
    "Night": (21, 24),
}
DAY_PART_FLAGS = {name: f"is_{name.lower()}" for name in DAY_PARTS}

SECONDS_PER_DAY = 86_400


def flight_date(year: Column, month: Column, day: Column) -> Column:
    """Build a date from year, month and day. Return null if it is invalid or outside years 1 to 9999."""
    month_start = when(
        year.between(1, 9999) & month.between(1, 12), make_date(year, month, lit(1))
    )
    is_valid_day = day.between(1, 28) | day.between(
        29, dayofmonth(last_day(month_start))
    )
    return when(is_valid_day, date_add(month_start, day - 1))


def utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def is_weekend(day_of_week: Column) -> Column:
    """Return 1 for Saturday (6) or Sunday (7), and 0 for any other value, including null."""
    return when(day_of_week.between(6, 7), 1).otherwise(0).cast("tinyint")


def season(month: Column) -> Column:
    """Return the meteorological season. Null or invalid months default to Fall."""
    return (
        when(month.isin(12, 1, 2), "Winter")
        .when(month.between(3, 5), "Spring")
        .when(month.between(6, 8), "Summer")
        .otherwise("Fall")
    )


def day_part(minutes: Column) -> Column:
    """Bucket minutes since midnight into one of ``DAY_PARTS``."""
    return coalesce(*(when(_is_in_day_part(minutes, name), name) for name in DAY_PARTS))


def day_part_flags(minutes: Column) -> dict[str, Column]:
    """One-hot encode the day part as ``DAY_PART_FLAGS``. All flags are null if ``minutes`` is null."""
    return {
        flag: _is_in_day_part(minutes, name).cast("tinyint")
        for name, flag in DAY_PART_FLAGS.items()
    }


def _is_in_day_part(minutes: Column, part: str) -> Column:
    start_hour, end_hour = DAY_PARTS[part]
    return (minutes >= start_hour * 60) & (minutes < end_hour * 60)
