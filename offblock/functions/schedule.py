"""Duration, speed, haul and route features.

Times are local minutes since midnight. Midnight rollover is handled, but time zone differences are not.
"""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat, lit, pmod, try_divide, when

from offblock.functions.clock import MINUTES_PER_DAY

# Medium-haul flights last three to six hours, inclusive.
MEDIUM_HAUL_MINUTES = (180, 360)


def departure_delay(actual: Column, scheduled: Column) -> Column:
    """Return the departure delay in minutes (-720 to 719). Leaving at 00:05 instead of 23:55 gives 10."""
    half_day = MINUTES_PER_DAY // 2
    return pmod(actual - scheduled + half_day, MINUTES_PER_DAY) - half_day


def flight_duration(arrival: Column, departure: Column) -> Column:
    """Return the flight duration in minutes (0 to 1439). For example, 23:00 to 01:30 gives 150."""
    return pmod(arrival - departure, MINUTES_PER_DAY)


def flight_speed(distance: Column, duration: Column) -> Column:
    """Return the speed in miles per minute, or null if the duration is 0."""
    return try_divide(distance, duration)


def haul(duration: Column) -> Column:
    """Classify a duration in minutes as 'short', 'medium' or 'long' haul."""
    return coalesce(
        *(
            when(condition, name)
            for name, condition in _haul_conditions(duration).items()
        )
    )


def haul_flags(duration: Column) -> dict[str, Column]:
    """One-hot encode the haul as ``is_<name>_haul`` flags. All flags are null if ``duration`` is null."""
    return {
        f"is_{name}_haul": condition.cast("tinyint")
        for name, condition in _haul_conditions(duration).items()
    }


def route(origin: Column, dest: Column) -> Column:
    """Return the directed route as ``ORIGIN - DEST``, or null if either airport is null."""
    return concat(origin, lit(" - "), dest)


def _haul_conditions(duration: Column) -> dict[str, Column]:
    lower, upper = MEDIUM_HAUL_MINUTES
    return {
        "short": duration < lower,
        "medium": duration.between(lower, upper),
        "long": duration > upper,
    }
