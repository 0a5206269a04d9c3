"""Parse and format local clock times encoded as numeric ``hhmm`` or ``hhmm.ss``.

Hours are taken modulo 24 and minutes and seconds modulo 60, with no carry: 2400 is 00:00,
2515 is 01:15 and 1260 is 12:00. Null input returns null.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    floor,
    get,
    lit,
    pmod,
    split,
    timestamp_seconds,
)

MINUTES_PER_DAY = 1440


def hour(clock: Column) -> Column:
    return pmod(floor(clock / 100), 24).cast("int")


def minute(clock: Column) -> Column:
    return pmod(clock, 100).cast("int") % 60


def second(clock: Column) -> Column:
    return (pmod(clock, 1) * 100 + 0.5).cast("int") % 60


def minutes_since_midnight(clock: Column) -> Column:
    return hour(clock) * 60 + minute(clock)


def seconds_since_midnight(clock: Column) -> Column:
    return minutes_since_midnight(clock) * 60 + second(clock)


def as_text(clock: Column) -> Column:
    """Format a clock time as ``HH:mm:ss``."""
    return concat(
        _format_two_digits(hour(clock), ":"),
        _format_two_digits(minute(clock), ":"),
        _format_two_digits(second(clock)),
    )


def format_minutes(minutes: Column) -> Column:
    """Format minutes since midnight as ``HH:mm:00``."""
    return concat(
        _format_two_digits((minutes / 60).cast("int"), ":"),
        _format_two_digits(minutes % 60, ":00"),
    )


def as_timestamp(clock: Column) -> Column:
    """Convert a clock time to a timestamp on 1970-01-01 UTC, regardless of the session time zone."""
    return timestamp_seconds(seconds_since_midnight(clock))


def legacy_minutes(clock: Column, formula: str) -> Column:
    """Reproduce the feature that legacy models used instead of true minutes since midnight.

    13:45 is minute 825, but ``training`` gives 852, ``scoring`` 58 and ``scoring_scheduled``
    58.45. Use these formulas only to serve or audit a legacy model.
    """
    hour_terms = {
        "training": lambda: floor(clock * 60.0 / 100).cast("int"),
        "scoring": lambda: floor(clock / 100).cast("int"),
        "scoring_scheduled": lambda: clock / 100,
    }
    if formula not in hour_terms:
        raise ValueError(
            f"formula must be one of {sorted(hour_terms)}, not {formula!r}"
        )
    return hour_terms[formula]() + pmod(clock, 100)


def _format_two_digits(number: Column, suffix: str = "") -> Column:
    """Zero-pad a number below 60. A constant array lookup is several times faster than string formatting."""
    return get(split(lit(" ".join(f"{n:02d}{suffix}" for n in range(60))), " "), number)
