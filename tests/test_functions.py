"""Boundary value tests for column expressions."""

import math
from datetime import date

import pytest
from pyspark.sql.functions import col, lit, struct

from offblock.functions import aggregates, calendar, clock, schedule
from offblock.functions.distributions import chi_square_tail
from offblock.functions.predictions import floored
from offblock.sources.tables import create_small_table


@pytest.fixture
def apply(spark):
    """Return a helper that evaluates a column function on each tuple of arguments."""

    def evaluate(function, arguments, data_type="int"):
        rows = [row if isinstance(row, tuple) else (row,) for row in arguments]
        df = create_small_table(
            spark, rows, ", ".join(f"c{n} {data_type}" for n in range(len(rows[0])))
        )
        return [row[0] for row in df.select(function(*map(col, df.columns))).collect()]

    return evaluate


def test_hours_and_minutes_wrap_without_carrying(apply):
    hhmm_values = [5, 1345, 2400, 2515, 1260, -5, None]
    expected_times = [
        "00:05:00",
        "13:45:00",
        "00:00:00",
        "01:15:00",
        "12:00:00",
        "23:35:00",
        None,
    ]
    assert apply(clock.as_text, hhmm_values) == expected_times
    assert apply(clock.minutes_since_midnight, hhmm_values) == [
        5,
        825,
        0,
        75,
        720,
        1415,
        None,
    ]


def test_fractional_part_of_hhmm_is_parsed_as_seconds(apply):
    assert apply(clock.as_text, [1345.07, 1345.3, 1345.75], "double") == [
        "13:45:07",
        "13:45:30",
        "13:45:15",
    ]
    assert apply(clock.seconds_since_midnight, [101.07], "double") == [3667]


@pytest.mark.parametrize(
    ("formula", "expected"),
    [
        ("training", [8, 852, 840, 1440]),
        ("scoring", [5, 58, 14, 24]),
        ("scoring_scheduled", [5.05, 58.45, 14, 24]),
    ],
)
def test_legacy_minutes(apply, formula, expected):
    assert apply(
        lambda c: clock.legacy_minutes(c, formula), [5, 1345, 1400, 2400]
    ) == pytest.approx(expected)


def test_legacy_minutes_rejects_unknown_formula(spark):
    with pytest.raises(ValueError, match="formula"):
        clock.legacy_minutes(lit(5), "modern")


def test_time_differences_handle_midnight_rollover(apply):
    assert apply(
        schedule.departure_delay, [(5, 1435), (1435, 5), (720, 0), (719, 0)]
    ) == [10, -10, -720, 719]
    assert apply(schedule.flight_duration, [(90, 1380), (0, 0), (None, 0)]) == [
        150,
        0,
        None,
    ]
    assert apply(schedule.flight_speed, [(600, 120), (600, 0)]) == [5.0, None]


def test_category_boundaries(apply):
    assert apply(schedule.haul, [179, 180, 360, 361, None]) == [
        "short",
        "medium",
        "medium",
        "long",
        None,
    ]
    assert apply(calendar.season, [2, 3, 8, 11, 12, None]) == [
        "Winter",
        "Spring",
        "Summer",
        "Fall",
        "Winter",
        "Fall",
    ]
    assert apply(calendar.day_part, [0, 720, 1080, 1260, None]) == [
        "Morning",
        "Afternoon",
        "Evening",
        "Night",
        None,
    ]
    assert apply(calendar.day_part, [719, 1079, 1259, 1439]) == [
        "Morning",
        "Afternoon",
        "Evening",
        "Night",
    ]
    assert apply(calendar.is_weekend, [5, 6, 7, 8, None]) == [0, 1, 1, 0, 0]


def test_day_part_and_haul_flags_are_one_hot(apply):
    day_flag_sums = apply(
        lambda minutes: sum(calendar.day_part_flags(minutes).values()), range(1440)
    )
    haul_flag_sums = apply(
        lambda minutes: sum(schedule.haul_flags(minutes).values()), range(1440)
    )
    assert set(day_flag_sums) == set(haul_flag_sums) == {1}


def test_invalid_dates_are_null(apply):
    date_parts = [
        (2024, 2, 29),
        (9999, 12, 31),
        (2023, 2, 29),
        (2023, 4, 31),
        (2023, 13, 1),
        (0, 1, 1),
        (2023, 1, None),
    ]
    assert apply(calendar.flight_date, date_parts) == [
        date(2024, 2, 29),
        date(9999, 12, 31),
        *[None] * 5,
    ]


def test_prediction_floor_preserves_nulls(apply):
    assert apply(floored, [-3, 4, None]) == [0.0, 4.0, None]
    assert apply(lambda value: floored(value, None), [-3]) == [-3.0]


@pytest.mark.parametrize(
    ("pairs", "expected"),
    [
        (
            [(12, 10), (0, -10), (4, 0), (20, 20)],
            [4, math.sqrt(30), 0.76, 4, 40, -80 / 3],
        ),
        ([(3, 0), (5, 0)], [2, math.sqrt(17), None, 4, None, None]),
        ([(None, None)], [0, None, None, None, None, None]),
    ],
)
def test_error_metrics(apply, pairs, expected):
    [metrics] = apply(
        lambda prediction, label: struct(*aggregates.error_metrics(prediction, label)),
        pairs,
    )
    assert list(metrics) == pytest.approx(expected)


def test_constant_column_has_zero_stddev_across_partitions(spark):
    df = spark.range(1_000, numPartitions=7).select(lit(0.1).alias("value"))
    assert df.agg(aggregates.stddev_or_zero(col("value"))).first()[0] == 0


def test_chi_square_tail_matches_finite_series(apply):
    def compute_expected_tail(statistic, dof):
        half = statistic / 2
        terms = (
            math.exp(k / 2 * math.log(half) - half - math.lgamma(k / 2 + 1))
            for k in range(dof - 2, -1, -2)
        )
        return sum(terms) + dof % 2 * math.erfc(math.sqrt(half))

    cases = [
        (statistic, dof)
        for dof in (1, 2, 3, 6, 11, 150, 279, 5_001)
        for statistic in (
            0.001,
            dof / 2,
            dof + 1.999,
            dof + 2.001,
            dof * 1.2 + 5,
            dof + 400,
        )
    ]
    assert apply(chi_square_tail, cases, "double") == pytest.approx(
        [compute_expected_tail(*case) for case in cases], rel=1e-9, abs=0
    )
    assert apply(
        chi_square_tail, [(0, 3), (1e9, 3), (None, 0), (None, -1)], "double"
    ) == [1, 0, None, None]
