"""Exploratory analysis of the arrival delay distribution and how it varies with calendar factors.

All statistics are computed from *observations*: rows of ``month``, ``dayofweek``, ``day_part`` and
``arrdelay`` weighted by ``n_flights``. To compute one table, pass ``build_observations(flights)``.
For several, pass ``compute_flight_counts(flights).observed`` so that the flights are scanned only once.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, isnotnull, lit, try_divide, when

from offblock.functions.aggregates import sum_or_zero
from offblock.functions.calendar import DAY_PART_FLAGS
from offblock.operators import histograms
from offblock.operators.cleaning import (
    MAX_DELAY,
    MIN_DELAY,
    in_analysis_range,
    filter_labelled,
    was_operated,
)
from offblock.operators.derived import with_day_part, with_weekend_and_season
from offblock.operators.rank_tests import kruskal_wallis
from offblock.operators.reshaping import unpivot_levels, fill_missing_keys
from offblock.plans.workspace import snapshot
from offblock.schema import LABEL

CALENDAR_FACTORS = ("month", "dayofweek")
STAGES = ("raw", "trimmed")

# Maps generic histogram statistic names to their arrival delay column names.
DELAY_STAT_ALIASES = {"n": "n_flights"} | {
    name: f"{name}_delay" for name in ("mean", "stddev", "min", "median", "max")
}


class FlightCounts(NamedTuple):
    observed: DataFrame
    """Observations, with identical rows aggregated into ``n_flights``."""
    dates: DataFrame
    """Observed ``n_flights`` per ``month``, ``dayofmonth`` and ``dayofweek``."""
    total: DataFrame
    """A single row with the total ``n_flights``, including flights with no observation."""


def build_observations(flights: DataFrame) -> DataFrame:
    """Return one observation per operated flight with a non-null arrival delay."""
    return with_day_part(filter_labelled(flights)).withColumn(
        "n_flights", lit(1).cast("long")
    )


def compute_flight_counts(flights: DataFrame) -> FlightCounts:
    """Count flights by delay and by date in one scan. The materialized result barely grows with the input size."""
    delay = when(was_operated(), col(LABEL))
    df = with_day_part(flights).withColumns(
        {LABEL: delay, "is_observed": delay.isNotNull()}
    )
    delay_keys = [*CALENDAR_FACTORS, "day_part", LABEL]
    date_keys = [*CALENDAR_FACTORS, "dayofmonth"]
    counts = df.groupingSets(
        [delay_keys, [*date_keys, "is_observed"]],
        *delay_keys,
        "dayofmonth",
        "is_observed",
    )
    counts = snapshot(counts.agg(count("*").alias("n_flights")))
    return FlightCounts(
        observed=counts.filter(isnotnull(LABEL)).select(*delay_keys, "n_flights"),
        dates=counts.filter("is_observed").select(*date_keys, "n_flights"),
        total=counts.filter(isnotnull("is_observed")).agg(
            sum_or_zero(col("n_flights")).alias("n_flights")
        ),
    )


def delay_summary(observations: DataFrame) -> DataFrame:
    """Compute the count, mean, standard deviation, min, max and quartiles of ``raw`` and ``trimmed`` delays."""
    summary = histograms.summarize_histogram(
        histograms.with_cumulative_counts(
            _build_stage_histogram(observations), ["stage"]
        ),
        ["stage"],
    )
    return fill_missing_keys(summary, "stage", STAGES, ["n"]).withColumnsRenamed(
        DELAY_STAT_ALIASES
    )


def compute_density_curves(observations: DataFrame) -> DataFrame:
    """Estimate the kernel density of raw and trimmed delays, as shown in a violin plot."""
    return histograms.estimate_kernel_density(
        _build_stage_histogram(observations), ["stage"]
    )


def compute_outlier_share(observations: DataFrame, *keys: str) -> DataFrame:
    """Compute outlier counts for each delay bound and the percentage of plausible delays above the upper bound."""
    delay = col(LABEL)

    def count_flights_where(condition: Column) -> Column:
        return sum_or_zero(when(condition, col("n_flights")))

    counts = observations.groupBy(*keys).agg(
        count_flights_where(delay < MIN_DELAY).alias("n_too_early"),
        count_flights_where(delay >= MIN_DELAY).alias("n_plausible"),
        count_flights_where(delay > MAX_DELAY).alias("n_above"),
        count_flights_where(delay.isin(MIN_DELAY, MAX_DELAY)).alias("n_on_bounds"),
    )
    return counts.withColumn(
        "pct_above", try_divide(col("n_above") * 100.0, "n_plausible")
    )


def compute_mean_delay_by(observations: DataFrame, segment: str) -> DataFrame:
    """Compute the mean trimmed delay per non-null ``is_weekend``, ``season`` or ``day_part``."""
    return _means_from_totals(
        _aggregate_segment_totals(observations).filter(isnotnull(segment)), segment
    )


def segment_means(observations: DataFrame) -> DataFrame:
    """Compute the mean trimmed delay for each combination of weekend, season and non-null day part."""
    flags = _day_part_flags()
    segments = (
        _aggregate_segment_totals(observations)
        .filter(isnotnull("day_part"))
        .withColumns(flags)
    )
    return _means_from_totals(segments, "is_weekend", "season", *flags)


def factor_means(observations: DataFrame) -> DataFrame:
    """Compute the mean trimmed delay per level of weekend, season and each day-part flag."""
    factors = {name: col(name) for name in ("is_weekend", "season")}
    factors |= _day_part_flags()
    string_casts = {name: level.cast("string") for name, level in factors.items()}
    levels = unpivot_levels(
        _aggregate_segment_totals(observations).withColumns(string_casts),
        list(factors),
        "factor",
    )
    return _means_from_totals(levels, "factor", "level")


def compute_calendar_box_stats(observations: DataFrame) -> DataFrame:
    """Compute box plot statistics of the trimmed delay for each month and each day of the week."""
    keys = ["dimension", "level"]
    levels = unpivot_levels(
        observations.filter(in_analysis_range()), CALENDAR_FACTORS, "dimension"
    )
    histogram = histograms.build_histogram(levels, keys, LABEL, "n_flights")
    return histograms.box_stats(histogram, keys).withColumnsRenamed(DELAY_STAT_ALIASES)


def run_calendar_rank_tests(observations: DataFrame) -> DataFrame:
    """Run Kruskal-Wallis tests for differences in trimmed delay across months and across days of the week."""
    results = kruskal_wallis(
        observations.filter(in_analysis_range()), CALENDAR_FACTORS, LABEL, "n_flights"
    )
    return results.withColumnRenamed("n_rows", "n_flights")


def _build_stage_histogram(observations: DataFrame) -> DataFrame:
    stages = when(in_analysis_range(), lit(list(STAGES))).otherwise(lit(["raw"]))
    counts = observations.groupBy(LABEL).agg(F.sum("n_flights").alias("n"))
    return counts.select(explode(stages).alias("stage"), col(LABEL).alias("value"), "n")


def _day_part_flags() -> dict[str, Column]:
    return {
        flag: (col("day_part") == name).cast("tinyint")
        for name, flag in DAY_PART_FLAGS.items()
    }


def _aggregate_segment_totals(observations: DataFrame) -> DataFrame:
    segments = with_weekend_and_season(observations.filter(in_analysis_range()))
    return segments.groupBy("is_weekend", "season", "day_part").agg(
        F.sum("n_flights").alias("n_flights"),
        F.sum(col("n_flights") * col(LABEL)).alias("minutes"),
    )


def _means_from_totals(totals: DataFrame, *keys: str) -> DataFrame:
    return totals.groupBy(*keys).agg(
        F.sum("n_flights").alias("n_flights"),
        (F.sum("minutes") / F.sum("n_flights")).alias("mean_delay"),
    )
