"""Exact distribution statistics for integer columns, computed from value counts.

A histogram has the key columns, ``value`` and its count ``n``. Counting is a map-side aggregation,
so only a group's distinct values are shuffled and sorted, regardless of its row count.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    exp,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    sequence,
    sqrt,
    try_divide,
    when,
)

from offblock.plans.lookups import join_lookup
from offblock.plans.ordering import with_bounded_running_totals, with_running_totals
from offblock.plans.workspace import snapshot

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}

_WHISKER_IQR_MULTIPLIER = 1.5
_CURVE_MARGIN_IN_BANDWIDTHS = 2
_DENSITY_EPSILON = 1e-12
_EXACT_DECIMAL_TYPE = "decimal(38,0)"


def build_histogram(
    df: DataFrame, keys: Sequence[str], column: str, weight: str | None = None
) -> DataFrame:
    """Count each non-null value of ``column`` per key, optionally weighted by the ``weight`` column."""
    count = F.sum(weight) if weight else F.count("*")
    return (
        df.filter(isnotnull(column))
        .groupBy(*keys, col(column).alias("value"))
        .agg(count.alias("n"))
    )


def with_cumulative_counts(
    histogram: DataFrame, keys: Sequence[str], bounded: bool = False
) -> DataFrame:
    """Add ``preceding``, the cumulative count of smaller values, and the ``total`` count per key.

    Set ``bounded`` if the values were trimmed to a narrow range, which skips the table size check.
    """
    if bounded:
        return with_bounded_running_totals(histogram, keys, ["value"], col("n"))
    return with_running_totals(snapshot(histogram), keys, ["value"], col("n"))


def summarize_histogram(
    cumulative_counts: DataFrame, keys: Sequence[str], interpolate: bool = True
) -> DataFrame:
    """Compute ``n``, ``mean``, sample ``stddev``, ``min``, the ``QUARTILES`` and ``max`` per key.

    Quartiles are interpolated between adjacent values. With ``interpolate=False``, each is the
    smallest value with at least that fraction of the rows at or below it.
    """
    quantile_fn = _interpolated_quantile if interpolate else _discrete_quantile
    return cumulative_counts.groupBy(*keys).agg(
        F.sum("n").alias("n"),
        _mean().alias("mean"),
        _sample_stddev().alias("stddev"),
        F.min("value").alias("min"),
        *(quantile_fn(share).alias(name) for name, share in QUARTILES.items()),
        F.max("value").alias("max"),
    )


def box_stats(histogram: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute Tukey box plot statistics per key from a histogram of trimmed values.

    The whiskers end at the most extreme values within 1.5 * IQR of the box. Rows beyond them
    are counted as outliers.
    """
    window = Window.partitionBy(*keys)
    quartiles_df = with_cumulative_counts(histogram, keys, bounded=True).withColumns(
        {
            name: _interpolated_quantile(share, window)
            for name, share in QUARTILES.items()
        }
    )
    value, n = col("value"), col("n")
    fence_offset = (col("q3") - col("q1")) * _WHISKER_IQR_MULTIPLIER
    is_low_outlier = value < col("q1") - fence_offset
    is_high_outlier = value > col("q3") + fence_offset
    return quartiles_df.groupBy(*keys).agg(
        F.sum(n).alias("n"),
        *(F.max(name).alias(name) for name in QUARTILES),
        F.min(when(~is_low_outlier, value)).alias("whisker_low"),
        F.max(when(~is_high_outlier, value)).alias("whisker_high"),
        F.sum(when(is_low_outlier, n).otherwise(0)).alias("n_low_outliers"),
        F.sum(when(is_high_outlier, n).otherwise(0)).alias("n_high_outliers"),
    )


def estimate_kernel_density(
    histogram: DataFrame, keys: Sequence[str], n_points: int = 100
) -> DataFrame:
    """Estimate the Gaussian kernel density on an evenly spaced grid, per key with two or more distinct values.

    The bandwidth follows Scott's rule, and the grid extends two bandwidths beyond the min and max. Each
    distinct value contributes one weighted kernel, which is equivalent to one kernel per row.
    """
    histogram = snapshot(histogram)
    kde_params = histogram.groupBy(*keys).agg(
        F.sum("n").alias("total"),
        (_sample_stddev() * F.pow(F.sum("n"), -1 / 5)).alias("bandwidth"),
        F.min("value").alias("lowest"),
        F.max("value").alias("highest"),
    )
    bandwidth = col("bandwidth")
    grid_start = col("lowest") - bandwidth * _CURVE_MARGIN_IN_BANDWIDTHS
    grid_end = col("highest") + bandwidth * _CURVE_MARGIN_IN_BANDWIDTHS
    scaled_distance = (col("x") - col("value")) / bandwidth
    kernel = exp(scaled_distance * scaled_distance / -2) / (
        bandwidth * math.sqrt(math.tau)
    )
    density = F.sum(kernel * col("n") / col("total"))
    return (
        join_lookup(histogram, kde_params.filter(col("lowest") < col("highest")), keys)
        .withColumn("point_index", explode(sequence(lit(0), lit(n_points - 1))))
        .withColumn(
            "x",
            grid_start + (grid_end - grid_start) * col("point_index") / (n_points - 1),
        )
        .groupBy(*keys, "point_index")
        .agg(
            F.max("x").alias("x"),
            when(density < _DENSITY_EPSILON, 0.0).otherwise(density).alias("density"),
            F.max(bandwidth).alias("bandwidth"),
        )
    )


def _power_sum(power: int) -> Column:
    """Sum ``value ** power`` weighted by ``n``, using exact decimal arithmetic."""
    return F.sum(
        math.prod([col("value")] * power, start=col("n").cast(_EXACT_DECIMAL_TYPE))
    )


def _mean() -> Column:
    return _power_sum(1).cast("double") / F.sum("n")


def _sample_stddev() -> Column:
    n, total = F.sum("n"), _power_sum(1)
    variance_numerator = (_power_sum(2) * n - total * total).cast("double")
    return sqrt(try_divide(variance_numerator / n, n - 1))


def _discrete_quantile(share: float) -> Column:
    return F.min(
        when(col("preceding") + col("n") >= col("total") * share, col("value"))
    )


def _interpolated_quantile(share: float, over: WindowSpec | None = None) -> Column:
    """Return the quantile at zero-based position ``(total - 1) * share`` of the sorted rows.

    Each value occupies the positions from ``preceding`` to ``preceding + n``. Linear interpolation
    weights it by the overlap of that range with ``[position, position + 1)``.
    """
    position = (col("total") - 1) * share
    range_start = col("preceding")
    overlap = least(range_start + col("n"), position + 1) - greatest(
        range_start, position
    )
    quantile = F.sum(when(overlap > 0, overlap * col("value")))
    return quantile if over is None else quantile.over(over)
