"""Standardisation: division by the sample standard deviation, without centring."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from offblock.functions.aggregates import stddev_or_zero
from offblock.plans.lookups import join_lookup
from offblock.plans.workspace import snapshot


def scaled_column(name: str) -> str:
    return f"{name}_scaled"


def scale_value(value: Column, stddev: Column) -> Column:
    """Return ``value / stddev``, 0 for a zero-variance column, or null if ``value`` is null."""
    return when(stddev > 0, value / stddev).when(value.isNotNull(), 0.0)


def scale_within_groups(df: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Add ``<column>_scaled`` columns, standardised independently within each ``key`` group.

    Standard deviations are aggregated and joined back, since a window would put each group in one task.
    """
    stddev_cols = {name: f"{name}_deviation" for name in columns}
    stddev_df = df.groupBy(key).agg(
        *(stddev_or_zero(col(name)).alias(stddev_cols[name]) for name in columns)
    )
    return (
        join_lookup(df, snapshot(stddev_df), key)
        .withColumns(
            {
                scaled_column(name): scale_value(col(name), col(stddev_cols[name]))
                for name in columns
            }
        )
        .drop(*stddev_cols.values())
    )
