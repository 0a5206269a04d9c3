"""Reshaping helpers for computing the same aggregates over multiple columns in a single scan."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    broadcast,
    explode,
    inline,
    isnotnull,
    lit,
    map_from_arrays,
    struct,
)


def unpivot_levels(
    df: DataFrame, columns: Sequence[str], variable_col: str
) -> DataFrame:
    """Unpivot ``columns`` into ``variable_col`` (column name) and ``level`` (value), dropping null values."""
    id_cols = [column for column in df.columns if column not in columns]
    return df.unpivot(id_cols, list(columns), variable_col, "level").filter(
        isnotnull("level")
    )


def aggregate_per_column(
    df: DataFrame, keys: Sequence[str], measures: Mapping[str, Column]
) -> DataFrame:
    """Aggregate a struct of measures for each named column, and return a row per key and ``column_name``.

    Aggregation runs in wide format and only the result is exploded, which avoids input row fan-out.
    """
    wide_df = df.groupBy(*keys).agg(
        map_from_arrays(lit(list(measures)), array(*measures.values())).alias("all")
    )
    exploded_df = wide_df.select(*keys, explode("all").alias("column_name", "measures"))
    return exploded_df.select(*keys, "column_name", "measures.*")


def fill_missing_keys(
    summary: DataFrame,
    key: str,
    expected_keys: Sequence[str],
    zero_columns: Sequence[str],
) -> DataFrame:
    """Return a row for each of ``expected_keys``, given a summary with at most one row per key.

    Missing keys get 0 in ``zero_columns`` and null elsewhere. The broadcast size is bounded by
    the number of expected keys.
    """
    keys_df = summary.sparkSession.range(1, numPartitions=1).select(
        explode(lit(list(expected_keys))).alias(key)
    )
    return keys_df.join(broadcast(summary), key, "left").fillna(0, list(zero_columns))


def with_pushdown_barrier(df: DataFrame) -> DataFrame:
    """Return the same rows with an optimizer barrier that blocks predicate pushdown.

    Pushing down a filter inlines the column expressions it references. Without the barrier, expensive
    columns, such as those parsed from text, would be recomputed for every filter.
    """
    return df.select(inline(array(struct("*"))))
