"""Column profiling: missing values, constant columns, summary statistics and cardinality."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    isnotnull,
    lit,
    nanvl,
    struct,
    try_divide,
    when,
    xxhash64,
)

from offblock.operators import histograms
from offblock.operators.reshaping import (
    aggregate_per_column,
    unpivot_levels,
    fill_missing_keys,
)

# 2^14 registers give a standard error of 0.8% in at most 16 KB per sketch.
_SKETCH_LOG2_REGISTERS = 14


def missing_profile(
    rows: DataFrame, columns: Sequence[str], keys: Sequence[str] = ()
) -> DataFrame:
    """Return ``n_rows``, ``n_missing`` and ``pct_missing`` per key and column. NaN counts as missing."""
    n_rows = count("*").alias("n_rows")
    counts = {
        name: struct(n_rows, count(value).alias("n"))
        for name, value in _nan_to_null(rows, columns).items()
    }
    n_missing = col("n_rows") - col("n")
    missing_stats = {
        "n_missing": n_missing,
        "pct_missing": try_divide(n_missing * 100.0, "n_rows"),
    }
    return aggregate_per_column(rows, keys, counts).withColumns(missing_stats).drop("n")


def detect_uninformative_columns(
    rows: DataFrame, columns: Sequence[str], keys: Sequence[str] = ()
) -> DataFrame:
    """Return the ``empty`` or ``constant`` columns per key, ignoring nulls, along with any constant value."""
    dtypes = dict(rows.dtypes)
    string_cols = [name for name in columns if dtypes[name] == "string"]
    other_cols = [name for name in columns if dtypes[name] != "string"]
    range_dfs = [
        fn(rows, names, keys)
        for fn, names in (
            (_compute_string_ranges, string_cols),
            (_compute_ranges, other_cols),
        )
        if names
    ]
    return (
        reduce(DataFrame.unionByName, range_dfs)
        .filter(col("lowest").eqNullSafe(col("highest")))
        .select(
            *keys,
            "column_name",
            when(col("n_present") == 0, "empty").otherwise("constant").alias("verdict"),
            col("lowest").alias("only_value"),
            "n_present",
        )
    )


def drop_uninformative_columns(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop any of ``columns`` that are all null or constant in ``rows`` (e.g. one year of flights)."""
    columns_to_drop = (
        detect_uninformative_columns(rows, columns)
        .agg(collect_list("column_name"))
        .first()[0]
    )
    return rows.drop(*columns_to_drop)


def describe_columns(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return count, mean, standard deviation, min, max and quartiles, one row per integer column.

    Quartiles are not interpolated. Minutes and miles have low cardinality, so computing quartiles
    from value counts is both exact and cheaper than a quantile sketch.
    """
    keys = ["column_name"]
    counts = histograms.build_histogram(
        unpivot_levels(rows, columns, "column_name"), keys, "level"
    )
    summary = histograms.summarize_histogram(
        histograms.with_cumulative_counts(counts, keys), keys, interpolate=False
    )
    renames = {
        name: f"{name}_value" for name in ("mean", "stddev", "min", "median", "max")
    }
    return fill_missing_keys(summary, "column_name", columns, ["n"]).withColumnsRenamed(
        renames | {"n": "n_values"}
    )


def estimate_cardinality(
    rows: DataFrame, columns: Sequence[str], keys: Sequence[str] = ()
) -> DataFrame:
    """Return the non-null count ``n_values`` and HyperLogLog estimate ``n_distinct`` per key and column."""
    # Hash the values first: the sketch skips empty strings, which must count as a distinct value here.
    hashed_df = rows.withColumns(
        {name: when(isnotnull(name), xxhash64(name)) for name in columns}
    )

    def build_measures(name: str) -> Column:
        estimate = hll_sketch_estimate(hll_sketch_agg(name, _SKETCH_LOG2_REGISTERS))
        return struct(count(name).alias("n_values"), estimate.alias("n_distinct"))

    return aggregate_per_column(
        hashed_df, keys, {name: build_measures(name) for name in columns}
    )


def _nan_to_null(rows: DataFrame, columns: Sequence[str]) -> dict[str, Column]:
    dtypes = dict(rows.dtypes)
    return {
        name: (
            nanvl(name, lit(None)) if dtypes[name] in ("float", "double") else col(name)
        )
        for name in columns
    }


def _compute_ranges(
    rows: DataFrame, columns: Sequence[str], keys: Sequence[str]
) -> DataFrame:
    measures = {
        name: struct(F.min(value), F.max(value), count(value)).cast(
            "struct<lowest: string, highest: string, n_present: bigint>"
        )
        for name, value in _nan_to_null(rows, columns).items()
    }
    return aggregate_per_column(rows, keys, measures)


def _compute_string_ranges(
    rows: DataFrame, columns: Sequence[str], keys: Sequence[str]
) -> DataFrame:
    """Like ``_compute_ranges``, but use value counts, since ``min`` on strings makes Spark sort every row."""
    grouped = rows.unpivot(list(keys), list(columns), "column_name", "text").groupBy(
        *keys, "column_name", "text"
    )
    return (
        grouped.agg(count("text").alias("n"))
        .groupBy(*keys, "column_name")
        .agg(
            F.min("text").alias("lowest"),
            F.max("text").alias("highest"),
            F.sum("n").alias("n_present"),
        )
    )
