"""Data quality audits of rows silently dropped and values imputed during training and scoring."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    isnotnull,
    isnull,
    lit,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from offblock.functions.aggregates import sum_or_zero
from offblock.operators.cleaning import (
    REQUIRED_CATEGORIES,
    all_not_null,
    in_model_range,
    was_completed,
)
from offblock.operators.dictionaries import encode
from offblock.operators.planes import (
    build_model_rows,
    filter_usable_planes,
    with_planes,
)
from offblock.operators.reshaping import aggregate_per_column, unpivot_levels
from offblock.plans.lookups import join_lookup
from offblock.schema import CATEGORY_INPUTS, LABEL, NUMERIC_INPUTS


def compute_training_funnel(flights: DataFrame, planes: DataFrame) -> DataFrame:
    """Count the rows remaining per year after each step of building the training table.

    ``n_matched`` counts flights with a usable aircraft registry entry. From ``n_joined`` onwards, a flight
    is counted once per matching entry, reflecting the join fan-out in the training table.
    """
    entry_counts_df = (
        filter_usable_planes(planes)
        .groupBy("tailnum")
        .agg(count("*").alias("n_entries"))
    )
    filters = {
        "n_labelled": isnotnull(LABEL),
        "n_in_range": in_model_range(),
        "n_completed": was_completed(),
        "n_training": all_not_null(REQUIRED_CATEGORIES),
    }
    counts = [
        count("*").alias("n_input"),
        count("n_entries").alias("n_matched"),
        sum_or_zero(col("n_entries")).alias("n_joined"),
    ]
    passes_filters = lit(True)
    for name, condition in filters.items():
        passes_filters &= condition
        counts.append(sum_or_zero(when(passes_filters, col("n_entries"))).alias(name))
    return (
        join_lookup(flights, entry_counts_df, "tailnum", "left")
        .groupBy("year")
        .agg(*counts)
    )


def measure_zero_fill_effect(flights: DataFrame, planes: DataFrame) -> DataFrame:
    """Return each numeric input's count of values zero-filled in training, and its mean before and after."""
    n_rows = count("*").alias("n_rows")
    column_stats = {
        name: struct(n_rows, count(name).alias("n"), F.sum(name).alias("total"))
        for name in NUMERIC_INPUTS
    }
    return aggregate_per_column(
        build_model_rows(flights, planes), [], column_stats
    ).select(
        "column_name",
        "n_rows",
        (col("n_rows") - col("n")).alias("n_filled"),
        try_divide("total", "n").alias("mean_known"),
        try_divide(zeroifnull("total"), "n_rows").alias("mean_filled"),
    )


def find_unseen_labels(
    reports: DataFrame, planes: DataFrame, dictionaries: DataFrame
) -> DataFrame:
    """Return category labels missing from the dictionaries, with report and dataset counts and first report time."""
    labels_df = unpivot_levels(
        with_planes(reports, planes, "left"), CATEGORY_INPUTS, "category"
    )
    keys = ["category", "label"]
    unseen_df = join_lookup(
        labels_df.withColumnRenamed("level", "label"), dictionaries, keys, "left_anti"
    )

    # Each report belongs to one dataset, so per-dataset distinct counts can be summed.
    dataset_counts_df = unseen_df.groupBy(*keys, "dataset").agg(
        count_distinct("report_id").alias("n_reports"),
        F.min("reported_at").alias("reported_at"),
    )
    return dataset_counts_df.groupBy(*keys).agg(
        F.sum("n_reports").alias("n_reports"),
        count("dataset").alias("n_datasets"),
        F.min("reported_at").alias("first_reported_at"),
    )


def count_scoring_exclusions(
    reports: DataFrame, planes: DataFrame, dictionaries: DataFrame
) -> DataFrame:
    """Count the records per dataset that would be scored or excluded, grouped by the first failing check."""
    outcome = (
        when(~all_not_null(["deptime", "crsdeptime"]), "no_clock")
        .when(isnull("plane_id"), "unknown_plane")
        .when(isnull("uniquecarrier_index"), "unseen_carrier")
        .when(isnull("planemodel_index"), "unseen_model")
        .when(isnull("origin_index"), "unseen_origin")
        .when(isnull(LABEL), "no_label")
        .when(~in_model_range(), "label_out_of_range")
        .when(~all_not_null(NUMERIC_INPUTS), "null_feature")
        .otherwise("scored")
    )
    encoded_df = encode(
        with_planes(reports, planes, "left"), dictionaries, CATEGORY_INPUTS
    )
    counts_df = encoded_df.groupBy("dataset", outcome.alias("outcome")).agg(
        count("*").alias("n_rows")
    )
    dataset_total = F.sum("n_rows").over(Window.partitionBy("dataset"))
    return counts_df.withColumn("pct_of_dataset", col("n_rows") * 100.0 / dataset_total)
