"""Measure data drift between new records and the training data."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, broadcast, col, count, struct, try_divide, when

from offblock.functions.aggregates import stddev_or_zero
from offblock.operators.merging import RECORD_KINDS, REPORT_ORDER, get_latest_per_key
from offblock.operators.planes import build_model_rows
from offblock.operators.reshaping import aggregate_per_column
from offblock.schema import NUMERIC_INPUTS, TRAINING_INPUTS


def compute_input_drift(
    flights: DataFrame, reports: DataFrame, planes: DataFrame
) -> DataFrame:
    """Compare each dataset's numeric model inputs with the training data.

    To keep both sides comparable, reports are deduplicated to the latest full record per dataset and
    flight, and the training filters are applied. An unlabeled dataset therefore produces no rows.

    ``mean_shift`` is the difference in means, in training standard deviations. ``spread_ratio`` is the
    dataset's standard deviation divided by that of the training data. A shift far from 0 or a ratio far
    from 1 indicates that the model is scoring out-of-distribution flights. Nulls are ignored on both sides.
    """

    def summarize_column(name: str) -> Column:
        value = col(name)
        return struct(
            count(value).alias("n"),
            avg(value).alias("mean"),
            stddev_or_zero(value).alias("spread"),
        )

    aggregations = {name: summarize_column(name) for name in NUMERIC_INPUTS}
    training_stats_df = aggregate_per_column(
        build_model_rows(flights, planes), [], aggregations
    ).select(
        "column_name",
        col("mean").alias("training_mean"),
        col("spread").alias("training_spread"),
    )
    records_df = reports.filter(col("kind").isin(*RECORD_KINDS)).select(
        struct("dataset", "flight_id").alias("flight"),
        "dataset",
        *REPORT_ORDER,
        *TRAINING_INPUTS
    )
    return (
        aggregate_per_column(
            build_model_rows(
                get_latest_per_key(records_df, "flight", REPORT_ORDER), planes
            ),
            ["dataset"],
            aggregations,
        )
        .join(broadcast(training_stats_df), "column_name")
        .select(
            "dataset",
            "column_name",
            col("n").alias("n_values"),
            col("mean").alias("mean_value"),
            "training_mean",
            try_divide(col("mean") - col("training_mean"), "training_spread").alias(
                "mean_shift"
            ),
            when(col("n") > 1, try_divide("spread", "training_spread")).alias(
                "spread_ratio"
            ),
        )
    )
