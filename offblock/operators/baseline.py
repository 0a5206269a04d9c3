"""Evaluate a baseline that predicts arrival delay from departure delay alone."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, isnotnull, when

from offblock.functions import aggregates
from offblock.functions.predictions import baseline_prediction, floored
from offblock.operators.cleaning import filter_completed, in_model_range
from offblock.schema import LABEL

BASELINE_NAME = "departure_delay_baseline"


def is_baseline_evaluable() -> Column:
    """Return a predicate for records with a non-null departure delay and a label in the model range."""
    return isnotnull("depdelay") & in_model_range()


def compute_baseline_metrics(records: DataFrame, key: str) -> DataFrame:
    """Compute baseline error metrics grouped by ``key``, including groups with no evaluable records.

    ``records`` may be a streaming DataFrame.
    """
    scored_df = records.select(
        key,
        when(is_baseline_evaluable(), baseline_prediction(col("depdelay"))).alias(
            "prediction"
        ),
        when(is_baseline_evaluable(), col(LABEL)).alias(LABEL),
    )
    metrics = aggregates.error_metrics(col("prediction"), col(LABEL))
    return scored_df.groupBy(key).agg(count("*").alias("n_rows"), *metrics)


def measure_floor_effect(flights: DataFrame, key: str) -> DataFrame:
    """Compare baseline errors with and without clipping negative predictions to 0, grouped by ``key``."""
    raw_prediction = col("depdelay")
    label = col(LABEL)
    return (
        filter_completed(flights)
        .filter(is_baseline_evaluable())
        .groupBy(key)
        .agg(
            count("*").alias("n_flights"),
            count_if(raw_prediction < 0).alias("n_floored"),
            count_if(label < 0).alias("n_early"),
            aggregates.rmse(raw_prediction, label).alias("rmse_raw"),
            aggregates.rmse(floored(raw_prediction), label).alias("rmse_floored"),
            aggregates.mae(raw_prediction, label).alias("mae_raw"),
            aggregates.mae(floored(raw_prediction), label).alias("mae_floored"),
        )
    )
