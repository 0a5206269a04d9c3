"""Model diagnostics: error by boosting iteration and an out-of-time backtest."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from offblock.errors import NoTrainingRowsError
from offblock.functions.aggregates import mae, rmse
from offblock.models.families import GRADIENT_BOOSTING, Family
from offblock.models.features import fill_missing_with_zero
from offblock.models.fitting import TrainingSet
from offblock.models.training_table import TrainingTable
from offblock.operators.cleaning import filter_for_training
from offblock.operators.planes import build_model_rows
from offblock.plans.workspace import snapshot
from offblock.schema import LABEL, TRAINING_INPUTS
from offblock.sources.tables import create_small_table

CURVE_SCHEMA = "n_trees int, n_rows bigint, train_rmse double, test_rmse double, baseline_rmse double"
BACKTEST_SCHEMA = "year int, month int, n_flights bigint, rmse double, mae double, baseline_rmse double"


def boosting_curve(
    table: TrainingTable, family: Family = GRADIENT_BOOSTING
) -> DataFrame:
    """Fit one boosted model and return its training and test RMSE after each iteration."""
    train, test = table.stored().split()
    training_set = TrainingSet(train)
    [regressor] = training_set.fit(family).regressors

    def compute_rmse_per_iteration(vectors_df: DataFrame) -> list[float]:
        return [
            math.sqrt(loss)
            for loss in regressor.evaluateEachIteration(vectors_df, "squared")
        ]

    train_errors = compute_rmse_per_iteration(training_set.vectors)
    n_test, baseline = test.rows.agg(
        count("*"), rmse(lit(training_set.mean_label), col(LABEL))
    ).first()
    test_errors = (
        compute_rmse_per_iteration(table.encoder.assemble(test.rows))
        if n_test
        else [None] * len(train_errors)
    )

    n_rows = training_set.n_rows + n_test
    curve = [
        (n_trees, n_rows, *errors, baseline)
        for n_trees, errors in enumerate(zip(train_errors, test_errors), 1)
    ]
    return create_small_table(training_set.spark, curve, CURVE_SCHEMA)


def backtest_latest_year(
    flights: DataFrame, planes: DataFrame, family: Family = GRADIENT_BOOSTING
) -> DataFrame:
    """Train on all earlier years and report monthly error metrics for the latest year.

    The latest year is held out from both the encoder and the model to prevent leakage. As in scoring,
    flights with a category not seen in training are dropped.
    """
    flights = snapshot(
        filter_for_training(flights).select("flight_id", *TRAINING_INPUTS)
    )
    inputs_df = build_model_rows(flights, planes)
    latest_year = inputs_df.agg(F.max("year")).first()[0]
    if latest_year is None:
        raise NoTrainingRowsError("no usable flight has a year")
    table = TrainingTable.build(flights.filter(col("year") < latest_year), planes)
    training_set = TrainingSet(table)
    model = training_set.fit(family)

    # A null month is imputed as 0 for the model but must stay null in the report.
    test_df = inputs_df.filter(col("year") == latest_year).withColumn(
        "reported_month", col("month")
    )
    prediction = col("prediction")
    label = col(LABEL)
    return (
        model.predict(
            table.encoder.transform(fill_missing_with_zero(test_df), unseen="skip")
        )
        .groupBy("year", col("reported_month").alias("month"))
        .agg(
            count("*").alias("n_flights"),
            rmse(prediction, label).alias("rmse"),
            mae(prediction, label).alias("mae"),
            rmse(lit(training_set.mean_label), label).alias("baseline_rmse"),
        )
    )
