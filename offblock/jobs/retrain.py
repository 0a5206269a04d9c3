"""Retrain on the history merged with new reports, and promote the candidate if it outperforms the saved model."""

from functools import reduce
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, count, desc, lit

from offblock.functions.aggregates import rmse
from offblock.models.delay_model import DelayModel
from offblock.models.families import FAMILIES_BY_NAME
from offblock.models.fitting import fit_model
from offblock.models.scoring import predict_scorable
from offblock.models.training_table import ROW_KEY, TrainingTable
from offblock.operators.cleaning import filter_for_training
from offblock.operators.merging import initialize_history, merge_reports
from offblock.operators.planes import with_planes
from offblock.schema import LABEL, TRAINING_INPUTS
from offblock.sources.results import log_training
from offblock.sources.tables import (
    read_flights,
    read_planes,
    read_reports,
    create_small_table,
)

_COLUMNS = "model string, n_train bigint, n_test bigint, test_rmse double, baseline_rmse double, is_active boolean"


def retrain(
    spark: SparkSession,
    flights_path: str,
    reports_path: str,
    planes_path: str,
    model_path: str,
    log_path: str,
) -> DataFrame:
    """Compare the saved model to a candidate with the same hyperparameters, returning one row per model.

    The holdout set is the latest month of flights newly inserted from the reports. The candidate is trained
    on all other flights. Both models are evaluated on the holdout rows that both can encode. The candidate
    replaces the saved model only if its RMSE is strictly lower, and the resulting active model is logged.
    """
    current = DelayModel.load(spark, model_path)
    planes = read_planes(spark, planes_path)
    history = initialize_history(read_flights(spark, flights_path), TRAINING_INPUTS)
    flights = filter_for_training(
        merge_reports(history, read_reports(spark, reports_path))
    )
    is_holdout = _build_holdout_filter(flights, planes)

    table = TrainingTable.build(flights.filter(~is_holdout), planes)
    models = {
        "current": current,
        "candidate": fit_model(table, FAMILIES_BY_NAME[current.family], current.params),
    }
    n_test, metrics = _evaluate_on_common_rows(
        models, flights.filter(is_holdout), planes
    )

    active = (
        "candidate"
        if n_test and metrics["candidate"][0] < metrics["current"][0]
        else "current"
    )
    if active == "candidate":
        models[active].save(model_path)
    log_training(
        spark, log_path, uuid4().hex, current.family, metrics[active][0], model=active
    )
    rows = [
        (name, model.n_rows, n_test, *metrics[name], name == active)
        for name, model in models.items()
    ]
    return create_small_table(spark, rows, _COLUMNS)


def _build_holdout_filter(flights: DataFrame, planes: DataFrame) -> Column:
    is_new = col("merge_action") == "inserted"
    months = (
        with_planes(flights.filter(is_new), planes).select("year", "month").dropna()
    )
    latest = months.orderBy(desc("year"), desc("month")).first()
    if latest is None:
        return lit(False)
    return (
        is_new
        & col("year").eqNullSafe(latest.year)
        & col("month").eqNullSafe(latest.month)
    )


def _evaluate_on_common_rows(
    models: dict[str, DelayModel], flights: DataFrame, planes: DataFrame
) -> tuple[int, dict[str, list]]:
    """Return the number of rows all models can score, and each model's RMSE and mean-label baseline RMSE on them."""
    predictions = (
        predict_scorable(flights, planes, model, floor=None).select(
            *ROW_KEY, LABEL, col("prediction").alias(name)
        )
        for name, model in models.items()
    )
    joined = reduce(
        lambda left, right: left.join(right, [*ROW_KEY, LABEL]), predictions
    )
    label = col(LABEL)
    rmse_exprs = (
        array(rmse(col(name), label), rmse(lit(m.mean_label), label))
        for name, m in models.items()
    )
    n_test, *metrics = joined.agg(count("*"), *rmse_exprs).first()
    return n_test, dict(zip(models, metrics))
