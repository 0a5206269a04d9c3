"""Queries that train, tune and compare arrival delay models. Predictions here are never clipped to 0."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from offblock.jobs.prepare import prepare
from offblock.jobs.retrain import retrain
from offblock.jobs.train import publish_winner, train
from offblock.models import diagnostics, relevance
from offblock.models.delay_model import DelayModel
from offblock.models.families import (
    DECISION_TREE,
    FAMILIES,
    GRADIENT_BOOSTING,
    LINEAR,
    RANDOM_FOREST,
    Family,
    Params,
)
from offblock.models.fitting import fit_model
from offblock.models.linear import Moments
from offblock.models.route_effects import RouteEffectsModel, select_training_rows
from offblock.models.selection import compare_families
from offblock.models.training_table import ROW_KEY
from offblock.operators.splitting import is_train, with_split
from offblock.plans.lookups import spread
from offblock.queries.common import (
    empty_without_training_rows,
    resolve_output_path,
    train_and_save_scoring_model,
    load_training_table,
)
from offblock.schema import LABEL
from offblock.sources.tables import (
    read_table,
    read_tables,
    create_small_table,
    table_path,
)


def fit_linear_regression(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit a ridge regression model on the training split, save it, and score both splits."""
    return fit_and_predict(spark, data_dir, LINEAR, output)


def fit_decision_tree(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit a decision tree regressor on the training split, save it, and score both splits."""
    return fit_and_predict(spark, data_dir, DECISION_TREE, output)


def fit_gradient_boosting(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit a gradient-boosted tree (GBT) model on the training split, save it, and score both splits."""
    return fit_and_predict(spark, data_dir, GRADIENT_BOOSTING, output)


def fit_random_forest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit a random forest on the training split, save it, and score both splits."""
    return fit_and_predict(spark, data_dir, RANDOM_FOREST, output)


@empty_without_training_rows(
    "flight_id bigint, plane_id bigint, split string, arrdelay double, prediction double"
)
def fit_and_predict(
    spark: SparkSession, data_dir: str, family: Family, output: str | None = None
) -> DataFrame:
    """Fit a model with the family's tuned hyperparameters, save and reload it, and score both splits."""
    table = load_training_table(spark, data_dir).stored()
    train_split, _ = table.split()
    model_path = resolve_output_path(spark, output, "model")
    fit_model(train_split, family).save(model_path)
    predictions = DelayModel.load(spark, model_path).predict(
        spread(table.rows) if family.grows_trees else table.rows
    )
    return with_split(predictions).select(*ROW_KEY, "split", LABEL, "prediction")


@empty_without_training_rows(
    "flight_id bigint, split string, arrdelay double, prediction double"
)
def one_hot_linear_regression(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit and save a linear model with one-hot encoded carriers and airports, and score both splits."""
    flights = with_split(select_training_rows(read_table(spark, data_dir, "flights")))
    model = RouteEffectsModel.fit(flights.filter(is_train()))
    model.save(resolve_output_path(spark, output, "model"))
    return model.predict(flights).select("flight_id", "split", LABEL, "prediction")


def ridge_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ridge coefficients (minutes of delay per feature unit) fitted on the full training table."""
    return _fit_coefficients(spark, data_dir, [LINEAR.tuned]).select(
        "term", "coefficient"
    )


def elastic_net_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the coefficients at each grid point with an L1 penalty, showing which remain nonzero."""
    return _fit_coefficients(
        spark,
        data_dir,
        [params for params in LINEAR.grid_points() if params["l1_share"] > 0],
    )


def tune_linear_regression(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Tune the linear model's regularization strength and L1 ratio with cross-validation."""
    return tune_family(spark, data_dir, LINEAR, output)


def tune_decision_tree(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Tune the decision tree's depth and bin count with cross-validation."""
    return tune_family(spark, data_dir, DECISION_TREE, output)


def tune_gradient_boosting(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Tune the GBT model's depth and bin count with cross-validation."""
    return tune_family(spark, data_dir, GRADIENT_BOOSTING, output)


def tune_random_forest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Tune the random forest's depth, number of trees and bin count with cross-validation."""
    return tune_family(spark, data_dir, RANDOM_FOREST, output)


def tune_family(
    spark: SparkSession, data_dir: str, family: Family, output: str | None = None
) -> DataFrame:
    """Return cross-validation RMSE per grid point. Refit and save the best model and report its test RMSE."""
    comparison = compare_families(
        load_training_table(spark, data_dir), [family], tune=True
    )
    best_candidate = comparison.winner
    search = comparison.winner.search
    best_candidate.model.save(resolve_output_path(spark, output, "model"))

    rows = [
        (
            *params.values(),
            comparison.n_rows,
            cv_rmse,
            i == search.best,
            best_candidate.test_rmse if i == search.best else None,
        )
        for i, (params, cv_rmse) in enumerate(zip(search.points, search.cv_rmse))
    ]
    param_fields = (
        f"{name} {'int' if isinstance(value, int) else 'double'}"
        for name, value in search.points[0].items()
    )
    schema_ddl = ", ".join(
        [
            *param_fields,
            "n_rows bigint, cv_rmse double, is_best boolean, test_rmse double",
        ]
    )
    return create_small_table(spark, rows, schema_ddl)


def compare_model_families(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    families: Sequence[Family] = FAMILIES,
) -> DataFrame:
    """Rank model families on the same test split using their tuned hyperparameters; save and log the best model."""
    comparison = compare_families(load_training_table(spark, data_dir), families)
    publish_winner(
        spark,
        comparison.winner,
        resolve_output_path(spark, output, "model"),
        resolve_output_path(spark, output, "training_log"),
    )
    return comparison.leaderboard(spark).drop("grid_points", "best_params", "cv_rmse")


def train_and_select_model(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    families: Sequence[Family] = FAMILIES,
) -> DataFrame:
    """Write the training table, tune and compare the model families on it, and save and log the best model."""
    training_path, model_path, log_path = (
        resolve_output_path(spark, output, name)
        for name in ("training_table", "model", "training_log")
    )
    prepare(
        spark,
        table_path(data_dir, "flights"),
        table_path(data_dir, "planes"),
        training_path,
    )
    return train(spark, training_path, model_path, log_path, families).drop(
        "test_mae", "test_r2"
    )


def retrain_and_promote_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save a GBT model trained on historical flights, retrain with the reports merged in, and keep the better model."""
    sources = (
        table_path(data_dir, name) for name in ("flights", "flight_reports", "planes")
    )
    model_path = train_and_save_scoring_model(spark, data_dir, output)
    return retrain(
        spark, *sources, model_path, resolve_output_path(spark, output, "training_log")
    )


@empty_without_training_rows(diagnostics.CURVE_SCHEMA)
def boosting_error_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return training and test error per boosting iteration to show whether more trees would help."""
    return diagnostics.boosting_curve(load_training_table(spark, data_dir))


@empty_without_training_rows(diagnostics.BACKTEST_SCHEMA)
def later_year_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a GBT model on earlier years and return its monthly error for the latest year."""
    return diagnostics.backtest_latest_year(
        *read_tables(spark, data_dir, "flights", "planes")
    )


@empty_without_training_rows(relevance.IMPORTANCE_SCHEMA)
def feature_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the GBT model's feature importances on the training and test splits."""
    return relevance.compute_feature_importances(load_training_table(spark, data_dir))


def _fit_coefficients(
    spark: SparkSession, data_dir: str, param_grid: Sequence[Params]
) -> DataFrame:
    moments = Moments.of(load_training_table(spark, data_dir).rows)
    rows = [
        (*params.values(), *term)
        for params in param_grid
        if moments
        for term in moments.fit(**params).terms()
    ]
    return create_small_table(
        spark, rows, "penalty double, l1_share double, term string, coefficient double"
    )
