"""Tests comparing the linear models with MLlib and with NumPy reference solutions on the collected rows."""

from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, lit

from offblock.models.families import LINEAR
from offblock.models.features import FEATURES
from offblock.models.fitting import fit_model
from offblock.models.linear import Moments
from offblock.models.route_effects import (
    EFFECT_CATEGORIES,
    RouteEffectsModel,
    select_training_rows,
)
from offblock.operators.splitting import with_split
from offblock.queries import training
from offblock.queries.common import load_training_table
from offblock.sources.tables import read_table
from tests.builders import flight, make_dataframe


@pytest.fixture(scope="module")
def rows(sample_table):
    return with_split(sample_table.rows).toPandas()


def split_features_and_target(pdf):
    return pdf[list(FEATURES)].to_numpy(float), pdf.arrdelay.to_numpy()


def fit_ridge(x, y, penalty):
    """Return the coefficients and intercept of the closed-form ridge solution."""
    z = (x - x.mean(axis=0)) / x.std(axis=0)
    weights = np.linalg.solve(
        z.T @ z / len(y) + np.eye(x.shape[1]) * penalty / y.std(), z.T @ y / len(y)
    )
    coefficients = weights / x.std(axis=0)
    return coefficients, y.mean() - x.mean(axis=0) @ coefficients


def compute_ridge_rmse(train, test, penalty):
    coefficients, intercept = fit_ridge(*split_features_and_target(train), penalty)
    x, y = split_features_and_target(test)
    return np.sqrt(np.mean((x @ coefficients + intercept - y) ** 2))


def assert_optimal(x, y, coefficients, intercept, penalty, l1_ratio):
    """Assert the KKT conditions, which are necessary and sufficient for minimizing the elastic net objective."""
    weights = coefficients * x.std(axis=0)
    residual = y - x @ coefficients - intercept
    neg_gradient = (x / x.std(axis=0)).T @ residual / len(y) - penalty * (
        1 - l1_ratio
    ) / y.std() * weights
    l1 = penalty * l1_ratio
    assert residual.mean() == pytest.approx(0, abs=1e-8)
    assert neg_gradient[weights != 0] == pytest.approx(
        l1 * np.sign(weights[weights != 0]), abs=1e-6
    )
    assert np.all(np.abs(neg_gradient[weights == 0]) <= l1 + 1e-6)


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_ridge_coefficients_match_closed_form(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    coefficients, intercept = fit_ridge(
        *split_features_and_target(
            load_training_table(spark, data_dir).rows.toPandas()
        ),
        penalty=0.01
    )
    expected = dict(zip(FEATURES, coefficients), intercept=intercept)
    assert dict(
        training.ridge_coefficients(spark, data_dir).collect()
    ) == pytest.approx(expected, rel=1e-7)


def test_elastic_net_coefficients_are_optimal_and_sparse(spark, sample_dir, rows):
    result = training.elastic_net_coefficients(spark, sample_dir).toPandas()
    fits = result.pivot(
        index=["penalty", "l1_share"], columns="term", values="coefficient"
    )
    assert list(fits.index) == [
        (penalty, l1_ratio) for penalty in (0.01, 0.1, 1) for l1_ratio in (0.5, 1)
    ]
    for params, fit in fits.iterrows():
        assert_optimal(
            *split_features_and_target(rows),
            fit[list(FEATURES)].to_numpy(),
            fit.intercept,
            *params
        )
    assert (fits.loc[1, 1] == 0).sum() > (fits.loc[0.01, 1] == 0).sum()


@pytest.mark.parametrize(
    "constants",
    [{}, {"month": 7, "distance_scaled": 0}],
    ids=["varied", "constant_features"],
)
@pytest.mark.parametrize(
    "point",
    [LINEAR.tuned, {"penalty": 0.1, "l1_share": 0.5}],
    ids=["ridge", "elastic_net"],
)
def test_fit_from_moments_matches_mllib(sample_table, point, constants):
    table = replace(
        sample_table,
        rows=sample_table.rows.withColumns({c: lit(v) for c, v in constants.items()}),
    )
    expected = LINEAR.estimator(point).fit(table.encoder.assemble(table.rows))
    for model in (
        *fit_model(table, LINEAR, point).regressors,
        Moments.of(table.rows).fit(**point),
    ):
        assert [*model.coefficients, model.intercept] == pytest.approx(
            [*expected.coefficients, expected.intercept], abs=1e-3
        )


def test_lasso_converges_with_collinear_features(sample_table):
    collinear_df = sample_table.rows.withColumns(
        {"taxiout": col("depdelay"), "month": col("dayofweek") + 10**9}
    )
    model = Moments.of(collinear_df).fit(0.01, 1.0)
    x, y = split_features_and_target(collinear_df.toPandas())
    x[:, 0] -= 10**9
    assert_optimal(
        x,
        y,
        model.coefficients,
        y.mean() - x.mean(axis=0) @ model.coefficients,
        0.01,
        1.0,
    )


def test_constant_columns_yield_zero_coefficients(sample_table):
    constant_feature_model = Moments.of(
        sample_table.rows.withColumn("taxiout", lit(0.1))
    ).fit(**LINEAR.tuned)
    assert [name for name, value in constant_feature_model.terms() if value == 0] == [
        "taxiout"
    ]
    constant_label_model = Moments.of(
        sample_table.rows.withColumn("arrdelay", lit(7.0))
    ).fit(**LINEAR.tuned)
    assert (
        constant_label_model.intercept,
        constant_label_model.coefficients.any(),
    ) == (7, False)


def test_linear_tuning_matches_reference_cross_validation(spark, sample_dir, rows):
    cv_results = training.tune_linear_regression(spark, sample_dir).toPandas()
    train = rows[rows.split == "train"]
    assert len(cv_results) == 9 and set(cv_results.n_rows) == {len(rows)}
    for result in cv_results[cv_results.l1_share == 0].itertuples():
        fold_rmses = [
            compute_ridge_rmse(
                train[train.fold != k], train[train.fold == k], result.penalty
            )
            for k in range(5)
        ]
        assert result.cv_rmse == pytest.approx(np.mean(fold_rmses), rel=1e-8)
    assert (
        cv_results.index[cv_results.is_best].tolist()
        == cv_results.test_rmse.dropna().index.tolist()
        == [cv_results.cv_rmse.idxmin()]
    )


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_route_effects_match_ridge_on_unaggregated_flights(
    spark, request, tables, tmp_path
):
    data_dir = request.getfixturevalue(tables)
    result = training.one_hot_linear_regression(spark, data_dir, str(tmp_path))
    flights = select_training_rows(read_table(spark, data_dir, "flights")).drop(
        "arrdelay"
    )
    pdf = flights.join(result, "flight_id", "full").toPandas()
    train_mask = (pdf.split == "train").to_numpy()
    x = pd.get_dummies(pdf[["depdelay", *EFFECT_CATEGORIES]]).to_numpy(float)
    x = x[:, x[train_mask].std(axis=0) > 0]
    coefficients, intercept = fit_ridge(
        x[train_mask], pdf.arrdelay.to_numpy()[train_mask], penalty=0.01
    )
    assert pdf.prediction.to_numpy() == pytest.approx(
        x @ coefficients + intercept, abs=1e-6
    )

    model = RouteEffectsModel.load(spark, str(tmp_path / "model"))
    unseen_df = make_dataframe(
        spark, "flights", [flight(1, uniquecarrier=None, origin="NEW", dest="NEW")]
    )
    assert model.predict(unseen_df).first().prediction == pytest.approx(
        intercept + 10 * coefficients[0], abs=1e-6
    )
