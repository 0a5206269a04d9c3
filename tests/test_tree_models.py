"""Tests for tree models and their hyperparameter search, checked against held-out rows and independent fits."""

from dataclasses import replace
from statistics import fmean

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit, pmod, when

from offblock.errors import NoTrainingRowsError
from offblock.models.delay_model import DelayModel
from offblock.models.diagnostics import backtest_latest_year, boosting_curve
from offblock.models.families import (
    DECISION_TREE,
    FAMILIES,
    GRADIENT_BOOSTING,
    RANDOM_FOREST,
)
from offblock.models.features import FEATURES
from offblock.models.fitting import TrainingSet, fit_model, plan_tree_groups
from offblock.models.nested_trees import (
    evaluate_truncated_ensembles,
    extract_node_arrays,
)
from offblock.models.training_table import TrainingTable
from offblock.operators.splitting import is_test, with_split
from offblock.queries import scoring, training
from tests.builders import flight, make_dataframe, make_plane
from tests.comparison import assert_same_rows

THREE_TREE_GBT = replace(
    GRADIENT_BOOSTING, fixed={**GRADIENT_BOOSTING.fixed, "maxIter": 3}
)


@pytest.fixture(scope="module")
def train_split(sample_table):
    return TrainingSet(sample_table.split()[0])


def rmse(errors):
    return np.sqrt(np.mean(np.square(errors)))


def test_default_param_grid_sizes():
    assert [len(family.grid_points()) for family in FAMILIES] == [9, 6, 6, 18]


def test_decision_tree_predicts_leaf_mean_and_treats_indexed_features_as_categorical(
    train_split,
):
    model = train_split.fit(DECISION_TREE)
    leaf_means = (
        model.predict(train_split.rows).groupBy("prediction").avg("arrdelay").collect()
    )
    assert 1 < len(leaf_means) <= 2**10
    assert all(prediction == pytest.approx(mean) for prediction, mean in leaf_means)
    debug_string = model.regressors[0].toDebugString
    assert "feature 3 in {" in debug_string and "feature 3 <=" not in debug_string


@pytest.mark.parametrize(
    "family",
    [DECISION_TREE, THREE_TREE_GBT, RANDOM_FOREST],
    ids=lambda family: family.name,
)
def test_model_is_independent_of_partitioning_when_input_size_triggers_sampling(
    spark, family
):
    encoder = TrainingTable.build(
        make_dataframe(spark, "flights", [flight(1)]),
        make_dataframe(spark, "planes", [make_plane(1)]),
    ).encoder
    feature_exprs = {
        name: pmod(F.hash(lit(name), "id"), lit(2 if "index" in name else 5_000))
        for name in FEATURES
    }
    df = (
        spark.range(40_000)
        .withColumns(feature_exprs | {"flight_id": col("id"), "plane_id": lit(1)})
        .drop("id")
    )
    df = df.withColumn(
        "arrdelay", floor((col("depdelay") + col("taxiout")) / 50).cast("double")
    )
    params = family.tuned | {"max_depth": 4, "max_bins": 32}

    partitioned_dfs = df.coalesce(1), df.repartition(7).sortWithinPartitions("month")
    models = (
        fit_model(TrainingTable(partitioned_df, encoder), family, params)
        for partitioned_df in partitioned_dfs
    )
    assert_same_rows(
        *(model.predict(df).select("flight_id", "prediction") for model in models)
    )


def test_random_forest_bootstraps_with_fewer_rows_than_levels(sample_table):
    small_table = replace(
        sample_table, rows=sample_table.rows.orderBy("flight_id", "plane_id").limit(8)
    )
    forest = fit_model(small_table, RANDOM_FOREST)
    n_leaves = [
        (tree.numNodes + 1) // 2 for group in forest.regressors for tree in group.trees
    ]
    assert len(n_leaves) == 20 and 3 < fmean(n_leaves) < 6


def test_random_forest_is_unaffected_by_row_order_test_labels_and_save_load(
    spark, sample_table, tmp_path
):
    params = {"max_depth": 3, "n_trees": 10, "max_bins": 32}
    masked_label = when(is_test(), 0.0).otherwise(col("arrdelay"))
    modified_df = (
        with_split(sample_table.rows)
        .withColumn("arrdelay", masked_label)
        .drop("split", "fold")
        .repartition(5)
    )
    fit_model(
        replace(sample_table, rows=modified_df).split()[0], RANDOM_FOREST, params
    ).save(str(tmp_path))
    reference_model = fit_model(sample_table.split()[0], RANDOM_FOREST, params)

    predictions_df = DelayModel.load(spark, str(tmp_path)).predict(sample_table.rows)

    assert_same_rows(
        predictions_df.drop("features"),
        reference_model.predict(sample_table.rows).drop("features"),
    )
    row = predictions_df.first()
    tree_predictions = [
        tree.predict(row.features)
        for group in reference_model.regressors
        for tree in group.trees
    ]
    assert len(set(tree_predictions)) == 10 and row.prediction == pytest.approx(
        fmean(tree_predictions)
    )


def test_truncated_forest_rmse_matches_mllib(train_split):
    params = {"max_depth": 6, "n_trees": 10, "max_bins": 300}
    groups = [
        train_split.grow(RANDOM_FOREST, group, without_fold=0)
        for group in plan_tree_groups(params)
    ]
    validation_df = train_split.fold(0)
    trees = [tree for group in groups for tree in group.trees]
    tree_errors = [
        tree.transform(validation_df).selectExpr("prediction - arrdelay").collect()
        for tree in trees
    ]
    node_arrays = [
        extract_node_arrays(validation_df.sparkSession, group) for group in groups
    ]
    rmses = evaluate_truncated_ensembles(
        node_arrays,
        validation_df,
        [{"max_depth": 6, "n_trees": size} for size in (1, 7, 10)],
    )
    assert rmses == pytest.approx(
        [rmse(np.mean(tree_errors[:size], axis=0)) for size in (1, 7, 10)]
    )


def test_backtest_excludes_test_year_from_training(spark):
    train_flights = [
        flight(n, year=2021 + n // 10, depdelay=n % 2 * 50, arrdelay=n % 2 * 40)
        for n in range(20)
    ]
    holdout_flights = [
        flight(100, month=1, depdelay=50, arrdelay=43),
        flight(101, month=1, depdelay=0, arrdelay=-4),
        flight(102, month=None, depdelay=0, arrdelay=1),
        flight(103, month=2, origin="NEW"),
        flight(104, year=None, arrdelay=250),
        flight(105, year=2030, cancelled=1),
    ]
    tables = make_dataframe(
        spark, "flights", train_flights + holdout_flights
    ), make_dataframe(spark, "planes", [make_plane(1)])
    assert {
        row.month: row for row in backtest_latest_year(*tables, DECISION_TREE).collect()
    } == {
        1: (
            2023,
            1,
            2,
            pytest.approx(rmse([3, 4])),
            3.5,
            pytest.approx(rmse([23, 24])),
        ),
        None: (2023, None, 1, 1, 1, 19),
    }


def test_queries_return_empty_or_raise_without_training_rows(spark, empty_dir):
    for query in (
        training.fit_decision_tree,
        training.ridge_coefficients,
        training.one_hot_linear_regression,
        training.later_year_backtest,
        training.feature_importances,
    ):
        assert query(spark, empty_dir).collect() == []
    for query in (training.compare_model_families, scoring.score_datasets):
        with pytest.raises(NoTrainingRowsError):
            query(spark, empty_dir)
