"""Tests that forests trained on binned blocks match MLlib for the same seed, without calling MLlib's fit."""

from dataclasses import replace

import pytest
from pyspark.ml.regression import DecisionTreeRegressor, RandomForestRegressor
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod

from offblock.models.families import DECISION_TREE, RANDOM_FOREST
from offblock.models.features import FEATURES
from offblock.models.fitting import TrainingSet, TreeGroup
from offblock.models.nested_trees import (
    evaluate_truncated_ensembles,
    extract_node_arrays,
)
from offblock.models.training_table import TrainingTable
from tests.builders import flight, make_dataframe, make_plane


def make_training_set(spark, n_rows, label_scale=1.0):
    """Build a synthetic training set with negative values, zeros, a constant feature and predictive categories."""
    encoder = TrainingTable.build(
        make_dataframe(spark, "flights", [flight(1)]),
        make_dataframe(spark, "planes", [make_plane(1)]),
    ).encoder
    encoder = replace(encoder, sizes=dict.fromkeys(encoder.sizes, 9))
    feature_cols = {name: F.hash(lit(name), "id") for name in FEATURES}
    feature_cols = {
        name: pmod(hashed, lit(9)) if "index" in name else hashed % 150
        for name, hashed in feature_cols.items()
    }
    df = spark.range(n_rows).withColumns(
        feature_cols | {"flight_id": col("id"), "plane_id": lit(1), "month": lit(3)}
    )
    label = col("depdelay") + F.abs("taxiout") + col("origin_index") % 3 * 90
    return TrainingSet(
        TrainingTable(
            df.drop("id").withColumn("arrdelay", label * label_scale), encoder
        )
    )


def assert_same_predictions(model, expected_model, vectors):
    predictions = expected_model.transform(
        model.transform(vectors).withColumnRenamed("prediction", "grown")
    )
    assert (
        predictions.agg(F.max(F.abs(col("grown") - col("prediction")))).first()[0]
        < 1e-9
    )


@pytest.mark.parametrize(
    ("n_rows", "n_trees", "megabytes"), [(130_000, 3, 256), (900, 25, 2)]
)
def test_forest_matches_mllib_without_calling_mllib_fit(
    spark, monkeypatch, n_rows, n_trees, megabytes
):
    training = make_training_set(spark, n_rows)
    family = replace(
        RANDOM_FOREST, fixed={**RANDOM_FOREST.fixed, "maxMemoryInMB": megabytes}
    )
    group = TreeGroup({"max_depth": 7, "n_trees": n_trees, "max_bins": 64}, 50)
    expected = family.estimator(*group).fit(training.vectors.filter(col("fold") != 1))

    monkeypatch.setattr(
        RandomForestRegressor,
        "_fit",
        lambda *_: pytest.fail("the forest was left to MLlib"),
    )
    model = training.grow(family, group, without_fold=1)
    assert_same_predictions(model, expected, training.vectors)
    assert model.featureImportances.toArray() == pytest.approx(
        expected.featureImportances.toArray()
    )

    param_grid = [
        {"max_depth": depth, "n_trees": size}
        for depth in (2, 7)
        for size in (1, n_trees)
    ]
    errors = evaluate_truncated_ensembles(
        [training.grow_nodes(family, group, 1)], training.fold(1), param_grid
    )
    assert errors == pytest.approx(
        evaluate_truncated_ensembles(
            [extract_node_arrays(spark, expected)], training.fold(1), param_grid
        ),
        rel=1e-12,
    )


def test_decision_tree_matches_mllib_without_calling_mllib_fit(spark, monkeypatch):
    training = make_training_set(spark, 30_000)
    expected = DECISION_TREE.estimator(DECISION_TREE.tuned).fit(training.vectors)

    monkeypatch.setattr(
        DecisionTreeRegressor,
        "_fit",
        lambda *_: pytest.fail("the tree was left to MLlib"),
    )
    [model] = training.fit(DECISION_TREE).regressors
    assert_same_predictions(model, expected, training.vectors)
    assert (type(model), model.numNodes, model.getMaxDepth()) == (
        type(expected),
        expected.numNodes,
        10,
    )


def test_bootstrap_sampling_does_not_scan_rows(spark, monkeypatch):
    training = make_training_set(spark, 50_000)
    group = TreeGroup({"max_depth": 2, "n_trees": 3, "max_bins": 16}, 42)
    vectors = training.vectors
    expected = RANDOM_FOREST.estimator(*group).fit(vectors)

    monkeypatch.setattr(
        TrainingSet,
        "vectors",
        property(lambda _: pytest.fail("the rows were read one by one")),
    )
    assert_same_predictions(training.grow(RANDOM_FOREST, group), expected, vectors)


@pytest.mark.parametrize("unit", [0.25, 1e9])
def test_forest_matches_mllib_for_fractional_and_large_labels(spark, unit):
    training = make_training_set(spark, 300, unit)
    group = TreeGroup({"max_depth": 2, "n_trees": 2, "max_bins": 16}, 42)
    expected = RANDOM_FOREST.estimator(*group).fit(training.vectors)
    assert_same_predictions(
        training.grow(RANDOM_FOREST, group), expected, training.vectors
    )
