"""Test that permutation RMSE from one tree traversal per row matches scoring each permuted row separately."""

from dataclasses import replace

import pytest
from pyspark.sql.functions import col, explode, expr, lit, struct

from offblock.functions.aggregates import rmse
from offblock.models.delay_model import DelayModel
from offblock.models.families import DECISION_TREE, GRADIENT_BOOSTING
from offblock.models.features import FEATURES
from offblock.models.permutations import UNPERMUTED_SLOT, compute_rmse_by_permuted_slot
from offblock.models.relevance import compute_feature_importances
from offblock.models.training_table import TrainingTable
from tests.test_forest import make_training_set

TWO_TREE_GBT = replace(
    GRADIENT_BOOSTING, fixed={**GRADIENT_BOOSTING.fixed, "maxIter": 2}
)


@pytest.fixture(scope="module")
def training(spark):
    return make_training_set(spark, 2_000)


@pytest.mark.parametrize(
    "family", [TWO_TREE_GBT, DECISION_TREE], ids=lambda family: family.name
)
def test_single_traversal_rmse_matches_brute_force(training, family):
    model, df = training.fit(family), training.rows
    donor_df = df.select(
        (col("flight_id") + 1).alias("flight_id"), struct(*FEATURES).alias("other")
    )
    paired_df = df.join(donor_df, "flight_id")
    permuted_df = paired_df.withColumn(
        "slot", explode(lit([UNPERMUTED_SLOT, *range(len(FEATURES))]))
    ).withColumns(
        {
            name: expr(f"IF(slot = {slot}, other.{name}, {name})")
            for slot, name in enumerate(FEATURES)
        }
    )
    expected_df = (
        model.predict(permuted_df)
        .groupBy("slot")
        .agg(rmse(col("prediction"), col("arrdelay")))
    )

    rmse_by_slot = compute_rmse_by_permuted_slot(
        model.regressors[0], paired_df, "other"
    )

    assert rmse_by_slot == pytest.approx(dict(expected_df.collect()), rel=1e-12)
    assert rmse_by_slot[FEATURES.index("month")] == rmse_by_slot[UNPERMUTED_SLOT]
    assert rmse_by_slot == compute_rmse_by_permuted_slot(
        model.regressors[0], paired_df.repartition(3), "other"
    )


def test_feature_importances_do_not_duplicate_rows_per_feature(training, monkeypatch):
    monkeypatch.setattr(
        DelayModel,
        "predict",
        lambda *_: pytest.fail("every variant was predicted on its own"),
    )
    table = TrainingTable(training.rows.drop("fold"), training.encoder, is_stored=True)
    most_important = max(
        compute_feature_importances(table, TWO_TREE_GBT).collect(),
        key=lambda row: row.shuffled_rmse,
    )
    assert most_important.feature == "depdelay"
