"""Tests that gradient boosting on binned blocks produces the same trees as MLlib in fewer, cheaper passes."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, lit, pmod

from offblock.models import binning, boosting, tree_levels
from offblock.models.blocks import Bins, CodedRows
from offblock.models.boosting import is_supported_boosting
from offblock.models.families import DECISION_TREE, GRADIENT_BOOSTING
from offblock.models.features import FEATURES
from offblock.models.fitting import TrainingSet
from offblock.models.training_table import TrainingTable
from offblock.plans.shipping import ship_library
from tests.builders import flight, make_dataframe, make_plane

THREE_TREE_GBT = replace(
    GRADIENT_BOOSTING, fixed={**GRADIENT_BOOSTING.fixed, "maxIter": 3}
)


@pytest.fixture(scope="module")
def training(spark):
    """Build a training set large enough for five partitions, with negatives, zeros and predictive categories."""
    encoder = TrainingTable.build(
        make_dataframe(spark, "flights", [flight(1)]),
        make_dataframe(spark, "planes", [make_plane(1)]),
    ).encoder
    encoder = replace(encoder, sizes=dict.fromkeys(encoder.sizes, 9))
    feature_cols = {name: F.hash(lit(name), "id") for name in FEATURES}
    feature_cols = {
        name: pmod(hash_col, lit(9)) if "index" in name else hash_col % 200
        for name, hash_col in feature_cols.items()
    }
    df = (
        spark.range(210_000)
        .withColumns(feature_cols | {"flight_id": col("id"), "plane_id": lit(1)})
        .drop("id")
    )
    label = col("depdelay") + F.abs("taxiout") + col("origin_index") % 3 * 90
    return TrainingSet(
        TrainingTable(df.withColumn("arrdelay", label.cast("double")), encoder)
    )


def test_boosted_model_matches_mllib(training):
    params = {"max_depth": 4, "max_bins": 32}
    [model] = training.fit(THREE_TREE_GBT, params).regressors
    expected = THREE_TREE_GBT.estimator(params).fit(training.vectors)
    predictions = expected.transform(
        model.transform(training.vectors).withColumnRenamed("prediction", "boosted")
    )
    assert (
        predictions.agg(F.max(F.abs(col("boosted") - col("prediction")))).first()[0]
        < 1e-9
    )
    assert (model.totalNumNodes, model.treeWeights) == (
        expected.totalNumNodes,
        expected.treeWeights,
    )
    assert model.featureImportances.toArray() == pytest.approx(
        expected.featureImportances.toArray()
    )


def test_fits_share_one_compact_checkpoint_without_materializing_vectors(
    training, monkeypatch
):
    checkpoints = []

    def spy_checkpoint(df, checkpoint=binning.checkpoint):
        checkpoints.append(checkpoint(df))
        return checkpoints[-1]

    monkeypatch.setattr(
        TrainingSet,
        "vectors",
        property(lambda _: pytest.fail("a vector was stored for each row")),
    )
    monkeypatch.setattr(binning, "checkpoint", spy_checkpoint)
    df = training.rows.withColumn("arrdelay", col("arrdelay") % 300)
    new_training_set = TrainingSet(TrainingTable(df, training.encoder, is_stored=True))
    for family in (THREE_TREE_GBT, DECISION_TREE):
        new_training_set.fit(family, {"max_depth": 1, "max_bins": 32})

    [blocks] = checkpoints
    n_rows, n_bytes = blocks.agg(F.sum("n_rows"), F.sum(length("block"))).first()
    assert n_rows == training.n_rows and n_bytes < 40 * n_rows


def test_aggregates_only_smaller_child_of_large_node(spark):
    n_rows_aggregated = spark.sparkContext.accumulator(0)

    class RowCountingArray(np.ndarray):
        def take(self, indices):
            n_rows_aggregated.add(len(indices))
            return np.asarray(self).take(indices)

    ids = np.arange(100_000)
    columns = [
        (ids % 10 == 0).astype(np.uint8),
        (ids % 3).astype(np.uint8),
        np.zeros(len(ids), np.uint8),
    ]
    labels = 100.0 * columns[0] + 7 * (columns[1] == 1)
    blocks = spark.sparkContext.range(1, numSlices=1)
    blocks = blocks.map(
        lambda partition_id: tree_levels.Block(
            partition_id, [*columns[:2], columns[2].view(RowCountingArray)], labels
        )
    )
    ship_library(spark)

    [tree] = tree_levels.grow_trees(blocks, [2, 3, 1], {0, 2}, [2])

    assert sorted(node.totals.mean for node in tree if node.left < 0) == [
        0,
        7,
        100,
        107,
    ]
    assert n_rows_aggregated.value == 10_000


@pytest.mark.parametrize(("label", "n_bytes"), [(299.0, 2), (0.5, 8), (40_000.0, 8)])
def test_labels_are_downcast_only_when_lossless(label, n_bytes):
    rows = CodedRows(
        [np.zeros(1)], [np.zeros(2, np.uint8)], np.array([-119.0, label]), np.zeros(2)
    )
    block = tree_levels.as_block((0, rows), Bins([1], {}))
    assert block.labels.itemsize == n_bytes
    assert np.square(block.targets(0)).tolist() == [119**2, label**2]


def test_blocks_are_coalesced_to_one_task_per_core(spark):
    n_blocks = 3 * max(spark.sparkContext.defaultParallelism, 8)
    blocks = spark.sparkContext.parallelize(
        [tree_levels.Block(n, [], np.zeros(1)) for n in range(n_blocks)], n_blocks
    )
    ship_library(spark)
    partitions = (
        boosting._coalesce_to_cores(blocks)
        .map(lambda block: block.part)
        .glom()
        .collect()
    )
    assert set(map(len, partitions)) == {3} and sorted(sum(partitions, [])) == list(
        range(n_blocks)
    )


@pytest.mark.parametrize(
    "setting",
    [{"lossType": "absolute"}, {"subsamplingRate": 0.5}, {"minInstancesPerNode": 9}],
)
def test_unsupported_boosting_params_fall_back_to_mllib(spark, setting):
    assert not is_supported_boosting(GBTRegressor(**setting))
