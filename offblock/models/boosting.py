"""Gradient boosting with squared loss over cached blocks of binned rows.

Trains the same trees as MLlib's ``GBTRegressor`` and returns them as a ``GBTRegressionModel``. MLlib
caches several objects per row and iterates over them at every level of every tree. Here a row takes about
31 bytes across a few arrays, so a long history fits in memory and each pass is several times cheaper.
"""

import math
from collections.abc import Sequence
from contextlib import ExitStack
from functools import partial
from operator import attrgetter

from pyspark import RDD, StorageLevel
from pyspark.ml import Estimator
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import SparkSession

from offblock.models.binning import CodedTable
from offblock.models.blocks import Bins
from offblock.models.ensembles import build_ensemble_model
from offblock.models.tree_levels import (
    Node,
    Tree,
    as_block,
    grow_trees,
    add_tree_predictions,
)
from offblock.plans.workspace import mounted_folder

_SUPPORTED_PARAMS = {
    *("featuresCol", "labelCol", "lossType", "maxIter", "stepSize"),
    *("maxDepth", "maxBins", "seed", "checkpointInterval"),
}

# Starting a Python task costs about as much as a pass over a million rows, so each task processes several blocks.
_MAX_BLOCKS_PER_TASK = 10

# Lower bound on the core count, since defaultParallelism excludes executors that are still starting.
_MIN_CORES = 8


def is_supported_boosting(estimator: Estimator) -> bool:
    """Return whether ``fit_boosted_models`` supports the estimator: squared loss, no row or feature subsampling."""
    explicit_params = {
        param.name for param in estimator.params if estimator.isSet(param)
    }
    return (
        isinstance(estimator, GBTRegressor)
        and explicit_params <= _SUPPORTED_PARAMS
        and estimator.getLossType() == "squared"
    )


def fit_boosted_models(
    estimator: GBTRegressor, table: CodedTable, bins: Bins, depths: Sequence[int]
) -> list[GBTRegressionModel]:
    """Fit one boosted model per maximum depth in ``depths`` on ``table``, using the given ``bins``."""
    weights = [1.0] + [estimator.getStepSize()] * (estimator.getMaxIter() - 1)

    trees_by_iteration = []
    with mounted_folder(
        table.spark
    ) as bins_folder, ExitStack() as current_stack, ExitStack() as previous_stack:
        blocks = _coalesce_to_cores(
            table.blocks.map(partial(as_block, bins=bins, folder=bins_folder))
        )
        for weight in weights:
            # Cached blocks reference their prediction files, so unpersist them before that folder is deleted.
            current_stack.callback(
                blocks.persist(StorageLevel.MEMORY_AND_DISK_DESER).unpersist,
                blocking=True,
            )
            nodes_folder = current_stack.enter_context(mounted_folder(table.spark))
            trees_by_iteration.append(
                grow_trees(
                    blocks, bins.sizes, set(bins.thresholds), depths, nodes_folder
                )
            )
            previous_stack.close()
            previous_stack.push(current_stack.pop_all())
            predictions_folder = current_stack.enter_context(
                mounted_folder(table.spark)
            )
            blocks = add_tree_predictions(
                blocks,
                trees_by_iteration[-1],
                weight,
                max(bins.sizes),
                predictions_folder,
                nodes_folder,
            )
    to_model = partial(_to_mllib_model, table.spark, weights, bins)
    return [
        to_model(estimator.copy().setMaxDepth(depth), trees)
        for depth, trees in zip(depths, zip(*trees_by_iteration))
    ]


def _coalesce_to_cores(blocks: RDD) -> RDD:
    """Repartition the blocks down to one or a few tasks per core.

    Each block is still aggregated separately, so the core count does not affect the model.
    """
    n_cores = max(blocks.context.defaultParallelism, _MIN_CORES)
    n_tasks = n_cores * math.ceil(
        blocks.getNumPartitions() / (n_cores * _MAX_BLOCKS_PER_TASK)
    )
    if blocks.getNumPartitions() <= n_tasks:
        return blocks
    return blocks.keyBy(attrgetter("part")).partitionBy(n_tasks).values()


def _to_mllib_model(
    spark: SparkSession,
    weights: Sequence[float],
    bins: Bins,
    estimator: GBTRegressor,
    trees: Sequence[Tree],
) -> GBTRegressionModel:
    rows = [
        (tree_id, node_id, *_serialize_node(node, bins))
        for tree_id, tree in enumerate(trees)
        for node_id, node in enumerate(tree)
    ]
    return build_ensemble_model(
        spark, GBTRegressionModel, estimator, list(zip(*rows)), weights, len(bins.sizes)
    )


def _serialize_node(node: Node, bins: Bins) -> tuple:
    """Return the node's ``ensembles.NODE_SCHEMA`` fields, excluding the tree and node IDs."""
    totals = node.totals
    node_stats = (
        totals.mean,
        totals.variance,
        list(totals),
        int(totals.n_rows),
        node.gain,
    )
    if node.left < 0:
        return *node_stats, -1, -1, -1, [], -1
    if node.feature in bins.thresholds:
        split_fields = [float(bins.thresholds[node.feature][node.left_bins[-1]])], -1
    else:
        split_fields = list(map(float, node.left_bins)), bins.sizes[node.feature]
    return *node_stats, node.left, node.left + 1, node.feature, *split_fields
