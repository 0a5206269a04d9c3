"""Random forest training on cached blocks of binned rows. A decision tree is trained as a single-tree forest.

The trees match those of MLlib's ``RandomForestRegressor`` for the same seed. This avoids MLlib's overhead of scanning
every row for every tree, even if unsampled, and of building, shuffling and searching an object per node and bin,
even if empty.
"""

import math
from functools import partial
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.ml import Estimator
from pyspark.ml.regression import (
    DecisionTreeRegressionModel,
    DecisionTreeRegressor,
    RandomForestRegressionModel,
    RandomForestRegressor,
)
from pyspark.sql import SparkSession

from offblock.models.blocks import Bins
from offblock.models.ensembles import build_ensemble_model
from offblock.models.forest_draws import feature_subsets, tree_order
from offblock.models.forest_levels import Sample, PartialTree, Splits, best_splits
from offblock.models.nested_trees import NodeArrays
from offblock.models.tree_levels import TargetStats
from offblock.plans.workspace import mounted_folder

_PLAIN_SETTINGS = {
    *(
        "featuresCol",
        "labelCol",
        "numTrees",
        "bootstrap",
        "featureSubsetStrategy",
        "maxMemoryInMB",
    ),
    *("maxDepth", "maxBins", "seed", "cacheNodeIds", "checkpointInterval"),
}
_BYTES_PER_CELL = 24


def dealt(blocks: RDD, n_partitions: int) -> RDD:
    """Repartition (part ID, block) pairs into ``n_partitions`` and cache each partition as one dictionary."""
    partitioned = blocks.partitionBy(n_partitions).mapPartitions(
        lambda pairs: [dict(pairs)]
    )
    return partitioned.persist(StorageLevel.MEMORY_AND_DISK_DESER)


def bootstrap_samples(
    rows: RDD, counts: RDD | None, bins: Bins, without_fold: int | None
) -> RDD:
    """Build one ``Sample`` per partition from ``CodedTable`` blocks and ``forest_draws.bootstrap_counts``.

    Both inputs must be partitioned with ``dealt``. Labels must be integers within ``forest_levels.LABEL_BOUND``,
    and each partition must have fewer than four million rows.
    If ``counts`` is None, the samples are for a single tree that uses every row once.
    """
    pairs = (
        rows.map(lambda blocks: (blocks, None)) if counts is None else rows.zip(counts)
    )
    return pairs.filter(lambda pair: pair[0]).map(
        lambda pair: Sample.of(*pair, bins, without_fold)
    )


class BinnedForest(Estimator):
    """Random forest estimator configured by ``settings`` and fitted to ``bootstrap_samples`` binned with ``bins``."""

    def __init__(self, spark: SparkSession, settings: Estimator, bins: Bins):
        super().__init__()
        self.spark = spark
        self.settings = settings
        self.bins = bins

    def nodes(self, samples: RDD) -> NodeArrays:
        """Train the forest and return its node arrays.

        The format is that of ``nested_trees.extract_node_arrays``, plus each node's ``tree``, ``gain`` and ``totals``.
        """
        with mounted_folder(self.spark) as folder:
            samples = samples.map(partial(Sample.mapped_in, folder=folder))
            try:
                return _flatten_trees(
                    self._grow(samples.persist(StorageLevel.MEMORY_AND_DISK_DESER)),
                    self.bins,
                )
            finally:
                samples.unpersist()

    def _fit(self, dataset: RDD) -> RandomForestRegressionModel:
        node_data = _serialize_nodes(self.nodes(dataset), self.bins)
        weights = [1.0] * self._n_trees()
        return build_ensemble_model(
            self.spark,
            RandomForestRegressionModel,
            self.settings,
            node_data,
            weights,
            len(self.bins.sizes),
        )

    def _n_trees(self) -> int:
        return self.settings.getNumTrees()

    def _tried(self, offset: int, n_nodes: int) -> np.ndarray:
        """Return candidate features for ``n_nodes`` nodes, starting at ``offset`` in the seeded subset sequence."""
        n_features = len(self.bins.sizes)
        n_subsets = 2 ** (offset + n_nodes + 512).bit_length()
        subsets = feature_subsets(
            self.settings.getSeed(), n_subsets, n_features, math.ceil(n_features / 3)
        )
        return subsets[offset : offset + n_nodes]

    def _grow(self, samples: RDD) -> list[np.ndarray]:
        """Grow the trees. Each pass splits as many of the most recently added nodes as fit in ``maxMemoryInMB``."""
        sizes = np.array(self.bins.sizes)
        max_depth = self.settings.getMaxDepth()
        max_cells = self.settings.getMaxMemoryInMB() * 1024**2 // _BYTES_PER_CELL
        trees = [
            _create_leaves(np.zeros(1), np.zeros((1, 3)), sizes.max())
            for _ in range(self._n_trees())
        ]
        stack = np.array([(tree_id, 0) for tree_id in reversed(range(len(trees)))])
        subset_offset = 0
        while len(stack):
            subsets = self._tried(subset_offset, len(stack))
            batch_size = max(
                1, int((sizes[subsets].sum(axis=1).cumsum() <= max_cells).sum())
            )
            subset_offset += min(batch_size + 1, len(stack))
            (tree_ids, node_ids), subsets, stack = (
                stack[:batch_size].T,
                subsets[:batch_size],
                stack[batch_size:],
            )

            partial_trees = {}
            for tree_id in tree_order(self.spark, np.unique(tree_ids).tolist()):
                tree, in_tree = trees[tree_id], tree_ids == tree_id
                split_arrays = (
                    tree[name].copy() for name in ("feature", "left_bins", "left")
                )
                partial_trees[tree_id] = PartialTree(
                    tree["depth"].max(),
                    *split_arrays,
                    node_ids[in_tree],
                    subsets[in_tree],
                )
            splits = best_splits(samples, self.bins, partial_trees)
            for tree_id, partial_tree in partial_trees.items():
                trees[tree_id], open_nodes = _apply_splits(
                    trees[tree_id], partial_tree.open_nodes, splits[tree_id], max_depth
                )
                stack = np.concatenate(
                    [
                        np.column_stack(
                            [np.full_like(open_nodes, tree_id), open_nodes[::-1]]
                        ),
                        stack,
                    ]
                )
        return trees


class BinnedTree(BinnedForest):
    """``DecisionTreeRegressor`` equivalent: a single-tree forest that considers all features at every node."""

    def _fit(self, dataset: RDD) -> DecisionTreeRegressionModel:
        return self.settings._copyValues(super()._fit(dataset).trees[0])

    def _n_trees(self) -> int:
        return 1

    def _tried(self, offset: int, n_nodes: int) -> np.ndarray:
        return np.tile(np.arange(len(self.bins.sizes)), (n_nodes, 1))


def get_binned_learner(estimator: Estimator) -> type[BinnedForest] | None:
    """Return the binned learner class that supports all of the estimator's params, or None if there is none."""
    if any(
        estimator.isSet(param) and param.name not in _PLAIN_SETTINGS
        for param in estimator.params
    ):
        return None
    if isinstance(estimator, RandomForestRegressor):
        return (
            BinnedForest
            if estimator.getBootstrap()
            and estimator.getFeatureSubsetStrategy() == "onethird"
            else None
        )
    return BinnedTree if isinstance(estimator, DecisionTreeRegressor) else None


def _create_leaves(depths: np.ndarray, totals: np.ndarray, n_bins: int) -> np.ndarray:
    fields = [
        ("depth", int),
        ("totals", float, (3,)),
        ("gain", float),
        ("feature", np.intp),
        ("left", int),
    ]
    leaves = np.zeros(
        len(depths), [*fields, ("left_bins", np.uint8, (math.ceil(n_bins / 8),))]
    )
    leaves["depth"], leaves["totals"], leaves["gain"], leaves["left"] = (
        depths,
        totals,
        -1,
        -1,
    )
    return leaves


def _apply_splits(
    tree: np.ndarray, nodes: np.ndarray, splits: Splits, max_depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Apply positive-gain ``splits`` to ``nodes``. Return the updated tree and the IDs of new splittable leaves."""
    tree["totals"][nodes] = splits.sides.sum(axis=1)
    nodes, splits = nodes[splits.gain > 0], Splits(
        *(column[splits.gain > 0] for column in splits)
    )
    tree["gain"][nodes], tree["feature"][nodes], tree["left_bins"][nodes] = splits[:3]
    tree["left"][nodes] = len(tree) + 2 * np.arange(len(nodes))
    leaves = _create_leaves(
        tree["depth"][nodes].repeat(2) + 1,
        splits.sides.reshape(-1, 3),
        8 * tree["left_bins"].shape[1],
    )
    is_splittable = (leaves["depth"] < max_depth) & (
        abs(TargetStats(*leaves["totals"].T).variance) >= np.finfo(float).eps
    )
    return np.concatenate([tree, leaves]), len(tree) + np.flatnonzero(is_splittable)


def _flatten_trees(trees: list[np.ndarray], bins: Bins) -> NodeArrays:
    nodes = np.concatenate(trees)
    tree_sizes = [len(tree) for tree in trees]
    roots = np.cumsum(tree_sizes) - tree_sizes
    tree_ids = np.arange(len(trees)).repeat(tree_sizes)
    is_leaf = nodes["left"] < 0
    node_indices = np.arange(len(nodes))
    goes_left = np.unpackbits(nodes["left_bins"], axis=1).view(bool)
    threshold = np.full(len(nodes), -np.inf)
    is_categorical = ~is_leaf
    for feature, thresholds in bins.thresholds.items():
        uses_feature = ~is_leaf & (nodes["feature"] == feature)
        threshold[uses_feature], is_categorical[uses_feature] = (
            thresholds[goes_left[uses_feature].sum(axis=1) - 1],
            False,
        )
    max_categories = max(
        (
            size
            for feature, size in enumerate(bins.sizes)
            if feature not in bins.thresholds
        ),
        default=1,
    )
    return SimpleNamespace(
        **{name: nodes[name].copy() for name in ("feature", "gain", "totals")},
        roots=roots,
        tree=tree_ids,
        value=nodes["totals"][:, 1] / nodes["totals"][:, 0].clip(1),
        threshold=threshold,
        category_set=is_categorical.cumsum() * is_categorical,
        goes_left=np.insert(
            goes_left[is_categorical, :max_categories], 0, False, axis=0
        ),
        left=np.where(is_leaf, node_indices, roots[tree_ids] + nodes["left"]),
        right=np.where(is_leaf, node_indices, roots[tree_ids] + nodes["left"] + 1),
    )


def _serialize_nodes(nodes: NodeArrays, bins: Bins) -> list:
    """Convert node arrays to columns matching ``ensembles.NODE_SCHEMA``."""
    root = nodes.roots[nodes.tree]
    is_leaf = nodes.left == nodes.right
    is_categorical = nodes.category_set > 0
    value_mask = nodes.goes_left[nodes.category_set]
    value_mask[~is_leaf & ~is_categorical, 0] = True
    split_nodes, categories = value_mask.nonzero()
    split_values = np.where(
        is_categorical[split_nodes], categories, nodes.threshold[split_nodes]
    )
    n_rows, label_sum, sum_squares = nodes.totals.T
    return [
        *(
            nodes.tree,
            np.arange(len(root)) - root,
            nodes.value,
            TargetStats(n_rows.clip(1), label_sum, sum_squares).variance,
        ),
        *(nodes.totals.tolist(), n_rows.astype(int), nodes.gain),
        *(
            np.where(is_leaf, -1, column)
            for column in (nodes.left - root, nodes.right - root, nodes.feature)
        ),
        pa.ListArray.from_arrays(
            np.append(0, value_mask.sum(axis=1).cumsum()), split_values
        ),
        np.where(is_categorical, np.array(bins.sizes)[nodes.feature], -1),
    ]
