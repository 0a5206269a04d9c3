"""Evaluate truncated versions of a fitted tree or forest without refitting.

Trees grow greedily from the root, so truncating a deep tree gives the same result as training to that
depth. The trees in a forest are independent, so the first n form a forest of size n.
A single fit at the maximum depth and tree count therefore covers a grid search over both.
"""

import math
from collections.abc import Iterator, Sequence
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml import Model
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get, lit

from offblock.models.families import Params
from offblock.models.features import VECTOR_COL
from offblock.plans.shipping import ship_library
from offblock.plans.workspace import create_scratch_folder
from offblock.schema import LABEL
from offblock.sources import files

NodeArrays = SimpleNamespace


def evaluate_truncated_ensembles(
    tree_groups: Sequence[NodeArrays], df: DataFrame, param_grid: Sequence[Params]
) -> list[float]:
    """Return the RMSE on ``df`` of the combined trees, truncated to each grid point's ``max_depth`` and ``n_trees``.

    Tasks score their rows one tree at a time and return only sums of squared errors. The model is
    broadcast, and its size is bounded by its depth and tree count.
    """
    ship_library(df.sparkSession)
    broadcast_groups = df.sparkSession.sparkContext.broadcast(tree_groups)
    n_trees = sum(len(nodes.roots) for nodes in tree_groups)
    cutoffs = [
        (params["max_depth"], min(params.get("n_trees", 1), n_trees))
        for params in param_grid
    ]
    depths = {depth for depth, _ in cutoffs}

    def predict_by_depth(
        nodes: NodeArrays, root: int, features: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        node_indices = np.full(len(features), root)
        row_offsets = np.arange(len(features)) * features.shape[1]
        for depth in range(max(depths) + 1):
            if depth:
                node_indices = children(
                    nodes,
                    node_indices,
                    features.take(row_offsets + nodes.feature.take(node_indices)),
                )
            if depth in depths:
                yield depth, nodes.value.take(node_indices)

    def sum_squared_errors(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        trees = [
            (nodes, root) for nodes in broadcast_groups.value for root in nodes.roots
        ]
        for batch in batches:
            features, labels = (
                batch[0].flatten().to_numpy().reshape(batch.num_rows, -1),
                batch[1].to_numpy(),
            )
            prediction_sums, sse = {
                depth: np.zeros(len(labels)) for depth in depths
            }, {}
            for tree_count, tree in enumerate(trees, 1):
                for depth, predictions in predict_by_depth(*tree, features):
                    prediction_sums[depth] += predictions
                    if (depth, tree_count) in cutoffs:
                        sse[depth, tree_count] = np.square(
                            prediction_sums[depth] / tree_count - labels
                        ).sum()
            yield pa.record_batch(
                {"n": [batch.num_rows], "sums": [[sse[cutoff] for cutoff in cutoffs]]}
            )

    sse_df = df.select(vector_to_array(col(VECTOR_COL)), LABEL).mapInArrow(
        sum_squared_errors, "n long, sums array<double>"
    )
    try:
        mse_values = sse_df.agg(
            *(F.sum(get("sums", i)) / F.sum("n") for i in range(len(cutoffs)))
        ).first()
    finally:
        broadcast_groups.destroy()
    return [math.sqrt(mse) for mse in mse_values]


def children(
    nodes: NodeArrays, node_indices: np.ndarray, feature_values: np.ndarray
) -> np.ndarray:
    """Return each row's child node, given its current node and its value for that node's split feature."""
    category_set = nodes.category_set.take(node_indices)
    flat_indices = category_set * nodes.goes_left.shape[1] + np.where(
        category_set > 0, feature_values, 0
    ).astype(int)
    goes_left = (
        feature_values <= nodes.threshold.take(node_indices)
    ) | nodes.goes_left.take(flat_indices)
    right = nodes.right.take(node_indices)
    return right + goes_left * (nodes.left.take(node_indices) - right)


def extract_node_arrays(spark: SparkSession, regressor: Model) -> NodeArrays:
    """Return the nodes of all trees as parallel arrays. Both child indices of a leaf point to the leaf itself.

    The model is saved and read back because MLlib only exposes internal node predictions in a saved model.
    """
    folder = files.join_path(create_scratch_folder(spark), "regressor")
    regressor.save(folder)
    nodes_df = spark.read.parquet(files.join_path(folder, "data"))
    nodes_df = (
        nodes_df.select("treeID", "nodeData.*")
        if "treeID" in nodes_df.columns
        else nodes_df.withColumn("treeID", lit(0))
    )
    table = nodes_df.select(
        "treeID", "id", "prediction", "leftChild", "rightChild", "split.*"
    ).toArrow()
    table = table.sort_by([("treeID", "ascending"), ("id", "ascending")])

    def get_column(name: str) -> np.ndarray:
        return table[name].to_numpy()

    node_indices = np.arange(table.num_rows)
    root = node_indices - get_column("id")
    is_leaf = get_column("leftChild") < 0
    is_categorical = get_column("numCategories") > 0

    # Each split stores either a single threshold or the set of categories that go left. Category set 0 is empty.
    split_lists = table["leftCategoriesOrThreshold"].combine_chunks()
    split_nodes = pc.list_parent_indices(split_lists).to_numpy()
    split_values = split_lists.flatten().to_numpy()
    is_category = is_categorical[split_nodes]
    threshold = np.full(table.num_rows, -np.inf)
    threshold[split_nodes[~is_category]] = split_values[~is_category]
    category_set = np.cumsum(is_categorical) * is_categorical
    goes_left = np.zeros(
        (category_set.max() + 1, get_column("numCategories").max(initial=1)), dtype=bool
    )
    goes_left[
        category_set[split_nodes[is_category]], split_values[is_category].astype(int)
    ] = True

    return SimpleNamespace(
        roots=np.unique(root),
        value=get_column("prediction"),
        feature=np.where(is_leaf, 0, get_column("featureIndex")),
        threshold=threshold,
        category_set=category_set,
        goes_left=goes_left,
        left=np.where(is_leaf, node_indices, root + get_column("leftChild")),
        right=np.where(is_leaf, node_indices, root + get_column("rightChild")),
    )
