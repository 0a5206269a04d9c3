"""Permutation feature importance for decision tree and gradient-boosted models.

A row with one permuted feature follows its original decision path until a split on that feature sends it to
the other child. One traversal therefore covers all features, and only the few diverging paths need extra work.
"""

from collections.abc import Iterator, Sequence
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.ml import Model
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, sqrt

from offblock.models.blocks import ROWS_PER_STEP
from offblock.models.features import FEATURES
from offblock.models.nested_trees import NodeArrays, children, extract_node_arrays
from offblock.plans.shipping import ship_library
from offblock.schema import LABEL

UNPERMUTED_SLOT = -1

_DECIMALS = 14


def compute_rmse_by_permuted_slot(
    regressor: Model, df: DataFrame, permuted_col: str
) -> dict[int, float]:
    """Return the RMSE per feature slot when that feature is read from the struct column ``permuted_col``.

    The baseline RMSE, with no feature permuted, is keyed by ``UNPERMUTED_SLOT``.
    """
    spark = df.sparkSession
    slots = [UNPERMUTED_SLOT, *range(len(FEATURES))]
    ship_library(spark)
    broadcast_model = spark.sparkContext.broadcast(
        (
            extract_node_arrays(spark, regressor),
            getattr(regressor, "treeWeights", [1.0]),
        )
    )

    def sum_squared_errors(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = np.array([column.to_numpy() for column in batch.columns], float)
            errors = _predictions(*broadcast_model.value, columns[:-1]) - columns[-1]
            totals = pa.array(
                map(_decimal_sum, np.square(errors)), pa.decimal128(38, _DECIMALS)
            )
            yield pa.record_batch(
                {
                    "slot": slots,
                    "n_rows": [batch.num_rows] * len(slots),
                    "total": totals,
                }
            )

    paired_df = df.select(
        *FEATURES,
        *(col(permuted_col)[name].alias(f"other_{name}") for name in FEATURES),
        LABEL,
    )
    batch_sums_df = paired_df.mapInArrow(
        sum_squared_errors, f"slot long, n_rows long, total decimal(38, {_DECIMALS})"
    )
    try:
        return dict(
            batch_sums_df.groupBy("slot")
            .agg(sqrt(F.sum("total").cast("double") / F.sum("n_rows")))
            .collect()
        )
    finally:
        broadcast_model.destroy()


def _predictions(
    nodes: NodeArrays, weights: Sequence[float], features: np.ndarray
) -> np.ndarray:
    """Return the baseline predictions, followed by one row of predictions per permuted slot.

    ``features`` holds the original feature values stacked above the permuted ones.
    """
    original, permuted = np.split(features, 2)
    n_features, n_rows = original.shape
    baseline = np.zeros(n_rows)
    deltas = np.zeros(original.shape)
    row_indices = np.arange(n_rows)
    is_split = nodes.left != nodes.right
    for root, weight in zip(nodes.roots, weights):
        current_nodes, has_diverged = np.full(n_rows, root), np.zeros(
            original.size, bool
        )
        branch_rows = branch_slots = branch_nodes = row_indices[:0]
        while is_split.take(current_nodes).any() or is_split.take(branch_nodes).any():
            split_features = nodes.feature.take(branch_nodes)
            branch_nodes = children(
                nodes,
                branch_nodes,
                features.take(
                    (split_features + n_features * (split_features == branch_slots))
                    * n_rows
                    + branch_rows
                ),
            )

            split_features = nodes.feature.take(current_nodes).astype(np.intp)
            flat_indices = split_features * n_rows + row_indices
            current_nodes, permuted_nodes = (
                children(nodes, current_nodes, source.take(flat_indices))
                for source in (original, permuted)
            )
            diverging = np.flatnonzero(
                (permuted_nodes != current_nodes) & ~has_diverged.take(flat_indices)
            )
            has_diverged[flat_indices[diverging]] = True
            branch_rows = np.append(branch_rows, diverging)
            branch_slots = np.append(branch_slots, split_features[diverging])
            branch_nodes = np.append(branch_nodes, permuted_nodes[diverging])
        leaf_values = nodes.value.take(current_nodes)
        baseline += weight * leaf_values
        np.add.at(
            deltas.ravel(),
            branch_slots * n_rows + branch_rows,
            weight * (nodes.value.take(branch_nodes) - leaf_values.take(branch_rows)),
        )
    return np.vstack([baseline, baseline + deltas])


def _decimal_sum(numbers: np.ndarray) -> Decimal:
    """Sum in fixed-point arithmetic so the result is independent of row order, batching and partitioning."""
    fractional_parts, integer_parts = np.modf(numbers)
    scaled_fractions = np.rint(fractional_parts * 10**_DECIMALS).astype(np.int64)
    chunk_sums = np.add.reduceat(
        scaled_fractions, np.arange(0, len(scaled_fractions), ROWS_PER_STEP)
    )
    return Decimal(
        f"{int(integer_parts.sum()) * 10**_DECIMALS + sum(chunk_sums.tolist())}e-{_DECIMALS}"
    )
