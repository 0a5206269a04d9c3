"""An R-tree over the count vectors of sets (Zhang, Li, Wang, Zhang, Xing and Yuan 2017).

Tokens are hashed into buckets, and each set is represented by its vector of counts per bucket. The overlap
of two sets is at most the sum of the element-wise minima of their vectors. Computing the same sum against
the upper corner of a node's bounding box bounds the overlap with every set in that node's subtree.
"""

from fractions import Fraction

import numpy as np

from offblock.llm import arrays

_FAN_OUT = 16


def count_vectors(tokens: np.ndarray, sizes: np.ndarray, n_buckets: int) -> np.ndarray:
    """Return one row of bucket counts for each of the sets concatenated in ``tokens``."""
    cells = arrays.lengths_to_segment_ids(sizes) * n_buckets + (
        arrays.mix64(tokens) % np.uint64(n_buckets)
    ).astype(np.int64)
    return (
        np.bincount(cells, minlength=len(sizes) * n_buckets)
        .reshape(-1, n_buckets)
        .astype(np.int32)
    )


class CountTree:
    """A packed R-tree: the children of node ``i`` start at index ``i * _FAN_OUT`` in the level below."""

    def __init__(self, points: np.ndarray):
        self._rows = _bulk_load_order(points, np.arange(len(points)))
        upper_corners = points[self._rows]
        min_sizes = upper_corners.sum(axis=1)
        self._levels = [(upper_corners, min_sizes)]
        while len(upper_corners) > _FAN_OUT:
            child_offsets = np.arange(0, len(upper_corners), _FAN_OUT)
            upper_corners = np.maximum.reduceat(upper_corners, child_offsets)
            min_sizes = np.minimum.reduceat(min_sizes, child_offsets)
            self._levels.append((upper_corners, min_sizes))

    def search(self, query: np.ndarray, threshold: Fraction) -> np.ndarray:
        """Return candidate rows whose upper bound on Jaccard similarity to ``query`` is at least ``threshold``."""
        nodes = np.zeros(1, np.int64)
        query_size = query.sum()
        for upper_corners, min_sizes in reversed(self._levels):
            nodes = (nodes[:, None] * _FAN_OUT + np.arange(_FAN_OUT)).ravel()
            nodes = nodes[nodes < len(upper_corners)]
            overlap = np.minimum(upper_corners[nodes], query).sum(axis=1)
            union = query_size + np.maximum(min_sizes[nodes] - overlap, 0)
            nodes = nodes[
                overlap * threshold.denominator >= union * threshold.numerator
            ]
        return self._rows[nodes]


def _bulk_load_order(points: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Order rows by recursively splitting their widest dimension at a node boundary until each part fits a leaf."""
    if len(rows) <= _FAN_OUT:
        return rows
    split_dim = np.ptp(points[rows], axis=0).argmax()
    rows = rows[np.argsort(points[rows, split_dim], kind="stable")]
    split_index = 1 << (len(rows) - 1).bit_length() - 1
    return np.concatenate(
        [
            _bulk_load_order(points, rows[:split_index]),
            _bulk_load_order(points, rows[split_index:]),
        ]
    )
