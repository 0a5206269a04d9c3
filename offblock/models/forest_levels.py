"""Find the best splits for a batch of forest nodes in a single Spark job.

Each partition aggregates each tree's bootstrap sample into a histogram by node, candidate feature and bin.
Non-empty cells are shuffled by tree, reducers find each node's best split, and only those splits are collected.
Labels are integers, so all sums are exact regardless of aggregation order.
"""

from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
from pyspark import RDD

from offblock.models.blocks import ROWS_PER_STEP, Bins, CodedRows
from offblock.models.mapped import memory_map_columns
from offblock.models.tree_levels import TargetStats

# A partition's row count (22 bits) and label sum (22 + 9 bits) are packed into the 53-bit significand of a double.
LABEL_BOUND = 2**9
_COUNT_BITS = 22

_CELLS_PER_REDUCER = 8_000_000

# From this depth on, a node's rows are so scattered that row-major access is faster than columnar access.
_SCATTERED_DEPTH = 6


class Sample(NamedTuple):
    """Training data for one partition: bin indices per feature, labels, and each row's bootstrap count per tree."""

    bins: list[np.ndarray]
    labels: np.ndarray
    counts: Sequence[np.ndarray]

    @classmethod
    def of(
        cls,
        blocks: dict[int, CodedRows],
        counts: dict | None,
        bins: Bins,
        holdout_fold: int | None,
    ) -> "Sample":
        """Build a sample from ``blocks``, excluding the rows in ``holdout_fold``.

        Each block uses the ``counts`` entry with the same key. If ``counts`` is None, every row is used once.
        """
        parts = []
        for key, block in blocks.items():
            train_rows = np.flatnonzero(block.folds != holdout_fold)
            columns = (
                column.take(train_rows)
                for column in (*block.binned(bins), block.labels.astype(np.int16))
            )
            sample_counts = (
                np.ones((1, len(train_rows)), np.uint8)
                if counts is None
                else counts[key][:, : len(train_rows)]
            )
            parts.append([*columns, sample_counts])
        *columns, labels, sample_counts = (
            np.concatenate(chunks, axis=-1) for chunks in zip(*parts)
        )
        return cls(columns, labels, sample_counts)

    def mapped_in(self, folder: str | None) -> "Sample":
        return self._replace(
            bins=memory_map_columns(self.bins, folder),
            counts=memory_map_columns(self.counts, folder),
        )


class PartialTree(NamedTuple):
    """A partially grown tree, with per-node arrays as in ``Splits``.

    ``tried`` holds the candidate features for each of the ``open_nodes``.
    ``left`` is the index of a node's left child, or -1 for a leaf. The right child is at ``left + 1``.
    """

    depth: int
    feature: np.ndarray
    left_bins: np.ndarray
    left: np.ndarray
    open_nodes: np.ndarray
    tried: np.ndarray


class Splits(NamedTuple):
    """The best split per node, with a bitmask of the bins that go left and the ``TargetStats`` of both ``sides``."""

    gain: np.ndarray
    feature: np.ndarray
    left_bins: np.ndarray
    sides: np.ndarray


def best_splits(
    samples: RDD, bins: Bins, trees: dict[int, PartialTree]
) -> dict[int, Splits]:
    """Return the best splits for the open nodes of ``trees``, which are keyed by their index in ``Sample.counts``."""
    broadcast_trees = samples.context.broadcast(trees)
    sizes = np.array(bins.sizes)
    is_categorical = ~np.isin(np.arange(len(sizes)), list(bins.thresholds))

    def build_histograms(partition: Iterable[Sample]) -> Iterator[tuple[int, list]]:
        for sample in partition:
            is_deep = any(
                tree.depth >= _SCATTERED_DEPTH
                for tree in broadcast_trees.value.values()
            )
            row_major = np.stack(sample.bins).T.copy() if is_deep else None
            for tree_id, tree in broadcast_trees.value.items():
                yield tree_id, [
                    _build_histogram(sample, row_major, tree_id, tree, bins)
                ]

    def find_tree_splits(parts: tuple[int, list]) -> tuple[int, Splits]:
        return parts[0], _search(
            parts[1], broadcast_trees.value[parts[0]].tried, sizes, is_categorical
        )

    histograms = samples.mapPartitions(build_histograms)
    if samples.getNumPartitions() > 1:
        n_cells = samples.getNumPartitions() * sum(
            int(sizes[tree.tried].sum()) for tree in trees.values()
        )
        histograms = histograms.partitionBy(
            min(1 + n_cells // _CELLS_PER_REDUCER, len(trees))
        ).mapPartitions(_group_by_tree)
    splits = histograms.map(find_tree_splits)
    try:
        return splits.collectAsMap()
    finally:
        splits.cleanShuffleDependencies()
        broadcast_trees.destroy()


def _group_by_tree(parts: Iterable[tuple[int, list]]) -> Iterable[tuple[int, list]]:
    histograms_by_tree = {}
    for tree_id, histograms in parts:
        histograms_by_tree.setdefault(tree_id, []).extend(histograms)
    return histograms_by_tree.items()


def _rows_by_leaf(
    sample: Sample, tree_id: int, tree: PartialTree, bins: Bins
) -> Iterator[tuple[int, np.ndarray]]:
    goes_left = np.unpackbits(tree.left_bins, axis=1).view(bool)
    node_splits = list(
        zip(
            tree.left.tolist(), tree.feature.tolist(), goes_left.argmin(axis=1).tolist()
        )
    )
    stack = [(0, np.flatnonzero(sample.counts[tree_id] > 0))]
    while stack:
        node, rows = stack.pop()
        left, feature, first_right_bin = node_splits[node]
        if left < 0:
            yield node, rows
        elif len(rows):
            bin_indices = sample.bins[feature].take(rows)
            is_left = (
                bin_indices < first_right_bin
                if feature in bins.thresholds
                else goes_left[node].take(bin_indices)
            )
            stack += (left, rows.compress(is_left)), (left + 1, rows.compress(~is_left))


def _build_histogram(
    sample: Sample,
    row_major: np.ndarray | None,
    tree_id: int,
    tree: PartialTree,
    bins: Bins,
) -> tuple:
    """Return a sparse histogram: a bitmask of the non-empty cells and the ``TargetStats`` of those cells."""
    lengths = np.take(bins.sizes, tree.tried)
    cell_offsets = lengths.cumsum().reshape(lengths.shape) - lengths
    slots = {node: slot for slot, node in enumerate(tree.open_nodes.tolist())}

    # Pack all three statistics into a complex number, looked up by bootstrap count and label, to add them in one step.
    labels = np.arange(-LABEL_BOUND, LABEL_BOUND, dtype=float)
    counts = sample.counts[tree_id].astype(np.int32)
    stats_lookup = np.outer(
        np.arange(counts.max(initial=0) + 1),
        labels * 2**_COUNT_BITS + 1 + 1j * labels**2,
    )
    lookup_indices = (counts * len(labels) + (sample.labels + LABEL_BOUND)).astype(
        np.min_scalar_type(stats_lookup.size)
    )

    sums = np.zeros(lengths.sum(), complex)
    for node, node_rows in _rows_by_leaf(sample, tree_id, tree, bins):
        if node not in slots:
            continue
        features, offsets = (
            tree.tried[slots[node]].tolist(),
            cell_offsets[slots[node]].tolist(),
        )
        for start in range(0, len(node_rows), ROWS_PER_STEP):
            rows = node_rows[start : start + ROWS_PER_STEP]
            row_stats = stats_lookup.take(lookup_indices.take(rows))
            columns = (
                {i: sample.bins[i].take(rows) for i in features}
                if row_major is None
                else row_major.take(rows, axis=0).T
            )
            for feature, offset in zip(features, offsets):
                np.add.at(sums[offset:], columns[feature].astype(np.intp), row_stats)

    is_nonempty = sums.real != 0
    nonempty_sums = sums.take(np.flatnonzero(is_nonempty))
    packed = nonempty_sums.real.astype(np.int64)
    totals = (
        packed & (2**_COUNT_BITS - 1),
        packed >> _COUNT_BITS,
        nonempty_sums.imag.astype(np.int64),
    )
    return np.packbits(is_nonempty), [
        stat.astype(np.min_scalar_type(-1 - abs(stat).max(initial=0)))
        for stat in totals
    ]


def _search(
    histograms: list[tuple],
    subsets: np.ndarray,
    sizes: np.ndarray,
    is_categorical: np.ndarray,
) -> Splits:
    """Merge the histograms and find each node's best split within its feature subset.

    A segment is the non-empty cells of one node and feature. Ties are broken in favour of the first candidate.
    """
    lengths = sizes[subsets].ravel()
    merged = np.zeros((3, lengths.sum()))
    for nonempty_mask, totals in histograms:
        cells = np.flatnonzero(np.unpackbits(nonempty_mask).view(bool))
        for merged_stat, stat in zip(merged, totals):
            np.add.at(merged_stat, cells, stat.astype(float))
    cells = np.flatnonzero(merged[0] > 0)
    goes_left = np.zeros((len(subsets), sizes.max()), bool)
    if not len(cells):
        return Splits(
            np.zeros(len(subsets)),
            subsets[:, 0],
            np.packbits(goes_left, axis=1),
            np.zeros((len(subsets), 2, 3)),
        )

    cell_offsets = lengths.cumsum() - lengths
    starts = cells.searchsorted(cell_offsets)
    n_nonempty = np.diff(starts, append=len(cells))
    segment_ids = np.arange(
        len(lengths), dtype=np.min_scalar_type(len(lengths))
    ).repeat(n_nonempty)

    # The optimal categorical split is a prefix of the categories sorted by mean label (Fisher 1958).
    cat_indices = np.flatnonzero(is_categorical[subsets].repeat(n_nonempty))
    cat_cells = cells[cat_indices]
    cells[cat_indices] = cat_cells[
        np.lexsort(
            (
                merged[1].take(cat_cells) / merged[0].take(cat_cells),
                segment_ids[cat_indices],
            )
        )
    ]

    left_stats = merged.take(cells, axis=1)
    segment_stats = np.add.reduceat(left_stats, starts, axis=1)
    left_stats[:, starts[1:]] -= segment_stats[:, :-1]
    left_stats = left_stats.cumsum(axis=1)
    parent_stats = segment_stats.repeat(n_nonempty, axis=1)
    right_stats = parent_stats - left_stats
    gain = TargetStats(*segment_stats).variance.repeat(n_nonempty)
    with np.errstate(divide="ignore", invalid="ignore"):
        for side in (TargetStats(*left_stats), TargetStats(*right_stats)):
            gain -= side.n_rows / parent_stats[0] * side.variance
    gain[starts + n_nonempty - 1] = -np.inf

    node_starts = starts[:: subsets.shape[1]]
    max_indices = np.flatnonzero(
        gain
        == np.maximum.reduceat(gain, node_starts).repeat(
            np.diff(node_starts, append=len(cells))
        )
    )
    best = max_indices[max_indices.searchsorted(node_starts)]
    best_segment = segment_ids[best]
    feature = subsets.ravel()[best_segment]
    n_left = best + 1 - starts[best_segment]
    nodes = np.arange(len(subsets)).repeat(n_left)
    left_cells = cells[np.arange(len(nodes)) + (best + 1 - n_left.cumsum())[nodes]]
    goes_left[nodes, left_cells - cell_offsets[best_segment][nodes]] = True
    goes_left |= ~is_categorical[feature, None] & (
        np.arange(sizes.max()) <= (cells[best] - cell_offsets[best_segment])[:, None]
    )
    return Splits(
        gain[best],
        feature,
        np.packbits(goes_left, axis=1),
        np.stack([left_stats.T[best], right_stats.T[best]], axis=1),
    )
