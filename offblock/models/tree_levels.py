"""Level-wise, histogram-based regression tree training with one Spark job per level.

Each partition aggregates its rows into histograms by node, feature and bin. The histograms are shuffled by
feature, and reducers find each node's best split per feature. The driver collects those splits, plus the
histograms of large nodes for histogram subtraction: the larger child's histogram is its parent's minus its
sibling's, so its rows need no aggregation. Row-to-node assignments are cached between passes, so each split
on a row's path is evaluated only once.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark import RDD

from offblock.models.blocks import Bins, CodedRows, downcast_if_lossless
from offblock.models.mapped import compute_latest_version, memory_map_columns

_CELLS_PER_REDUCER = 400_000
_ROWS_PER_STEP = 32_768

# Minimum node size for histogram subtraction. Smaller nodes are cheap to aggregate directly, and they have tied
# splits where rounding error from subtraction would change which one is chosen.
_LARGE_NODE_ROWS = 30_000


class Block(NamedTuple):
    """One ``part`` of a table in columnar form: bin indices per feature, labels, and each model's current predictions.

    ``root_counts`` holds the row counts by feature and bin, which are the same for every tree.
    """

    part: int
    bins: Sequence[np.ndarray]
    labels: np.ndarray
    predictions: Sequence[np.ndarray] | None = None
    root_counts: Sequence[np.ndarray] | None = None

    def targets(self, model: int, rows: np.ndarray | slice = slice(None)) -> np.ndarray:
        """Return the labels for the first tree, or the negative gradient of the squared error for later trees."""
        targets = _take_rows(self.labels, rows).astype(float)
        if self.predictions is not None:
            targets -= _take_rows(self.predictions[model], rows)
            targets *= 2
        return targets


class TargetStats(NamedTuple):
    """Count, sum and sum of squares of the targets: scalars for one group of rows, or arrays for many."""

    n_rows: float
    total: float
    squares: float

    @property
    def mean(self) -> float:
        return self.total / self.n_rows

    @property
    def variance(self) -> float:
        return (self.squares - self.total * self.total / self.n_rows) / self.n_rows


@dataclass
class Node:
    """A tree node with children at indices ``left`` and ``left + 1``, or a leaf if ``left`` is negative."""

    depth: int
    totals: TargetStats | None = None
    gain: float = -1.0
    feature: int = -1
    left_bins: Sequence[int] = ()
    left: int = -1


Tree = list[Node]

# (model index, node index within that model's tree)
_NodeKey = tuple[int, int]


class _RowRouter:
    """Routes rows to the leaves of one ``model``'s tree, given at most ``max_bins`` bins per feature.

    Node assignments are cached in ``folder``, which must not be shared with another tree of the same model.
    """

    def __init__(self, model: int, tree: Tree, max_bins: int, folder: str | None):
        self.model, self.folder = model, folder
        self.features = np.array([node.feature for node in tree], np.int16)
        self.tested = [set() for _ in range(tree[-1].depth)]

        # Child lookup table indexed by node and bin. Leaves map to themselves.
        self.children = np.arange(len(tree), dtype=np.min_scalar_type(len(tree)))[
            :, None
        ].repeat(max_bins, axis=1)
        for node, children in zip(tree, self.children):
            if node.left >= 0:
                children[:] = node.left + 1
                children[node.left_bins] = node.left
                self.tested[node.depth].add(node.feature)

    def leaves(self, block: Block) -> np.ndarray:
        """Return the node index of each row's leaf."""
        root_nodes = np.zeros(len(block.labels), np.uint8)
        cache_key = f"{self.model}-{block.part}"
        return compute_latest_version(
            root_nodes,
            partial(self._descend, block),
            len(self.tested),
            self.folder,
            cache_key,
        )

    def _descend(self, block: Block, nodes: np.ndarray, depth: int) -> np.ndarray:
        next_nodes = np.empty(len(nodes), self.children.dtype)
        for row_slice in _iter_row_slices(block):
            indices = nodes[row_slice].astype(np.intp)
            features = self.features.take(indices)
            indices *= self.children.shape[1]
            indices += sum(
                block.bins[feature][row_slice] * (features == feature)
                for feature in self.tested[depth]
            )
            next_nodes[row_slice] = self.children.take(indices)
        return next_nodes


def _iter_row_slices(block: Block) -> Iterator[slice]:
    return (
        slice(start, start + _ROWS_PER_STEP)
        for start in range(0, len(block.labels), _ROWS_PER_STEP)
    )


def _take_rows(column: np.ndarray, rows: np.ndarray | slice) -> np.ndarray:
    return column[rows] if isinstance(rows, slice) else column.take(rows)


class _SplitCandidates(NamedTuple):
    """The best split on one feature for each open node. The first ``n_left`` bins in ``order`` go left."""

    gain: np.ndarray
    order: np.ndarray
    n_left: np.ndarray
    left: np.ndarray
    right: np.ndarray


class _HistogramSubtraction(NamedTuple):
    """Inputs for deriving a node's per-feature histograms as its ``parent``'s minus its ``sibling``'s."""

    parent: Sequence[np.ndarray]
    sibling: _NodeKey


def as_block(
    numbered: tuple[int, CodedRows], bins: Bins, folder: str | None = None
) -> Block:
    """Build the initial block for a table part, with downcast labels and bins memory-mapped in ``folder``."""
    part, rows = numbered
    columns = rows.binned(bins)
    counts = [
        np.bincount(column, minlength=size) for column, size in zip(columns, bins.sizes)
    ]
    return Block(
        part,
        memory_map_columns(columns, folder),
        downcast_if_lossless(rows.labels),
        root_counts=counts,
    )


def grow_trees(
    blocks: RDD,
    sizes: Sequence[int],
    numeric: set[int],
    depths: Sequence[int],
    of_nodes: str | None = None,
) -> list[Tree]:
    """Grow the next tree for each model, up to its limit in ``depths``, sharing one pass over ``blocks`` per level.

    ``sizes`` gives the number of bins per feature. Features not in ``numeric`` can be split into any two subsets.
    ``of_nodes`` is a new mounted directory for caching node assignments. Without it, every pass starts at the root.
    """
    trees = [[Node(depth=0)] for _ in depths]
    open_nodes = [(model, 0) for model in range(len(trees))]
    subtractions = {}
    while open_nodes:
        level_results = _level_splits(
            blocks, sizes, numeric, trees, open_nodes, subtractions, depths, of_nodes
        )
        splits_by_feature, large_node_histograms = zip(*level_results)
        best_features = np.argmax(
            [splits.gain for splits in splits_by_feature], axis=0
        ).tolist()
        level_nodes = open_nodes
        open_nodes = []
        subtractions = {}
        for slot, ((model, node_index), feature) in enumerate(
            zip(level_nodes, best_features)
        ):
            tree, node = trees[model], trees[model][node_index]
            gain, order, n_left, left, right = (
                field[slot] for field in splits_by_feature[feature]
            )
            node.totals = node.totals or TargetStats(*(left + right).tolist())
            if gain <= 0 or node.depth == depths[model]:
                continue
            node.gain, node.feature, node.left_bins, node.left = (
                float(gain),
                feature,
                order[:n_left].copy(),
                len(tree),
            )
            for child_stats in (left, right):
                tree.append(
                    child := Node(node.depth + 1, TargetStats(*child_stats.tolist()))
                )
                if (
                    child.depth < depths[model]
                    and abs(child.totals.variance) >= np.finfo(float).eps
                ):
                    open_nodes.append((model, len(tree) - 1))
            smaller, larger = sorted(
                (node.left, node.left + 1),
                key=lambda child_index: tree[child_index].totals.n_rows,
            )
            if (
                tree[larger].totals.n_rows >= _LARGE_NODE_ROWS
                and (model, larger) in open_nodes[-2:]
            ):
                subtractions[model, larger] = _HistogramSubtraction(
                    [histograms[slot] for histograms in large_node_histograms],
                    (model, smaller),
                )
    return trees


def add_tree_predictions(
    blocks: RDD,
    trees: Sequence[Tree],
    weight: float,
    max_bins: int,
    folder: str | None = None,
    of_nodes: str | None = None,
) -> RDD:
    """Return blocks with each tree's weighted output added to its model's predictions, memory-mapped in ``folder``.

    ``max_bins`` bounds the bins per feature. ``of_nodes`` is the node cache directory used to grow the trees.
    """
    routers = [
        _RowRouter(model, tree, max_bins, of_nodes) for model, tree in enumerate(trees)
    ]
    node_values = [
        np.array([node.totals.mean * weight for node in tree]) for tree in trees
    ]
    broadcast_trees = blocks.context.broadcast(list(zip(routers, node_values)))

    def update_predictions(block: Block) -> Block:
        predictions = [
            values[router.leaves(block)] for router, values in broadcast_trees.value
        ]
        for updated, previous in zip(predictions, block.predictions or ()):
            updated += previous
        return block._replace(predictions=memory_map_columns(predictions, folder))

    return blocks.map(update_predictions)


def _level_splits(
    blocks: RDD,
    sizes: Sequence[int],
    numeric: set[int],
    trees: list[Tree],
    open_nodes: list[_NodeKey],
    remainders: Mapping[_NodeKey, _HistogramSubtraction],
    depths: Sequence[int],
    of_nodes: str | None,
) -> list[tuple[_SplitCandidates, dict[int, np.ndarray]]]:
    """Return, for each feature, the best splits of the open nodes and the histograms needed for subtraction.

    Histograms are keyed by slot and returned only for large nodes whose children can still be split.
    """
    nodes_to_aggregate = dict.fromkeys(
        remainders[node_key].sibling if node_key in remainders else node_key
        for node_key in open_nodes
    )
    slots = {node_key: slot for slot, node_key in enumerate(nodes_to_aggregate)}
    feature_offsets = np.cumsum([0, *sizes]).tolist()
    node_offsets = {
        model: np.full(len(trees[model]), -1) for model, _ in nodes_to_aggregate
    }
    for (model, node_index), slot in slots.items():
        node_offsets[model][node_index] = slot * feature_offsets[-1]
    routers = {
        model: _RowRouter(model, trees[model], max(sizes), of_nodes)
        for model in node_offsets
    }
    node_stats = [trees[model][node_index].totals for model, node_index in open_nodes]
    variances = (
        TargetStats(*np.array(node_stats).T).variance[:, None]
        if all(node_stats)
        else None
    )
    can_split_children = np.array(
        [
            trees[model][node_index].depth + 1 < depths[model]
            for model, node_index in open_nodes
        ]
    )
    n_reducers = _choose_reducer_count(
        blocks.getNumPartitions() * len(open_nodes) * sum(sizes), len(sizes)
    )

    def build_histograms(
        partition: Iterable[Block],
    ) -> Iterator[tuple[int, tuple[np.ndarray, list]]]:
        # Counts are exact in any order, so a task's blocks share one array. Floating-point sums are kept per block.
        counts = np.zeros(len(slots) * feature_offsets[-1])
        sums_by_part = []
        for block in partition:
            sums = np.zeros(len(counts), complex)
            for model, router in routers.items():
                _accumulate_histograms(
                    block,
                    model,
                    router.leaves(block),
                    node_offsets[model],
                    feature_offsets,
                    counts,
                    sums,
                )
            sums_by_part.append((block.part, sums))
        for feature, cells in enumerate(
            np.hsplit(
                np.arange(len(counts)).reshape(len(slots), -1), feature_offsets[1:-1]
            )
        ):
            feature_counts = counts.take(cells)
            non_empty_cells = cells[feature_counts > 0]
            yield feature, (
                feature_counts,
                [(part, sums.take(non_empty_cells)) for part, sums in sums_by_part],
            )

    def reduce_to_best_splits(
        partition: Iterable[tuple[int, tuple[np.ndarray, list]]],
    ) -> Iterator[tuple[int, tuple]]:
        histograms_by_feature = defaultdict(list)
        for feature, task_histogram in partition:
            histograms_by_feature[feature].append(task_histogram)
        source_slots = [
            slots[remainders[node_key].sibling if node_key in remainders else node_key]
            for node_key in open_nodes
        ]
        for feature, task_histograms in histograms_by_feature.items():
            histogram = _merge_histograms(task_histograms).take(source_slots, axis=1)
            for slot, node_key in enumerate(open_nodes):
                if node_key in remainders:
                    difference = (
                        remainders[node_key].parent[feature] - histogram[:, slot]
                    )
                    histogram[:, slot] = np.where(difference[0] > 0, difference, 0)
            large_node_slots = np.flatnonzero(
                can_split_children & (histogram[0].sum(axis=1) >= _LARGE_NODE_ROWS)
            ).tolist()
            splits = _find_best_splits(histogram, feature in numeric, variances)
            yield feature, (
                splits,
                {slot: histogram[:, slot] for slot in large_node_slots},
            )

    histograms_rdd = blocks.mapPartitions(build_histograms)
    if blocks.getNumPartitions() > 1:
        histograms_rdd = histograms_rdd.partitionBy(
            min(n_reducers, blocks.getNumPartitions())
        )
    splits_rdd = histograms_rdd.mapPartitions(reduce_to_best_splits)
    results_by_feature = splits_rdd.collectAsMap()
    splits_rdd.cleanShuffleDependencies()
    return [results_by_feature[feature] for feature in range(len(sizes))]


def _accumulate_histograms(
    block: Block,
    model: int,
    nodes: np.ndarray,
    node_offsets: np.ndarray,
    feature_offsets: Sequence[int],
    counts: np.ndarray,
    sums: np.ndarray,
) -> None:
    """Accumulate row counts and one ``model``'s targets into the histograms of the rows' ``nodes`` in a single pass.

    ``node_offsets`` gives each node's start in the flattened histograms, or a negative value to skip the node.
    ``feature_offsets`` gives the start of each feature's bins relative to the node's offset.
    """
    is_root = len(node_offsets) == 1
    use_root_counts = is_root and block.root_counts is not None
    feature_views = [
        (column, counts[offset:], sums[offset:])
        for column, offset in zip(block.bins, feature_offsets)
    ]
    if use_root_counts:
        counts[
            node_offsets[0] : node_offsets[0] + feature_offsets[-1]
        ] += np.concatenate(block.root_counts)
    for row_slice in _iter_row_slices(block):
        rows, base_offsets = slice(None), node_offsets[0]
        if not is_root:
            base_offsets = node_offsets.take(nodes[row_slice])
            rows = np.flatnonzero(base_offsets >= 0)
            base_offsets = base_offsets.take(rows)
        targets = block.targets(model, row_slice if is_root else rows + row_slice.start)

        # Pack each target and its square into a complex number to accumulate both in one operation.
        packed_targets = targets.astype(complex)
        cells = np.empty(len(targets), np.intp)
        np.square(targets, out=packed_targets.imag)
        for column, feature_counts, feature_sums in feature_views:
            cells[:] = _take_rows(column[row_slice], rows)
            cells += base_offsets
            np.add.at(feature_sums, cells, packed_targets)
            if not use_root_counts:
                np.add.at(feature_counts, cells, 1.0)


def _merge_histograms(task_histograms: Sequence[tuple[np.ndarray, list]]) -> np.ndarray:
    """Merge per-task counts and per-part sums (non-empty cells only) into ``TargetStats`` arrays by node and bin."""
    counts = sum(task_counts for task_counts, _ in task_histograms)
    sums = np.zeros(counts.shape, complex)
    sums_by_part = []
    for task_counts, task_sums in task_histograms:
        non_empty_cells = np.flatnonzero(task_counts > 0)
        sums_by_part += [
            (part, non_empty_cells, part_sums) for part, part_sums in task_sums
        ]

    # Sum in part order so floating-point rounding, and therefore tie-breaking, is deterministic.
    for _, non_empty_cells, part_sums in sorted(
        sums_by_part, key=lambda entry: entry[0]
    ):
        sums.ravel()[non_empty_cells] += part_sums
    return np.stack([counts, sums.real, sums.imag])


def _choose_reducer_count(n_cells: int, n_features: int) -> int:
    return min(1 + n_cells // _CELLS_PER_REDUCER, n_features)


def _find_best_splits(
    histogram: np.ndarray, is_numeric: bool, variances: np.ndarray | None
) -> _SplitCandidates:
    """Find each node's best split from ``TargetStats`` arrays by node and bin.

    For a categorical feature, the optimal subset is a prefix of the categories sorted by mean target (Fisher 1958).
    """
    counts, sums, _ = histogram
    with np.errstate(divide="ignore", invalid="ignore"):
        order = np.broadcast_to(np.arange(counts.shape[1]), counts.shape)
        if not is_numeric:
            order = np.argsort(
                np.where(counts > 0, sums / counts, np.inf), kind="stable"
            )
            histogram = np.take_along_axis(histogram, order[None], axis=2)
        left = histogram.cumsum(axis=2)
        right = left[..., -1:] - left
        parent_stats = TargetStats(*left[..., -1:])
        gain = parent_stats.variance if variances is None else variances
        for child_stats in (TargetStats(*left), TargetStats(*right)):
            gain = np.where(
                child_stats.n_rows > 0,
                gain - child_stats.n_rows / parent_stats.n_rows * child_stats.variance,
                -np.inf,
            )
    nodes = np.arange(len(gain))
    best = gain.argmax(axis=1)
    order = order.astype(np.min_scalar_type(counts.shape[1]))
    return _SplitCandidates(
        gain[nodes, best],
        order,
        best + 1,
        left[:, nodes, best].T,
        right[:, nodes, best].T,
    )
