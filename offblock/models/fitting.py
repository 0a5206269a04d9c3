"""Prepare training data for each learner and fit models on it.

A model depends only on the data and its hyperparameters, not on file layout, input splits, row order or the cluster.
"""

import math
from collections.abc import Callable, Iterable, Sequence
from functools import cached_property
from threading import BoundedSemaphore, Lock
from typing import Any, NamedTuple

from pyspark import RDD
from pyspark.ml import Model
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    avg,
    bool_and,
    col,
    count_if,
    explode,
    lit,
    rint,
)

from offblock.errors import NoTrainingRowsError
from offblock.models.binning import CodedTable, find_bins
from offblock.models.boosting import fit_boosted_models, is_supported_boosting
from offblock.models.delay_model import DelayModel
from offblock.models.families import Family, Params
from offblock.models.features import FEATURES, VECTOR_COL
from offblock.models.forest import (
    BinnedForest,
    get_binned_learner,
    bootstrap_samples,
    dealt,
)
from offblock.models.forest_draws import bootstrap_counts
from offblock.models.forest_levels import LABEL_BOUND
from offblock.models.linear import Moments
from offblock.models.nested_trees import NodeArrays, extract_node_arrays
from offblock.models.training_table import ROW_KEY, TrainingTable
from offblock.operators.dictionaries import index_column
from offblock.operators.splitting import N_FOLDS, SEED, with_split
from offblock.plans.concurrency import (
    DEFAULT_CONCURRENCY,
    Item,
    Result,
    map_concurrently,
)
from offblock.plans.workspace import checkpoint
from offblock.schema import CATEGORY_INPUTS, LABEL

CONCURRENT_FITS_SETTING = "spark.offblock.concurrentFits"

# Each partition builds and shuffles its own histograms per tree node, which costs about as much as processing
# this many rows. Using sqrt(n_rows / cost) partitions balances histogram overhead against row processing.
_HISTOGRAM_COST_IN_ROWS = 10_000
_MAX_ROWS_PER_PARTITION = 1_000_000

# A grid search saturates the cores by running many fits concurrently, so each fit needs few partitions.
_SEARCH_PARTITIONS = 4

# A forest's tree groups always run concurrently and have the largest histograms.
_FOREST_PARTITIONS = 2

_MAX_TREE_GROUPS = 8

# MLlib adds the partition index to the seed. If two groups' seeds collide as a result, they apply to different rows.
_SEED_STEP = 8

# Tasks to queue per core, so that cores stay busy between a fit's passes.
_OVERSUBSCRIPTION = 2


class TreeGroup(NamedTuple):
    """Hyperparameters and seed for one fit: a decision tree, a boosted model, or a subset of a forest's trees."""

    params: Params
    seed: int


def plan_tree_groups(params: Params) -> list[TreeGroup]:
    """Split a model into independent fits. Small fits balance load across cores and limit memory use."""
    if "n_trees" not in params:
        return [TreeGroup(params, SEED)]
    n_groups = min(_MAX_TREE_GROUPS, params["n_trees"])
    sizes = (
        len(range(group, params["n_trees"], n_groups)) for group in range(n_groups)
    )
    return [
        TreeGroup(params | {"n_trees": size}, SEED + group * _SEED_STEP)
        for group, size in enumerate(sizes)
    ]


class TrainingSet:
    """A training table with ``fold`` assignments, in the representations that each model family needs.

    Each representation is computed lazily and shared across fits and threads. Set ``for_trees`` when only
    the tree learners' encoded blocks are likely to be needed. A table of known size is then encoded
    directly, without materializing its rows first.
    """

    def __init__(self, table: TrainingTable, for_trees: bool = False):
        self.spark = table.rows.sparkSession
        self.encoder = table.encoder
        self._levels = {
            FEATURES.index(index_column(name)): self.encoder.n_levels(name)
            for name in CATEGORY_INPUTS
        }
        self.n_levels = max(self._levels.values())
        self._table = table
        self._forms: dict[tuple, Any] = {}
        self._form_locks: dict[tuple, Lock] = {}
        if for_trees and table.expected_rows and not table.is_stored:
            self._source = _with_folds(table.rows)
            summary = self._coded(_n_partitions(table.expected_rows)).label_summary(
                LABEL_BOUND
            )
        else:
            self._source = self.rows
            fold_sizes = array(
                *(count_if(col("fold") == fold) for fold in range(N_FOLDS))
            )
            all_bounded_integers = bool_and(
                (col(LABEL) == rint(LABEL)) & (F.abs(LABEL) < LABEL_BOUND)
            )
            summary = self.rows.agg(
                fold_sizes, avg(LABEL), all_bounded_integers
            ).first()
        self.fold_sizes, self.mean_label, self._has_whole_labels = summary
        self.n_rows = sum(self.fold_sizes)
        if self.n_rows == 0:
            raise NoTrainingRowsError(
                "no completed flight with a known aircraft is left to train on"
            )

        self._n_partitions = _n_partitions(self.n_rows)
        self._n_search_partitions = _n_partitions(self.n_rows, _SEARCH_PARTITIONS)
        self._n_forest_partitions = _n_partitions(self.n_rows, _FOREST_PARTITIONS)
        target_concurrency = math.ceil(
            _OVERSUBSCRIPTION
            * self.spark.sparkContext.defaultParallelism
            / self._n_forest_partitions
        )
        self._concurrency = min(
            target_concurrency,
            int(self.spark.conf.get(CONCURRENT_FITS_SETTING, str(DEFAULT_CONCURRENCY))),
        )
        self._free_slots = BoundedSemaphore(self._concurrency)

    @property
    def rows(self) -> DataFrame:
        """The materialized training rows with their fold assignments."""
        return self._once(("rows",), lambda: _with_folds(self._table.stored().rows))

    @cached_property
    def moments(self) -> dict[int, Moments]:
        """Per-fold sufficient statistics for linear models."""
        return Moments.by_group(self.rows, col("fold"))

    @property
    def vectors(self) -> DataFrame:
        """Feature vectors for MLlib's tree learners, partitioned and sorted by row key.

        These learners make hundreds of passes, and their sampling depends on partition and row position.
        Checkpointing fixes both, so losing an executor only causes a re-read and does not change the samples.
        """
        sorted_df = self.rows.repartition(
            self._n_partitions, *ROW_KEY
        ).sortWithinPartitions(*ROW_KEY)
        return self._once(
            ("vectors",),
            lambda: checkpoint(
                self.encoder.assemble(sorted_df).select("fold", VECTOR_COL, LABEL)
            ),
        )

    def fold(self, fold: int) -> DataFrame:
        return self.vectors.filter(col("fold") == fold)

    def fit(self, family: Family, params: Params | None = None) -> DelayModel:
        """Fit one model on all rows, using the family's tuned hyperparameters by default."""
        params = family.usable(params or family.tuned, self.n_levels)
        if family.grows_trees:
            regressors = self.map(
                lambda group: self.grow(family, group), plan_tree_groups(params)
            )
        else:
            synthetic_df = Moments.pooled(self.moments.values()).equivalent_rows(
                self.spark
            )
            regressors = [
                family.estimator(params).fit(self.encoder.assemble(synthetic_df))
            ]
        return DelayModel(
            family.name, params, self.encoder, regressors, self.n_rows, self.mean_label
        )

    def map(
        self, func: Callable[[Item], Result], items: Iterable[Item]
    ) -> list[Result]:
        """Apply ``func`` to each item concurrently. Intended for functions that call ``grow``."""
        return map_concurrently(self.spark, func, items, self._concurrency)

    def grow(
        self, family: Family, group: TreeGroup, without_fold: int | None = None
    ) -> Model:
        """Fit one tree group. All families and threads share a single limit on concurrent fits."""
        if self._is_binned_forest(family, group, without_fold):
            with self._free_slots:
                forest, samples = self._binned_forest(family, group, without_fold)
                return forest.fit(samples)
        [model] = self.grow_to_depths(
            family, group, [group.params["max_depth"]], without_fold
        )
        return model

    def grow_nodes(
        self, family: Family, group: TreeGroup, without_fold: int | None = None
    ) -> NodeArrays:
        """Fit one tree group like ``grow``, but return only the tree nodes."""
        if not self._is_binned_forest(family, group, without_fold):
            return extract_node_arrays(
                self.spark, self.grow(family, group, without_fold)
            )
        with self._free_slots:
            forest, samples = self._binned_forest(family, group, without_fold)
            return forest.nodes(samples)

    def grow_to_depths(
        self,
        family: Family,
        group: TreeGroup,
        depths: Sequence[int],
        without_fold: int | None = None,
    ) -> list[Model]:
        """Fit the tree group once per maximum depth in ``depths``. Boosted models share their passes over the data."""
        n_rows = self._n_rows_without(without_fold)
        estimator = family.estimator(*group)

        # MLlib's trees require at least as many rows as category levels. Replicating every row changes no split,
        # and sampling each of k copies at 1/k of the rate gives the same Poisson bootstrap as sampling the original.
        n_copies = math.ceil(self.n_levels / n_rows)
        if n_copies > 1 and family.fixed.get("bootstrap"):
            estimator.setSubsamplingRate(1 / n_copies)

        if is_supported_boosting(estimator):
            n_partitions = (
                self._n_partitions
                if without_fold is None
                else self._n_search_partitions
            )
            binning_table, table = (
                self._coded(n).without(without_fold, n_copies)
                for n in (self._n_partitions, n_partitions)
            )
            with self._free_slots:
                bins = find_bins(
                    binning_table,
                    self._levels,
                    n_rows * n_copies,
                    estimator.getMaxBins(),
                    group.seed,
                )
                return fit_boosted_models(estimator, table, bins, depths)

        vectors_df = (
            self.vectors
            if without_fold is None
            else self.vectors.filter(col("fold") != without_fold)
        )
        if n_copies > 1:
            vectors_df = vectors_df.withColumn(
                "copy", explode(array_repeat(lit(0), n_copies))
            )
        with self._free_slots:
            return [estimator.setMaxDepth(depth).fit(vectors_df) for depth in depths]

    def _n_rows_without(self, fold: int | None) -> int:
        return self.n_rows - (0 if fold is None else self.fold_sizes[fold])

    def _is_binned_forest(
        self, family: Family, group: TreeGroup, without_fold: int | None
    ) -> bool:
        """Return whether the binned learner supports this fit.

        It requires bounded integer labels, such as delays in minutes. Other labels, unsupported parameters
        and datasets small enough to need row replication fall back to MLlib.
        """
        has_enough_rows = self._n_rows_without(without_fold) >= self.n_levels
        return (
            self._has_whole_labels
            and has_enough_rows
            and get_binned_learner(family.estimator(*group)) is not None
        )

    def _binned_forest(
        self, family: Family, group: TreeGroup, fold: int | None
    ) -> tuple[BinnedForest, RDD]:
        """Return the binned learner and its training samples, excluding ``fold``."""
        estimator = family.estimator(*group)
        table = self._coded(self._n_partitions)
        grouped_blocks = self._once(
            ("dealt",), lambda: dealt(table.blocks, self._n_forest_partitions)
        )
        cached_table = table._replace(
            blocks=grouped_blocks.flatMap(dict.items)
        ).without(fold)
        bins = find_bins(
            cached_table,
            self._levels,
            self._n_rows_without(fold),
            estimator.getMaxBins(),
            group.seed,
        )
        learner_class = get_binned_learner(estimator)
        counts = None
        if learner_class is BinnedForest:
            bootstrap_args = estimator.getNumTrees(), group.seed
            counts = self._once(
                bootstrap_args,
                lambda: dealt(
                    bootstrap_counts(table, *bootstrap_args), self._n_forest_partitions
                ),
            )
        return learner_class(self.spark, estimator, bins), bootstrap_samples(
            grouped_blocks, counts, bins, fold
        )

    def _coded(self, n_partitions: int) -> CodedTable:
        return self._once(
            ("coded", n_partitions),
            lambda: CodedTable.of(self._source, ROW_KEY, n_partitions),
        )

    def _once(self, cache_key: tuple, compute: Callable[[], Result]) -> Result:
        """Compute a representation of the data once and cache it for all families, folds and grid points."""
        with self._form_locks.setdefault(cache_key, Lock()):
            if cache_key not in self._forms:
                self._forms[cache_key] = compute()
            return self._forms[cache_key]


def fit_model(
    table: TrainingTable, family: Family, params: Params | None = None
) -> DelayModel:
    """Fit one model on all rows of ``table``, using the family's tuned hyperparameters by default."""
    return TrainingSet(table, for_trees=family.grows_trees).fit(family, params)


def _with_folds(df: DataFrame) -> DataFrame:
    return with_split(df, test_share=0).drop("split")


def _n_partitions(n_rows: int, soft_limit: float = math.inf) -> int:
    target_partitions = round(math.sqrt(n_rows / _HISTOGRAM_COST_IN_ROWS))
    return max(
        min(target_partitions, soft_limit), math.ceil(n_rows / _MAX_ROWS_PER_PARTITION)
    )
