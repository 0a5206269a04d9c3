"""Encode training rows as compact blocks and compute the same bin thresholds as MLlib's tree learners."""

import pickle
from collections.abc import Mapping, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark import RDD
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, bool_and, coalesce, col, get, lit, pmod

from offblock.models.blocks import Bins, CodedRows
from offblock.models.features import FEATURES
from offblock.models.parcels import (
    BLOCK_SCHEMA,
    SERIALIZED_CHUNK_SCHEMA,
    as_coded_block,
    as_parcels,
)
from offblock.operators.splitting import N_FOLDS
from offblock.plans.settings import changed_settings, get_small_split_settings
from offblock.plans.shipping import ship_library
from offblock.plans.workspace import checkpoint, create_scratch_folder
from offblock.schema import LABEL
from offblock.sources import files

_BEFORE_ALL_IDS = -(2**63)

# With any lower byte limit, Spark recomputes the Arrow batch size after every row, which costs more than producing
# the row. Each row holds only a few numbers, so the record limit is enough to bound the batch size.
_BATCHES_BY_ROWS = {
    "spark.sql.execution.arrow.maxBytesPerBatch": 2**31 - 1,
    "spark.sql.execution.arrow.maxRecordsPerBatch": 10_000,
}


class CodedTable(NamedTuple):
    """An encoded table in ``n_parts`` partitions. ``blocks`` holds the ID and ``CodedRows`` of each non-empty one."""

    spark: SparkSession
    blocks: RDD
    n_parts: int
    longest_part: int
    stored: DataFrame

    @classmethod
    def of(cls, rows: DataFrame, key: Sequence[str], n_partitions: int) -> "CodedTable":
        """Checkpoint the ``FEATURES``, label and ``fold``, hash-partitioned and sorted by the ID columns in ``key``.

        Partitioning and order match ``repartition`` and ``sortWithinPartitions``, but the shuffle moves compact
        columnar chunks, which is much cheaper than shuffling and sorting individual rows. Scans use small input
        splits because entire years may have no training rows. Temporarily overrides the session configuration.
        """
        spark = rows.sparkSession
        ship_library(spark)
        projected_df = rows.select(
            pmod(F.hash(*key), lit(n_partitions)).alias("part"),
            *(
                coalesce(col(name).cast("long"), lit(_BEFORE_ALL_IDS)).alias(name)
                for name in key
            ),
            *(*FEATURES, col(LABEL).cast("double"), "fold"),
        )
        chunks_df = projected_df.mapInArrow(
            as_parcels, SERIALIZED_CHUNK_SCHEMA
        ).repartitionById(n_partitions, "part")
        folder = files.mounted_path(spark, create_scratch_folder(spark))
        encode_block = partial(
            as_coded_block, n_keys=len(key), n_folds=N_FOLDS, folder=folder
        )
        with changed_settings(
            spark, _BATCHES_BY_ROWS | get_small_split_settings(spark)
        ):
            blocks_df = checkpoint(chunks_df.mapInArrow(encode_block, BLOCK_SCHEMA))
        blocks = blocks_df.rdd.map(lambda row: (row.part, pickle.loads(row.block)))
        return cls(
            spark,
            blocks,
            n_partitions,
            blocks_df.agg(F.max("n_rows")).first()[0],
            blocks_df,
        )

    def label_summary(self, bound: int) -> Row:
        """Return the fold sizes, the mean label, and whether all labels are integers within ``bound``."""
        fold_sizes = array(
            *(
                coalesce(F.sum(get("fold_sizes", fold)), lit(0))
                for fold in range(N_FOLDS)
            )
        )
        all_bounded_integers = bool_and(
            col("is_whole") & (col("largest_label") < bound)
        )
        return self.stored.agg(
            fold_sizes, F.sum("label_total") / F.sum("n_rows"), all_bounded_integers
        ).first()

    def without(self, fold: int | None, n_copies: int = 1) -> "CodedTable":
        """Exclude ``fold`` and repeat each remaining row ``n_copies`` times."""
        if fold is None and n_copies == 1:
            return self
        blocks = self.blocks.mapValues(
            lambda block: block.take(
                np.flatnonzero(block.folds != fold).repeat(n_copies)
            )
        )
        return self._replace(blocks=blocks, longest_part=self.longest_part * n_copies)


def find_bins(
    table: CodedTable,
    n_levels: Mapping[int, int],
    n_rows: int,
    max_bins: int,
    seed: int,
) -> Bins:
    """Compute one bin per categorical level and up to ``max_bins`` approximate quantile bins per numeric feature.

    ``n_levels`` is keyed by feature index. As in MLlib, thresholds come from a sample of about ``max_bins``
    squared rows. All rows are then binned and used for training.
    """
    numeric_indices = [index for index in range(len(FEATURES)) if index not in n_levels]
    max_bins = min(max_bins, n_rows)
    fraction = min(max(max_bins**2, 10_000) / n_rows, 1.0)
    sampled_positions = (
        _sample_row_positions(table, fraction, seed) if fraction < 1 else None
    )

    def count_nonzero_values(
        keyed_block: tuple[int, CodedRows],
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        partition_id, block = keyed_block
        if sampled_positions is not None:
            block = block.take(
                sampled_positions[partition_id][
                    sampled_positions[partition_id] < len(block.labels)
                ]
            )
        value_counts = (
            np.unique(block.values[i].take(block.codes[i]), return_counts=True)
            for i in numeric_indices
        )
        return [
            (values[values != 0], counts[values != 0])
            for values, counts in value_counts
        ]

    thresholds = {}
    for index, partition_counts in zip(
        numeric_indices, zip(*table.blocks.map(count_nonzero_values).collect())
    ):
        values, counts = map(np.concatenate, zip(*partition_counts))
        values, inverse = np.unique(values, return_inverse=True)
        thresholds[index] = _compute_thresholds(
            values, np.bincount(inverse, counts), fraction * n_rows, max_bins
        )
    sizes = {
        **n_levels,
        **{index: len(edges) + 1 for index, edges in thresholds.items()},
    }
    return Bins([sizes[index] for index in sorted(sizes)], thresholds)


def _sample_row_positions(
    table: CodedTable, fraction: float, seed: int
) -> list[np.ndarray]:
    """Return, per partition, the exact row positions MLlib samples for this seed.

    ``DataFrame.sample`` would select different rows. Sampling depends only on position, so no data is read.
    Some positions may be out of range for shorter partitions.
    """
    spark = table.spark
    range_jdf = spark.range(
        0, table.n_parts * table.longest_part, numPartitions=table.n_parts
    )._jdf
    sample_seed = spark._jvm.org.apache.spark.util.random.XORShiftRandom(seed).nextInt()
    sampled = range_jdf.queryExecution().toRdd().sample(False, fraction, sample_seed)
    sampled = DataFrame(
        spark._jsparkSession.internalCreateDataFrame(
            sampled, range_jdf.schema(), False
        ),
        spark,
    )
    partition_ids, positions = np.divmod(
        sampled.toArrow()["id"].to_numpy(), table.longest_part
    )
    return [
        positions[partition_ids == partition_id].astype(np.uint32)
        for partition_id in range(table.n_parts)
    ]


def _compute_thresholds(
    values: np.ndarray, counts: np.ndarray, n_rows: float, max_bins: int
) -> np.ndarray:
    """Choose midpoint thresholds from sorted non-zero values. Rows missing from ``counts`` are treated as zeros."""
    n_zeros = n_rows - counts.sum()
    if n_zeros > 100 * np.finfo(float).eps * counts.sum():
        zero_index = values.searchsorted(0)
        values = np.insert(values, zero_index, 0)
        counts = np.insert(counts.astype(float), zero_index, n_zeros)
    midpoints = (values[:-1] + values[1:]) / 2
    if len(midpoints) < max_bins:
        return midpoints

    thresholds = []
    cumulative_counts = np.cumsum(counts).tolist()
    target = stride = n_rows / max_bins
    for midpoint, current_count, next_count in zip(
        midpoints, cumulative_counts, cumulative_counts[1:]
    ):
        if abs(current_count - target) < abs(next_count - target):
            thresholds.append(midpoint)
            target += stride
    return np.array(thresholds)
