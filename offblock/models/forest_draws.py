"""Reproduce MLlib's random forest sampling, so that the same seed gives the same forest in both implementations."""

import math
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
from pyspark import RDD
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import lit

from offblock.models.binning import CodedTable

_DRAWS_PER_BATCH = 60_000

# Java serialization format: the class name of an int array, and the offset from there to the array length.
_JAVA_INT_ARRAY_MARKER = b"ur\0\2[I"
_ARRAY_HEADER_BYTES = 13


def bootstrap_counts(table: CodedTable, n_trees: int, seed: int) -> RDD:
    """Return an RDD of (part ID, counts), where ``counts[tree, row]`` is how often the tree samples the row.

    MLlib's own sampler runs on the executors. Its sequence of counts is independent of the row contents, so counts
    are generated in large batches rather than per row, and a subset of the rows uses a prefix of the sequence.
    """
    spark = table.spark
    n_draws = table.longest_part * n_trees
    batches_df = spark.range(
        0,
        table.n_parts * math.ceil(n_draws / _DRAWS_PER_BATCH),
        numPartitions=table.n_parts,
    )
    spark_package = spark._jvm.org.apache.spark
    encoders = spark_package.sql.Encoders
    bagged_point = spark_package.ml.tree.impl.BaggedPoint
    placeholder_rdd = getattr(batches_df.select(lit(None).cast("string"))._jdf, "as")(
        encoders.STRING()
    ).rdd()
    default_weight_fn = getattr(bagged_point, "convertToBaggedRDD$default$5")()
    bagged_rdd = bagged_point.convertToBaggedRDD(
        placeholder_rdd, 1.0, _DRAWS_PER_BATCH, True, default_weight_fn, seed
    )
    java_encoder = encoders.javaSerialization(
        spark._jvm.java.lang.Class.forName("java.lang.Object")
    )
    serialized_df = DataFrame(
        spark._jsparkSession.createDataset(bagged_rdd, java_encoder).toDF(), spark
    )

    def decode_counts(
        part_id: int, batches: Iterable[Row]
    ) -> Iterator[tuple[int, np.ndarray]]:
        counts = []
        for batch in batches:
            offset = (
                batch.value.index(_JAVA_INT_ARRAY_MARKER)
                + len(_JAVA_INT_ARRAY_MARKER)
                + _ARRAY_HEADER_BYTES
            )
            values = np.frombuffer(batch.value, ">i4", 1 + _DRAWS_PER_BATCH, offset)
            if values[0] != _DRAWS_PER_BATCH:
                raise RuntimeError(
                    "cannot read the bootstrap samples of this version of MLlib"
                )
            counts.append(values[1:].astype(np.uint8))
        yield part_id, np.concatenate(counts)[:n_draws].reshape(-1, n_trees).T.copy()

    return serialized_df.rdd.mapPartitionsWithIndex(decode_counts)


@lru_cache(maxsize=32)
def feature_subsets(
    seed: int, n_subsets: int, n_features: int, size: int
) -> np.ndarray:
    """Return candidate features for successive nodes: reservoir samples, each seeded by Java's ``Random.nextLong``."""
    state = (seed ^ 0x5DEECE66D) % 2**48
    random_ints = []
    for _ in range(2 * n_subsets):
        state = (state * 0x5DEECE66D + 11) % 2**48
        random_ints.append(state >> 16)
    high, low = (
        np.array(random_ints, np.uint32)
        .view(np.int32)
        .astype(np.int64)
        .reshape(-1, 2)
        .T
    )
    words = ((high << 32) + low).astype(">i8").view("<u4").reshape(-1, 2).T
    hashes = _murmur3(words, np.full(n_subsets, 0x3C074A61, np.uint32))
    states = _murmur3(words, hashes).astype(np.uint64) << 32 | hashes

    subsets = np.tile(np.arange(size), (n_subsets, 1))
    for feature in range(size, n_features):
        first_states = _xorshift(states)
        states = _xorshift(first_states)
        slots = (
            (first_states % 2**26 * 2**27 + states % 2**27) / 2**53 * (feature + 1)
        ).astype(int)
        subsets[slots < size, slots[slots < size]] = feature
    return subsets


def tree_order(spark: SparkSession, tree_ids: list[int]) -> list[int]:
    """Return tree IDs in Scala map iteration order, in which their new nodes are queued for feature sampling."""
    keys = spark._jvm.PythonUtils.toScalaMap(
        dict.fromkeys(sorted(tree_ids), 0)
    ).keysIterator()
    return [int(tree_id) for tree_id in keys.mkString(",").split(",")]


def _murmur3(words: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    for word in words * np.uint32(0xCC9E2D51):
        hashes = hashes ^ (word << 15 | word >> 17) * np.uint32(0x1B873593)
        hashes = (hashes << 13 | hashes >> 19) * 5 + np.uint32(0xE6546B64)
    hashes = hashes ^ 4 * len(words)
    hashes = (hashes ^ hashes >> 16) * np.uint32(0x85EBCA6B)
    hashes = (hashes ^ hashes >> 13) * np.uint32(0xC2B2AE35)
    return hashes ^ hashes >> 16


def _xorshift(states: np.ndarray) -> np.ndarray:
    states = states ^ states << 21
    states = states ^ states >> 35
    return states ^ states << 4
