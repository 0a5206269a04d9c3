"""Quality classifier: logistic regression on hashed word n-grams, trained with FTRL-Proximal.

The update rule follows McMahan et al. 2013. Shards of the labelled documents are trained in parallel, and
their optimizer states are averaged after every epoch (McDonald, Hall and Mann 2010).
"""

from collections.abc import Iterator
from dataclasses import asdict, dataclass
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, avg, broadcast, col, lit, pmod, xxhash64

from offblock.llm import arrays
from offblock.llm.corpus import deduplicate_by_id, select_text_rows
from offblock.llm.saved_models import read_model, write_model
from offblock.llm.texts import WHITESPACE, Texts
from offblock.plans.shipping import ship_library
from offblock.plans.workspace import snapshot

KEEP_THRESHOLD = 0.3

_REPEAT_LOOKBACK = 4


def _classify_byte(byte: int) -> int:
    """Return the byte's character class. Each run of letters, digits, punctuation or newlines is a separate word."""
    char = bytes([byte])
    class_matches = (
        char.isalpha() or byte > 127,
        char.isdigit(),
        char not in WHITESPACE,
        char == b"\n",
    )
    return class_matches.index(True) + 1 if any(class_matches) else 0


_BYTE_KINDS = np.array([_classify_byte(byte) for byte in range(256)], np.uint8)


@dataclass(frozen=True)
class NgramFeatures:
    """Hashed n-grams of words and word shapes. Shape features generalise to out-of-vocabulary words."""

    longest: int = 2
    bits: int = 18

    @property
    def size(self) -> int:
        """Number of hash buckets, plus one for the intercept at the last index."""
        return (1 << self.bits) + 1

    def of(self, texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return CSR indices, values and row offsets. Each value is the square root of a relative n-gram frequency."""
        words, offsets = texts.words(_BYTE_KINDS)
        hashes = words.hashes()
        doc_indices = arrays.lengths_to_segment_ids(np.diff(offsets))
        keys = []
        for tokens, n in product(
            (hashes, _hash_word_shapes(words, hashes, doc_indices)),
            range(1, self.longest + 1),
        ):
            buckets = (
                arrays.rolling_hashes(tokens, n) >> np.uint64(64 - self.bits)
            ).view(np.int64)
            start_docs = doc_indices[: len(buckets)]
            keys.append(
                (start_docs << self.bits | buckets)[start_docs == doc_indices[n - 1 :]]
            )
        keys, counts = np.unique(np.concatenate(keys), return_counts=True)
        row_offsets = np.searchsorted(keys, np.arange(len(texts) + 1) << self.bits)
        frequencies = counts / np.repeat(
            arrays.sums(counts, row_offsets), np.diff(row_offsets)
        )
        return (
            (keys & (1 << self.bits) - 1).astype(np.int32),
            np.sqrt(frequencies, dtype=np.float32),
            row_offsets,
        )


def _hash_word_shapes(
    words: Texts, hashes: np.ndarray, doc_indices: np.ndarray
) -> np.ndarray:
    """Hash each word's character class, capitalisation and length bucket. Recent repeats share a sentinel shape."""
    first_bytes = words.data[words.offsets[:-1]]
    is_capitalised = (first_bytes >= ord("A")) & (first_bytes <= ord("Z"))
    shapes = (2 * _BYTE_KINDS[first_bytes] + is_capitalised) * 4 + np.minimum(
        words.lengths // 3, 3
    )
    for lag in range(1, _REPEAT_LOOKBACK + 1):
        shapes[lag:][
            (hashes[lag:] == hashes[:-lag]) & (doc_indices[lag:] == doc_indices[:-lag])
        ] = 0
    return arrays.mix64(shapes)


@dataclass(frozen=True)
class QualityModel:
    features: NgramFeatures
    weights: np.ndarray

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "QualityModel":
        feature_settings, [weights] = read_model(spark, folder, "quality")
        return cls(NgramFeatures(**feature_settings), weights)

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the model to ``folder``, which must not already exist."""
        write_model(spark, folder, "quality", asdict(self.features), [self.weights])

    def probabilities(self, texts: Texts) -> np.ndarray:
        margins = [np.zeros(0)]
        for batch in texts.portions():
            indices, values, row_offsets = self.features.of(batch)
            margins.append(arrays.sums(self.weights[indices] * values, row_offsets))
        return arrays.sigmoid(np.concatenate(margins) + self.weights[-1])

    def score(
        self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
    ) -> DataFrame:
        """Return ``doc_id`` and ``score``, the probability of label 1 given each row's full text.

        Null or empty text is scored using only the intercept. Null and duplicate ids are passed through, and
        an empty input returns an empty DataFrame.
        """
        score = self._score_of(docs.sparkSession, "text")
        return select_text_rows(docs, id_col, text_col).select(
            "doc_id", score.alias("score")
        )

    def keep(
        self, docs: DataFrame, threshold: float = KEEP_THRESHOLD, text_col: str = "text"
    ) -> DataFrame:
        """Filter to rows scoring at least ``threshold``, preserving all columns. Requires no shuffle."""
        return docs.filter(self._score_of(docs.sparkSession, text_col) >= threshold)

    def _score_of(self, spark: SparkSession, text_col: str) -> Column:
        ship_library(spark)
        broadcast_model = spark.sparkContext.broadcast(self)

        @arrow_udf("double")
        def predict_quality(texts: pa.Array) -> pa.Array:
            return pa.array(broadcast_model.value.probabilities(Texts.of(texts)))

        return predict_quality(col(text_col).cast("string"))


@dataclass(frozen=True)
class QualityTrainer:
    max_examples: int = 20_000
    """Maximum number of labelled documents to train on, sampled by id hash."""
    features: NgramFeatures = NgramFeatures()
    alpha: float = 3.0
    beta: float = 1.0
    l1: float = 0.3
    l2: float = 0.1
    shards: int = 8
    passes: int = 3
    min_updates: int = 500
    """Minimum updates per shard per epoch. Smaller shards reuse examples so that every epoch makes progress."""

    def fit(
        self,
        docs: DataFrame,
        labels: DataFrame,
        label_col: str = "quality",
        id_col: str = "doc_id",
        text_col: str = "text",
    ) -> QualityModel:
        """Train a model to predict the binary ``label_col`` from text alone, joining ``labels`` to ``docs`` by id.

        Labels that are not 0 or 1 or have no matching document are ignored. Multiple labels for a document are
        averaged. With no labels, every text scores 0.5. The result is independent of partitioning and row order.
        """
        examples = self._examples(docs, labels, label_col, id_col, text_col)
        by_shard = examples.withColumn(
            "shard", pmod(F.hash("doc_id"), lit(self.shards))
        ).groupBy("shard")
        state = np.zeros((2, self.features.size), np.float32)
        for epoch in range(self.passes):
            broadcast_state = docs.sparkSession.sparkContext.broadcast(state)

            def train_shard(shard: pa.Table) -> pa.Table:
                new_state = self._follow_the_leader(
                    broadcast_state.value.copy(), shard.sort_by("doc_id"), epoch
                )
                return pa.table(
                    {"shard": shard["shard"][:1], "state": [new_state.tobytes()]}
                )

            states = (
                by_shard.applyInArrow(train_shard, "shard int, state binary")
                .toArrow()
                .sort_by("shard")["state"]
            )
            broadcast_state.unpersist()
            if len(states):
                state = (
                    Texts.of(states)
                    .data.view(np.float32)
                    .reshape(-1, *state.shape)
                    .mean(axis=0)
                )
        return QualityModel(self.features, self._weights(*state).astype(np.float64))

    def _examples(
        self,
        docs: DataFrame,
        labels: DataFrame,
        label_col: str,
        id_col: str,
        text_col: str,
    ) -> DataFrame:
        label = col(label_col).try_cast("double")
        valid_labels = labels.filter(label.isin(0, 1)).groupBy(
            col(id_col).cast("long").alias("doc_id")
        )
        doc_ids = docs.select(col(id_col).cast("long").alias("doc_id"))
        valid_labels = valid_labels.agg(avg(label).alias("label")).join(
            doc_ids, "doc_id", "left_semi"
        )
        sample = valid_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(
            self.max_examples
        )
        return deduplicate_by_id(
            snapshot(
                select_text_rows(docs, id_col, text_col).join(
                    broadcast(sample), "doc_id"
                )
            )
        )

    def _follow_the_leader(
        self, state: np.ndarray, shard: pa.Table, seed: int
    ) -> np.ndarray:
        """Apply per-example FTRL updates in place to the adjusted gradient sums (z) and squared gradient sums (n)."""
        z, n = state
        rows = list(self._rows(Texts.of(shard["text"])))
        labels = shard["label"].to_numpy()
        for row_index in np.random.default_rng(seed).permutation(
            max(len(rows), self.min_updates)
        ) % len(rows):
            indices, values = rows[row_index]
            old_z, old_n = z[indices], n[indices]
            weights = self._weights(old_z, old_n)
            gradient = (
                np.float32(arrays.sigmoid(weights @ values) - labels[row_index])
                * values
            )
            n[indices] = new_n = old_n + gradient**2
            z[indices] = (
                old_z
                + gradient
                - (np.sqrt(new_n) - np.sqrt(old_n)) / self.alpha * weights
            )
        return state

    def _rows(self, texts: Texts) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        intercept_index = np.int32(self.features.size - 1)
        for batch in texts.portions():
            indices, values, row_offsets = self.features.of(batch)
            for start, stop in zip(row_offsets[:-1], row_offsets[1:]):
                yield np.append(indices[start:stop], intercept_index), np.append(
                    values[start:stop], np.float32(1)
                )

    def _weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        soft_thresholded = z - np.clip(z, -self.l1, self.l1)
        return -soft_thresholded / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)
