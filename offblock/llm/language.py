"""Two-stage language identification: predict the language family, then the language within it.

Both stages use one-vs-one voting among linear support vector machines (SVMs) on hashed byte n-grams. An SVM for
two closely related languages is trained on only those two, so its weights focus on what distinguishes them.
"""

import math
import re
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, lit, pmod, when, xxhash64

from offblock.llm import arrays
from offblock.llm.corpus import select_text_rows
from offblock.llm.saved_models import read_model, write_model
from offblock.llm.texts import Texts
from offblock.plans.lookups import join_lookup
from offblock.plans.shipping import ship_library
from offblock.plans.workspace import snapshot
from offblock.sources.tables import create_small_table

UNDETERMINED = "und"

# ISO 639-1 codes by language family. An unlisted language is treated as its own family.
FAMILIES = {
    "baltic": "lt lv",
    "celtic": "br cy ga gd",
    "dravidian": "kn ml ta te",
    "germanic": "af da de en fo fy is lb nb nl nn no sv",
    "indo-aryan": "bn gu hi mr ne pa si ur",
    "iranian": "fa ku ps tg",
    "malayo-polynesian": "id jv mg ms su tl",
    "romance": "ca es fr gl it oc pt ro",
    "semitic": "am ar he mt",
    "slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "turkic": "az kk ky tr tt uz",
    "uralic": "et fi hu",
}

_NGRAM_BYTES = (2, 4)
_FEATURE_BITS = 13
_NUM_FEATURES = 1 << _FEATURE_BITS
_BATCH_BYTES = 512 * 1024
_EXCERPT_BYTES = (4, 80)
_SVM_COST = 4.0
_TOLERANCE = 0.05
_MAX_SWEEPS = 30
_HAS_LETTER = r"\p{L}"
_LETTERS_ONLY = bytes(
    byte if byte > 127 or bytes([byte]).isalpha() else ord(" ") for byte in range(256)
).lower()

LanguageGroup = tuple[str, ...]


@dataclass(frozen=True)
class LanguageModel:
    families: Sequence[LanguageGroup]
    """The languages seen in training, grouped by family."""
    machines: Mapping[tuple[LanguageGroup, LanguageGroup], np.ndarray]
    """SVM weights for each class pair, with the intercept last. A positive margin predicts the first class."""

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "LanguageModel":
        settings, weights = read_model(spark, folder, "language")
        class_pairs = [
            (tuple(positive), tuple(negative))
            for positive, negative in settings["contests"]
        ]
        return cls(
            list(map(tuple, settings["families"])), dict(zip(class_pairs, weights))
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the model to a new folder."""
        settings = {"families": self.families, "contests": list(self.machines)}
        write_model(spark, folder, "language", settings, self.machines.values())

    def predict(
        self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
    ) -> DataFrame:
        """Predict each row's language from its full text, returning ``doc_id``, ``lang_pred`` and ``score``.

        The score ranges from 0 to 1 and increases with the predicted class's minimum margin in each stage.
        A text that is null or has no letters gets ``und`` with score 0, as does every text if the model has
        no languages. Ties are broken by the larger summed margin, then by class order. Null and duplicate
        ids are passed through, and empty input gives empty output.
        """
        rows = select_text_rows(docs, id_col, text_col)
        broadcast_model = docs.sparkSession.sparkContext.broadcast(self)

        @arrow_udf("lang_pred string, score double")
        def predict_language(texts: pa.Array) -> pa.Array:
            labels, scores = broadcast_model.value.classify(Texts.of(texts))
            return pa.StructArray.from_arrays(
                [pa.array(labels, pa.string()), pa.array(scores)],
                ["lang_pred", "score"],
            )

        valid_text = when(col("text").rlike(_HAS_LETTER), col("text"))
        return rows.select(
            "doc_id", predict_language(valid_text).alias("found")
        ).select("doc_id", "found.*")

    def classify(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        labels = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        for batch_slice, vectors in _vectorize_batches(texts) if self.families else ():
            family_pred, family_score = self._vote(self.families, vectors)
            for family_index, languages in enumerate(self.families):
                rows = np.flatnonzero(
                    (family_pred == family_index) & (texts.lengths[batch_slice] > 0)
                )
                language_pred, language_score = self._vote(
                    [(lang,) for lang in languages], vectors[rows]
                )
                labels[batch_slice.start + rows] = np.array(languages, object)[
                    language_pred
                ]
                scores[batch_slice.start + rows] = family_score[rows] * language_score
        return labels, scores

    def _vote(
        self, classes: Sequence[LanguageGroup], vectors: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        margins = np.full((len(vectors), len(classes), len(classes)), np.inf)
        for i, j in combinations(range(len(classes)), 2):
            weights = self.machines[classes[i], classes[j]]
            margins[:, i, j] = np.einsum("ij,j->i", vectors, weights[:-1]) + weights[-1]
            margins[:, j, i] = -margins[:, i, j]
        predictions = (
            (margins > 0).sum(axis=2) + np.tanh(margins).mean(axis=2) / 2
        ).argmax(axis=1)
        return predictions, arrays.sigmoid(
            3 * margins[np.arange(len(vectors)), predictions].min(axis=1)
        )


def train_language_model(
    docs: DataFrame,
    lang_col: str = "lang",
    text_col: str = "text",
    max_examples: int = 1_000,
    families: Mapping[str, str] = FAMILIES,
) -> LanguageModel:
    """Train a model to predict ``lang_col`` from the text alone. Each SVM is fitted in a separate task.

    Training uses at most ``max_examples`` distinct texts per language, and about as many per family. Sampling
    is hash-based, so duplicates count once and the result does not depend on partitioning. Rows with a null
    language or no letters are ignored.
    """
    spark = docs.sparkSession
    ship_library(spark)
    examples = _examples(docs, lang_col, text_col, max_examples)
    groups = _group_by_family(
        [row.lang for row in examples.select("lang").distinct().collect()], families
    )
    class_pairs = [*combinations(groups, 2)]
    class_pairs += [
        ((first,), (second,))
        for languages in groups
        for first, second in combinations(languages, 2)
    ]
    if not class_pairs:
        return LanguageModel(groups, {})

    assignments = [
        (lang, pair_id, sign, math.ceil(max_examples / len(group)))
        for pair_id, pair in enumerate(class_pairs)
        for sign, group in zip((1, -1), pair)
        for lang in group
    ]
    labeled = join_lookup(
        examples,
        create_small_table(
            spark, assignments, "lang string, contest int, sign int, quota int"
        ),
        "lang",
    )
    by_pair = labeled.filter(col("slot") < col("quota")).groupBy("contest")
    fitted = by_pair.applyInArrow(_fit_svm, "contest int, weights binary").collect()
    return LanguageModel(
        groups,
        {
            class_pairs[pair_id]: np.frombuffer(weights, np.float32)
            for pair_id, weights in fitted
        },
    )


def _examples(
    docs: DataFrame, lang_col: str, text_col: str, max_examples: int
) -> DataFrame:
    """Sample the text with the smallest hash from each of ``max_examples`` buckets per language, avoiding a sort."""
    rows = docs.select(
        col(lang_col).cast("string").alias("lang"),
        col(text_col).cast("string").alias("text"),
    )
    rows = rows.filter(col("lang").isNotNull() & col("text").rlike(_HAS_LETTER))
    rows = rows.withColumn("draw", xxhash64("text"))
    bucket = pmod("draw", lit(max_examples)).alias("slot")
    min_hashes = rows.groupBy("lang", bucket).agg(F.min("draw").alias("draw"))
    return snapshot(
        join_lookup(rows, snapshot(min_hashes), ["lang", "draw"]).distinct()
    )


def _group_by_family(
    languages: Sequence[str], families: Mapping[str, str]
) -> list[LanguageGroup]:
    family_by_code = {
        code: family for family, codes in families.items() for code in codes.split()
    }
    groups: dict[str, list[str]] = {}
    for lang in sorted(languages):
        code = re.split("[-_]", lang.lower())[0]
        groups.setdefault(family_by_code.get(code, code), []).append(lang)
    return [tuple(group) for group in groups.values()]


def _fit_svm(examples: pa.Table) -> pa.Table:
    """Fit a linear SVM with hinge loss by dual coordinate descent (Hsieh et al. 2008).

    The training data is augmented with a short excerpt of each text. Full documents are so easy to separate
    that on their own they would leave the decision boundary poorly constrained for short texts.
    """
    examples = examples.sort_by([("lang", "ascending"), ("slot", "ascending")])
    texts = Texts.of(examples["text"])
    rng = np.random.default_rng(0)
    lengths = np.minimum(rng.integers(*_EXCERPT_BYTES, len(texts)), texts.lengths)
    starts = texts.offsets[:-1] + rng.integers(texts.lengths - lengths + 1)
    rows = [
        row
        for part in (texts, texts.cut(starts, starts + lengths))
        for row in _sparse_rows(part)
    ]
    signs = examples["sign"].to_pylist() * 2

    weights = np.zeros(_NUM_FEATURES + 1, np.float32)
    duals = [0.0] * len(rows)
    for _ in range(_MAX_SWEEPS):
        max_step = 0.0
        for row in rng.permutation(len(rows)).tolist():
            indices, values = rows[row]
            residual = 1 - signs[row] * float(weights[indices] @ values)
            step = min(
                max(residual / float(values @ values), -duals[row]),
                _SVM_COST - duals[row],
            )
            if step:
                duals[row] += step
                weights[indices] += step * signs[row] * values
                max_step = max(max_step, abs(step))
        if max_step < _TOLERANCE:
            break
    return pa.table(
        {"contest": examples["contest"][:1], "weights": [weights.tobytes()]}
    )


def _sparse_rows(texts: Texts) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for _, vectors in _vectorize_batches(texts):
        for vector in np.pad(vectors, ((0, 0), (0, 1)), constant_values=1):
            indices = np.flatnonzero(vector)
            yield indices, vector[indices]


def _vectorize_batches(texts: Texts) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield each batch's slice and feature vectors: square roots of the relative frequencies of hashed n-grams."""
    for batch_slice in arrays.portions(texts.lengths + _NUM_FEATURES, _BATCH_BYTES):
        batch = texts[batch_slice]
        padding = max(_NGRAM_BYTES) - 1
        letters = np.frombuffer(batch.data.tobytes().translate(_LETTERS_ONLY), np.uint8)
        padded = np.insert(letters, np.repeat(batch.offsets, padding), ord(" "))
        row_offsets = np.repeat(
            np.arange(len(batch), dtype=np.int32) * _NUM_FEATURES,
            batch.lengths + padding,
        )
        counts = 0
        for start in range(0, len(row_offsets), _BATCH_BYTES):
            stop = min(start + _BATCH_BYTES, len(row_offsets))
            hashes = np.stack(
                [
                    arrays.rolling_hashes(padded[start : stop + n - 1], n)
                    for n in _NGRAM_BYTES
                ]
            )
            flat_indices = (hashes >> np.uint64(64 - _FEATURE_BITS)).view(
                np.int64
            ) + row_offsets[start:stop]
            counts += np.bincount(
                flat_indices.ravel(), minlength=len(batch) * _NUM_FEATURES
            )
        counts = counts.reshape(-1, _NUM_FEATURES).astype(np.float32)
        yield batch_slice, np.sqrt(counts / counts.sum(axis=1, keepdims=True))
