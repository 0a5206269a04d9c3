"""Secret detection in text using fixed rules, plus a trained network for credentials the rules miss."""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col
from pyspark.sql.pandas.types import from_arrow_type

from offblock.llm import arrays, secret_training
from offblock.llm.corpus import select_text_rows
from offblock.llm.saved_models import read_model, write_model
from offblock.llm.secret_network import CharacterNetwork, Layers
from offblock.llm.secret_rules import Candidate, Span, find_candidates, find_rule_spans
from offblock.llm.secret_training import FINDING
from offblock.llm.texts import iter_strings
from offblock.plans.shipping import ship_library

MODEL_KIND = "model"

_CANDIDATES_PER_BATCH = 2048
_SPANS_TYPE = pa.list_(
    pa.struct(zip(Span._fields, (pa.string(), pa.int64(), pa.int64(), pa.float64())))
)


def label_by_rules(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Generate weakly labelled findings for ``train_secret_model`` when no reviewed labels are available.

    Candidates that match a rule are labelled as secrets, and plain words as non-secrets. All other
    candidates, including secrets the rules miss, are dropped.
    """

    def label_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matches = find_candidates(batch["text"], find_rule_spans(batch["text"]))
            rows = (
                (*m.candidate, m.is_ruled)
                for m in matches
                if m.is_ruled or _is_word(m.candidate.value)
            )
            while chunk := list(islice(rows, _CANDIDATES_PER_BATCH)):
                yield pa.RecordBatch.from_struct_array(pa.array(chunk, FINDING))

    return (
        select_text_rows(docs, id_col, text_col)
        .select("text")
        .mapInArrow(label_batches, from_arrow_type(FINDING))
    )


@dataclass(frozen=True)
class SecretModel:
    network: CharacterNetwork
    calibration: np.ndarray
    """Platt scaling slope and intercept that map the network's logit to the log odds of a secret."""
    thresholds: Mapping[str, float]
    """Minimum probability required to report a candidate, keyed by candidate shape."""

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "SecretModel":
        thresholds, [calibration, *layers] = read_model(spark, folder, "secret")
        return cls(CharacterNetwork(Layers(*layers)), calibration, thresholds)

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the model to a new folder. The saved model contains none of the training findings."""
        write_model(
            spark,
            folder,
            "secret",
            dict(self.thresholds),
            [self.calibration, *self.network.layers],
        )

    def scan(
        self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
    ) -> DataFrame:
        """Return ``doc_id`` and the detected ``spans`` (``kind``, ``start``, ``end``, ``probability``) per row.

        Offsets are in code points, end exclusive. Rule spans are always included and have no probability.
        The network adds spans of kind ``model`` for candidates that no rule covers. Spans are sorted by
        start, with ties in rule order and model spans last.

        Null or empty texts have no spans, and long texts are not truncated. Null and duplicate ids are
        passed through. Empty input returns an empty DataFrame.
        """

        @arrow_udf(from_arrow_type(_SPANS_TYPE))
        def detect_secrets(texts: pa.Array) -> pa.Array:
            return pa.array(self.spans(texts), _SPANS_TYPE)

        return select_text_rows(docs, id_col, text_col).select(
            "doc_id", detect_secrets("text").alias("spans")
        )

    def redact(
        self, docs: DataFrame, marker: str = "[SECRET]", text_col: str = "text"
    ) -> DataFrame:
        """Replace the spans detected by ``scan`` with ``marker``, keeping all columns. Requires no shuffle.

        Overlapping or adjacent spans share one marker. Null, empty and secret-free texts are unchanged.
        """
        ship_library(docs.sparkSession)

        @arrow_udf("string")
        def redact_texts(texts: pa.Array) -> pa.Array:
            scanned = zip(iter_strings(texts), self.spans(texts))
            return pa.array(
                [
                    marker.join(_split_around_spans(text, spans)) if spans else text
                    for text, spans in scanned
                ],
                pa.utf8(),
            )

        return docs.withColumn(text_col, redact_texts(col(text_col).cast("string")))

    def spans(self, texts: pa.Array) -> list[list[Span]]:
        rule_spans = find_rule_spans(texts)
        model_spans = [{} for _ in rule_spans]
        matches = find_candidates(texts, rule_spans)
        while chunk := list(islice(matches, _CANDIDATES_PER_BATCH)):
            probabilities = self.probabilities([m.candidate for m in chunk]).tolist()
            for (row, start, candidate, is_rule_match), probability in zip(
                chunk, probabilities
            ):
                if (
                    not is_rule_match
                    and probability >= self.thresholds[candidate.shape]
                ):
                    span = Span(
                        MODEL_KIND, start, start + len(candidate.value), probability
                    )
                    model_spans[row].setdefault((span.start, span.end), span)
        return [
            sorted([*base, *extra.values()], key=lambda span: span.start)
            for base, extra in zip(rule_spans, model_spans)
        ]

    def probabilities(self, candidates: list[Candidate]) -> np.ndarray:
        return arrays.sigmoid(
            np.polyval(self.calibration, self.network.logits(candidates))
        )


def train_secret_model(
    findings: DataFrame,
    *,
    n_generated: int = 10_000,
    recall: float = 0.98,
    steps: int = 600,
) -> SecretModel:
    """Train a model on findings with columns ``shape``, ``before``, ``value``, ``after`` and ``is_secret``.

    All distinct findings are used regardless of length, except those with a null field or an empty value.
    About ``n_generated`` synthetic findings are added per shard, so a large corpus does not dilute them.
    A quarter of the examples is held out to calibrate probabilities (Platt 1999) and set each shape's
    threshold: 0.5, or lower if needed to reach the target ``recall`` for that shape.
    """
    examples_df = secret_training.build_sharded_examples(findings, n_generated)
    if examples_df.select("is_secret").distinct().count() < 2:
        raise ValueError("findings of both labels are needed")

    network = secret_training.fit_network(examples_df.where(~col("held_out")), steps)
    scored_df = secret_training.score_examples(network, examples_df.where("held_out"))
    calibration = secret_training.fit_platt_scaling(scored_df)
    return SecretModel(
        network,
        calibration,
        secret_training.compute_shape_thresholds(scored_df, calibration, recall),
    )


def _split_around_spans(text: str, spans: list[Span]) -> Iterator[str]:
    """Yield the text before, between and after the merged ``spans``, which must be sorted by start."""
    yield text[: spans[0].start]
    merged_end = spans[0].end
    for span in spans:
        if span.start > merged_end:
            yield text[merged_end : span.start]
        merged_end = max(merged_end, span.end)
    yield text[merged_end:]


def _is_word(value: str) -> bool:
    return value.isalpha() and (value[1:].islower() or value.isupper())
