"""Predefined queries that run the corpus operators on a directory of ``documents``, ``labels`` and ``benchmark``.

Each returns a compact per-document report. Call the operators directly for the full texts and spans.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    lower,
    sha2,
    size,
    transform,
)

from offblock.llm.decontamination import Decontaminator
from offblock.llm.exact_dedup import find_exact_duplicates
from offblock.llm.jaccard_join import JaccardJoin
from offblock.llm.language import train_language_model
from offblock.llm.licenses import scan_licenses
from offblock.llm.packing import pack_pieces
from offblock.llm.quality import KEEP_THRESHOLD, QualityModel, QualityTrainer
from offblock.llm.secret_rules import RULES
from offblock.llm.secret_scan import MODEL_KIND, label_by_rules, train_secret_model
from offblock.llm.substring_dedup import remove_repeated_words
from offblock.llm.suffix_dedup import remove_repeated_bytes
from offblock.llm.tokens import tokenize_into_pieces
from offblock.sources.tables import table_path

SEQUENCE_TOKENS = 2048
TOKENIZER_FILE = "word_bpe_49k.json"


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's canonical document id, duplicate group size and normalised text digest."""
    groups = find_exact_duplicates(read_corpus_table(spark, data_dir))
    return groups.withColumn("text_sha256", lower(F.hex("digest"))).drop("digest")


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licences detected in each document, with spans formatted as ``license:start:end``."""
    return scan_licenses(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        size("findings").cast("long").alias("n_findings"),
        array_join("licenses", ",").alias("licenses"),
        _format_spans(col("findings"), "license").alias("spans"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and predicted label, with one of five folds held out from training."""
    docs = read_corpus_table(spark, data_dir)
    scores = fit_quality_model(docs, data_dir).score(docs)
    predicted = (col("score") >= KEEP_THRESHOLD).cast("int").alias("predicted")
    return scores.select("doc_id", _in_fold(0, 5).alias("held_out"), "score", predicted)


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document statistics after removing 50-byte substrings that occur in an earlier document."""
    return remove_repeated_bytes(
        read_corpus_table(spark, data_dir), min_length=50
    ).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def repeated_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document statistics after removing 20-word sequences that occur earlier in the corpus."""
    n_removed = aggregate(
        "spans",
        lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return remove_repeated_words(read_corpus_table(spark, data_dir), window=20).select(
        "doc_id",
        "n_words",
        n_removed.alias("n_removed"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the documents into 2,048-token sequences and return the position of each piece."""
    return pack_documents(read_corpus_table(spark, data_dir))


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the benchmark items found in each document, allowing edits to at most 20% of an item's words."""
    docs = read_corpus_table(spark, data_dir)
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    return (
        Decontaminator()
        .report(docs, benchmark)
        .select(
            "doc_id",
            "contaminated",
            size("item_ids").cast("long").alias("n_items"),
            array_join(col("item_ids").cast("array<string>"), ",").alias("item_ids"),
            "min_distance",
        )
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret counts by kind, a digest of its rule spans and all spans as ``kind:start:end``."""
    docs = read_corpus_table(spark, data_dir)

    def count_spans(kind: str) -> Column:
        return (
            size(F.filter("spans", lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    rule_spans = F.filter("spans", lambda span: span["kind"] != MODEL_KIND)
    return (
        train_secret_model(label_by_rules(docs))
        .scan(docs)
        .select(
            "doc_id",
            *(count_spans(kind) for kind, _, _ in RULES),
            sha2(_format_spans(rule_spans, "kind"), 256).alias("base_sha256"),
            _format_spans(col("spans"), "kind").alias("spans"),
            count_spans(MODEL_KIND),
        )
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicates, linking documents whose three-word shingle sets have Jaccard similarity >= 0.9."""
    return JaccardJoin(shingle_words=3, threshold=0.9).groups(
        read_corpus_table(spark, data_dir)
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, with one of three folds held out from training."""
    docs = read_corpus_table(spark, data_dir)
    held_out = _in_fold(1, 3)
    predictions = train_language_model(docs.filter(~held_out)).predict(docs)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def fit_quality_model(docs: DataFrame, data_dir: str) -> QualityModel:
    """Train a quality model on the labels in ``data_dir``, holding out one of five folds."""
    labels = read_corpus_table(docs.sparkSession, data_dir, "labels")
    return QualityTrainer().fit(docs, labels.filter(~_in_fold(0, 5)))


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize and pack, replacing token ids with a checksum. ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    pieces = tokenize_into_pieces(docs, path, SEQUENCE_TOKENS, end_id=0, by_word=True)
    return pack_pieces(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def _in_fold(fold: int, n_folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % n_folds == fold


def _format_spans(spans: Column, label: str) -> Column:
    return array_join(
        transform(
            spans, lambda span: concat_ws(":", span[label], span["start"], span["end"])
        ),
        ",",
    )
