"""Run one corpus operator on a Parquet table of documents, with the columns doc_id and text."""

import argparse
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from offblock.errors import OffblockError
from offblock.llm.decontamination import Decontaminator
from offblock.llm.exact_dedup import drop_exact_duplicates
from offblock.llm.jaccard_join import JaccardJoin
from offblock.llm.language import LanguageModel, train_language_model
from offblock.llm.licenses import scan_licenses
from offblock.llm.packing import assemble_sequences, pack_pieces
from offblock.llm.quality import KEEP_THRESHOLD, QualityModel, QualityTrainer
from offblock.llm.secret_scan import SecretModel, label_by_rules, train_secret_model
from offblock.llm.substring_dedup import remove_repeated_words
from offblock.llm.suffix_dedup import remove_repeated_bytes
from offblock.llm.tokens import tokenize_into_pieces
from offblock.session import get_session
from offblock.sources import files

Command = Callable[..., DataFrame | QualityModel | LanguageModel | SecretModel]


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and save the resulting table or model. Return exit code 1 on a user error."""
    options = vars(_parser().parse_args(argv))
    command = options.pop("command")
    input_path = options.pop("documents")
    output_path = options.pop("output")
    spark = get_session()
    try:
        if files.exists(spark, output_path):
            raise OffblockError(f"{output_path} already exists")
        result = command(spark.read.parquet(input_path), **options)
    except OffblockError as error:
        print(f"offblock.llm: {error}", file=sys.stderr)
        return 1
    if isinstance(result, DataFrame):
        result.write.parquet(output_path)
    else:
        result.save(spark, output_path)
    return 0


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="offblock.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add(
        name: str, command: Command, *path_options: str, **defaults: float
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        subparser.add_argument("documents", help="Parquet file or folder")
        subparser.add_argument("output", help="new folder for the result")
        for path_option in path_options:
            subparser.add_argument(f"--{path_option}", required=True, metavar="PATH")
        for option, value in defaults.items():
            flag = f"--{option.replace('_', '-')}"
            subparser.add_argument(
                flag, type=type(value), default=value, help="default: %(default)s"
            )
        return subparser

    add("drop-copies", _drop_copies)
    add(
        "drop-near-copies",
        _drop_near_copies,
        shingle_words=JaccardJoin.shingle_words,
        threshold=JaccardJoin.threshold,
    )
    add("trim-bytes", _trim_bytes, min_length=50)
    add("trim-words", _trim_words, window=20)
    add("drop-leaks", _drop_leaks, "benchmark", error_rate=Decontaminator.error_rate)
    add("train-quality", _train_quality, "labels")
    add("filter-quality", _filter_quality, "model", threshold=KEEP_THRESHOLD)
    add("train-language", _train_language)
    add("identify-language", _identify_language, "model")
    add("scan-licenses", _scan_licenses)
    add("train-secrets", _train_secrets).add_argument(
        "--findings", metavar="PATH", help="reviewed findings in Parquet"
    )
    add("scan-secrets", _scan_secrets, "model")
    add("redact-secrets", _redact_secrets, "model")
    add("pack", _pack, "tokenizer", capacity=2048, end_id=0)
    return parser


def _drop_copies(docs: DataFrame) -> DataFrame:
    """Deduplicate documents that are identical after whitespace normalisation."""
    return drop_exact_duplicates(docs)


def _drop_near_copies(
    docs: DataFrame, shingle_words: int, threshold: float
) -> DataFrame:
    """Keep one document per near-duplicate cluster, based on the Jaccard similarity of word shingles."""
    return JaccardJoin(shingle_words, threshold).drop_near_duplicates(docs)


def _trim_bytes(docs: DataFrame, min_length: int) -> DataFrame:
    """Remove byte sequences that occur in an earlier document."""
    return remove_repeated_bytes(docs, min_length)


def _trim_words(docs: DataFrame, window: int) -> DataFrame:
    """Remove word sequences that occur earlier in the corpus."""
    return remove_repeated_words(docs, window).withColumnRenamed("kept", "text")


def _drop_leaks(docs: DataFrame, benchmark: str, error_rate: float) -> DataFrame:
    """Drop documents that contain an item from a benchmark table (item_id, text)."""
    return Decontaminator(error_rate).drop_contaminated(
        docs, docs.sparkSession.read.parquet(benchmark)
    )


def _train_quality(docs: DataFrame, labels: str) -> QualityModel:
    """Train a quality model on a table of labels (doc_id, quality)."""
    return QualityTrainer().fit(docs, docs.sparkSession.read.parquet(labels))


def _filter_quality(docs: DataFrame, model: str, threshold: float) -> DataFrame:
    """Drop the documents that a saved quality model rejects."""
    return QualityModel.load(docs.sparkSession, model).keep(docs, threshold)


def _train_language(docs: DataFrame) -> LanguageModel:
    """Train a language identification model, using the lang column as the label."""
    return train_language_model(docs)


def _identify_language(docs: DataFrame, model: str) -> DataFrame:
    """Identify the language of each document with a saved model."""
    return LanguageModel.load(docs.sparkSession, model).predict(docs)


def _scan_licenses(docs: DataFrame) -> DataFrame:
    """List the licences referenced in each document."""
    return scan_licenses(docs)


def _train_secrets(docs: DataFrame, findings: str | None) -> SecretModel:
    """Train a secret detection model on reviewed findings if given, otherwise on rule matches in the documents."""
    return train_secret_model(
        docs.sparkSession.read.parquet(findings) if findings else label_by_rules(docs)
    )


def _scan_secrets(docs: DataFrame, model: str) -> DataFrame:
    """List the credentials detected in each document by the rules and a saved model."""
    return SecretModel.load(docs.sparkSession, model).scan(docs)


def _redact_secrets(docs: DataFrame, model: str) -> DataFrame:
    """Replace detected credentials with a redaction marker."""
    return SecretModel.load(docs.sparkSession, model).redact(docs)


def _pack(docs: DataFrame, tokenizer: str, capacity: int, end_id: int) -> DataFrame:
    """Tokenize with a local tokenizers file and pack the token ids into training sequences."""
    return assemble_sequences(
        pack_pieces(tokenize_into_pieces(docs, tokenizer, capacity, end_id), capacity)
    )
