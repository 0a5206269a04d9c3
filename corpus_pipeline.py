"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the input table directory. All stages
except the last filter rows without changing the schema. Null text is treated as an empty string. Exact
deduplication also drops rows with a null id and keeps one row per id. Every stage returns an empty
DataFrame for empty input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from offblock.llm.decontamination import Decontaminator
from offblock.llm.exact_dedup import drop_exact_duplicates
from offblock.llm.jaccard_join import JaccardJoin
from offblock.llm.queries import fit_quality_model, pack_documents, read_corpus_table
from offblock.plans.workspace import snapshot_releasing_shuffles
from offblock.session import get_session


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the labels in ``sf_dir``."""
    return fit_quality_model(docs, sf_dir).keep(docs)


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on whitespace-normalized text, keeping the smallest id."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster (Jaccard threshold 0.8 on five-word shingles)."""
    return JaccardJoin(shingle_words=5, threshold=0.8).drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing an exact or near match of a benchmark item from ``sf_dir``."""
    return Decontaminator().drop_contaminated(
        docs, read_corpus_table(spark, sf_dir, "benchmark")
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk to a position in a training sequence."""
    return pack_documents(docs)


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("exact_dedup", remove_copies),
    ("jaccard_join", remove_near_copies),
    ("decontamination", remove_benchmark_leaks),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each as Parquet in the shared directory."""
    docs = read_corpus_table(spark, sf_dir)
    for _, stage in STAGES:
        docs = snapshot_releasing_shuffles(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, decontaminate and pack a corpus."
    )
    parser.add_argument(
        "tables",
        help="folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="new folder for the packed pieces")
    arguments = parser.parse_args()
    run(get_session(), arguments.tables).write.parquet(arguments.output)
