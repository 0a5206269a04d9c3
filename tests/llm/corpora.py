"""Synthetic documents for the corpus tests."""

import random
import re
from collections.abc import Iterable, Mapping
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from offblock.llm.texts import Texts

_SYLLABLES = "ba ko mi tu re sa né lo vi du pe gö an is or".split()

# Names that collide with the operators' output and intermediate columns.
_CONFLICTING_COLUMNS = (
    "block cell component_id count digest draw id keep_id kept label length offset piece rank row score shard spans "
    "target tile weight with.dot"
).split()


def generate_text(seed: int, n_words: int, syllables: list[str] = _SYLLABLES) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(n_words)
    )


def replace_random_words(text: str, seed: int, n_edits: int) -> str:
    """Replace ``n_edits`` randomly chosen words in ``text`` with new ones."""
    words, rng = text.split(), random.Random(seed)
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"new{seed}x{index}"
    return " ".join(words)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_edge_case_texts() -> dict[int, str | None]:
    """Generate empty, blank, repetitive, non-ASCII and very long texts, keyed by document ID.

    The texts include exact duplicates, near-duplicates and shared passages.
    """
    passage = generate_text(1, 60)
    article = generate_text(2, 300)
    texts = [
        None,
        "",
        " \t\r\n",
        "  ",
        None,
        "one",
        "ONE",
        "one two",
        "one\x0btwo",
        "one\xa0two",
        "nul\0inside \0",
        "É" * 40,
        "é" * 40,
        "a" * 500,
        "a" * 70,
        "again " * 90,
        "tick tock " * 15,
        "日本語のテキスト 🙂 " * 12,
        article,
        article,
        article.replace(" ", " \n"),
        f" {article}",
        article.upper(),
        replace_random_words(article, 3, 2),
        replace_random_words(replace_random_words(article, 3, 2), 4, 4),
        replace_random_words(article, 5, 40),
        f"{generate_text(6, 33)} {passage} {generate_text(7, 20)}",
        f"{passage} {generate_text(8, 7)} {passage}",
        f"{generate_text(9, 14)} {passage}",
        passage[: len(passage) // 2],
        passage[len(passage) // 2 :],
        f"{generate_text(10, 30_000)} {passage}",
    ]
    ids = random.Random(0).sample(range(-10, 200), len(texts) - 1) + [2**62]
    return dict(zip(ids, texts))


def make_documents_df(
    spark: SparkSession, texts: Mapping[int, str | None] | Iterable[tuple]
) -> DataFrame:
    """Build a DataFrame of IDs and texts, with extra columns to expose name collisions in the operators."""
    rows = list(texts.items() if isinstance(texts, Mapping) else texts)
    ids = pa.array([row[0] for row in rows], pa.int64())
    contents = pa.array([row[1] for row in rows], pa.string())
    docs = spark.createDataFrame(pa.table({"doc_id": ids, "text": contents}))
    return docs.withColumns(dict.fromkeys(_CONFLICTING_COLUMNS, lit("extra")))


def make_text_batch(*texts: str | None) -> Texts:
    return Texts.of(pa.array(texts, pa.string()))


def collect_by_doc_id(df: DataFrame) -> dict[int, dict]:
    rows = df.toArrow().to_pylist()
    assert len({row["doc_id"] for row in rows}) == len(rows)
    return {row["doc_id"]: row for row in rows}


def read_sample_column(
    sample_dir: str, table_name: str, column: str
) -> dict[int, object]:
    table = pq.read_table(Path(sample_dir, f"{table_name}.parquet"))
    return dict(zip(table[0].to_pylist(), table[column].to_pylist()))
