"""Tests for the built-in corpus queries and the pipeline, using sample and synthetic tables."""

import hashlib
import inspect
import zlib
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from offblock.llm import queries, queries_sql
from offblock.plans.workspace import snapshot
from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    make_edge_case_texts,
    collect_by_doc_id,
    make_documents_df,
    replace_random_words,
    generate_text,
    read_sample_column,
)
from tests.llm.test_packing import get_tokenizer_path
from tests.llm.test_repeats import expected_bytes
from tests.llm.test_secrets import find_spans_naive
from tests.test_lost_work import losing_work

QUERIES = [
    query
    for _, query in inspect.getmembers(queries, inspect.isfunction)
    if list(inspect.signature(query).parameters) == ["spark", "data_dir"]
]


def write_corpus(folder: Path, texts: dict, labels: dict, items: dict) -> str:
    for name, key_col, value_col, value_type, rows in (
        ("documents", "doc_id", "text", pa.string(), texts),
        ("labels", "doc_id", "quality", pa.int32(), labels),
        ("benchmark", "item_id", "text", pa.string(), items),
    ):
        table = pa.table(
            {
                key_col: pa.array(list(rows), pa.int64()),
                value_col: pa.array(list(rows.values()), value_type),
            }
        )
        pq.write_table(
            table.append_column("lang", pa.nulls(len(rows), pa.string())),
            folder / f"{name}.parquet",
        )
    return str(folder)


@pytest.fixture(scope="module")
def texts(sample_dir) -> dict[int, str]:
    return read_sample_column(sample_dir, "documents", "text")


@pytest.mark.parametrize(
    "query",
    [queries.exact_duplicates, queries.repeated_words, queries.near_duplicate_groups],
)
def test_query_matches_reference_sql(spark, sample_dir, query):
    with duckdb.connect() as connection:
        connection.read_parquet(str(Path(sample_dir, "documents.parquet"))).create_view(
            "documents"
        )
        expected = (
            connection.sql(getattr(queries_sql, query.__name__.upper()))
            .to_arrow_table()
            .sort_by("doc_id")
        )
    result = query(spark, sample_dir).toArrow().sort_by("doc_id")
    assert result.schema.types == expected.schema.types
    assert result.to_pylist() == expected.to_pylist()


@pytest.mark.parametrize("query", [*QUERIES, corpus_pipeline.run])
def test_empty_tables_return_no_rows(spark, tmp_path, query):
    assert query(spark, write_corpus(tmp_path, {}, {}, {})).collect() == []


@pytest.mark.parametrize(
    "query",
    [
        queries.exact_duplicates,
        queries.repeated_bytes,
        queries.near_duplicate_groups,
        queries.packed_sequences,
    ],
)
def test_killed_tasks_do_not_affect_results(spark, sample_dir, query):
    with losing_work(spark) as killed_tasks:
        result_with_failures = snapshot(query(spark, sample_dir))
    assert killed_tasks
    assert_same_rows(result_with_failures, query(spark, sample_dir))


def test_repeated_bytes(spark, sample_dir, texts):
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, spans, n_bytes, retained_bytes in map(
            dict.values, expected_bytes(texts, 50).values()
        )
    ]
    assert (
        sorted(map(tuple, queries.repeated_bytes(spark, sample_dir).collect()))
        == expected
    )


def test_packed_sequences(spark, sample_dir, texts):
    encode = Tokenizer.from_file(get_tokenizer_path()).encode
    expected = []
    for doc_id, text in sorted(texts.items()):
        token_ids = np.array([*encode(text, add_special_tokens=False).ids, 0], "<u4")
        pieces = np.split(token_ids, range(2048, len(token_ids), 2048))
        expected += [
            (doc_id, n, 2048 * n, len(piece), zlib.crc32(piece))
            for n, piece in enumerate(pieces)
        ]
    rows = queries.packed_sequences(spark, sample_dir).collect()
    assert sorted(row[:5] for row in rows) == expected
    assert (
        len({row.sequence_id for row in rows})
        <= 1.02 * sum(row.length for row in rows) / 2048 + 1
    )


def test_secret_spans(spark, sample_dir, texts):
    for doc_id, row in collect_by_doc_id(
        queries.secret_spans(spark, sample_dir)
    ).items():
        spans = ["{}:{}:{}".format(*span) for span in find_spans_naive(texts[doc_id])]
        assert (
            row["base_sha256"] == hashlib.sha256(",".join(spans).encode()).hexdigest()
        )
        assert row["n_assign"] + row["n_access"] + row["n_hex"] == len(spans)
        assert row["spans"] == ",".join(spans)


def test_license_findings(spark, sample_dir, texts):
    findings = collect_by_doc_id(queries.license_findings(spark, sample_dir))
    notices = {
        "MIT License": "MIT",
        "Apache License": "Apache-2.0",
        "License, version 3": "GPL-3.0",
    }
    notices |= {
        "CC BY-NC 4.0": "CC-BY-NC-4.0",
        "All rights reserved": "all-rights-reserved",
    }
    for doc_id, text in texts.items():
        assert findings[doc_id]["licenses"] == ",".join(
            sorted(name for phrase, name in notices.items() if phrase in text)
        )


def test_benchmark_overlaps(spark, sample_dir, texts):
    items = read_sample_column(sample_dir, "benchmark", "text")
    overlaps = collect_by_doc_id(queries.benchmark_overlaps(spark, sample_dir))
    for doc_id, text in texts.items():
        assert overlaps[doc_id]["item_ids"] == ",".join(
            str(item_id) for item_id, item in items.items() if item in text
        )


@pytest.mark.parametrize(
    ("query", "table", "label", "prediction", "fold"),
    [
        (queries.quality_scores, "labels", "quality", "predicted", (0, 5)),
        (queries.predicted_languages, "documents", "lang", "lang_pred", (1, 3)),
    ],
)
def test_held_out_accuracy(
    spark, sample_dir, texts, query, table, label, prediction, fold
):
    result = collect_by_doc_id(query(spark, sample_dir))
    true_labels = read_sample_column(sample_dir, table, label)
    held_out = {doc_id for doc_id, row in result.items() if row["held_out"]}
    assert held_out == {
        doc_id
        for doc_id in texts
        if zlib.crc32(str(doc_id).encode()) % fold[1] == fold[0]
    }
    assert (
        np.mean(
            [
                result[doc_id][prediction] == true_labels[doc_id]
                for doc_id in held_out & true_labels.keys()
            ]
        )
        >= 0.9
    )


def test_each_pipeline_stage_drops_expected_documents(spark, tmp_path):
    clean_texts = {doc_id: generate_text(doc_id, 150) for doc_id in range(1, 81)}
    low_quality_texts = {
        doc_id: generate_text(doc_id, 150).replace(" ", " ### ")
        for doc_id in range(100, 140)
    }
    benchmark_item = generate_text(999, 30)
    injected_texts = {
        200: clean_texts[1].replace(" ", "  "),
        201: replace_random_words(clean_texts[2], 0, 2),
    }
    injected_texts[202] = (
        f"{generate_text(202, 99)} {replace_random_words(benchmark_item, 0, 3)}"
    )
    labels = {
        doc_id: int(doc_id in clean_texts)
        for doc_id in (clean_texts | low_quality_texts)
        if doc_id % 4
    }
    folder = write_corpus(
        tmp_path,
        clean_texts | low_quality_texts | injected_texts,
        labels,
        {0: benchmark_item},
    )

    docs = queries.read_corpus_table(spark, folder)
    remaining_ids = {*clean_texts, *low_quality_texts, *injected_texts}
    for (_, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, [low_quality_texts.keys(), {200}, {201}, {202}]
    ):
        docs = snapshot(stage(spark, docs, folder))
        remaining_ids = remaining_ids - dropped_ids
        assert docs.columns == ["doc_id", "text", "lang"]
        assert collect_by_doc_id(docs).keys() == remaining_ids
    assert (
        collect_by_doc_id(corpus_pipeline.run(spark, folder)).keys()
        == clean_texts.keys()
    )


@pytest.mark.parametrize(
    "position", range(len(corpus_pipeline.STAGES)), ids=dict(corpus_pipeline.STAGES)
)
def test_each_stage_handles_edge_case_rows_and_column_name_collisions(
    spark, tmp_path, position
):
    clean_texts = {1_000 + n: generate_text(1_000 + n, 50) for n in range(5)}
    docs = make_documents_df(
        spark,
        [
            *make_edge_case_texts().items(),
            *clean_texts.items(),
            (1_000, clean_texts[1_000]),
            (None, None),
        ],
    )
    folder = write_corpus(
        tmp_path,
        {},
        dict.fromkeys(clean_texts, 1) | {None: 0, 0: None},
        {0: None, None: generate_text(0, 20)},
    )

    result = corpus_pipeline.STAGES[position][1](spark, docs, folder)

    assert set(result.toArrow()["doc_id"].to_pylist()) > clean_texts.keys()
    assert (result.dtypes == docs.dtypes) == (
        position < len(corpus_pipeline.STAGES) - 1
    )
