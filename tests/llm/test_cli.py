"""End-to-end tests that chain corpus CLI commands through their saved outputs. The test credential is fake."""

import os

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from offblock.llm.cli import main
from offblock.llm.queries import TOKENIZER_FILE
from tests.llm.corpora import replace_random_words, generate_text, read_sample_column

ARTICLE = generate_text(1, 200)
ITEM = generate_text(2, 30)


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a CLI command and reads its output rows. ``./`` resolves to ``tmp_path``."""

    def run_command(command: str, status: int = 0) -> list[dict]:
        argv = [arg.replace("./", f"{tmp_path}/") for arg in command.split()]
        assert main(argv) == status
        return [] if status else pq.read_table(argv[2]).to_pylist()

    texts = [
        ARTICLE,
        ARTICLE,
        replace_random_words(ARTICLE, 0, 1),
        f"Quiz: {ITEM}",
        "Use password=letmein99 now",
        None,
    ]
    texts.append("Released under the MIT License.")
    pq.write_table(
        pa.table({"doc_id": range(len(texts)), "text": texts}), tmp_path / "raw"
    )
    pq.write_table(pa.table({"item_id": [0], "text": [ITEM]}), tmp_path / "items")
    return run_command


def get_column_by_doc_id(rows: list[dict], column: str) -> dict:
    return {row["doc_id"]: row[column] for row in rows}


def test_pipeline_deduplicates_decontaminates_and_packs_documents(run):
    assert get_column_by_doc_id(run("drop-copies ./raw ./unique"), "text").keys() == {
        0,
        2,
        3,
        4,
        5,
        6,
    }
    assert get_column_by_doc_id(
        run("drop-near-copies ./unique ./varied"), "text"
    ).keys() == {0, 3, 4, 5, 6}
    clean_texts = get_column_by_doc_id(
        run("drop-leaks ./varied ./clean --benchmark ./items"), "text"
    )
    assert clean_texts.keys() == {0, 4, 5, 6}

    tokenizer_path = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    rows = run(
        f"pack ./clean ./packed --tokenizer {tokenizer_path} --capacity 64 --end-id 7"
    )
    sequences = [np.frombuffer(row["ids"], "<u4") for row in rows]
    tokenizer = Tokenizer.from_file(tokenizer_path)
    expected = [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 7]
        for text in clean_texts.values()
    ]
    assert sorted(np.concatenate(sequences)) == sorted(np.concatenate(expected))
    assert max(map(len, sequences)) == 64


def test_trims_duplicate_text_and_detects_licenses(run):
    assert get_column_by_doc_id(run("trim-words ./raw ./words"), "text")[1] == ""
    assert get_column_by_doc_id(run("trim-bytes ./raw ./bytes"), "kept")[1] == b""
    assert get_column_by_doc_id(run("scan-licenses ./words ./licenses"), "licenses")[
        6
    ] == ["MIT"]


def test_scans_and_redacts_secrets_with_saved_model(run):
    run("train-secrets ./raw ./model")
    assert (
        get_column_by_doc_id(
            run("redact-secrets ./raw ./safe --model ./model"), "text"
        )[4]
        == "Use [SECRET] now"
    )
    assert not any(
        get_column_by_doc_id(
            run("scan-secrets ./safe ./spans --model ./model"), "spans"
        ).values()
    )


def test_applies_saved_classifiers(run, sample_dir):
    docs_path = f"{sample_dir}/documents.parquet"
    run(f"train-quality {docs_path} ./quality --labels {sample_dir}/labels.parquet")
    filtered_texts = get_column_by_doc_id(
        run(f"filter-quality {docs_path} ./good --model ./quality"), "text"
    )
    labels = read_sample_column(sample_dir, "labels", "quality")
    assert (
        np.mean(
            [(doc_id in filtered_texts) == label for doc_id, label in labels.items()]
        )
        > 0.9
    )

    run(f"train-language {docs_path} ./language")
    predicted = get_column_by_doc_id(
        run(f"identify-language {docs_path} ./named --model ./language"), "lang_pred"
    )
    languages = read_sample_column(sample_dir, "documents", "lang")
    assert (
        np.mean([predicted[doc_id] == lang for doc_id, lang in languages.items()]) > 0.9
    )


def test_fails_fast_on_existing_output_or_missing_model(run, capsys):
    run("drop-copies ./raw ./raw", status=1)
    assert "already exists" in capsys.readouterr().err
    run("filter-quality ./raw ./good --model ./absent", status=1)
    assert "there is no quality model" in capsys.readouterr().err
