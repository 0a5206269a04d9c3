"""Tests for byte- and word-level substring deduplication, checked against an in-memory index of all windows."""

import random
from collections.abc import Sequence
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from offblock.llm.substring_dedup import remove_repeated_words
from offblock.llm.suffix_dedup import remove_repeated_bytes, build_suffix_array
from tests.llm.corpora import (
    make_edge_case_texts,
    collect_by_doc_id,
    make_documents_df,
    generate_text,
    split_words,
)


def compute_removal_masks(
    sequences: dict[int, Sequence], window: int, within_documents: bool
) -> dict[int, list[bool]]:
    first_seen, masks = {}, {}
    for doc_id, sequence in sorted(sequences.items()):
        masks[doc_id] = [False] * len(sequence)
        for start in range(len(sequence) - window + 1):
            position = doc_id, start if within_documents else 0
            if (
                first_seen.setdefault(sequence[start : start + window], position)
                < position
            ):
                masks[doc_id][start : start + window] = [True] * window
    return masks


def mask_to_spans(mask: list[bool]) -> list[dict]:
    runs = [
        list(indices)
        for is_removed, indices in groupby(range(len(mask)), mask.__getitem__)
        if is_removed
    ]
    return [{"start": run[0], "end": run[-1] + 1} for run in runs]


def expected_bytes(texts: dict, window: int) -> dict:
    encoded = {doc_id: (text or "").encode() for doc_id, text in texts.items()}
    return {
        doc_id: {
            "doc_id": doc_id,
            "spans": mask_to_spans(mask),
            "n_bytes": len(mask),
            "kept": bytes(
                byte
                for byte, is_removed in zip(encoded[doc_id], mask)
                if not is_removed
            ),
        }
        for doc_id, mask in compute_removal_masks(
            encoded, window, within_documents=False
        ).items()
    }


def expected_words(texts: dict, window: int) -> dict:
    words = {doc_id: tuple(split_words(text)) for doc_id, text in texts.items()}
    return {
        doc_id: {
            "doc_id": doc_id,
            "spans": mask_to_spans(mask),
            "n_words": len(mask),
            "kept": " ".join(
                word for word, is_removed in zip(words[doc_id], mask) if not is_removed
            ),
        }
        for doc_id, mask in compute_removal_masks(
            words, window, within_documents=True
        ).items()
    }


parametrize_removal_functions = pytest.mark.parametrize(
    ("remove", "expected", "usual_window"),
    [
        (remove_repeated_bytes, expected_bytes, 50),
        (remove_repeated_words, expected_words, 20),
    ],
    ids=["bytes", "words"],
)


@given(st.lists(st.sampled_from([0, 1, 2**40]), max_size=80))
def test_suffix_array_matches_naive_sort(symbols):
    expected = sorted(range(len(symbols)), key=lambda start: symbols[start:])
    assert build_suffix_array(np.array(symbols, np.int64)).tolist() == expected


@parametrize_removal_functions
def test_handles_edge_case_texts(spark, remove, expected, usual_window):
    texts = make_edge_case_texts()
    assert collect_by_doc_id(remove(make_documents_df(spark, texts))) == expected(
        texts, usual_window
    )


@parametrize_removal_functions
@pytest.mark.parametrize(
    ("window", "hot_key_count"), [(1, 5_000), (13, 5_000), (16, 30), (70, 3)]
)
def test_removes_frequent_random_repeats_across_blocks(
    spark, remove, expected, usual_window, window, hot_key_count
):
    rng = random.Random(window)
    phrases = [
        " ".join(rng.choices(["a", "bb"], k=rng.randint(1, window))) for _ in range(12)
    ]
    texts = {
        rng.getrandbits(40): " ".join(rng.choices(phrases, k=rng.randint(0, 9)))
        for _ in range(150)
    }
    result = remove(
        make_documents_df(spark, texts),
        window,
        block_bytes=40 * window,
        hot_key_count=hot_key_count,
    )
    assert collect_by_doc_id(result) == expected(texts, window)


@parametrize_removal_functions
def test_deduplicates_shared_passage_in_varying_contexts(
    spark, remove, expected, usual_window
):
    texts = {
        n: f"{generate_text(n, n % 17)} {generate_text(0, 22)} {generate_text(n + 1_000, n % 13)}"
        for n in range(1, 400)
    }
    result = remove(
        make_documents_df(spark, texts), block_bytes=8_000, hot_key_count=50
    )
    assert collect_by_doc_id(result) == expected(texts, usual_window)


@parametrize_removal_functions
def test_duplicate_rows_do_not_count_as_repeated_text(
    spark, remove, expected, usual_window
):
    text = generate_text(0, 40)
    docs = make_documents_df(spark, [(5, text), (5, text), (None, text), (6, text)])
    assert collect_by_doc_id(remove(docs)) == expected({5: text, 6: text}, usual_window)
