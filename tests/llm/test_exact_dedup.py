"""Tests for exact deduplication, checked against an in-memory grouping by normalised text."""

import hashlib
import re
from collections import defaultdict

import pytest
from hypothesis import given
from hypothesis import strategies as st

from offblock.llm.exact_dedup import (
    DedupTrie,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from tests.llm.corpora import (
    make_edge_case_texts,
    collect_by_doc_id,
    make_documents_df,
    generate_text,
)


def compute_expected_groups(texts: dict) -> dict:
    groups = defaultdict(list)
    for doc_id, text in texts.items():
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "").encode()].append(doc_id)
    return {
        doc_id: {
            "doc_id": doc_id,
            "keep_id": min(ids),
            "group_size": len(ids),
            "kept": doc_id == min(ids),
            "digest": hashlib.sha256(text).digest(),
        }
        for text, ids in groups.items()
        for doc_id in ids
    }


class CollidingTrie(DedupTrie):
    def subtree_of(self, key: bytes) -> int:
        return 0


@given(st.lists(st.text("ab\0", max_size=5).map(str.encode)))
def test_trie_distinguishes_keys_when_all_hashes_collide(keys):
    trie = CollidingTrie(seed=0)
    for doc_id, key in reversed(list(enumerate(keys))):
        trie.insert(key, doc_id, 1)
    actual = sorted(
        (terminal.key, terminal.owner, len(terminal.holders))
        for terminal in trie.drain()
    )
    assert actual == [
        (key, keys.index(key), keys.count(key)) for key in sorted(set(keys))
    ]
    assert trie.size == 0


def test_handles_edge_case_texts(spark):
    texts = make_edge_case_texts()
    assert collect_by_doc_id(
        find_exact_duplicates(make_documents_df(spark, texts))
    ) == compute_expected_groups(texts)


@pytest.mark.usefixtures("nothing_is_small")
def test_handles_spilled_subtrees_and_hot_key(spark):
    texts = {
        doc_id: generate_text(doc_id % 500 if doc_id % 3 else 0, 20)
        for doc_id in range(1_500)
    }
    assert collect_by_doc_id(
        find_exact_duplicates(make_documents_df(spark, texts), trie_bytes=20_000)
    ) == compute_expected_groups(texts)


def test_handles_duplicate_rows_and_null_ids(spark):
    docs = make_documents_df(
        spark,
        [(2, "b"), (2, "b"), (3, "a"), (3, "b"), (None, "b"), (4, None), (4, None)],
    )
    assert collect_by_doc_id(find_exact_duplicates(docs)) == compute_expected_groups(
        {2: "b", 3: "b", 4: None}
    )

    deduplicated = drop_exact_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert sorted(
        (row.doc_id, row.text, row.kept) for row in deduplicated.collect()
    ) == [(2, "b", "extra"), (4, None, "extra")]


def test_supports_custom_column_names(spark):
    docs = spark.createDataFrame(
        [(1, "x", 9, "p"), (2, "x", 8, "q")],
        "id int, body string, doc_id int, text string",
    )
    assert [
        tuple(row) for row in drop_exact_duplicates(docs, "id", "body").collect()
    ] == [(1, "x", 9, "p")]


@pytest.mark.parametrize("sources", ["abc", "cba"])
def test_tie_break_for_same_id_and_text_is_independent_of_row_order(spark, sources):
    rows = [(1, "same", source, {"from": source}) for source in sources]
    docs = spark.createDataFrame(
        rows, "doc_id long, text string, source string, tags map<string, string>"
    )
    assert list(map(tuple, drop_exact_duplicates(docs.coalesce(1)).collect())) == [
        (1, "same", "c", {"from": "c"})
    ]
