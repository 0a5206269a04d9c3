"""Tests for the Jaccard similarity join, checked against a brute-force pairwise comparison."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from offblock.llm.components import connected_components
from offblock.llm.count_tree import CountTree
from offblock.llm.jaccard_join import JaccardJoin
from tests.llm.corpora import (
    make_edge_case_texts,
    collect_by_doc_id,
    make_documents_df,
    replace_random_words,
    generate_text,
    split_words,
)


def build_shingle_sets(texts: dict, shingle_size: int) -> dict[int, frozenset]:
    words_by_doc = {
        doc_id: [word.encode().lower() for word in split_words(text)]
        for doc_id, text in texts.items()
    }
    return {
        doc_id: frozenset(
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size, 0) + 1)
        )
        - {()}
        for doc_id, words in words_by_doc.items()
    }


def find_similar_pairs(
    shingles: dict, threshold: float
) -> dict[tuple[int, int], float]:
    pairs = combinations(sorted(doc_id for doc_id in shingles if shingles[doc_id]), 2)
    similarity = {
        (a, b): Fraction(len(shingles[a] & shingles[b]), len(shingles[a] | shingles[b]))
        for a, b in pairs
    }
    return {
        pair: float(value)
        for pair, value in similarity.items()
        if value >= Fraction(str(threshold))
    }


def find_connected_components(ids, edges) -> dict[int, int]:
    components = {doc_id: {doc_id} for doc_id in ids}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components |= dict.fromkeys(merged, merged)
    return {doc_id: min(component) for doc_id, component in components.items()}


def assert_groups_match(spark, texts: dict, join: JaccardJoin) -> None:
    shingles = build_shingle_sets(texts, join.shingle_words)
    components = find_connected_components(
        shingles, find_similar_pairs(shingles, join.threshold)
    )
    assert collect_by_doc_id(join.groups(make_documents_df(spark, texts))) == {
        doc_id: {
            "doc_id": doc_id,
            "n_shingles": len(shingles[doc_id]),
            "component_id": components[doc_id],
        }
        for doc_id in shingles
    }


def make_near_duplicate_chains() -> dict[int, str]:
    """Generate chains of edited, truncated copies so that similarities fall on both sides of any threshold."""
    rng = random.Random(1)
    texts = [generate_text(0, 70), generate_text(1, 40)]
    for seed in range(260):
        texts.append(
            replace_random_words(rng.choice(texts[:60]), seed, rng.randint(0, 2)).split(
                " ", rng.randint(0, 4)
            )[-1]
        )
    return dict(zip(rng.sample(range(1_000), len(texts)), texts))


@pytest.mark.parametrize(
    "join", [JaccardJoin(), JaccardJoin(3, 0.9)], ids=["default", "strict"]
)
def test_handles_edge_case_texts(spark, join):
    assert_groups_match(spark, make_edge_case_texts(), join)


@pytest.mark.usefixtures("nothing_is_small")
def test_dense_cells_preserve_connected_components(spark):
    assert_groups_match(
        spark, make_near_duplicate_chains(), JaccardJoin(3, 0.9, tile_shingles=1_500)
    )


def test_returns_all_similar_pairs_of_distinct_shingle_sets(spark):
    texts = make_near_duplicate_chains()
    shingles = build_shingle_sets(texts, 2)
    representatives = {
        doc_id: min(
            other_id for other_id in shingles if shingles[other_id] == shingles[doc_id]
        )
        for doc_id in shingles
    }
    pairs, membership = JaccardJoin(2, 0.85, tile_shingles=4_000).pairs(
        make_documents_df(spark, texts)
    )

    assert {
        row.doc_id: row.representative_id for row in membership.collect()
    } == representatives
    expected = find_similar_pairs(
        {doc_id: shingles[doc_id] for doc_id in representatives.values()}, 0.85
    )
    assert sorted(map(tuple, pairs.collect())) == sorted(
        (*pair, value) for pair, value in expected.items()
    )


def test_threshold_is_inclusive_and_one_row_per_group_is_kept(spark):
    rows = [
        (1, "a b c d e"),
        (1, "a b c d e"),
        (2, "a b c d"),
        (3, "a b c"),
        (None, "a b c"),
        (4, None),
        (5, ""),
    ]
    docs = make_documents_df(spark, rows)
    deduplicated = JaccardJoin(shingle_words=1, threshold=0.8).drop_near_duplicates(
        docs
    )
    assert deduplicated.columns == docs.columns
    assert sorted(collect_by_doc_id(deduplicated)) == [1, 3, 4, 5]


def test_count_tree_search_matches_brute_force():
    rng = np.random.default_rng(0)
    points = np.repeat(rng.poisson(6, (70, 8)), 10, axis=0) + rng.poisson(0.5, (700, 8))
    tree = CountTree(points)
    for point in points[::23]:
        meets_threshold = 5 * np.minimum(points, point).sum(axis=1) >= 4 * np.maximum(
            points, point
        ).sum(axis=1)
        assert (
            sorted(tree.search(point, Fraction(4, 5)))
            == np.flatnonzero(meets_threshold).tolist()
        )


def test_connected_components_of_long_chain_and_star_graphs(spark):
    chain = random.Random(2).sample(range(60), 60)
    edges = [
        *zip(chain, chain[1:]),
        *((199, leaf) for leaf in range(100, 199)),
        (300, 300),
    ]
    components = connected_components(
        spark.createDataFrame(edges, "doc_id long, other_id long")
    )
    assert dict(components.collect()) == dict.fromkeys(range(1, 60), 0) | dict.fromkeys(
        range(101, 200), 100
    )


@pytest.mark.parametrize(
    "texts",
    [make_near_duplicate_chains(), make_edge_case_texts(), {}],
    ids=["drifting", "awkward", "empty"],
)
def test_link_counts_include_exact_duplicates(spark, texts):
    shingles = build_shingle_sets(texts, 3)
    edges = find_similar_pairs(shingles, 0.9)
    components = find_connected_components(shingles, edges)
    degrees = Counter(doc_id for edge in edges for doc_id in edge)
    actual = JaccardJoin(3, 0.9).pairs(make_documents_df(spark, texts)).link_counts()
    expected = [
        (doc_id, len(shingles[doc_id]), components[doc_id], degrees[doc_id])
        for doc_id in sorted(shingles)
    ]
    assert sorted(map(tuple, actual.collect())) == expected
