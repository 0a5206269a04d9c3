"""Tests for benchmark decontamination, checked against a full edit distance matrix."""

from hypothesis import given
from hypothesis import strategies as st

from offblock.llm.decontamination import Decontaminator, PieceIndex
from tests.llm.corpora import (
    make_edge_case_texts,
    collect_by_doc_id,
    make_documents_df,
    replace_random_words,
    generate_text,
)

WORDS = st.lists(st.sampled_from(["a", "ab", "b"]), max_size=30)


def compute_last_edit_distance_row(
    pattern: list[str], words: list[str], free_start: bool
) -> list[int]:
    row = [0 if free_start else end for end in range(len(words) + 1)]
    for prefix_length, pattern_word in enumerate(pattern, 1):
        prev_row, row = row, [prefix_length]
        for end, word in enumerate(words):
            row.append(
                min(
                    prev_row[end] + (word != pattern_word),
                    prev_row[end + 1] + 1,
                    row[end] + 1,
                )
            )
    return row


@given(WORDS.filter(bool), WORDS, st.sampled_from([0, 0.2, 0.25, 0.5]))
def test_item_matches_iff_within_max_edit_distance(item, words, error_rate):
    matches = PieceIndex([(7, " ".join(item))], error_rate, min_words=1).search(
        " ".join(words)
    )
    distances = compute_last_edit_distance_row(item, words, free_start=True)
    if min(distances) > int(len(item) * error_rate):
        assert not matches
    else:
        [match] = matches
        assert (match.distance, match.end_word) == (
            min(distances),
            distances.index(min(distances)),
        )
        assert (
            compute_last_edit_distance_row(
                item, words[match.start_word : match.end_word], free_start=False
            )[-1]
            == match.distance
        )


def test_flags_and_drops_only_contaminated_documents(spark):
    short_item = generate_text(100, 30)
    long_item = generate_text(101, 90)
    items = [
        (1, short_item),
        (1, short_item),
        (2, long_item),
        (3, "one two"),
        (4, None),
        (None, generate_text(2, 300)),
    ]
    items += [(5, "天気予報は明日も晴れです")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    injected_texts = {
        1_001: f"{generate_text(102, 20_000)}\n{short_item}",
        1_002: short_item.upper().replace(" ", "!!\n"),
        1_003: f"{replace_random_words(short_item, 1, 6)} {long_item}",
        1_004: replace_random_words(short_item, 1, 7),
        1_005: "さて天気予報は明日は晴れです。",
    }
    docs = make_documents_df(
        spark,
        [
            *(make_edge_case_texts() | injected_texts).items(),
            (1_002, injected_texts[1_002]),
            (None, short_item),
        ],
    )
    decontaminator = Decontaminator(index_bytes=400)

    report = collect_by_doc_id(decontaminator.report(docs, benchmark))
    contaminated = {
        doc_id: (row["item_ids"], row["min_distance"])
        for doc_id, row in report.items()
        if row["contaminated"]
    }
    assert contaminated == {
        1_001: ([1], 0),
        1_002: ([1], 0),
        1_003: ([1, 2], 0),
        1_005: ([5], 1),
    }

    clean_docs = decontaminator.drop_contaminated(docs, benchmark)
    assert clean_docs.columns == docs.columns
    assert (
        collect_by_doc_id(clean_docs).keys()
        == report.keys() - contaminated.keys()
        == {*make_edge_case_texts(), 1_004}
    )


def test_empty_benchmark_keeps_all_documents(spark):
    benchmark = spark.createDataFrame([], "item_id long, text string")
    assert (
        Decontaminator()
        .drop_contaminated(make_documents_df(spark, {1: "a", 2: None}), benchmark)
        .count()
        == 2
    )
