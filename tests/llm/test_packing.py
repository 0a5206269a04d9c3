"""Tests for tokenization and sequence packing: lossless round trips and sequence counts near the lower bound."""

import math
import os
import random
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from offblock.llm import tokens
from offblock.llm.packing import assemble_sequences, pack_pieces
from offblock.llm.packing_plan import plan_packing
from offblock.llm.queries import TOKENIZER_FILE
from offblock.llm.tokens import ID_TYPE, tokenize_into_pieces
from tests.comparison import assert_same_rows
from tests.llm.corpora import make_edge_case_texts, make_text_batch, make_documents_df


def get_tokenizer_path(name: str = TOKENIZER_FILE) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def validate_and_count_sequences(
    histogram: dict[int, int], capacity: int, n_groups: int, large_share: float = 0.25
) -> int:
    """Build a packing plan, validate the placement of every piece, and return the sequence count."""
    sequences = defaultdict(list)
    ranks = defaultdict(list)
    plan = plan_packing(histogram, capacity, n_groups, large_share)
    for length, first_rank, count, first_sequence, per_sequence, offset in plan:
        ranks[length] += range(first_rank, first_rank + count)
        for i in range(count):
            sequences[first_sequence + i // per_sequence].append(
                (offset + i % per_sequence * length, length)
            )
    assert ranks == {length: list(range(count)) for length, count in histogram.items()}
    assert sorted(sequences) == list(range(len(sequences)))
    for pieces in sequences.values():
        offsets, lengths = zip(*sorted(pieces))
        assert (
            list(offsets) == [0, *np.cumsum(lengths)[:-1]] and sum(lengths) <= capacity
        )
    return len(sequences)


@settings(deadline=None)
@given(st.dictionaries(st.integers(1, 40), st.integers(1, 30)), st.integers(1, 12))
def test_packing_plan_is_always_valid(histogram, n_groups):
    validate_and_count_sequences(histogram, 40, n_groups)


def test_configuration_packing_beats_best_fit_on_adversarial_input():
    histogram = {51: 60, 27: 60, 26: 60, 23: 120}
    assert validate_and_count_sequences(histogram, 100, 5, large_share=1) == 110
    assert validate_and_count_sequences(histogram, 100, 5, large_share=0.2) == 90


def test_realistic_lengths_pack_within_one_percent_of_lower_bound():
    rng = random.Random(0)
    lengths = [int(rng.lognormvariate(6.3, 1.0)) % 2048 + 1 for _ in range(20_000)]
    assert validate_and_count_sequences(
        Counter(lengths), 2048, 256
    ) <= 1.01 * math.ceil(sum(lengths) / 2048)


@pytest.mark.parametrize(
    ("name", "by_word"), [(TOKENIZER_FILE, True), ("byte_bpe_50k.json", False)]
)
def test_packing_round_trip_preserves_all_documents(spark, name, by_word):
    texts = make_edge_case_texts() | {500: "It's é ́x ΟΔΟΣ <|endoftext|>y 12\x1f3"}
    packed = pack_pieces(
        tokenize_into_pieces(
            make_documents_df(spark, texts),
            get_tokenizer_path(name),
            64,
            by_word=by_word,
        ),
        64,
    )
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, ID_TYPE)
        for row in assemble_sequences(packed).collect()
    }

    restored = defaultdict(list)
    for row in packed.orderBy("doc_id", "piece").collect():
        assert row.start == len(restored[row.doc_id]) == 64 * row.piece
        restored[row.doc_id] += sequences[row.sequence_id][
            row.offset : row.offset + row.length
        ].tolist()
    encode = Tokenizer.from_file(get_tokenizer_path(name)).encode
    assert restored == {
        doc_id: [*encode(text or "", add_special_tokens=False).ids, 0]
        for doc_id, text in texts.items()
    }
    assert max(map(len, sequences.values())) == 64
    assert sum(map(len, sequences.values())) == sum(map(len, restored.values()))


def test_cached_word_encoding_matches_full_text_encoding(monkeypatch):
    monkeypatch.setattr(tokens, "_REMEMBERED_BYTES", 2_000)
    encoder = tokens._CachingEncoder(
        Path(get_tokenizer_path()).read_text(encoding="utf-8")
    )
    fragments = st.sampled_from(
        [
            "th",
            "It",
            "'s",
            "İ",
            "é",
            "\u0301",
            "7",
            ".",
            ",",
            "!",
            " ",
            "\n",
            "<|endoftext|>",
        ]
    )

    @given(
        st.lists(
            st.lists(fragments | st.text(max_size=2), max_size=12).map("".join),
            max_size=4,
        )
    )
    def assert_encodings_match(texts):
        assert (
            encoder.word_by_word(make_text_batch(*texts)).to_arrow()
            == encoder.whole(make_text_batch(*texts)).to_arrow()
        )

    assert_encodings_match()


def test_packing_skewed_lengths_is_independent_of_partitioning(spark, request):
    pieces = spark.range(3_000).selectExpr(
        "id AS doc_id", "0 AS piece", "IF(id % 2 = 0, 7, id % 90 + 1) AS length"
    )
    expected = pack_pieces(pieces, 100)
    request.getfixturevalue("nothing_is_small")
    assert_same_rows(
        pack_pieces(pieces.repartition(5).selectExpr("*", "'extra' AS offset"), 100),
        expected,
    )


def test_duplicate_rows_are_packed_once(spark):
    pieces = tokenize_into_pieces(
        make_documents_df(spark, [(1, "a"), (1, "a"), (None, "b"), (2, None)]),
        get_tokenizer_path(),
    )
    assert sorted(
        (row.doc_id, row.length) for row in pack_pieces(pieces).collect()
    ) == [(1, 2), (2, 1)]


def test_invalid_input_raises_value_error(spark):
    with pytest.raises(ValueError, match="white space"):
        tokenize_into_pieces(
            make_documents_df(spark, {}),
            get_tokenizer_path("byte_bpe_50k.json"),
            by_word=True,
        )
    with pytest.raises(ValueError, match="2 pieces"):
        pack_pieces(
            spark.createDataFrame(
                [(1, 0, 11), (2, 0, None)], "doc_id long, piece int, length long"
            ),
            10,
        )
