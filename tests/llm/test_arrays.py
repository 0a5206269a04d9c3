"""Test the vectorised helpers against plain Python reference implementations."""

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from offblock.llm import arrays
from tests.llm.corpora import make_text_batch, split_words

TEXTS = st.lists(st.none() | st.text("ab é\n\x0b\xa0\0", max_size=12), max_size=6)


@given(TEXTS)
def test_words_do_not_cross_text_boundaries(texts):
    words, offsets = make_text_batch(*texts).words()
    decoded = [word.decode() for word in words.to_arrow().to_pylist()]
    assert [decoded[start:stop] for start, stop in zip(offsets, offsets[1:])] == list(
        map(split_words, texts)
    )


@given(TEXTS, st.integers(1, 20))
def test_chunks_contain_each_text_exactly_once(texts, limit):
    flattened = [
        text
        for chunk in make_text_batch(*texts).portions(limit)
        for text in chunk.to_arrow().to_pylist()
    ]
    assert flattened == [(text or "").encode() for text in texts]


def test_cut_supports_overlapping_ranges():
    slices = make_text_batch("abc", "def").cut(
        np.array([4, 0, 1, 2]), np.array([6, 4, 5, 2])
    )
    assert slices.to_arrow().to_pylist() == [b"ef", b"abcd", b"bcde", b""]


@given(st.lists(st.integers(0, 2), max_size=40), st.integers(1, 9))
def test_rolling_hashes_and_minima(values, width):
    windows = [
        tuple(values[start : start + width]) for start in range(len(values) - width + 1)
    ]
    hashes = arrays.rolling_hashes(np.array(values, np.uint8), width).tolist()
    assert len(hashes) == len(windows)
    assert len(set(zip(windows, hashes))) == len(set(windows)) == len(set(hashes))
    assert arrays.rolling_minima(np.array(values), width).tolist() == list(
        map(min, windows)
    )
