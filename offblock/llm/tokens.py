"""Tokenization of documents into pieces that fit a training sequence."""

from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from offblock.llm import arrays
from offblock.llm.corpus import select_unique_text_rows
from offblock.llm.texts import WORKING_BYTES, Texts

ID_TYPE = np.dtype("<u4")

_REMEMBERED_BYTES = 20 * 1024**2
_STOPS = np.array([byte in b".,;:!?" for byte in range(256)])
_LETTERS = np.array([bytes([byte]).isalpha() for byte in range(256)])
_SPACING_PROBE = " It's 2 o'clock,\n\tnaïve  Reader. Yes, e.g., no; or: WHAT?! "
_WORDS_PER_CALL = 200


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = 2048,
    end_id: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    by_word: bool = False,
) -> DataFrame:
    """Tokenize each full text, append ``end_id`` and split the result into pieces of at most ``capacity`` tokens.

    Returns ``doc_id``, ``piece``, ``start`` (the token offset within the document), ``length`` and ``ids``
    (packed little-endian 32-bit integers). ``tokenizer_path`` is a ``tokenizers`` file that only needs to be
    readable on the driver. With ``by_word``, token ids are cached per word, which is several times faster;
    this raises ``ValueError`` if the tokenizer is detected to encode whitespace.

    Null or empty texts produce only ``end_id``. Rows with a null id are dropped, and duplicate ids are
    deduplicated by keeping the maximum text. Empty input returns an empty DataFrame.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    if by_word and not _CachingEncoder(tokenizer_json).ignores_spacing():
        raise ValueError(
            f"{tokenizer_path} encodes white space, so it cannot be applied word by word"
        )
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _CachingEncoder(tokenizer_broadcast.value)
        encode = encoder.word_by_word if by_word else encoder.whole
        for batch in batches:
            doc_ids = batch["doc_id"].to_numpy()
            texts = Texts.of(batch["text"])
            for rows in arrays.portions(texts.lengths + 1, WORKING_BYTES):
                yield _split_into_pieces(
                    doc_ids[rows], encode(texts[rows]), end_id, capacity
                )
            # Arrow's allocator would otherwise retain the old buffers each time the encoder's cache grows.
            pa.default_memory_pool().release_unused()

    schema = "doc_id long, piece int, start long, length long, ids binary"
    return select_unique_text_rows(docs, id_col, text_col).mapInArrow(tokenize, schema)


class _CachingEncoder:
    """Encodes UTF-8 text as packed token ids, with a size-bounded word cache."""

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        vocabulary = self._tokenizer.get_vocab()
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        self._ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self._ends_word[
            [
                token_id
                for token, token_id in vocabulary.items()
                if suffix and token.endswith(suffix)
            ]
        ] = True
        self._known_words = self._known_ids = pa.array([], pa.large_binary())

    def whole(self, texts: Texts) -> Texts:
        return Texts.of(
            pa.array(
                [self._ids(text).tobytes() for text in _decode_texts(texts)],
                pa.large_binary(),
            )
        )

    def word_by_word(self, texts: Texts) -> Texts:
        words, offsets = _detach_punctuation(texts).words()
        unique_words, indices = words.distinct()
        ids = self._recall(unique_words).take(indices)
        return Texts(ids.data, ids.offsets[offsets])

    def ignores_spacing(self) -> bool:
        probe = Texts.of(pa.array([_SPACING_PROBE]))
        return np.array_equal(self.whole(probe).data, self.word_by_word(probe).data)

    def _recall(self, words: Texts) -> Texts:
        """Return token ids for distinct ``words``, caching any misses. A full cache is reset to the current words."""
        positions = pc.index_in(self._known_words, words.to_arrow())
        hits = positions.drop_null().to_numpy()
        misses = np.delete(np.arange(len(words)), hits)
        alpha_last = sorted(
            zip(misses.tolist(), _decode_texts(words.take(misses))),
            key=lambda entry: entry[1].isalpha(),
        )
        misses = np.array([row for row, _ in alpha_last], np.int64)
        new_words = [word for _, word in alpha_last]
        batches = (
            new_words[start : start + _WORDS_PER_CALL]
            for start in range(0, len(new_words), _WORDS_PER_CALL)
        )
        new_ids = pa.array(
            [ids for batch in batches for ids in self._each(batch)], pa.large_binary()
        )

        ids = pa.concat_arrays([self._known_ids.filter(positions.is_valid()), new_ids])
        ids = ids.take(np.argsort(np.concatenate([hits, misses])))
        if self._known_words.nbytes + self._known_ids.nbytes < _REMEMBERED_BYTES:
            self._known_words = pa.concat_arrays(
                [self._known_words, words.take(misses).to_arrow()]
            )
            self._known_ids = pa.concat_arrays([self._known_ids, new_ids])
        else:
            self._known_words, self._known_ids = words.to_arrow(), ids
        return Texts.of(ids)

    def _each(self, words: list[str]) -> list[bytes]:
        """Return the packed token ids of each word.

        An all-alphabetic batch is encoded in one call, at half the cost, provided the result has one
        end-of-word token per word. Otherwise each word is encoded separately.
        """
        ids = self._ids(" ".join(words) if all(map(str.isalpha, words)) else "")
        ends = ((np.flatnonzero(self._ends_word[ids]) + 1) * ID_TYPE.itemsize).tolist()
        packed = ids.tobytes()
        if len(ends) == len(words):
            return [packed[start:end] for start, end in zip([0, *ends], ends)]
        return [self._ids(word).tobytes() for word in words]

    def _ids(self, text: str) -> np.ndarray:
        return np.array(
            self._tokenizer.encode(text, add_special_tokens=False).ids, ID_TYPE
        )


def _decode_texts(texts: Texts) -> list[str]:
    return [
        text.decode(errors="replace")
        for text in texts.to_arrow().to_numpy(zero_copy_only=False)
    ]


def _detach_punctuation(texts: Texts) -> Texts:
    """Insert a space between a letter and trailing punctuation, so a word is not cached again for each mark."""
    positions = np.flatnonzero(_STOPS[texts.data[1:]]) + 1
    positions = positions[_LETTERS[texts.data[positions - 1]]]
    return Texts(
        np.insert(texts.data, positions, ord(" ")),
        texts.offsets + np.searchsorted(positions, texts.offsets),
    )


def _split_into_pieces(
    doc_ids: np.ndarray, encoded: Texts, end_id: int, capacity: int
) -> pa.RecordBatch:
    ids_with_eos = np.insert(
        encoded.data.view(ID_TYPE), encoded.offsets[1:] // ID_TYPE.itemsize, end_id
    )
    token_counts = encoded.lengths // ID_TYPE.itemsize + 1
    piece_counts = -(-token_counts // capacity)
    doc_indices = arrays.lengths_to_segment_ids(piece_counts)
    piece_indices = arrays.concat_ranges(0, piece_counts)
    lengths = np.minimum(token_counts[doc_indices] - piece_indices * capacity, capacity)
    ids = (
        Texts(
            ids_with_eos.view(np.uint8),
            arrays.lengths_to_offsets(lengths * ID_TYPE.itemsize),
        )
        .to_arrow()
        .cast(pa.binary())
    )
    columns = [
        doc_ids[doc_indices],
        piece_indices.astype(np.int32),
        piece_indices * capacity,
        lengths,
        ids,
    ]
    return pa.record_batch(columns, names=["doc_id", "piece", "start", "length", "ids"])
