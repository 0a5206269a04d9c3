"""Detect benchmark contamination in documents with approximate string matching.

If an item is split into ``k + 1`` pieces, any occurrence with at most ``k`` word edits contains at least one
piece unchanged. All pieces are searched for in one pass, and the region around each hit is then verified with
bit-parallel edit distance (Myers 1999). There are no false negatives or false positives for the edit limit.
"""

import math
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    inline_outer,
    lit,
    octet_length,
    pmod,
    xxhash64,
)

from offblock.llm.corpus import select_unique_text_rows, deduplicate_by_id, without
from offblock.llm.texts import iter_strings
from offblock.plans.lookups import join_lookup
from offblock.plans.workspace import snapshot

# Kana and ideographs are written without spaces, so each counts as a word.
_CJK_RANGES = "぀-ヿ㐀-鿿"
_WORD_PATTERN = re.compile(rf"[^\W_{_CJK_RANGES}]+|[{_CJK_RANGES}]")
_MATCH_TYPE = pa.struct(
    [(name, pa.int64()) for name in ("item_id", "distance", "start_word", "end_word")]
)


class Match(NamedTuple):
    item_id: int
    distance: int
    start_word: int
    end_word: int


@dataclass(frozen=True)
class Decontaminator:
    """Find and remove documents that contain benchmark items.

    Words are runs of letters and digits; differences in case, spacing and punctuation do not count as edits.
    Items with a null text or id are ignored, and duplicate items count once. Null or empty documents match
    nothing, and long documents are not truncated. Rows with a null id are dropped, and rows that share an id are
    deduplicated, keeping the greatest text. If the benchmark is empty, no document is contaminated.
    """

    error_rate: float = 0.2
    """Maximum substitutions, deletions and insertions as a fraction of an item's word count, rounded down."""
    min_words: int = 8
    """Minimum item length. Shorter items are ignored because they match ordinary prose by chance."""
    index_bytes: int = 2 * 1024**2
    """Approximate size of each broadcast chunk of the benchmark. Each chunk requires one pass over the documents."""
    id_col: str = "doc_id"
    text_col: str = "text"

    def __post_init__(self) -> None:
        if not 0 <= self.error_rate < 1 or self.min_words < 1:
            raise ValueError(
                "the error rate must be from 0 to below 1, and items need a word"
            )

    def matches(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Return one row per document and matching item of ``benchmark`` (``item_id``, ``text``).

        The columns are ``doc_id``, ``item_id``, ``distance``, ``start_word`` and ``end_word`` (exclusive). They
        describe the occurrence with the smallest edit distance, with ties broken by earliest position.
        """
        texts = select_unique_text_rows(docs, self.id_col, self.text_col)
        items = benchmark.select(
            col("item_id").cast("long"), col("text").cast("string")
        )
        items = snapshot(items.dropna().distinct())
        n_chunks = math.ceil(
            (items.agg(F.sum(octet_length("text"))).first()[0] or 1) / self.index_bytes
        )
        chunks = (
            items.filter(pmod(xxhash64("item_id"), lit(n_chunks)) == chunk)
            for chunk in range(n_chunks)
        )
        return reduce(
            DataFrame.union,
            (
                self._search(texts, list(map(tuple, chunk.collect())))
                for chunk in chunks
            ),
        )

    def report(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``contaminated``, the sorted ``item_ids`` and ``min_distance`` for each document."""
        hits = self.matches(docs, benchmark).groupBy("doc_id")
        hits = hits.agg(
            array_sort(collect_set("item_id")).alias("item_ids"),
            F.min("distance").alias("least"),
        )
        ids = (
            docs.select(col(self.id_col).cast("long").alias("doc_id"))
            .dropna()
            .distinct()
        )
        return join_lookup(ids, hits, "doc_id", "left").select(
            "doc_id",
            col("least").isNotNull().alias("contaminated"),
            coalesce("item_ids", array()).alias("item_ids"),
            col("least").alias("min_distance"),
        )

    def drop_contaminated(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Drop documents that contain a benchmark item, preserving all columns."""
        return without(
            deduplicate_by_id(docs, self.id_col, self.text_col),
            self.matches(docs, benchmark),
            self.id_col,
        )

    def _search(self, texts: DataFrame, items: list[tuple[int, str]]) -> DataFrame:
        broadcast_items = texts.sparkSession.sparkContext.broadcast(items)

        @arrow_udf(
            "array<struct<item_id: long, distance: long, start_word: long, end_word: long>>"
        )
        def find_matches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            index = PieceIndex(broadcast_items.value, self.error_rate, self.min_words)
            for batch in batches:
                yield pa.array(
                    [index.search(text) for text in iter_strings(batch)],
                    pa.list_(_MATCH_TYPE),
                )

        # Use an outer explode: with an inner one, the optimizer adds a filter that evaluates the UDF a second time.
        hits = snapshot(
            texts.select("doc_id", inline_outer(find_matches("text"))).dropna()
        )
        broadcast_items.unpersist()
        return hits


class PieceIndex:
    """An Aho-Corasick index over the pieces of benchmark items."""

    def __init__(
        self, items: Iterable[tuple[int, str]], error_rate: float, min_words: int
    ):
        self._items: list[tuple[int, list[str], int]] = []
        postings_by_piece = defaultdict(list)
        for item_id, text in items:
            words = tokenize_words(text)
            if len(words) < min_words:
                continue
            max_edits = int(round(len(words) * error_rate, 9))
            bounds = [
                len(words) * piece // (max_edits + 1) for piece in range(max_edits + 2)
            ]
            for start, stop in zip(bounds, bounds[1:]):
                postings_by_piece[_join_and_pad(words[start:stop])].append(
                    (len(self._items), stop)
                )
            self._items.append((item_id, words, max_edits))
        self._automaton = ahocorasick.Automaton()
        for piece, postings in postings_by_piece.items():
            self._automaton.add_word(piece, postings)
        self._automaton.make_automaton()

    def search(self, text: str) -> list[Match]:
        """Return the best match for each item that occurs in ``text`` within its edit limit."""
        words, best_matches = tokenize_words(text), {}
        for item_index, regions in self._regions(words).items():
            item_id, pattern, max_edits = self._items[item_index]
            distance, end = min(
                _find_best_match_end(pattern, words[start:stop], start)
                for start, stop in regions
            )
            if distance <= max_edits:
                reversed_words = words[max(end - len(pattern) - distance, 0) : end][
                    ::-1
                ]
                match = Match(
                    item_id,
                    distance,
                    end - _find_best_match_end(pattern[::-1], reversed_words, 0)[1],
                    end,
                )
                best_matches[item_id] = min(match, best_matches.get(item_id, match))
        return sorted(best_matches.values())

    def _regions(self, words: list[str]) -> dict[int, list[list[int]]]:
        """Return the merged candidate word ranges for each item, based on exact matches of its pieces."""
        starts_by_item = defaultdict(set)
        padded_text = _join_and_pad(words)
        position = words_before = 0
        for end, locations in self._automaton.iter(padded_text) if self._items else ():
            words_before += padded_text.count(" ", position, end)
            position = end
            for item_index, piece_end in locations:
                starts_by_item[item_index].add(words_before - piece_end)

        regions = defaultdict(list)
        for item_index, locations in starts_by_item.items():
            _, pattern, max_edits = self._items[item_index]
            for start in sorted(locations):
                if (
                    not regions[item_index]
                    or regions[item_index][-1][1] < start - max_edits
                ):
                    regions[item_index].append([max(start - max_edits, 0), 0])
                regions[item_index][-1][1] = start + len(pattern) + max_edits
        return regions


def tokenize_words(text: str) -> list[str]:
    return _WORD_PATTERN.findall(text.casefold())


def _join_and_pad(words: Sequence[str]) -> str:
    return f" {' '.join(words)} "


def _find_best_match_end(
    pattern: Sequence[str], words: Sequence[str], offset: int
) -> tuple[int, int]:
    """Return the minimum edit distance from ``pattern`` to any span of ``words``, and the end of the first such span.

    Each column of the edit distance matrix is encoded as two bit vectors: its positive and negative vertical deltas.
    """
    word_masks = defaultdict(int)
    for row, word in enumerate(pattern):
        word_masks[word] |= 1 << row
    full_mask = (1 << len(pattern)) - 1
    last_row_mask = 1 << len(pattern) - 1
    v_pos = full_mask
    v_neg = 0
    distance = len(pattern)
    best = distance, offset
    for end, word in enumerate(words, offset + 1):
        match_mask = word_masks.get(word, 0)
        diag_zero = ((match_mask & v_pos) + v_pos ^ v_pos) | match_mask | v_neg
        h_pos = v_neg | ~(diag_zero | v_pos)
        h_neg = v_pos & diag_zero
        distance += bool(h_pos & last_row_mask) - bool(h_neg & last_row_mask)
        v_pos = (h_neg << 1 | ~(diag_zero | h_pos << 1)) & full_mask
        v_neg = diag_zero & h_pos << 1 & full_mask
        best = min(best, (distance, end))
    return best
