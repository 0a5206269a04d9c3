"""Word-level exact substring deduplication using fixed-block anchors.

Each document is split into non-overlapping blocks of half a window, called anchors. Every window contains a
full anchor, so probing the anchors with a rolling block at each word finds every duplicate. Each match is
extended word by word in both directions, across the windows assigned to its anchor. Later windows belong to
the next anchor, and chaining the extensions gives the maximal exact match.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from offblock.llm import arrays
from offblock.llm.corpus import select_unique_text_rows
from offblock.llm.exchange import BlockedCorpus
from offblock.llm.repeats import (
    HOT_KEY_THRESHOLD,
    MAX_WINDOWS,
    Excerpts,
    RepeatSearch,
    Units,
)
from offblock.llm.texts import Texts

_INT64_MAX = np.iinfo(np.int64).max


def remove_repeated_words(
    docs: DataFrame,
    window: int = 20,
    id_col: str = "doc_id",
    text_col: str = "text",
    block_bytes: int | None = None,
    hot_key_count: int = HOT_KEY_THRESHOLD,
) -> DataFrame:
    """Remove every sequence of ``window`` consecutive words that has an earlier occurrence.

    An occurrence is earlier if it is in a document with a smaller id, or starts earlier in the same document.
    Windows are matched against the original input. Words are split on ASCII whitespace and compared without
    normalisation. Returns one row per document with ``doc_id``, ``spans`` (the maximal removed word ranges,
    end exclusive), ``n_words`` and ``kept`` (the remaining words joined by single spaces).

    Null or empty texts have no words, and long texts are not truncated. Rows with a null id are dropped, and
    duplicate ids are deduplicated by keeping the maximum text. Empty input returns an empty DataFrame.
    """
    corpus = BlockedCorpus.store(
        select_unique_text_rows(docs, id_col, text_col), block_bytes
    )
    return AnchorSearch(window, True, hot_key_count).run(
        corpus, _build_report, "n_words long, kept string"
    )


class AnchorSearch(RepeatSearch):
    @property
    def anchor_words(self) -> int:
        return min((self.window + 1) // 2, MAX_WINDOWS)

    def cover(self, texts: Texts) -> tuple[Units, Excerpts]:
        """Build one excerpt per probe, covering the windows whose first anchor it could be. Anchors are indexed."""
        words, offsets = texts.words()
        sizes = np.diff(offsets)
        probe_counts = np.where(
            sizes >= self.window, sizes - self.window + self.anchor_words, 0
        )
        doc_positions = arrays.concat_ranges(0, probe_counts)
        batch_positions = doc_positions + np.repeat(offsets[:-1], probe_counts)
        lead = np.minimum(doc_positions, self.anchor_words - 1)
        window_counts = (
            np.minimum(np.repeat(sizes - self.window, probe_counts) - doc_positions, 0)
            + lead
            + 1
        )
        keys = arrays.rolling_hashes(words.hashes(), self.anchor_words)[batch_positions]
        excerpts = Excerpts(
            keys,
            batch_positions - lead,
            window_counts,
            lead,
            doc_positions % self.anchor_words == 0,
        )

        bounds = words.offsets + np.arange(len(words) + 1)
        space_delimited = Texts(
            np.insert(words.data, words.offsets[1:], ord(" ")), bounds[offsets]
        )
        return Units(space_delimited, offsets, bounds), excerpts

    def compare(
        self, texts: Texts, records: np.ndarray, corpus_order: np.ndarray
    ) -> np.ndarray:
        """Extend all matches of an anchor together, refining their equivalence classes one word at a time.

        This avoids pairwise comparisons, so the work per word is linear in the number of occurrences.
        """
        words, offsets = texts.words()
        symbols = np.append(words.distinct()[1] + 1, 0)
        lead = records["lead"].astype(np.int64)
        indexed_order = np.where(records["indexed"], corpus_order, _INT64_MAX)

        def refine_classes(classes: np.ndarray, step: int) -> np.ndarray:
            pos = offsets[:-1] + lead + step
            return arrays.refine(
                classes,
                symbols[np.where((pos >= offsets[:-1]) & (pos < offsets[1:]), pos, -1)],
            )

        right_classes = [np.zeros(len(texts), np.int64)]
        for step in range(self.window):
            right_classes.append(refine_classes(right_classes[-1], step))

        duplicate_masks = np.zeros(len(texts), np.int64)
        left_classes = right_classes[self.anchor_words]
        for left in range(self.anchor_words):
            classes = arrays.refine(left_classes, right_classes[self.window - left])
            is_full_window = (left <= lead) & (
                lead - left + self.window <= np.diff(offsets)
            )
            is_duplicate = is_full_window & (
                arrays.min_by_group(classes, indexed_order)[classes] < corpus_order
            )
            duplicate_masks[is_duplicate] |= 1 << (lead[is_duplicate] - left)
            left_classes = refine_classes(left_classes, -left - 1)
        return duplicate_masks.astype(np.uint32)


def _build_report(units: Units, removed: np.ndarray) -> dict:
    deduplicated = (
        units.texts.keep(np.repeat(~removed, np.diff(units.bounds)))
        .to_arrow()
        .view(pa.large_string())
    )
    return {
        "n_words": np.diff(units.offsets),
        "kept": pc.ascii_rtrim(deduplicated, " "),
    }
