"""Byte-level exact substring deduplication across documents using difference-cover suffix arrays.

A single suffix array over the whole corpus would shuffle every position several times, just to sort suffixes
that cannot share a long prefix. Instead, suffixes are partitioned by the minimizer of their first
``min_length`` bytes (Schleimer, Wilkerson and Aiken 2003), which co-locates those with a common prefix in one
shard. Each shard builds suffix arrays with the DC3 algorithm (Kärkkäinen and Sanders 2003) and
compares the prefixes of adjacent suffixes.
"""

import numpy as np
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

_BYTES_PER_SUFFIX_ARRAY = 48 * 1024


def remove_repeated_bytes(
    docs: DataFrame,
    min_length: int = 50,
    id_col: str = "doc_id",
    text_col: str = "text",
    block_bytes: int | None = None,
    hot_key_count: int = HOT_KEY_THRESHOLD,
) -> DataFrame:
    """Remove every sequence of ``min_length`` UTF-8 bytes that also occurs in a document with a smaller id.

    Matches are computed on the original input and never span document boundaries. Repeats that occur only
    within one document are kept. Returns one row per document with ``doc_id``, ``spans`` (the maximal removed
    byte ranges, end exclusive), ``n_bytes`` and ``kept``, which is binary because a span may end mid-character.

    Nothing is removed from null, empty or short texts, and long texts are not truncated. Rows with a null id
    are dropped, and duplicate ids are deduplicated by keeping the maximum text. Empty input returns an empty
    DataFrame.
    """
    corpus = BlockedCorpus.store(
        select_unique_text_rows(docs, id_col, text_col), block_bytes
    )
    return SuffixSearch(min_length, False, hot_key_count).run(
        corpus, _build_report, "n_bytes long, kept binary"
    )


class SuffixSearch(RepeatSearch):
    def cover(self, texts: Texts) -> tuple[Units, Excerpts]:
        """Build excerpts from consecutive windows that share a minimizer (their minimum k-gram hash)."""
        n_kgrams = min(self.window // 2 + 1, MAX_WINDOWS)
        minimizers = arrays.rolling_minima(
            arrays.rolling_hashes(texts.data, self.window - n_kgrams + 1), n_kgrams
        )
        stops = np.maximum(texts.offsets[1:] - self.window + 1, texts.offsets[:-1])
        is_boundary = np.zeros(len(texts.data) + 1, bool)
        is_boundary[: len(minimizers)] = arrays.run_start_mask(minimizers)
        is_boundary[texts.offsets] = is_boundary[stops] = True
        boundaries = np.flatnonzero(is_boundary)
        runs = np.flatnonzero(
            boundaries[:-1]
            < np.repeat(stops, np.diff(np.searchsorted(boundaries, texts.offsets)))
        )

        # Split long runs, since periodic text can keep the same minimizer indefinitely.
        chunk_counts = -((boundaries[runs] - boundaries[runs + 1]) // MAX_WINDOWS)
        starts = np.repeat(
            boundaries[runs], chunk_counts
        ) + MAX_WINDOWS * arrays.concat_ranges(0, chunk_counts)
        window_counts = np.minimum(
            np.repeat(boundaries[runs + 1], chunk_counts) - starts, MAX_WINDOWS
        )
        keys = arrays.mix64(minimizers[starts])
        return Units(texts, texts.offsets), Excerpts(
            keys, starts, window_counts, 0 * starts, np.ones(len(keys), bool)
        )

    def compare(
        self, texts: Texts, records: np.ndarray, corpus_order: np.ndarray
    ) -> np.ndarray:
        """Return a bitmask of duplicate windows for each excerpt.

        Windows with different minimizers never match, so they are sorted in batches that fit the CPU cache.
        """
        key_offsets = np.append(
            np.flatnonzero(arrays.run_start_mask(records["key"])), len(texts)
        )
        duplicate_masks = np.zeros(len(texts), np.uint32)
        for keys in arrays.portions(
            np.diff(texts.offsets[key_offsets]), _BYTES_PER_SUFFIX_ARRAY
        ):
            rows = slice(key_offsets[keys.start], key_offsets[keys.stop])
            duplicate_masks[rows] = self._repeated_windows(
                texts[rows], corpus_order[rows]
            )
        return duplicate_masks

    def _repeated_windows(self, texts: Texts, corpus_order: np.ndarray) -> np.ndarray:
        window_counts = texts.lengths - self.window + 1
        excerpt_by_pos = np.full(len(texts.data), -1)
        excerpt_by_pos[arrays.concat_ranges(texts.offsets[:-1], window_counts)] = (
            arrays.lengths_to_segment_ids(window_counts)
        )
        suffixes = build_suffix_array(texts.data)
        suffixes = suffixes[excerpt_by_pos[suffixes] >= 0]
        excerpt_ids = excerpt_by_pos[suffixes]

        prefixes = np.lib.stride_tricks.sliding_window_view(texts.data, self.window)[
            suffixes
        ]
        group_ids = (
            np.cumsum(arrays.run_start_mask(prefixes.view(f"S{self.window}").ravel()))
            - 1
        )
        is_duplicate = (
            corpus_order[excerpt_ids]
            > arrays.min_by_group(group_ids, corpus_order[excerpt_ids])[group_ids]
        )
        window_offsets = (
            suffixes[is_duplicate] - texts.offsets[excerpt_ids[is_duplicate]]
        )
        return np.bincount(excerpt_ids[is_duplicate], 1 << window_offsets, len(texts))


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the start index of every suffix in lexicographic order. ``symbols`` must be non-negative."""
    n = len(symbols)
    if n < 2:
        return np.arange(n)
    text = np.zeros(n + 3, np.int64)
    text[:n] = symbols
    text[:n] += 1

    # Sample positions 1 and 2 modulo 3. The first half always ends in a padded, and therefore unique, triple.
    sample = np.concatenate([np.arange(1, n + 1, 3), np.arange(2, n, 3)])
    pairs = _composite_sort_key(text[:-1], text[1:])
    order, triple_ranks = _sort_and_rank(
        _composite_sort_key(pairs[sample], text[sample + 2])
    )
    if triple_ranks[order[-1]] + 1 < len(sample):
        order = build_suffix_array(triple_ranks)
    sample = sample[order[int(n % 3 == 1) :]]
    ranks = np.zeros(n + 3, np.int64)
    ranks[sample] = np.arange(1, len(sample) + 1)

    # To compare by sample rank, advance a mod-0 and a mod-1 suffix by one, or a mod-0 and a mod-2 suffix by two.
    mod1_keys = _composite_sort_key(text[:n], ranks[1 : n + 1])
    mod2_keys = _composite_sort_key(pairs[:n], ranks[2 : n + 2])
    non_sample = 3 * _fast_argsort(mod1_keys[::3])
    is_mod1 = sample % 3 == 1
    positions = np.arange(len(non_sample))
    positions += np.searchsorted(
        mod1_keys[sample.compress(is_mod1)], mod1_keys[non_sample]
    )
    positions += np.searchsorted(
        mod2_keys[sample.compress(~is_mod1)], mod2_keys[non_sample]
    )

    merged = np.full(n, -1)
    merged[positions] = non_sample
    merged[np.flatnonzero(merged < 0)] = sample
    return merged


def _composite_sort_key(primary: np.ndarray, secondary: np.ndarray) -> np.ndarray:
    """Pack each pair of keys into a single integer that preserves their sort order."""
    bits = int(secondary.max()).bit_length()
    if int(primary.max()).bit_length() + bits > 63:
        primary = _sort_and_rank(primary)[1]
    return primary << bits | secondary


def _fast_argsort(keys: np.ndarray) -> np.ndarray:
    """Argsort ``keys``, packing each with its index when both fit in 63 bits, which is several times faster."""
    bits = len(keys).bit_length()
    if int(keys.max()).bit_length() + bits > 63:
        return np.argsort(keys)
    return np.sort(keys << bits | np.arange(len(keys))) & (1 << bits) - 1


def _sort_and_rank(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = _fast_argsort(keys)
    ranks = np.empty(len(keys), np.int64)
    ranks[order] = np.cumsum(arrays.run_start_mask(keys[order])) - 1
    return order, ranks


def _build_report(units: Units, removed: np.ndarray) -> dict:
    return {
        "n_bytes": units.texts.lengths,
        "kept": units.texts.keep(~removed).to_arrow(),
    }
