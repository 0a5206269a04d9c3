"""Distributed search for repeated byte or word windows in a text corpus.

A search implementation covers each document with *excerpts*: short runs of consecutive windows, keyed so
that a window and its first occurrence fall in excerpts with the same key. The search has three stages:

1. Count keys across the corpus. An excerpt with a unique key cannot be a repeat and is not shuffled.
2. Shuffle the remaining excerpts and their text by key, and compare them exactly within each shard.
3. Mark the repeated windows in each block.

Hashes only select which excerpts are compared, so collisions affect run time but not results. Excerpts are
deduplicated within each block before the shuffle. To limit skew, excerpts with a hot key (such as a header
line that appears in many contexts) are split into single windows, each keyed by the hash of the full window.
"""

import math
from abc import ABC, abstractmethod
from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from offblock.llm import arrays
from offblock.llm.exchange import (
    Block,
    BlockedCorpus,
    ShardRequest,
    expand_other_counts,
)
from offblock.llm.texts import Texts

MAX_WINDOWS = 32
HOT_KEY_THRESHOLD = 5_000
SPANS_TYPE = "array<struct<start: long, end: long>>"

_BLOCK_BYTES_PER_EXCERPT = 32
_ALL_WINDOWS_MASK = np.uint32(2**MAX_WINDOWS - 1)
_RECORD_DTYPE = np.dtype(
    [
        ("key", "<u4"),
        ("doc_id", "<i8"),
        ("place", "<i4"),
        ("length", "<i4"),
        ("lead", "u1"),
        ("indexed", "?"),
    ]
)


class Units(NamedTuple):
    """A block's documents as sequences of units (bytes or words)."""

    texts: Texts
    offsets: np.ndarray
    """Index of each document's first unit."""
    bounds: np.ndarray | None = None
    """Byte offset of each unit in ``texts.data``, or ``None`` if the units are bytes."""

    def cut(self, starts: np.ndarray, ends: np.ndarray) -> Texts:
        if self.bounds is None:
            return self.texts.cut(starts, ends)
        return self.texts.cut(self.bounds[starts], self.bounds[ends])


class Excerpts(NamedTuple):
    key: np.ndarray
    start: np.ndarray
    """Unit offset of the excerpt's first window."""
    windows: np.ndarray
    """Number of windows in the excerpt, at most ``MAX_WINDOWS``."""
    lead: np.ndarray
    """Offset within the excerpt of the units used to derive the key, if the implementation needs it."""
    indexed: np.ndarray
    """Whether other excerpts should be compared against this one."""

    def take(self, indices: np.ndarray) -> "Excerpts":
        return Excerpts(*(column[indices] for column in self))

    def followed_by(self, other: "Excerpts") -> "Excerpts":
        return Excerpts(*map(np.concatenate, zip(self, other)))


@dataclass(frozen=True)
class RepeatSearch(ABC):
    window: int
    within_documents: bool
    """Whether to also detect repeats of earlier windows in the same document."""
    hot_key_count: int = HOT_KEY_THRESHOLD

    def __post_init__(self) -> None:
        if self.window < 1:
            raise ValueError("a window must hold at least one unit")

    @abstractmethod
    def cover(self, texts: Texts) -> tuple[Units, Excerpts]:
        """Split the documents into units and build the excerpts that cover them."""

    @abstractmethod
    def compare(
        self, texts: Texts, records: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        """For each distinct excerpt in a shard, return a bitmask of windows also in an excerpt at a lower position."""

    def run(
        self,
        corpus: BlockedCorpus,
        report_fn: Callable[[Units, np.ndarray], dict],
        schema: str,
    ) -> DataFrame:
        """Return ``doc_id``, ``spans`` and the columns ``report_fn`` derives from a block's units and repeat mask."""

        def extract_keys(block: Block) -> tuple[np.ndarray, np.ndarray]:
            _, excerpts = self.cover(block.texts)
            return excerpts.key, excerpts.indexed

        def build_request(block: Block, other_counts: np.ndarray) -> ShardRequest:
            return _SharedExcerpts(self, block, other_counts).question

        def handle_request(
            record_bytes: np.ndarray, text_bytes: np.ndarray
        ) -> np.ndarray:
            records = record_bytes.view(_RECORD_DTYPE)
            texts = Texts(text_bytes, arrays.lengths_to_offsets(records["length"]))
            groups = _Copies.among(texts, records, records["key"])
            return groups.spread(
                self.compare(
                    texts.take(groups.oldest), groups.records, groups.age[groups.oldest]
                )
            )

        def mark_repeats(
            block: Block, other_counts: np.ndarray, responses: np.ndarray
        ) -> dict:
            shared_excerpts = _SharedExcerpts(self, block, other_counts)
            units = shared_excerpts.units
            mask = shared_excerpts.covered_units(responses)
            return {
                "doc_id": block.ids,
                "spans": _mask_to_spans(mask, units.offsets),
                **report_fn(units, mask),
            }

        other_counts = corpus.count_others(extract_keys)
        n_shards = math.ceil(
            other_counts.count_nonzero() * _BLOCK_BYTES_PER_EXCERPT / corpus.block_bytes
        )
        responses = corpus.ask(
            build_request, handle_request, np.uint32, other_counts, min_shards=n_shards
        )
        return corpus.map(
            mark_repeats,
            f"doc_id long, spans {SPANS_TYPE}, {schema}",
            other_counts,
            responses,
        )


class _SharedExcerpts:
    """Builds a block's shard request and maps the responses back to its units.

    Hot-key excerpts are deduplicated both before and after splitting, which keeps highly duplicated blocks small.
    """

    def __init__(self, search: RepeatSearch, block: Block, key_counts: np.ndarray):
        self._search, self._ids = search, block.ids
        self.units, excerpts = search.cover(block.texts)
        other_counts = expand_other_counts(excerpts.key, key_counts)
        self._ordinary = excerpts.take(
            np.flatnonzero((other_counts > 0) & (other_counts < search.hot_key_count))
        )
        self._hot = excerpts.take(np.flatnonzero(other_counts >= search.hot_key_count))

        _, self._hot_copies = self._texts_and_copies(self._hot)
        self._split = self._hot.take(self._hot_copies.oldest)._replace(
            indexed=self._hot_copies.records["indexed"]
        )
        candidates = self._ordinary.followed_by(self._by_window(self._split))
        texts, self._copies = self._texts_and_copies(candidates)
        self.question = ShardRequest(
            candidates.key[self._copies.oldest],
            self._copies.records,
            texts.take(self._copies.oldest),
        )

    def covered_units(self, responses: np.ndarray) -> np.ndarray:
        non_hot_masks, window_masks = np.split(
            self._copies.spread(responses), [len(self._ordinary.key)]
        )
        bits = (window_masks & 1) << arrays.concat_ranges(0, self._split.windows)
        hot_masks = self._hot_copies.spread(
            arrays.sums(bits, arrays.lengths_to_offsets(self._split.windows))
        )
        excerpts = self._ordinary.followed_by(self._hot)
        repeat_masks = np.concatenate([non_hot_masks, hot_masks])

        window_size = self._search.window
        not_repeated = np.ones(window_size - 1 + self.units.offsets[-1], bool)
        for window_index in range(int(excerpts.windows.max(initial=0))):
            is_repeat = (repeat_masks >> window_index & 1).astype(bool) & (
                window_index < excerpts.windows
            )
            not_repeated[window_size - 1 + window_index + excerpts.start[is_repeat]] = (
                False
            )
        return ~arrays.rolling_minima(not_repeated, window_size)

    def _texts_and_copies(self, excerpts: Excerpts) -> tuple[Texts, "_Copies"]:
        texts = self.units.cut(
            excerpts.start, excerpts.start + excerpts.windows + self._search.window - 1
        )
        doc_indices = np.searchsorted(self.units.offsets, excerpts.start, "right") - 1
        records = np.zeros(len(texts), _RECORD_DTYPE)
        records["key"], records["doc_id"] = (
            excerpts.key.astype(np.uint32),
            self._ids[doc_indices],
        )
        records["length"], records["lead"], records["indexed"] = (
            texts.lengths,
            excerpts.lead,
            excerpts.indexed,
        )
        if self._search.within_documents:
            records["place"] = (
                excerpts.start + excerpts.lead - self.units.offsets[doc_indices]
            )
        return texts, _Copies.among(texts, records, excerpts.key)

    def _by_window(self, excerpts: Excerpts) -> Excerpts:
        offsets = arrays.concat_ranges(0, excerpts.windows)
        parents = excerpts.take(arrays.lengths_to_segment_ids(excerpts.windows))
        starts = parents.start + offsets
        keys = self.units.cut(starts, starts + self._search.window).hashes()
        return Excerpts(
            keys,
            starts,
            np.ones_like(starts),
            np.maximum(parents.lead - offsets, 0),
            parents.indexed,
        )


class _Copies(NamedTuple):
    """Groups of duplicate excerpts, sorted by key. Only each group's first occurrence needs to be compared."""

    group: np.ndarray
    age: np.ndarray
    oldest: np.ndarray
    records: np.ndarray

    @classmethod
    def among(cls, texts: Texts, records: np.ndarray, keys: np.ndarray) -> "_Copies":
        doc_ranks = np.unique(records["doc_id"], return_inverse=True)[1]
        positions = doc_ranks << 32 | records["place"]
        group_ids = arrays.refine(texts.distinct()[1], records["lead"])
        candidates = np.flatnonzero(
            positions == arrays.min_by_group(group_ids, positions)[group_ids]
        )
        first_indices = arrays.min_by_group(group_ids[candidates], candidates)
        key_order = np.argsort(keys[first_indices], kind="stable")
        group_ids = np.argsort(key_order)[group_ids]
        first_indices = first_indices[key_order]
        deduplicated = records.take(first_indices)
        deduplicated["indexed"][group_ids[records["indexed"]]] = True
        return cls(group_ids, positions, first_indices, deduplicated)

    def spread(self, group_masks: np.ndarray) -> np.ndarray:
        """Expand first-occurrence repeat masks to all excerpts, marking later duplicates as fully repeated."""
        return np.where(
            self.age > self.age[self.oldest][self.group],
            _ALL_WINDOWS_MASK,
            group_masks[self.group],
        )


def _mask_to_spans(mask: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Convert each maximal run of true values within a document to a span relative to the document's start."""
    is_boundary = np.append(arrays.run_start_mask(mask), True)
    is_boundary[offsets] = True
    bounds = np.flatnonzero(is_boundary)
    runs = np.flatnonzero(mask[bounds[:-1]])
    span_offsets = np.searchsorted(bounds[runs], offsets)
    doc_starts = np.repeat(offsets[:-1], np.diff(span_offsets))
    spans = pa.StructArray.from_arrays(
        [bounds[runs] - doc_starts, bounds[runs + 1] - doc_starts], ["start", "end"]
    )
    return pa.ListArray.from_arrays(span_offsets.astype(np.int32), spans)
