"""Exact deduplication using Patricia tries (Morrison 1968), partitioned by length and content hash.

The hash only co-locates identical texts. Equality is checked in the trie by comparing the full byte strings.
"""

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, length, lit, regexp_replace, xxhash64

from offblock.llm.corpus import select_unique_text_rows, deduplicate_by_id, without
from offblock.plans.lookups import join_lookup
from offblock.plans.workspace import snapshot_releasing_shuffles

MAX_TRIE_BYTES = 64 * 1024**2

# Matches any run of whitespace except a single space, which is already normalised.
_IRREGULAR_WHITESPACE_PATTERN = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"
_NUM_SUBTREES = 64
_NODE_BYTES = 400
_HOLDER_BYTES = 100
_BATCH_BYTES = 4 * 1024**2
_ENTRY_SCHEMA = "doc_id long, weight long, text binary, keep_id long, group_size long, digest binary"
_ENTRY_TYPES = (
    pa.int64(),
    pa.int64(),
    pa.binary(),
    pa.int64(),
    pa.int64(),
    pa.binary(),
)


def find_exact_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    trie_bytes: int = MAX_TRIE_BYTES,
) -> DataFrame:
    """Group texts that are identical after collapsing each run of ASCII whitespace to a single space.

    Returns one row per document with ``doc_id``, ``keep_id`` (the group's smallest id), ``group_size``, ``kept``
    and ``digest`` (the SHA-256 of the normalised text).

    Duplicates are first combined map-side, so even a text that makes up a third of the corpus is shuffled only
    a few times per task rather than once per duplicate. Each task holds about ``trie_bytes`` in memory at a time.

    Null texts are treated as empty, and long texts are compared in full. Rows with a null id are dropped, and
    rows that share an id are deduplicated, keeping the greatest text. Empty input produces empty output.
    """
    normalised = (
        regexp_replace("text", _IRREGULAR_WHITESPACE_PATTERN, " ")
        .cast("binary")
        .alias("text")
    )
    entries = select_unique_text_rows(docs, id_col, text_col).select(
        "doc_id", lit(1).alias("weight"), normalised
    )
    groups = _resolve_entries(
        entries.mapInArrow(partial(_merge_local_duplicates, trie_bytes), _ENTRY_SCHEMA),
        trie_bytes,
    )
    is_representative = (col("doc_id") == col("keep_id")).alias("kept")
    return groups.select("doc_id", "keep_id", "group_size", is_representative, "digest")


def drop_exact_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Keep one row per group found by ``find_exact_duplicates``, preserving all columns."""
    duplicates = find_exact_duplicates(docs, id_col, text_col).filter(~col("kept"))
    return without(deduplicate_by_id(docs, id_col, text_col), duplicates, id_col)


class _Entry(NamedTuple):
    """A document that represents ``weight`` identical documents.

    An entry is unresolved while it has a text, and resolved once it has a group size. If it has neither, it
    references ``keep_id``, the local representative that it was merged into.
    """

    doc_id: int
    weight: int
    text: bytes | None = None
    keep_id: int | None = None
    group_size: int | None = None
    digest: bytes | None = None


def _resolve_entries(entries: DataFrame, trie_bytes: int) -> DataFrame:
    """Resolve each entry to its group. Subtrees spilled to shared storage are repartitioned with a new seed."""
    content = coalesce("text", col("doc_id").cast("string").cast("binary"))
    passes = []
    while not passes or not entries.isEmpty():
        seed = len(passes) + 1
        partitioned = entries.repartition(length(content), xxhash64(lit(seed), content))
        assigned = partitioned.mapInArrow(
            partial(_assign_representatives, trie_bytes, seed), _ENTRY_SCHEMA
        )
        passes.append(snapshot_releasing_shuffles(assigned))
        entries = passes[-1].filter(col("text").isNotNull())

    results = reduce(DataFrame.union, passes)
    resolved = results.filter(col("group_size").isNotNull()).drop("text")
    local_duplicates = results.filter(col("text").isNull() & col("group_size").isNull())
    local_duplicates = local_duplicates.select(
        "doc_id", "weight", col("keep_id").alias("leader")
    )
    representatives = (
        resolved.filter(col("weight") > 1)
        .drop("weight")
        .withColumnRenamed("doc_id", "leader")
    )
    return resolved.unionByName(
        join_lookup(local_duplicates, representatives, "leader").drop("leader")
    )


def _merge_local_duplicates(
    trie_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def to_entries(terminals: Iterable["Terminal"]) -> Iterator[_Entry]:
        for leaf in terminals:
            yield _Entry(leaf.owner, sum(leaf.holders.values()), leaf.key)
            yield from (
                _Entry(doc_id, 1, keep_id=leaf.owner)
                for doc_id in leaf.holders
                if doc_id != leaf.owner
            )

    def generate_entries() -> Iterator[_Entry]:
        trie = DedupTrie(seed=0)
        for entry in _read(batches):
            trie.insert(entry.text, entry.doc_id, entry.weight)
            while trie.size > trie_bytes:
                yield from to_entries(trie.detach(trie.largest_subtree()))
        yield from to_entries(trie.drain())

    return _write(generate_entries())


def _assign_representatives(
    trie_bytes: int, seed: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def generate_entries() -> Iterator[_Entry]:
        trie, spilled = DedupTrie(seed), set()
        for entry in _read(batches):
            if entry.text is None or trie.subtree_of(entry.text) in spilled:
                yield entry
                continue
            trie.insert(entry.text, entry.doc_id, entry.weight)
            # Never spill the last subtree, so that every pass makes progress.
            while trie.size > trie_bytes and len(trie.subtrees) > 1:
                spilled.add(subtree := trie.largest_subtree())
                for leaf in trie.detach(subtree):
                    yield from (
                        _Entry(doc_id, weight, leaf.key)
                        for doc_id, weight in leaf.holders.items()
                    )
        for leaf in trie.drain():
            group_fields = (
                leaf.owner,
                sum(leaf.holders.values()),
                hashlib.sha256(leaf.key).digest(),
            )
            yield from (
                _Entry(doc_id, weight, None, *group_fields)
                for doc_id, weight in leaf.holders.items()
            )

    return _write(generate_entries())


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[_Entry]:
    for batch in batches:
        for start in range(0, len(batch), 256):
            yield from map(
                _Entry,
                *(column.to_pylist() for column in batch.slice(start, 256).columns),
            )


def _write(entries: Iterator[_Entry]) -> Iterator[pa.RecordBatch]:
    while True:
        rows, size_bytes = [], 0
        for entry in entries:
            rows.append(entry)
            size_bytes += _HOLDER_BYTES + len(entry.text or b"")
            if size_bytes >= _BATCH_BYTES:
                break
        if not rows:
            return
        yield pa.record_batch(
            list(map(pa.array, zip(*rows), _ENTRY_TYPES)), names=_Entry._fields
        )


@dataclass(slots=True)
class Terminal:
    key: bytes
    owner: int
    """The group's representative: the smallest document id in ``holders``."""
    holders: dict[int, int] = field(default_factory=dict)
    """Maps the id of each document inserted with this key to its weight."""


@dataclass(slots=True)
class _Branch:
    depth: int
    """Index of the first byte at which the keys in this subtree differ. A key ending there has an empty edge label."""
    children: dict[bytes, "_Branch | Terminal"]


class DedupTrie:
    """A compressed radix trie of byte strings.

    The root branches on a hash instead of the first byte, so subtrees stay balanced even when many
    texts share a prefix.
    """

    def __init__(self, seed: int):
        self.subtrees: dict[int, _Branch | Terminal] = {}
        self.size = 0
        self._sizes = [0] * _NUM_SUBTREES
        self._seed = seed

    def subtree_of(self, key: bytes) -> int:
        return xxhash.xxh3_64_intdigest(key, self._seed) % _NUM_SUBTREES

    def largest_subtree(self) -> int:
        return max(self.subtrees, key=self._sizes.__getitem__)

    def insert(self, key: bytes, doc_id: int, weight: int) -> None:
        subtree = self.subtree_of(key)
        leaf = self._find_or_attach(subtree, Terminal(key, doc_id))
        added_bytes = _HOLDER_BYTES + (0 if leaf.holders else _NODE_BYTES + len(key))
        leaf.owner = min(leaf.owner, doc_id)
        leaf.holders[doc_id] = weight
        self._sizes[subtree] += added_bytes
        self.size += added_bytes

    def detach(self, subtree: int) -> list[Terminal]:
        """Remove a subtree from the trie and return its terminal nodes."""
        self.size -= self._sizes[subtree]
        self._sizes[subtree] = 0
        terminals = []
        stack = [self.subtrees.pop(subtree)]
        while stack:
            node = stack.pop()
            if isinstance(node, Terminal):
                terminals.append(node)
            else:
                stack.extend(node.children.values())
        return terminals

    def drain(self) -> Iterator[Terminal]:
        for subtree in list(self.subtrees):
            yield from self.detach(subtree)

    def _find_or_attach(self, subtree: int, new_leaf: Terminal) -> Terminal:
        key = new_leaf.key
        nearest = self.subtrees.setdefault(subtree, new_leaf)
        while isinstance(nearest, _Branch):
            nearest = nearest.children.get(_edge_label(key, nearest.depth)) or next(
                iter(nearest.children.values())
            )
        if nearest.key == key:
            return nearest

        depth = _common_prefix_length(key, nearest.key)
        siblings, label = self.subtrees, subtree
        while isinstance(node := siblings[label], _Branch) and node.depth < depth:
            siblings = node.children
            label = _edge_label(key, node.depth)
        if isinstance(node, Terminal) or node.depth > depth:
            node = siblings[label] = _Branch(
                depth, {_edge_label(nearest.key, depth): node}
            )
        node.children[_edge_label(key, depth)] = new_leaf
        return new_leaf


def _edge_label(key: bytes, depth: int) -> bytes:
    return key[depth : depth + 1]


def _common_prefix_length(left: bytes, right: bytes) -> int:
    min_length = min(len(left), len(right))
    mismatches = np.frombuffer(left, np.uint8, min_length) != np.frombuffer(
        right, np.uint8, min_length
    )
    return int(mismatches.argmax()) if mismatches.any() else min_length
