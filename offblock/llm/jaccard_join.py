"""Exact Jaccard similarity self-join on word shingles, using count-vector R-trees over tiles of the corpus.

Candidate pairs come from an R-tree and are verified against the actual words. Probing a single tree for the
whole corpus would take quadratic time, so documents are first assigned to tiles without losing any similar pair:

1. Documents with identical shingle sets are deduplicated, with the smallest id as their representative.
2. Prefix filtering: similar sets share one of their rarest shingles (Chaudhuri, Ganti and Kaushik 2006). For each
   such shingle, one document containing it is the leader, and a document joins the *cell* of each of its leaders.
3. Small cells share a tile. An oversized cell is split into a grid of tiles, so no task has to load all of it.
"""

import math
from dataclasses import dataclass
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    floor,
    inline,
    lit,
    log,
    max_by,
    pmod,
    sequence,
    shiftleft,
    shiftrightunsigned,
    when,
    xxhash64,
)

from offblock.llm.components import connected_components, relabel
from offblock.llm.corpus import select_unique_text_rows, deduplicate_by_id, without
from offblock.llm.exchange import Block, BlockedCorpus, expand_other_counts
from offblock.llm.shingles import ShingleSets
from offblock.llm.texts import Texts
from offblock.plans.lookups import join_lookup
from offblock.plans.workspace import snapshot, snapshot_releasing_shuffles

TILE_SHINGLES = 100_000

# Fixed per-document overhead in a tile, measured in shingles.
_DOCUMENT_WEIGHT = 64
_BAND_RATIO = 1.02
_FINGERPRINT_COLUMNS = ["n_shingles", "first_hash", "second_hash"]


class SimilarPairs(NamedTuple):
    pairs: DataFrame
    """``doc_id``, ``other_id`` and ``similarity`` for each pair of similar representatives, smaller id first."""
    membership: DataFrame
    """``doc_id``, ``n_shingles`` and ``representative_id``, the smallest id with the same non-empty shingle set."""

    def link_counts(self) -> DataFrame:
        """Return the columns of ``JaccardJoin.groups`` plus ``n_links``, the number of other similar documents.

        The count includes exact duplicates. They are counted per representative and never expanded into pairs.
        """
        pairs = snapshot(self.pairs)
        duplicate_counts = snapshot(
            self.membership.groupBy("representative_id").count()
        )
        edges = pairs.select("doc_id", "other_id").union(
            pairs.select("other_id", "doc_id")
        )
        neighbors = join_lookup(
            edges.toDF("representative_id", "other"),
            duplicate_counts.toDF("other", "count"),
            "other",
        )
        totals = (
            neighbors.drop("other")
            .unionByName(duplicate_counts)
            .groupBy("representative_id")
        )
        totals = snapshot(totals.agg((F.sum("count") - 1).alias("n_links")))
        degrees = join_lookup(self.membership, totals, "representative_id")
        degrees = degrees.select(
            "doc_id",
            "n_shingles",
            col("representative_id").alias("component_id"),
            "n_links",
        )
        return relabel(degrees, "component_id", connected_components(pairs))


@dataclass(frozen=True)
class JaccardJoin:
    """Links documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    A shingle is ``shingle_words`` consecutive words. A text that is null or has no words has an empty set and
    matches nothing, not even other empty sets. Long texts are not truncated. Rows with a null id are dropped,
    rows with the same id are deduplicated (keeping the maximum text), and empty input gives empty output.
    Identical sets are detected by their size and a 128-bit hash.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    id_col: str = "doc_id"
    text_col: str = "text"
    tile_shingles: int = TILE_SHINGLES

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self._fraction <= 1:
            raise ValueError(
                "shingles need a word, and the threshold must be above 0 and at most 1"
            )

    def groups(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in each document's component.

        Pairs that are already connected are not compared. Each partition of an oversized cell is first
        self-joined together with the leader, which connects a cluster of near-duplicates in linear time. Only
        members outside the cell's largest component are then compared with the rest.
        """
        membership, members, texts = self._prepare(docs)
        components = connected_components(
            self._links(self._parts(members), texts, spanning=True)
        )
        oversized = members.filter(col("parts") > 1)
        if not oversized.isEmpty():
            oversized = snapshot(relabel(oversized, "component", components))
            weights = oversized.groupBy("cell", "component").agg(
                F.sum(_weight()).alias("weight")
            )
            main_components = snapshot(
                weights.groupBy("cell").agg(max_by("component", "weight").alias("main"))
            )
            oversized = join_lookup(oversized, main_components, "cell").withColumn(
                "is_probe", col("component") != col("main")
            )
            components = connected_components(
                self._links(self._grid(oversized), texts, spanning=True), components
            )
        return relabel(
            membership.withColumnRenamed("representative_id", "component_id"),
            "component_id",
            components,
        )

    def pairs(self, docs: DataFrame) -> SimilarPairs:
        """Return all similar pairs of distinct sets, up to ``n^2/2`` for ``n`` near-duplicates; see ``groups``."""
        membership, members, texts = self._prepare(docs)
        is_oversized = col("parts") > 1
        tiles = self._parts(members.filter(~is_oversized)).unionByName(
            self._grid(members.filter(is_oversized))
        )
        return SimilarPairs(
            self._links(tiles, texts, spanning=False).distinct(), membership
        )

    def drop_near_duplicates(self, docs: DataFrame) -> DataFrame:
        """Keep the row with the smallest id in each near-duplicate group, preserving all columns."""
        duplicates = self.groups(docs).filter(col("doc_id") != col("component_id"))
        return without(
            deduplicate_by_id(docs, self.id_col, self.text_col), duplicates, self.id_col
        )

    @property
    def _fraction(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(10**6)

    def _prepare(self, docs: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Return the document-to-representative mapping, the cell members and the members' texts."""
        texts = select_unique_text_rows(docs, self.id_col, self.text_col)
        sketches = self._sketches(texts)
        duplicates = sketches.filter(col("n_shingles") > 0).groupBy(
            *_FINGERPRINT_COLUMNS
        )
        duplicates = duplicates.agg(
            F.min("doc_id").alias("smallest"), count("*").alias("n")
        ).filter(col("n") > 1)
        sketches = join_lookup(
            sketches, snapshot(duplicates), _FINGERPRINT_COLUMNS, "left"
        )
        sketches = sketches.withColumn(
            "representative_id", coalesce("smallest", "doc_id")
        )

        members = self._cells(
            sketches.filter(col("doc_id") == col("representative_id"))
        )
        texts = snapshot_releasing_shuffles(
            join_lookup(texts, members.select("doc_id"), "doc_id", "left_semi")
        )
        return (
            sketches.select("doc_id", "n_shingles", "representative_id"),
            members,
            texts,
        )

    def _sketches(self, texts: DataFrame) -> DataFrame:
        def extract_tokens(block: Block) -> tuple[np.ndarray, None]:
            return ShingleSets.hashed(block.texts, self.shingle_words).tokens, None

        def build_sketches(block: Block, other_counts: np.ndarray) -> dict:
            sets = ShingleSets.hashed(block.texts, self.shingle_words)
            tokens, max_sizes, offsets = sets.prefixes(
                expand_other_counts(sets.tokens, other_counts), self._fraction
            )
            entries = pa.StructArray.from_arrays(
                [tokens.view(np.int64), max_sizes], ["token", "largest_partner"]
            )
            fingerprint = dict(
                zip(
                    _FINGERPRINT_COLUMNS,
                    [sets.sizes, *sets.fingerprints().view(np.int64).T],
                )
            )
            return {
                "doc_id": block.ids,
                **fingerprint,
                "prefix": pa.LargeListArray.from_arrays(offsets, entries),
            }

        corpus = BlockedCorpus.store(texts)
        schema = (
            "doc_id long, n_shingles long, first_hash long, second_hash long, "
            "prefix array<struct<token: long, largest_partner: long>>"
        )
        return snapshot_releasing_shuffles(
            corpus.map(build_sketches, schema, corpus.count_others(extract_tokens))
        )

    def _cells(self, sketches: DataFrame) -> DataFrame:
        """Return one row per cell member. A token's leader is the document with the lowest share of rarer tokens."""
        entries = sketches.select("doc_id", "n_shingles", inline("prefix"))
        centrality = floor(col("largest_partner") * 1024 / col("n_shingles"))
        rank = shiftleft(centrality, 32) + shiftrightunsigned(xxhash64("doc_id"), 32)
        tokens = entries.groupBy("token").agg(
            max_by("doc_id", rank).alias("cell"), count("*").alias("n"), *_size_limits()
        )
        entries = entries.join(snapshot(tokens.filter(col("n") > 1)), "token").filter(
            _within_size_limits()
        )
        members = entries.groupBy("cell", "doc_id", "n_shingles").agg(
            F.max("largest_partner").alias("largest_partner")
        )
        members = snapshot(members)
        cells = members.groupBy("cell").agg(
            self._n_parts().alias("parts"), count("*").alias("n")
        )
        members = snapshot(
            join_lookup(members, snapshot(cells.filter(col("n") > 1).drop("n")), "cell")
        )
        return members.withColumns({"component": col("doc_id"), "is_probe": lit(True)})

    def _parts(self, members: DataFrame) -> DataFrame:
        """Assign small cells to shared tiles, and each partition of an oversized cell, plus its leader, to its own."""
        is_small = col("parts") == 1
        weight = members.filter(is_small).agg(F.sum(_weight())).first()[0] or 0
        n_shared_tiles = max(
            members.sparkSession.sparkContext.defaultParallelism,
            math.ceil(weight / self.tile_shingles),
        )
        parts = when(col("doc_id") == col("cell"), _all_buckets("parts")).otherwise(
            array(_hash_bucket("parts"))
        )
        tile = when(is_small, pmod(xxhash64("cell"), lit(n_shared_tiles))).otherwise(
            xxhash64("cell", "part")
        )
        members = members.withColumn("part", explode(parts))
        return members.select(tile.alias("tile"), "doc_id", "component", "is_probe")

    def _grid(self, members: DataFrame) -> DataFrame:
        """Assign tiles so that each probe is co-located with every member of its cell that passes the size filter.

        Probes are banded by ``largest_partner``, so a few with very loose bounds do not weaken the filter for all.
        """
        band = xxhash64("cell", floor(log(_BAND_RATIO, "largest_partner")))
        probes = members.filter("is_probe").withColumn("band", band)
        bands = snapshot(
            probes.groupBy("cell", "band").agg(
                self._n_parts().alias("rows"), *_size_limits()
            )
        )
        candidates = (
            join_lookup(members, bands, "cell")
            .filter(_within_size_limits())
            .drop("least_size", "greatest_size")
        )
        shapes = snapshot(
            candidates.groupBy("band", "rows").agg(self._n_parts().alias("columns"))
        )

        probes = join_lookup(probes, shapes, "band").withColumn(
            "column", explode(_all_buckets("columns"))
        )
        candidates = join_lookup(candidates, shapes, ["band", "rows"]).withColumn(
            "row", explode(_all_buckets("rows"))
        )
        assignments = probes.withColumn("row", _hash_bucket("rows")).unionByName(
            candidates.withColumns(
                {"column": _hash_bucket("columns"), "is_probe": lit(False)}
            )
        )
        return assignments.select(
            xxhash64("band", "row", "column").alias("tile"),
            "doc_id",
            "component",
            "is_probe",
        )

    def _links(self, tiles: DataFrame, texts: DataFrame, spanning: bool) -> DataFrame:
        def join_tile(tile: pa.Table) -> pa.Table:
            all_ids = tile["doc_id"].to_numpy()
            unique_ids, rows = np.unique(all_ids, return_index=True)
            sets = ShingleSets.numbered(
                Texts.of(tile["text"]).take(rows), self.shingle_words
            )
            is_probe = np.isin(unique_ids, all_ids[tile["is_probe"].to_numpy()])
            links = sets.links(
                is_probe,
                self._fraction,
                tile["component"].to_numpy()[rows] if spanning else None,
            )
            links = np.fromiter(
                links,
                [("one", np.int64), ("other", np.int64), ("similarity", np.float64)],
            )
            left_ids, right_ids = unique_ids[
                np.sort([links["one"], links["other"]], axis=0)
            ]
            return pa.table(
                {
                    "doc_id": left_ids,
                    "other_id": right_ids,
                    "similarity": links["similarity"],
                }
            )

        by_tile = tiles.join(texts, "doc_id").groupBy("tile")
        return by_tile.applyInArrow(
            join_tile, "doc_id long, other_id long, similarity double"
        )

    def _n_parts(self) -> Column:
        return ceil(F.sum(_weight()) / self.tile_shingles)


def _weight() -> Column:
    return col("n_shingles") + _DOCUMENT_WEIGHT


def _size_limits() -> list[Column]:
    return [
        F.min("n_shingles").alias("least_size"),
        F.max("largest_partner").alias("greatest_size"),
    ]


def _within_size_limits() -> Column:
    """Check whether the set sizes allow a match with any of the documents aggregated by ``_size_limits``."""
    return (col("n_shingles") <= col("greatest_size")) & (
        col("largest_partner") >= col("least_size")
    )


def _hash_bucket(n_buckets_col: str) -> Column:
    return pmod(xxhash64("cell", "doc_id"), col(n_buckets_col))


def _all_buckets(n_buckets_col: str) -> Column:
    return sequence(lit(0).cast("long"), col(n_buckets_col) - 1)
