"""Corpus-wide lookups for keys that are too numerous to store as rows, such as one per word or per dozen bytes.

The corpus is stored once in compressed blocks. Each block pre-aggregates its keys and sends them as packed
arrays to the shards that own their hash ranges. A shard returns one value per key, and each block receives
its responses in request order. Positions are therefore never shuffled, and a hot key that occurs in every
document adds only one record per block to its shard.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, monotonically_increasing_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from offblock.llm import arrays
from offblock.llm.texts import WORKING_BYTES, Texts
from offblock.plans.lookups import get_source_bytes
from offblock.plans.workspace import snapshot, snapshot_releasing_shuffles

MAX_COUNT = np.iinfo(np.uint16).max

_BLOCKS_PER_SHARD = 4
_MAX_BLOCK_BYTES = 32 * 1024**2
_KEY_COUNT_DTYPE = np.dtype([("key", "<u4"), ("count", "<u2"), ("indexed", "?")])


class Block(NamedTuple):
    """A batch of complete documents, sorted by id."""

    number: int
    ids: np.ndarray
    texts: Texts


class ShardRequest(NamedTuple):
    """Records sorted by their uniformly distributed 64-bit keys, each with an optional text."""

    keys: np.ndarray
    records: np.ndarray
    texts: Texts | None = None


@dataclass(frozen=True)
class ShardResponses:
    """One ``dtype`` value per request record, stored by block and shard."""

    parcels: DataFrame
    dtype: type

    def count_nonzero(self) -> int:
        return self.parcels.agg(F.sum("n_nonzero")).first()[0] or 0


@dataclass(frozen=True)
class BlockedCorpus:
    blocks: DataFrame
    block_bytes: int
    shards: int

    @classmethod
    def store(cls, texts: DataFrame, block_bytes: int | None = None) -> "BlockedCorpus":
        """Write ``doc_id`` and ``text`` to shared storage as compressed blocks, without a shuffle.

        Every block sends a message to every shard, so the default block size grows with the square root of the
        corpus size to keep messages from shrinking to single keys. A task needs about 50x its block size in memory.
        """
        block_bytes = block_bytes or min(
            max(WORKING_BYTES, 12 * math.isqrt(get_source_bytes(texts))),
            _MAX_BLOCK_BYTES,
        )

        def serialize_blocks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            compressor = zstandard.ZstdCompressor(level=3)
            for batch in batches:
                ids = batch["doc_id"].to_numpy()
                batch_texts = Texts.of(batch["text"])
                for rows in arrays.balanced_slices(
                    batch_texts.lengths + 1, block_bytes
                ):
                    order = np.argsort(ids[rows])
                    block_texts = batch_texts[rows].take(order)
                    fields = {
                        "ids": ids[rows][order],
                        "offsets": block_texts.offsets,
                        "data": block_texts.data,
                    }
                    yield pa.record_batch(
                        {
                            name: [compressor.compress(v.tobytes())]
                            for name, v in fields.items()
                        }
                    )

        serialized = texts.mapInArrow(
            serialize_blocks, "ids binary, offsets binary, data binary"
        )
        blocks = snapshot(serialized.withColumn("block", monotonically_increasing_id()))
        n_blocks = blocks.count()
        n_partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        return cls(
            blocks,
            block_bytes,
            max(
                1, min(n_blocks, n_partitions), math.ceil(n_blocks / _BLOCKS_PER_SHARD)
            ),
        )

    def map(
        self, map_fn: Callable[..., dict], schema: str, *responses: ShardResponses
    ) -> DataFrame:
        """Apply ``map_fn`` to each block and its array from each of ``responses``, returning the output columns."""
        arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
        dtypes = [response.dtype for response in responses]

        def map_block(
            block: pa.Table | pa.RecordBatch, *values: np.ndarray
        ) -> pa.Table:
            return pa.table(map_fn(_deserialize_block(block), *values)).cast(
                arrow_schema
            )

        def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row in range(len(batch)):
                    yield from map_block(batch.slice(row, 1)).to_batches()

        def map_with_responses(block: pa.Table, messages: pa.Table) -> pa.Table:
            messages = messages.sort_by([("turn", "ascending"), ("shard", "ascending")])
            bounds = np.searchsorted(
                messages["turn"].to_numpy(), np.arange(len(dtypes) + 1)
            )
            values = Texts.of(messages["values"])
            return map_block(
                block,
                *(
                    values[bounds[i] : bounds[i + 1]].data.view(t)
                    for i, t in enumerate(dtypes)
                ),
            )

        if not responses:
            return self.blocks.mapInArrow(map_batches, schema)
        rounds = [
            r.parcels.select("block", "shard", "values", lit(i).alias("turn"))
            for i, r in enumerate(responses)
        ]
        by_block = reduce(DataFrame.union, rounds).groupBy("block")
        return (
            self.blocks.groupBy("block")
            .cogroup(by_block)
            .applyInArrow(map_with_responses, schema)
        )

    def ask(
        self,
        request_fn: Callable[..., ShardRequest],
        response_fn: Callable[[np.ndarray, np.ndarray], np.ndarray],
        dtype: type,
        *previous: ShardResponses,
        min_shards: int = 1,
    ) -> ShardResponses:
        """Send each block's request to the shards and return their responses.

        ``response_fn`` receives the bytes of a shard's records and of their texts, and returns one value per record.
        """
        n_shards = max(self.shards, min_shards)

        def scatter(block: Block, *values: np.ndarray) -> dict:
            keys, records, texts = request_fn(block, *values)
            shard_ids = (keys >> np.uint64(32)) * np.uint64(n_shards) >> np.uint64(32)
            bounds = np.append(
                np.flatnonzero(arrays.run_start_mask(shard_ids)), len(keys)
            )
            n_messages = len(bounds) - 1
            return {
                "block": np.full(n_messages, block.number),
                "shard": shard_ids[bounds[:-1]],
                "n_records": np.diff(bounds),
                "records": _serialize_slices(records, bounds),
                "texts": (
                    pa.nulls(n_messages)
                    if texts is None
                    else _serialize_slices(texts.data, texts.offsets[bounds])
                ),
            }

        def respond(messages: pa.Table) -> pa.Table:
            values = response_fn(
                Texts.of(messages["records"]).data, Texts.of(messages["texts"]).data
            ).astype(dtype)
            bounds = arrays.lengths_to_offsets(messages["n_records"].to_numpy())
            responses = messages.select(["block", "shard"]).append_column(
                "values", _serialize_slices(values, bounds)
            )
            return responses.append_column(
                "n_nonzero", pa.array(arrays.sums(values != 0, bounds))
            )

        requests = self.map(
            scatter,
            "block long, shard long, n_records long, records binary, texts binary",
            *previous,
        )
        responses = requests.groupBy("shard").applyInArrow(
            respond, "block long, shard long, values binary, n_nonzero long"
        )
        return ShardResponses(snapshot_releasing_shuffles(responses), dtype)

    def count_others(
        self, key_fn: Callable[[Block], tuple[np.ndarray, np.ndarray | None]]
    ) -> ShardResponses:
        """Count the other occurrences of each key in the corpus. Read the result with ``expand_other_counts``.

        ``key_fn`` returns a block's keys and which of them are indexed (``None`` means all). A key that is not
        indexed anywhere gets a count of 0. Keys are truncated for the shuffle, so collisions can inflate a count,
        but equally for every occurrence of the key. Counts saturate at ``MAX_COUNT`` and are otherwise never too low.
        """

        def count_block_keys(block: Block) -> ShardRequest:
            keys, indexed = key_fn(block)
            unique_keys, counts = np.unique(keys, return_counts=True)
            records = np.zeros(len(unique_keys), _KEY_COUNT_DTYPE)
            records["key"], records["count"] = unique_keys.astype(
                np.uint32
            ), np.minimum(counts, MAX_COUNT)
            records["indexed"][
                (
                    slice(None)
                    if indexed is None
                    else np.searchsorted(unique_keys, keys[indexed])
                )
            ] = True
            return ShardRequest(unique_keys, records)

        return self.ask(count_block_keys, _sum_other_counts, np.uint16)


def expand_other_counts(keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Expand a block's per-key counts from ``count_others`` to one count per element of ``keys``."""
    return counts[np.unique(keys, return_inverse=True)[1]]


def _sum_other_counts(records: np.ndarray, _texts: np.ndarray) -> np.ndarray:
    counts = records.view(_KEY_COUNT_DTYPE)
    keyed_rows = np.sort(
        counts["key"].astype(np.uint64) << np.uint64(32)
        | np.arange(len(counts), dtype=np.uint64)
    )
    key_ids = np.empty(len(counts), np.int64)
    key_ids[keyed_rows.astype(np.uint32)] = (
        np.cumsum(arrays.run_start_mask(keyed_rows >> np.uint64(32))) - 1
    )
    other_counts = np.minimum(
        np.bincount(key_ids, counts["count"]) - 1, MAX_COUNT
    ).astype(np.uint16)
    return np.where(np.bincount(key_ids, counts["indexed"]) > 0, other_counts, 0)[
        key_ids
    ]


def _serialize_slices(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    return (
        Texts(values.view(np.uint8), bounds * values.itemsize)
        .to_arrow()
        .cast(pa.binary())
    )


def _deserialize_block(row: pa.Table | pa.RecordBatch) -> Block:
    def read_field(name: str, dtype: type) -> np.ndarray:
        return np.frombuffer(zstandard.decompress(row[name][0].as_py()), dtype)

    texts = Texts(read_field("data", np.uint8), read_field("offsets", np.int64))
    return Block(row["block"][0].as_py(), read_field("ids", np.int64), texts)
