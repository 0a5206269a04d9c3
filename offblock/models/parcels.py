"""Map and reduce sides of the shuffle that partitions training rows, sent as serialized chunks of downcast columns."""

import pickle
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

from offblock.models.blocks import CodedRows, downcast_if_lossless
from offblock.models.mapped import memory_map_columns

SERIALIZED_CHUNK_SCHEMA = "part int, parcel binary"
BLOCK_SCHEMA = (
    "part long, n_rows long, fold_sizes array<long>, label_total double, largest_label double, is_whole boolean, "
    "block binary"
)

_ROWS_PER_SHUFFLE_BATCH = 250_000


def as_parcels(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Serialize rows into chunks by part ID, buffering a bounded number of rows per task.

    The first column is the part ID. All columns must be numeric and non-null.
    """
    buffer, n_buffered = [], 0
    for batch in batches:
        buffer.append(
            [downcast_if_lossless(column.to_numpy()) for column in batch.columns]
        )
        n_buffered += batch.num_rows
        if n_buffered >= _ROWS_PER_SHUFFLE_BATCH:
            yield _serialize_by_partition(buffer)
            buffer, n_buffered = [], 0
    if n_buffered:
        yield _serialize_by_partition(buffer)


def as_coded_block(
    batches: Iterable[pa.RecordBatch], n_keys: int, n_folds: int, folder: str | None
) -> Iterator[pa.RecordBatch]:
    """Merge one part's chunks of (sort keys, features, label, fold) into a ``CodedRows`` block sorted by the keys."""
    chunks = [
        (row["part"], pickle.loads(row["parcel"]))
        for batch in batches
        for row in batch.to_pylist()
    ]
    if not chunks:
        return
    column_chunks = list(zip(*(columns for _, columns in chunks)))
    order = np.lexsort(
        [np.concatenate(key) for key in reversed(column_chunks[:n_keys])]
    )
    *features, labels, folds = column_chunks[n_keys:]
    labels = np.concatenate(labels).take(order)
    folds = np.concatenate(folds).astype(np.int8).take(order)

    values, codes = [], []
    for feature in features:
        encoded = pa.array(np.concatenate(feature)).dictionary_encode()
        values.append(encoded.dictionary.to_numpy().astype(float))
        codes.append(
            encoded.indices.to_numpy()
            .astype(np.min_scalar_type(len(encoded.dictionary)))
            .take(order)
        )
    block = {
        "part": chunks[0][0],
        "n_rows": len(labels),
        "fold_sizes": np.bincount(folds, minlength=n_folds).tolist(),
        "label_total": float(labels.sum(dtype=float)),
        "largest_label": float(np.abs(labels, dtype=float).max()),
        "is_whole": bool((labels == labels.round()).all()),
        "block": pickle.dumps(
            CodedRows(values, memory_map_columns(codes, folder), labels, folds)
        ),
    }
    yield pa.RecordBatch.from_pylist([block])


def _serialize_by_partition(batches: list[list[np.ndarray]]) -> pa.RecordBatch:
    part_ids, *columns = map(np.concatenate, zip(*batches))
    order = part_ids.argsort(kind="stable")
    part_sizes = np.bincount(part_ids)
    nonempty_parts = np.flatnonzero(part_sizes)
    column_chunks = (
        np.split(column.take(order), part_sizes[nonempty_parts].cumsum()[:-1])
        for column in columns
    )
    return pa.record_batch(
        {
            "part": nonempty_parts.astype(np.int32),
            "parcel": [pickle.dumps(chunk) for chunk in zip(*column_chunks)],
        }
    )
