"""Batches of texts stored as a contiguous UTF-8 buffer, for vectorised text and word operations within a task."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from offblock.llm import arrays

WHITESPACE = b" \t\n\x0b\x0c\r"
WORKING_BYTES = 2 * 1024**2

_WORD_BYTES = np.array([byte not in WHITESPACE for byte in range(256)], np.uint8)


@dataclass(frozen=True)
class Texts:
    """A batch of texts, where text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray) -> "Texts":
        """Build a batch from an Arrow string or binary column. Nulls become empty texts."""
        column = column.cast(pa.large_binary())
        if isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks()
        if column.null_count:
            column = column.fill_null(b"")
        if not len(column):
            return cls(np.zeros(0, np.uint8), np.zeros(1, np.int64))
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, rows: slice) -> "Texts":
        offsets = self.offsets[rows.start : rows.stop + 1]
        return Texts(self.data[offsets[0] : offsets[-1]], offsets - offsets[0])

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def portions(self, target_bytes: int = WORKING_BYTES) -> Iterator["Texts"]:
        """Yield chunks of whole texts of about ``target_bytes`` each, to bound the size of derived arrays."""
        return (self[rows] for rows in arrays.portions(self.lengths + 1, target_bytes))

    def to_arrow(self) -> pa.LargeBinaryArray:
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def take(self, rows: np.ndarray) -> "Texts":
        return Texts.of(self.to_arrow().take(rows))

    def cut(self, starts: np.ndarray, ends: np.ndarray) -> "Texts":
        """Extract the given byte ranges of ``data`` as separate texts. Ranges may overlap.

        The ranges are interleaved with the gaps between them, which may have negative length but are never read.
        """
        bounds = np.zeros(2 * len(starts) + 2, np.int64)
        bounds[1:-1:2], bounds[2:-1:2], bounds[-1] = starts, ends, len(self.data)
        return Texts(self.data, bounds).take(np.arange(1, len(bounds) - 1, 2))

    def distinct(self) -> tuple["Texts", np.ndarray]:
        """Return the distinct texts in order of first appearance, and the dictionary index of each input text."""
        encoded = self.to_arrow().dictionary_encode()
        return Texts.of(encoded.dictionary), encoded.indices.to_numpy()

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each text."""
        unique_texts, indices = self.distinct()
        values = unique_texts.to_arrow().to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, values), np.uint64, len(values)
        )[indices]

    def lowered(self) -> "Texts":
        """Return the texts with ASCII letters lowercased."""
        return Texts(np.frombuffer(self.data.tobytes().lower(), np.uint8), self.offsets)

    def keep(self, mask: np.ndarray) -> "Texts":
        """Filter each text to the bytes selected by ``mask``."""
        return Texts(
            self.data[mask], arrays.lengths_to_offsets(arrays.sums(mask, self.offsets))
        )

    def words(
        self, byte_classes: np.ndarray = _WORD_BYTES
    ) -> tuple["Texts", np.ndarray]:
        """Return all words as a flat batch, and the offsets of each text's words in that batch.

        A word is a run of bytes with the same non-zero class. By default, words are split on ASCII whitespace.
        """
        classes = np.frombuffer(
            self.data.tobytes().translate(byte_classes.tobytes()), np.uint8
        )
        is_boundary = np.append(arrays.run_start_mask(classes), True)
        is_boundary[self.offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        runs = np.flatnonzero(classes[boundaries[:-1]])
        starts = boundaries[runs]
        words = Texts(
            self.data[classes != 0],
            arrays.lengths_to_offsets(boundaries[runs + 1] - starts),
        )
        return words, np.searchsorted(starts, self.offsets)


def iter_strings(column: pa.Array) -> Iterator:
    """Yield the values as Python objects without materialising the whole batch."""
    for start in range(0, len(column), 128):
        yield from column.slice(start, 128).to_pylist()
