"""Compact columnar storage for a partition's training rows. Imported by tasks, so it depends only on NumPy."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

# Small enough for a batch's working arrays to fit in the CPU cache.
ROWS_PER_STEP = 8_192


def downcast_if_lossless(values: np.ndarray) -> np.ndarray:
    """Cast to int16 if that is lossless; otherwise return the array unchanged."""
    with np.errstate(invalid="ignore"):
        downcast = values.astype(np.int16)
    return downcast if np.array_equal(downcast, values) else values


class Bins(NamedTuple):
    """The number of bins per feature and the bin thresholds of each numeric feature, by feature index."""

    sizes: list[int]
    thresholds: dict[int, np.ndarray]


class CodedRows(NamedTuple):
    """Dictionary-encoded rows that can be reused with any binning.

    For each feature, ``values`` holds the distinct values and ``codes`` holds each row's index into them.
    """

    values: Sequence[np.ndarray]
    codes: Sequence[np.ndarray]
    labels: np.ndarray
    folds: np.ndarray

    def take(self, indices: np.ndarray) -> "CodedRows":
        """Return the rows at the given indices."""
        codes = [column.take(indices) for column in self.codes]
        return CodedRows(
            self.values, codes, self.labels.take(indices), self.folds.take(indices)
        )

    def binned(self, bins: Bins) -> list[np.ndarray]:
        """Return one array per feature containing each row's bin index."""
        columns = []
        for index, (values, codes) in enumerate(zip(self.values, self.codes)):
            bin_indices = (
                bins.thresholds[index].searchsorted(values)
                if index in bins.thresholds
                else values
            )
            columns.append(
                bin_indices.astype(np.min_scalar_type(bins.sizes[index])).take(codes)
            )
        return columns
