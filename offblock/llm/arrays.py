"""NumPy helpers for ragged arrays: many short sequences concatenated into one flat array."""

import numpy as np
import pandas as pd

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_FIRST = np.uint64(0xBF58476D1CE4E5B9)
_MIX_SECOND = np.uint64(0x94D049BB133111EB)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each sequence, followed by the end offset of the last one."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def lengths_to_segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the index of the sequence that each element belongs to."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each sequence independently. An empty sequence sums to 0."""
    totals = np.zeros(
        len(offsets) - 1, np.int64 if values.dtype == bool else values.dtype
    )
    non_empty = np.flatnonzero(np.diff(offsets))
    totals[non_empty] = np.add.reduceat(values, offsets[non_empty], dtype=totals.dtype)
    return totals


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask that is true at the first element of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def refine(classes: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Assign a zero-based id to each distinct (class, value) pair. Both must be small, non-negative integers."""
    return pd.factorize(
        classes.astype(np.int64) * (int(values.max(initial=0)) + 1) + values
    )[0]


def min_by_group(classes: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the minimum value per group, where ``classes`` holds zero-based group ids."""
    minima = np.full(int(classes.max(initial=-1)) + 1, np.iinfo(np.int64).max)
    np.minimum.at(minima, classes, values)
    return minima


def portions(weights: np.ndarray, limit: int) -> list[slice]:
    """Split into consecutive slices whose total weight, excluding the last element, is below ``limit``."""
    starts = np.flatnonzero(
        run_start_mask(lengths_to_offsets(weights)[:-1] // limit)
    ).tolist()
    return [
        slice(start, stop) for start, stop in zip(starts, [*starts[1:], len(weights)])
    ]


def balanced_slices(weights: np.ndarray, limit: int) -> list[slice]:
    """Split like ``portions``, but balance the weights to avoid a small final slice."""
    total = int(weights.sum())
    return portions(weights, total // (total // limit + 1) + 1)


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * margins)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixer, so that any subset of the output bits can be used as a hash."""
    mixed = values.astype(np.uint64) + _GOLDEN_GAMMA
    mixed ^= mixed >> np.uint64(30)
    mixed *= _MIX_FIRST
    mixed ^= mixed >> np.uint64(27)
    mixed *= _MIX_SECOND
    mixed ^= mixed >> np.uint64(31)
    return mixed


def rolling_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Compute a 64-bit hash of each sliding window of ``width`` values by repeatedly doubling the window."""
    hashes = values.astype(np.uint64)
    steps = _doubling_steps(width)
    for step, multiplier in zip(steps, mix64(np.arange(len(steps))) | np.uint64(1)):
        combined = hashes[:-step] * multiplier
        combined += hashes[step:]
        hashes = combined
    hashes *= _GOLDEN_GAMMA
    return hashes


def rolling_minima(values: np.ndarray, width: int) -> np.ndarray:
    for step in _doubling_steps(width):
        values = np.minimum(values[:-step], values[step:])
    return values


def _doubling_steps(width: int) -> list[int]:
    return [
        min(1 << level, width - (1 << level))
        for level in range((width - 1).bit_length())
    ]
