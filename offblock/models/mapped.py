"""Memory-mapped storage for arrays read over many passes. Executors import this module, so it only depends on NumPy.

Spark caches Python objects in the JVM and resends them in full to the Python worker for every job.
For memory-mapped columns it only caches a file reference, and each task reads just the pages it needs.
"""

import mmap
import os
from collections.abc import Callable, Iterable
from contextlib import suppress
from functools import reduce
from uuid import uuid4

import numpy as np

_ALIGNMENT = 64


class MemoryMappedColumns(list):
    """Read-only arrays backed by a single file. ``layout`` gives the dtype, length and byte offset of each."""

    def __init__(self, path: str, layout: list[tuple[str, int, int]]):
        with open(path, "rb") as file:
            buffer = mmap.mmap(file.fileno(), 0, access=mmap.ACCESS_READ)
        super().__init__(np.frombuffer(buffer, *column_spec) for column_spec in layout)
        self.path, self.layout = path, layout

    def __reduce__(self) -> tuple:
        return MemoryMappedColumns, (self.path, self.layout)


def memory_map_columns(
    columns: Iterable[np.ndarray], folder: str | None
) -> list[np.ndarray]:
    """Write the columns to a new file in ``folder``, which must be mounted on all executors, and memory-map them.

    The columns stay in memory if the folder is unset or no longer exists, e.g. when Spark recomputes an earlier stage.
    """
    columns = list(columns)
    if folder is None or not os.path.isdir(folder) or not any(map(len, columns)):
        return columns
    path = os.path.join(folder, f"{uuid4().hex}.columns")
    layout = []
    with open(path, "xb") as file:
        for column in columns:
            layout.append((column.dtype.str, len(column), file.tell()))
            file.write(np.ascontiguousarray(column))
            file.write(bytes(-column.nbytes % _ALIGNMENT))
    return MemoryMappedColumns(path, layout)


def compute_latest_version(
    initial: np.ndarray,
    update_fn: Callable[[np.ndarray, int], np.ndarray],
    n_updates: int,
    folder: str | None,
    name: str,
) -> np.ndarray:
    """Return the ``initial`` column after applying ``update_fn(column, version)`` ``n_updates`` times.

    The result is cached under ``name`` in the mounted ``folder``, replacing the previous version, so the next pass
    needs only one update on any executor. If that file or the folder is missing, all updates are recomputed.
    """
    if n_updates == 0 or folder is None or not os.path.isdir(folder):
        return reduce(update_fn, range(n_updates), initial)
    previous_path, path = (
        os.path.join(folder, f"{name}-{version}.npy")
        for version in (n_updates - 1, n_updates)
    )
    with suppress(FileNotFoundError):
        return np.load(path)
    column = update_fn(
        compute_latest_version(initial, update_fn, n_updates - 1, folder, name),
        n_updates - 1,
    )

    # Write to a temporary file and rename it atomically, as a task may be killed or have concurrent attempts.
    with suppress(FileNotFoundError):
        np.save(temp_path := os.path.join(folder, f"{uuid4().hex}.npy"), column)
        os.replace(temp_path, path)
        os.remove(previous_path)
    return column
