"""A versioned Parquet table with atomic overwrites and upserts."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from offblock.sources import files


class _Part(NamedTuple):
    version: int
    size: int


class VersionedTable:
    """A table stored as numbered Parquet folders, each committed by a manifest listing its active parts.

    Writes never modify earlier versions, so an interrupted write loses no data. Rewriting a version
    (a replayed micro-batch) is idempotent. Versions increment from 0; concurrent writers are not supported.

    ``combine`` reduces rows to one per key and must be associative and commutative. It enables
    merge-on-read: an upsert can write only the new rows, which are merged with existing rows at read time.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType | str,
        combine: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    ):
        self._spark = spark
        self._folder = folder
        self._schema = schema
        self._combine = combine

    def version(self) -> int | None:
        """Return the latest committed version, or None if nothing has been committed."""
        return next(
            (version for version in reversed(self._versions()) if self._parts(version)),
            None,
        )

    def read(self) -> DataFrame:
        """Read the latest committed version, with one row per key."""
        parts = self._parts(self.version() or 0)
        return self._combine(self._scan(parts)) if len(parts) > 1 else self._scan(parts)

    def replace(self, rows: DataFrame, version: int) -> None:
        """Overwrite the table with ``rows``."""
        self._require_next(version)
        self._publish(rows, version, [])

    def upsert(self, rows: DataFrame, version: int) -> None:
        """Merge ``rows`` into the table, at an amortized cost that scales with batch size rather than table size.

        A part is compacted only once newer parts together reach its size. This keeps both the number
        of parts and write amplification logarithmic in the size of the table.
        """
        self._require_next(version)
        parts = self._parts(version - 1)
        compactable_indices = (
            i
            for i, part in enumerate(parts)
            if part.size <= sum(newer.size for newer in parts[i + 1 :])
        )
        n_retained = next(compactable_indices, len(parts))
        if n_retained < len(parts):
            rows = rows.unionByName(self._scan(parts[n_retained:]))
        self._publish(self._combine(rows), version, parts[:n_retained])

    def superseded_folders(self) -> list[str]:
        """List folders no longer needed to read or replay the latest version, for a retention job to delete."""
        latest = self.version() or 0
        referenced_versions = {
            part.version for part in (*self._parts(latest), *self._parts(latest - 1))
        }
        return [
            self._path(version)
            for version in self._versions()
            if version < latest and version not in referenced_versions
        ]

    def _require_next(self, version: int) -> None:
        """Raise unless ``version`` is the latest or next version. Checking adjacent manifests avoids a file listing."""
        if version == 0:
            is_writable = self.version() in (None, 0)
        else:
            is_writable = bool(self._parts(version - 1)) and not self._parts(
                version + 1
            )
        if not is_writable:
            raise ValueError(
                f"cannot write version {version}: {self._folder} is at version {self.version()}"
            )

    def _publish(
        self, rows: DataFrame, version: int, retained_parts: Sequence[_Part]
    ) -> None:
        with files.publishing(self._spark, self._path(version)) as manifest:
            rows.write.parquet(self._path(version), mode="overwrite")
            manifest["parts"] = [
                *retained_parts,
                _Part(version, files.get_size_bytes(self._spark, self._path(version))),
            ]

    def _parts(self, version: int) -> list[_Part]:
        """Return the parts that make up a version, or an empty list if it is not committed."""
        manifest = files.read_manifest_if_committed(self._spark, self._path(version))
        return [_Part(*part) for part in manifest["parts"]] if manifest else []

    def _scan(self, parts: Sequence[_Part]) -> DataFrame:
        return self._spark.read.schema(self._schema).parquet(
            *(self._path(part.version) for part in parts)
        )

    def _versions(self) -> list[int]:
        return [
            int(name)
            for name in files.list_names(self._spark, self._folder)
            if name.isdecimal()
        ]

    def _path(self, version: int) -> str:
        return files.join_path(self._folder, f"{version:010d}")
