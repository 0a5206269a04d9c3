"""Utilities for file listings, headers and small manifests on any file system available to the session.

This module handles only metadata. Rows are always read and written by Spark.
"""

import json
import logging
import re
from collections.abc import Iterator
from contextlib import closing, contextmanager
from typing import Any, NamedTuple
from uuid import uuid4

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

from offblock.errors import MissingOutputError

_MANIFEST = "_manifest.json"
_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"

# A file with no line break within this many bytes is not treated as CSV.
_LONGEST_HEADER_BYTES = 16 * 1024**2

_EDITION_FOLDERS = ("edition-a", "edition-b")
_log = logging.getLogger(__name__)


class OutputVersion(NamedTuple):
    """The folder and manifest of one complete version of an output."""

    folder: str
    manifest: dict[str, Any]


def join_path(folder: str, *names: str) -> str:
    return "/".join([str(folder).rstrip("/"), *names])


def mounted_path(spark: SparkSession, path: str) -> str | None:
    """Resolve ``path`` to a local path, or return None if it is on remote storage such as HDFS or S3."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    uri = fs.makeQualified(hadoop_path).toUri()
    return uri.getPath() if uri.getScheme() == "file" else None


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.isFile(hadoop_path)


def get_size_bytes(spark: SparkSession, path: str) -> int:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's direct children, or an empty list if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def list_data_files(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted URIs of the files that Spark would read for a file, a folder tree or a glob."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    is_literal = fs.exists(hadoop_path)
    if not is_literal and not fs.globStatus(hadoop_path):
        return []
    return sorted(
        spark.read.text(
            escape_glob(path) if is_literal else path, recursiveFileLookup=True
        ).inputFiles()
    )


def escape_glob(path: str) -> str:
    """Escape glob metacharacters in ``path``, since Spark's readers treat every path as a glob."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def fingerprint(spark: SparkSession, path: str) -> list[str]:
    """Return the path, size and modification time of each match for ``path``, to detect input changes."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return [
        f"{status.getPath()} {fs.getContentSummary(status.getPath()).getLength()} "
        f"{status.getModificationTime()}"
        for status in fs.globStatus(hadoop_path) or []
    ]


def first_line(spark: SparkSession, path: str) -> str | None:
    """Read the first line of a plain or compressed file ('' if empty). If unreadable, log why and return None."""
    hadoop = spark._jvm.org.apache.hadoop
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    codec = hadoop.io.compress.CompressionCodecFactory(fs.getConf()).getCodec(
        hadoop_path
    )
    line = hadoop.io.Text()
    try:
        with closing(fs.open(hadoop_path)) as stream:
            reader = hadoop.util.LineReader(
                codec.createInputStream(stream) if codec else stream
            )
            bytes_read = reader.readLine(
                line, _LONGEST_HEADER_BYTES, _LONGEST_HEADER_BYTES
            )
    except Py4JJavaError as error:
        _log.warning("%s cannot be read: %s", path, error.java_exception.getMessage())
        return None
    if bytes_read >= _LONGEST_HEADER_BYTES:
        _log.warning(
            "%s is not read: its first line is longer than %d bytes",
            path,
            _LONGEST_HEADER_BYTES,
        )
        return None
    return line.toString().removeprefix(_BYTE_ORDER_MARK)


def write_json(spark: SparkSession, path: str, content: Any) -> None:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    with closing(fs.create(hadoop_path, True)) as stream:
        stream.write(json.dumps(content, indent=2).encode())


def read_json(spark: SparkSession, path: str) -> Any:
    """Parse a small JSON file. Return None if it is missing or invalid, for example after a partial write."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    with closing(fs.open(hadoop_path)) as stream:
        content = stream.readAllBytes()
    try:
        return json.loads(content)
    except json.JSONDecodeError:
        return None


@contextmanager
def publishing(spark: SparkSession, folder: str) -> Iterator[dict[str, Any]]:
    """Commit a multi-part output by writing its manifest only after all parts are written.

    The caller writes the parts and populates the yielded manifest inside the ``with`` block.
    """
    withdraw(spark, folder)
    manifest: dict[str, Any] = {}
    yield manifest
    write_json(spark, join_path(folder, _MANIFEST), manifest)


def withdraw(spark: SparkSession, folder: str) -> None:
    """Mark an output as uncommitted by invalidating its manifest."""
    if read_manifest_if_committed(spark, folder) is not None:
        write_json(spark, join_path(folder, _MANIFEST), None)


def read_manifest_if_committed(
    spark: SparkSession, folder: str
) -> dict[str, Any] | None:
    return read_json(spark, join_path(folder, _MANIFEST))


def read_manifest(spark: SparkSession, folder: str, what: str) -> dict[str, Any]:
    """Return the manifest committed by ``publishing``, or raise ``MissingOutputError`` naming ``what``."""
    manifest = read_manifest_if_committed(spark, folder)
    if manifest is None:
        raise MissingOutputError(f"there is no finished {what} at {folder}")
    return manifest


@contextmanager
def new_edition(spark: SparkSession, folder: str) -> Iterator[OutputVersion]:
    """Like ``publishing``, but keep the current version intact and readable until the new one is committed.

    Versions alternate between two subfolders, so there are never more than two copies.
    """
    current_version = find_latest_version(spark, folder)
    version_number = current_version.manifest["edition"] + 1 if current_version else 0
    version_path = join_path(folder, _EDITION_FOLDERS[version_number % 2])
    with publishing(spark, version_path) as manifest:
        manifest["edition"] = version_number
        yield OutputVersion(version_path, manifest)


def find_latest_version(spark: SparkSession, folder: str) -> OutputVersion | None:
    version_paths = [join_path(folder, name) for name in _EDITION_FOLDERS]
    committed = [
        OutputVersion(path, manifest)
        for path in version_paths
        if (manifest := read_manifest_if_committed(spark, path))
    ]
    return max(committed, key=lambda version: version.manifest["edition"], default=None)


def require_latest_version(
    spark: SparkSession, folder: str, what: str
) -> OutputVersion:
    """Return the latest committed version, or raise ``MissingOutputError`` naming ``what``."""
    version = find_latest_version(spark, folder)
    if version is None:
        raise MissingOutputError(f"there is no finished {what} at {folder}")
    return version


def create_unique_folder(spark: SparkSession, parent: str) -> str:
    """Create a uniquely named folder in ``parent``."""
    folder = join_path(parent, f"offblock-{uuid4().hex}")
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    fs.mkdirs(hadoop_path)
    return folder


def create_temporary_folder(spark: SparkSession, parent: str) -> str:
    """Create a uniquely named folder that is deleted when the application exits."""
    folder = create_unique_folder(spark, parent)
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    fs.deleteOnExit(hadoop_path)
    return folder


@contextmanager
def folder_for_block(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a uniquely named folder that is deleted when the ``with`` block exits."""
    folder = create_unique_folder(spark, parent)
    try:
        yield folder
    finally:
        fs, hadoop_path = _get_filesystem_and_path(spark, folder)
        fs.delete(hadoop_path, True)


def _get_filesystem_and_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
