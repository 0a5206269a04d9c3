"""Materialise intermediate results to shared storage so that they survive executor loss."""

import re
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from offblock.errors import ConfigurationError
from offblock.sources import files

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def is_local(spark: SparkSession) -> bool:
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def get_shared_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, setting it on the SparkContext for MLlib if needed.

    The folder must be configured except in local mode, which falls back to a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if not is_local(spark):
            raise ConfigurationError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors reach"
            )
        folder = files.create_temporary_folder(spark, tempfile.gettempdir())
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a folder in shared storage, deleted when the enclosing ``scratch_scope`` or the application exits."""
    scope = _scope_folder.get()
    return (
        files.create_unique_folder(spark, scope)
        if scope
        else files.create_temporary_folder(spark, get_shared_folder(spark))
    )


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the snapshots this thread created in the block. Required for jobs that run indefinitely."""
    with files.folder_for_block(spark, get_shared_folder(spark)) as folder:
        token = _scope_folder.set(folder)
        try:
            yield
        finally:
            _scope_folder.reset(token)


@contextmanager
def mounted_folder(spark: SparkSession) -> Iterator[str | None]:
    """Yield the ``files.mounted_path`` of a temporary folder in shared storage that is deleted on exit."""
    with files.folder_for_block(spark, get_shared_folder(spark)) as folder:
        yield files.mounted_path(spark, folder)


def snapshot(rows: DataFrame) -> DataFrame:
    """Materialise ``rows`` to Parquet and return a DataFrame that reads the result.

    The snapshot can be reused without recomputation, survives executor loss and, unlike a lazy
    plan, has a known size.
    """
    spark = rows.sparkSession
    folder = create_scratch_folder(spark)
    rows.write.parquet(folder, mode="append")
    return spark.read.schema(rows.schema).parquet(folder)


def snapshot_releasing_shuffles(rows: DataFrame) -> DataFrame:
    """Like ``snapshot``, but delete shuffle files immediately instead of waiting for garbage collection.

    A chain of large shuffles then needs disk space for only one. Temporarily modifies the session config.
    """
    conf = rows.sparkSession.conf
    previous = conf.get(_SHUFFLE_CLEANUP_SETTING)
    conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        return snapshot(rows)
    finally:
        conf.set(_SHUFFLE_CLEANUP_SETTING, previous)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Like ``snapshot``, but preserve the partitioning of ``rows`` and the row order within each partition."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()
