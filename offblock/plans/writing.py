"""Partitioned writes with low per-task memory usage, regardless of table size."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from offblock.plans.settings import changed_settings, get_small_split_settings

_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
_MAX_OPEN_FILES = 24


@contextmanager
def lean_partitioned_writes(spark: SparkSession) -> Iterator[None]:
    """Enable concurrent output writers within the block, so tasks skip the sort by partition columns.

    A task that hits the writer limit still sorts its remaining rows. Wide rows take over ten times their on-disk
    size in a sort, so the input split size is also capped. Temporarily modifies the session config.
    """
    with changed_settings(
        spark, {_OPEN_FILES_SETTING: _MAX_OPEN_FILES} | get_small_split_settings(spark)
    ):
        yield
