"""Shared streaming infrastructure: the file source, state store configuration and checkpoint recovery."""

from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from offblock.plans.workspace import is_local
from offblock.sources import files

# Late reports are never dropped, so state is never evicted. RocksDB keeps it on disk instead of
# the heap, and changelog checkpointing uploads only the changes from each micro-batch.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

_MIN_FILES_PER_BATCH = 1_000
_MIN_CLUSTER_STATE_PARTITIONS = 200


def read_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream existing and new Parquet files from ``path``, which may be a directory or a single file.

    Each micro-batch reads up to ``files_per_batch`` files. The default is large enough to use every core.
    """
    files_per_batch = files_per_batch or max(
        _MIN_FILES_PER_BATCH, spark.sparkContext.defaultParallelism
    )

    # By default, Spark ignores files more than a week older than the newest file it has seen.
    reader = spark.readStream.schema(schema).options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    )

    # The file source requires a directory or glob, so convert a file path to a glob matching only that file.
    if files.is_file(spark, path):
        path = f"{files.escape_glob(path[:-1])}[{path[-1]}]"
    return reader.parquet(path)


class StreamJob(ABC):
    """Base class for streaming jobs that store their tables and checkpoint in one ``output`` directory.

    A job restarted on the same directory resumes from its checkpoint without losing or duplicating rows.
    """

    def __init__(self, spark: SparkSession, output: str):
        self.spark = spark
        self.output = output

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the output written so far."""

    @abstractmethod
    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        """Apply the job's transformations and return a writer for its sink."""

    def start(self, stream: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start the query with a trigger ``interval`` such as '1 minute', or with ``availableNow`` if omitted."""
        writer = self._writer(stream).option(
            "checkpointLocation", self._path("checkpoint")
        )
        writer = (
            writer.trigger(processingTime=interval)
            if interval
            else writer.trigger(availableNow=True)
        )
        settings = _STATE_SETTINGS | {
            "spark.sql.shuffle.partitions": str(_get_state_partition_count(self.spark))
        }
        with _apply_default_settings(stream.sparkSession, settings):
            return writer.start()

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all available data, stop the query and return the stored output."""
        query = self.start(stream)
        try:
            query.awaitTermination()
        finally:
            query.stop()
        return self.read()

    def _path(self, name: str) -> str:
        return files.join_path(self.output, name)


class MicroBatchTable:
    """An append-only Parquet table partitioned by batch ID. A replayed batch overwrites its own partition."""

    def __init__(self, spark: SparkSession, folder: str, schema: StructType | str):
        self._spark = spark
        self._folder = folder
        self._schema = schema

    def append(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Write a micro-batch and return a DataFrame backed by the written files."""
        folder = files.join_path(self._folder, f"batch={batch_id}")
        df.write.parquet(folder, mode="overwrite")
        return self._spark.read.schema(self._schema).parquet(folder)

    def read(self, before: int | None = None) -> DataFrame:
        """Read all micro-batches, or only those with an ID less than ``before``.

        Passing the current batch ID excludes any output from an interrupted attempt at that batch.
        """
        paths = [self._folder] if files.exists(self._spark, self._folder) else []
        df = self._spark.read.schema(self._schema).parquet(*paths)
        if before is not None and "batch" in df.columns:
            df = df.filter(col("batch") < before)
        return df.drop("batch")


def _get_state_partition_count(spark: SparkSession) -> int:
    """Return the number of state store partitions.

    The count is fixed for the lifetime of a checkpoint, so enforce a minimum on clusters,
    where only a few executors may be running at startup.
    """
    cores = spark.sparkContext.defaultParallelism
    return cores if is_local(spark) else max(cores, _MIN_CLUSTER_STATE_PARTITIONS)


@contextmanager
def _apply_default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any ``settings`` that are not already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
