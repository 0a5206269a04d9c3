"""Temporary session config overrides, scoped to one step of a job."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from threading import RLock

from pyspark.sql import SparkSession

_SPLIT_SETTING = "spark.sql.files.maxPartitionBytes"
_MAX_SPLIT_BYTES = 16 * 1024**2
_settings_lock = RLock()


@contextmanager
def changed_settings(
    spark: SparkSession, settings: Mapping[str, object]
) -> Iterator[None]:
    """Temporarily override session settings, holding a lock so threads cannot restore each other's values."""
    with _settings_lock:
        previous = {name: spark.conf.get(name) for name in settings}
        try:
            for name, value in settings.items():
                spark.conf.set(name, str(value))
            yield
        finally:
            for name, value in previous.items():
                spark.conf.set(name, value)


def get_small_split_settings(spark: SparkSession) -> dict[str, int]:
    """Return a config override that caps the input split size, keeping the session's value if it is lower."""
    return {
        _SPLIT_SETTING: min(
            spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes(),
            _MAX_SPLIT_BYTES,
        )
    }
