"""Size-based broadcast join and repartitioning helpers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

SMALL_TABLE_SETTING = "spark.offblock.smallTableBytes"
DEFAULT_SMALL_TABLE_BYTES = 16 * 1024**2


def is_small(df: DataFrame) -> bool:
    """Return whether ``df`` is small enough to broadcast or process in a single task.

    Both the optimizer's size estimate and the total source size must be within the threshold. An
    aggregate or projection of a large table therefore counts as large; ``snapshot`` it first to
    use its actual size.
    """
    return max(_sizes(df)) <= _get_small_table_threshold(df)


def spread(df: DataFrame) -> DataFrame:
    """Repartition ``df`` across all cores if its sources are small. Use before expensive per-row work.

    A small table is read by only one or two tasks. DataFrames with large sources are returned unchanged.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if get_source_bytes(df) <= _get_small_table_threshold(df)
        else df
    )


def get_source_bytes(df: DataFrame) -> int:
    """Return the total size in bytes of the sources that ``df`` reads."""
    return _sizes(df)[0]


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to ``lookup_df`` on join keys that have the same names on both sides.

    A small lookup table is broadcast, which avoids a shuffle and is unaffected by key skew. A larger
    one uses a shuffle join, where adaptive query execution (AQE) splits skewed partitions.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    return df.join(
        broadcast(lookup_df) if is_small(lookup_df) else lookup_df, join_keys, how
    )


def _get_small_table_threshold(df: DataFrame) -> int:
    return int(
        df.sparkSession.conf.get(SMALL_TABLE_SETTING, str(DEFAULT_SMALL_TABLE_BYTES))
    )


def _sizes(df: DataFrame) -> tuple[int, int]:
    """Return the total source size and the optimizer's estimated output size, both in bytes."""
    plan = df._jdf.queryExecution().optimizedPlan()
    sources = plan.collectLeaves()
    source_bytes = sum(
        sources.apply(i).stats().sizeInBytes() for i in range(sources.size())
    )
    return source_bytes, plan.stats().sizeInBytes()
