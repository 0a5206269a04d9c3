"""Per-group running totals, used for ranks, dictionary indexes and exact quantiles.

Both functions add two columns: ``preceding``, the cumulative weight of the group's earlier rows, and
``total``, the group's total weight. The sort order must have no ties within a group.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id, struct

from offblock.plans.lookups import is_small, join_lookup
from offblock.plans.workspace import snapshot


def with_bounded_running_totals(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str | Column], weight: Column
) -> DataFrame:
    """Add running totals using a window function. Use only when group size has a known upper bound."""
    window = Window.partitionBy(*keys).orderBy(*order_by)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    group_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return df.withColumns(
        {
            "preceding": F.sum(weight).over(running_window) - weight,
            "total": F.sum(weight).over(group_window),
        }
    )


def with_running_totals(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str | Column], weight: Column
) -> DataFrame:
    """Add running totals for groups of any size.

    Large inputs are range-partitioned. Running totals are computed within each partition and then
    offset by the totals of earlier partitions, so no task has to hold an entire group.
    """
    if is_small(df):
        return with_bounded_running_totals(df.coalesce(1), keys, order_by, weight)

    # Range boundaries are sampled, so take a snapshot to give both branches the same partition IDs.
    partitioned_df = snapshot(
        df.repartitionByRange(*keys, *order_by).withColumn(
            "slice", spark_partition_id()
        )
    )
    partitioned_df = partitioned_df.withColumn("piece", struct("slice", *keys))
    subtotals = partitioned_df.groupBy("piece", "slice", *keys).agg(
        F.sum(weight).alias("weight")
    )
    offsets = with_bounded_running_totals(
        subtotals, keys, ["slice"], col("weight")
    ).select("piece", col("preceding").alias("offset"), "total")
    local_running_totals = with_bounded_running_totals(
        partitioned_df, ["piece"], order_by, weight
    ).drop("total")
    return join_lookup(local_running_totals, offsets, "piece").select(
        *df.columns, (col("offset") + col("preceding")).alias("preceding"), "total"
    )
