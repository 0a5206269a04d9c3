"""Salted join for two large tables that may both be skewed on the same join key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    count_if,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from offblock.plans.lookups import join_lookup
from offblock.plans.workspace import snapshot

ROWS_PER_SALT = 1_000


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    rows_per_salt: int = ROWS_PER_SALT,
) -> DataFrame:
    """Inner join two DataFrames, salting hot keys into buckets of about ``rows_per_salt`` rows per side.

    AQE detects skew by input size, so it misses keys where a few megabytes produce billions of output
    rows. Here each hot-key row gets one salt for its own side and is replicated across the other side's salts.
    """
    all_keys = left.select(*keys, lit(True).alias("is_left")).union(
        right.select(*keys, lit(False))
    )
    salt_counts = all_keys.groupBy(*keys).agg(
        ceil(count_if(col("is_left")) / rows_per_salt).alias("n_left_salts"),
        ceil(count_if(~col("is_left")) / rows_per_salt).alias("n_right_salts"),
    )
    hot_keys = snapshot(
        salt_counts.filter(greatest("n_left_salts", "n_right_salts") > 1)
    )
    if hot_keys.isEmpty():
        return left.join(right, list(keys))

    def add_salts(df: DataFrame, this_side: str, other_side: str) -> DataFrame:
        n_salts, n_other_salts = (
            greatest(f"n_{side}_salts", lit(1)) for side in (this_side, other_side)
        )
        salted_df = join_lookup(df, hot_keys, keys, "left").select(
            *df.columns,
            pmod(xxhash64(*df.columns), n_salts).alias(f"{this_side}_salt"),
            explode(sequence(lit(0), n_other_salts - 1)).alias(f"{other_side}_salt"),
        )
        return salted_df.repartition(n_partitions, *salted_keys)

    # An explicit partition count prevents AQE from coalescing the small partitions.
    n_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted_keys = [*keys, "left_salt", "right_salt"]
    return (
        add_salts(left, "left", "right")
        .join(add_salts(right, "right", "left"), salted_keys)
        .drop("left_salt", "right_salt")
    )
