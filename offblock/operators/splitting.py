"""Deterministic assignment of flights to a train/test split and cross-validation folds.

Assignment uses a hash of the seed and flight ID. Unlike ``randomSplit``, it needs no sort, is
independent of row order, partitioning and task retries, and keeps all rows of a flight together.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, pmod, when, xxhash64

SEED = 42
TEST_SHARE = 0.2
N_FOLDS = 5

_N_HASH_BUCKETS = 1_000_000


def is_train() -> Column:
    return col("split") == "train"


def is_test() -> Column:
    return col("split") == "test"


def with_split(
    rows: DataFrame,
    key: str = "flight_id",
    test_share: float = TEST_SHARE,
    n_folds: int = N_FOLDS,
    seed: int = SEED,
) -> DataFrame:
    """Add a ``split`` column ('train' or 'test') and a ``fold`` column (null for test rows)."""

    def hash_to_bucket(salt: str, n_buckets: int) -> Column:
        return pmod(xxhash64(lit(f"{salt} {seed}"), key), n_buckets)

    is_holdout = hash_to_bucket("split", _N_HASH_BUCKETS) < test_share * _N_HASH_BUCKETS
    return rows.withColumns(
        {
            "split": when(is_holdout, "test").otherwise("train"),
            "fold": when(~is_holdout, hash_to_bucket("fold", n_folds).cast("int")),
        }
    )
