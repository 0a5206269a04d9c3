"""Aggregate expressions that handle constant and empty groups.

Merging partial variances introduces floating-point error, so the variance of a constant column is
not always exactly 0. Constant columns are therefore detected by comparing the minimum and maximum.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    count,
    lit,
    sqrt,
    stddev_samp,
    try_divide,
    var_pop,
    when,
)

ERROR_METRICS = ("rmse", "r2", "mae", "mape", "mape_signed")


def has_variance(value: Column) -> Column:
    return F.min(value) < F.max(value)


def stddev_or_zero(value: Column) -> Column:
    """Return the sample standard deviation, or exactly 0 for fewer than two distinct values."""
    return when(has_variance(value), stddev_samp(value)).otherwise(0.0)


def rmse(prediction: Column, label: Column) -> Column:
    residual = _residual(prediction, label)
    return sqrt(avg(residual * residual))


def mae(prediction: Column, label: Column) -> Column:
    return avg(F.abs(_residual(prediction, label)))


def r2(prediction: Column, label: Column) -> Column:
    """Return R-squared, which can be negative, or null if the label has no variance."""
    residual = _residual(prediction, label)
    return when(
        has_variance(label), 1 - try_divide(avg(residual * residual), var_pop(label))
    )


def mape(prediction: Column, label: Column, signed: bool = False) -> Column:
    """Return the mean absolute percentage error over rows with a nonzero label.

    With ``signed``, the denominator keeps the label's sign, so early arrivals offset late ones.
    Use that variant only for comparison with legacy reports.
    """
    denominator = label if signed else F.abs(label.cast("double"))
    return 100 * avg(try_divide(F.abs(_residual(prediction, label)), denominator))


def error_metrics(prediction: Column, label: Column) -> list[Column]:
    """Return expressions that compute ``n_scored`` and ``ERROR_METRICS`` in a single aggregation.

    Prediction and label must be both null or both non-null. Null rows are not counted.
    """
    return [
        count(prediction).alias("n_scored"),
        rmse(prediction, label).alias("rmse"),
        r2(prediction, label).alias("r2"),
        mae(prediction, label).alias("mae"),
        mape(prediction, label).alias("mape"),
        mape(prediction, label, signed=True).alias("mape_signed"),
    ]


def sum_or_zero(value: Column) -> Column:
    return coalesce(F.sum(value), lit(0))


def _residual(prediction: Column, label: Column) -> Column:
    return prediction.cast("double") - label
