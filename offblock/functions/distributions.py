"""Tail probabilities as native expressions, so a statistical test runs in a single Spark plan."""

import math

from pyspark.sql import Column
from pyspark.sql.functions import aggregate, ceil, exp, lit, log, sequence, sqrt, when


def chi_square_tail(statistic: Column, degrees: Column) -> Column:
    """Return the chi-square survival function at ``statistic``, for ``degrees`` >= 1 degrees of freedom.

    This is the regularised upper incomplete gamma function Q(a, x), with a = degrees / 2 and
    x = statistic / 2. It uses the power series for x < a + 1 and otherwise the continued fraction,
    which preserves relative precision far into the tail (Abramowitz and Stegun, 6.5.29 and 6.5.31).
    """
    a, x = degrees / 2, statistic / 2
    log_gamma = aggregate(
        sequence(lit(1), ceil(a)),
        when(degrees % 2 == 1, math.lgamma(0.5)).otherwise(0.0),
        lambda acc, i: acc + when(a > i, log(a - i)).otherwise(0.0),
    )
    scale = exp(a * log(x) - x - log_gamma)
    descending_indices = sequence(ceil(sqrt(a) * 10) + 100, lit(1))
    series = aggregate(
        descending_indices, lit(1.0), lambda acc, i: 1 + acc * x / (a + i)
    )
    continued_fraction = aggregate(
        descending_indices,
        lit(0.0),
        lambda acc, i: i * (a - i) / (x - a + 2 * i + 1 + acc),
    )
    return (
        when(x <= 0, 1.0)
        .when(x < a + 1, 1 - scale * series / a)
        .when(x.isNotNull(), scale / (x - a + 1 + continued_fraction))
    )
