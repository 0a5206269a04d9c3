"""Kruskal-Wallis test for differences in a column's distribution across the levels of a factor."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, try_divide, when

from offblock.functions.distributions import chi_square_tail
from offblock.operators.histograms import build_histogram
from offblock.operators.reshaping import unpivot_levels, fill_missing_keys
from offblock.plans.lookups import join_lookup
from offblock.plans.ordering import with_running_totals
from offblock.plans.workspace import snapshot

_P_VALUE_EPSILON = 1e-100


def kruskal_wallis(
    df: DataFrame, factors: Sequence[str], value_col: str, weight_col: str | None = None
) -> DataFrame:
    """Return one row per factor with ``n_rows``, ``n_groups``, the test statistic ``h`` and its ``p_value``.

    Each test uses the rows where its factor is not null. The result is null for fewer than two groups
    or a constant column. All factors must have the same data type and are tested in a single scan.

    Tied values share a mid-rank, so only distinct values are ranked. ``h`` is n - 1 times the ratio
    of between-group to total rank variance. This form includes the tie correction and avoids the
    catastrophic cancellation of the textbook formula.
    """
    keys = ["factor", "level"]
    counts = snapshot(
        build_histogram(
            unpivot_levels(df, factors, "factor"), keys, value_col, weight_col
        )
    )
    n, rank = col("n"), col("centred_rank")

    tie_counts = counts.groupBy("factor", "value").agg(F.sum(n).alias("n"))
    ranks = with_running_totals(tie_counts, ["factor"], ["value"], n).select(
        "factor",
        "value",
        (col("preceding") + (n - col("total")) / 2).alias("centred_rank"),
    )
    group_stats = (
        join_lookup(counts, ranks, ["factor", "value"])
        .groupBy(*keys)
        .agg(
            F.sum(n).alias("n"),
            (F.pow(F.sum(n * rank), 2) / F.sum(n)).alias("between"),
            F.sum(n * rank * rank).alias("overall"),
        )
    )
    statistic = (F.sum(n) - 1) * try_divide(F.sum("between"), F.sum("overall"))
    results = group_stats.groupBy("factor").agg(
        F.sum(n).alias("n_rows"),
        count("*").cast("int").alias("n_groups"),
        when(count("*") > 1, statistic).alias("h"),
    )
    p_value = col("p_value")
    return (
        fill_missing_keys(
            results, "factor", factors, zero_columns=["n_rows", "n_groups"]
        )
        .withColumn("p_value", chi_square_tail(col("h"), col("n_groups") - 1))
        .withColumn("p_value", when(p_value < _P_VALUE_EPSILON, 0.0).otherwise(p_value))
    )
