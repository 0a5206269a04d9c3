"""Feature importances for tree-based models and pairwise correlations between inputs."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct, xxhash64

from offblock.models.delay_model import DelayModel
from offblock.models.families import GRADIENT_BOOSTING, Family
from offblock.models.features import FEATURES
from offblock.models.fitting import fit_model
from offblock.models.linear import Moments
from offblock.models.permutations import UNPERMUTED_SLOT, compute_rmse_by_permuted_slot
from offblock.models.training_table import ROW_KEY, TrainingTable
from offblock.operators.derived import with_clock_minutes
from offblock.operators.planes import build_model_rows
from offblock.operators.splitting import SEED
from offblock.plans.lookups import is_small, join_lookup, spread
from offblock.plans.ordering import with_running_totals
from offblock.plans.workspace import snapshot
from offblock.schema import LABEL
from offblock.sources.tables import create_small_table

IMPORTANCE_SCHEMA = "feature string, slot int, n_rows bigint, importance double, test_rmse double, shuffled_rmse double"
CORRELATION_INPUTS = (
    *(
        "month",
        "dayofmonth",
        "dayofweek",
        "dep_minutes",
        "plane_age",
        "crs_dep_minutes",
        "crsarrtime",
    ),
    *("crselapsedtime", "depdelay", "distance", "taxiout", LABEL),
)


def compute_feature_importances(
    table: TrainingTable, family: Family = GRADIENT_BOOSTING
) -> DataFrame:
    """Fit a tree or boosted model on the training split and compute impurity and permutation importances.

    ``importance`` is the feature's share of the squared error reduction in training, which is biased towards
    high-cardinality categoricals. ``shuffled_rmse`` is the test RMSE after permuting only that feature across
    the test rows; a value no higher than ``test_rmse`` means the model does not need the feature.
    """
    train, test = table.stored().split()
    model = fit_model(train, family)
    [regressor] = model.regressors
    n_rows = model.n_rows + test.rows.count()
    rmse_by_slot = _compute_permutation_rmse(model, test.rows)
    rows = [
        (
            name,
            slot,
            n_rows,
            importance,
            rmse_by_slot.get(UNPERMUTED_SLOT),
            rmse_by_slot.get(slot),
        )
        for slot, (name, importance) in enumerate(
            zip(FEATURES, regressor.featureImportances.toArray().tolist())
        )
    ]
    return create_small_table(table.rows.sparkSession, rows, IMPORTANCE_SCHEMA)


def compute_input_correlations(flights: DataFrame, planes: DataFrame) -> DataFrame:
    """Compute Pearson and Spearman correlations for each pair of ``CORRELATION_INPUTS``, in declaration order.

    Training rows missing any input are dropped, not imputed. Pairs with a constant column get null correlations.
    """
    complete_df = snapshot(
        with_clock_minutes(build_model_rows(flights, planes))
        .select(*CORRELATION_INPUTS)
        .dropna()
    )
    value_moments, rank_moments = (
        Moments.of(df, CORRELATION_INPUTS)
        for df in (
            complete_df,
            _replace_with_average_ranks(complete_df, CORRELATION_INPUTS),
        )
    )
    n_rows = value_moments.n_rows if value_moments else 0
    pearson = _correlations_from_moments(value_moments)
    spearman = _correlations_from_moments(rank_moments)
    rows = [
        (*pair, n_rows, pearson.get(pair), spearman.get(pair))
        for pair in combinations(CORRELATION_INPUTS, 2)
    ]
    schema = "column_a string, column_b string, n_rows bigint, pearson double, spearman double"
    return create_small_table(flights.sparkSession, rows, schema)


def _compute_permutation_rmse(model: DelayModel, df: DataFrame) -> dict[int, float]:
    """Compute the RMSE per permuted slot, ordering rows by key hash and circularly shifting features by one row."""
    hashed_df = df.withColumn("draw", xxhash64(lit(f"shuffle {SEED}"), *ROW_KEY))
    indexed_df = snapshot(
        with_running_totals(hashed_df, [], ["draw", *ROW_KEY], lit(1))
    )
    next_index = ((col("preceding") + 1) % col("total")).alias("preceding")
    paired_df = spread(indexed_df).join(
        indexed_df.select(next_index, struct(*FEATURES).alias("neighbour")), "preceding"
    )
    return compute_rmse_by_permuted_slot(model.regressors[0], paired_df, "neighbour")


def _replace_with_average_ranks(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace values with their average ranks, computed from value counts to avoid sorting the rows."""
    counts_df = snapshot(
        df.unpivot([], list(columns), "name", "value").groupBy("name", "value").count()
    )
    rank = (col("preceding") + (col("count") + 1) / 2).alias("rank")
    ranks_df = snapshot(
        with_running_totals(counts_df, ["name"], ["value"], col("count")).select(
            "name", "value", rank
        )
    )
    for name in columns:
        lookup_df = ranks_df.filter(col("name") == name).select(
            col("value").alias(name), col("rank").alias(f"{name}_rank")
        )
        df = join_lookup(
            df, lookup_df if is_small(ranks_df) else snapshot(lookup_df), name
        )
    return df.select(*(col(f"{name}_rank").alias(name) for name in columns))


def _correlations_from_moments(moments: Moments | None) -> dict[tuple[str, str], float]:
    if moments is None:
        return {}
    _, stddevs, matrix = moments.standardised()
    non_constant_pairs = combinations(stddevs.nonzero()[0], 2)
    return {
        (CORRELATION_INPUTS[a], CORRELATION_INPUTS[b]): float(matrix[a, b].clip(-1, 1))
        for a, b in non_constant_pairs
    }
