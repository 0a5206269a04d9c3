"""Distributed training, calibration and threshold selection for the secret detection network.

Findings are hash-partitioned into shards of bounded size. In each period, every shard trains a replica of the
network on its next slice of examples, and the replicas are combined by federated averaging (McMahan et al. 2017).
Only weights and aggregates are collected to the driver.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    exp,
    floor,
    length,
    lit,
    pmod,
    posexplode,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from offblock.llm.secret_examples import generate_synthetic_findings
from offblock.llm.secret_network import BATCH_SIZE, CharacterNetwork, run_adam_period
from offblock.llm.secret_rules import SHAPES, Candidate
from offblock.plans.ordering import with_running_totals
from offblock.plans.shipping import ship_library
from offblock.plans.workspace import snapshot

FINDING = pa.struct(
    [*((name, pa.string()) for name in Candidate._fields), ("is_secret", pa.bool_())]
)

_EXAMPLE = pa.struct([*FINDING, ("shard", pa.int64())])
_FINDINGS_PER_SHARD = 40_000
_CHARACTERS_PER_SHARD = 8_000_000
_PERIODS = 10
_EVEN_ODDS = 0.5


def build_sharded_examples(findings: DataFrame, n_generated: int) -> DataFrame:
    """Deduplicate and shard findings, add about ``n_generated`` synthetic ones per shard and flag 25% ``held_out``."""
    ship_library(findings.sparkSession)
    valid_df = snapshot(
        findings.select(*FINDING.names).dropna().where(col("value") != "").distinct()
    )
    n_findings, n_characters = valid_df.agg(
        count("*"), F.sum(length(concat("before", "value", "after")))
    ).first()
    n_shards = math.ceil(
        max(
            1,
            n_findings / _FINDINGS_PER_SHARD,
            (n_characters or 0) / _CHARACTERS_PER_SHARD,
        )
    )
    valid_df = valid_df.withColumn("shard", _hash_bucket("shard", n_shards))

    def generate_examples(shards: pa.Table, contexts: pa.Table) -> pa.Table:
        shard = shards["shard"][0].as_py()
        synthetic = generate_synthetic_findings(
            n_generated, sorted(contexts["before"].to_pylist()), seed=shard
        )
        rows = pa.array(
            [(*candidate, is_secret, shard) for candidate, is_secret in synthetic],
            _EXAMPLE,
        )
        return pa.table(pa.RecordBatch.from_struct_array(rows))

    shards = findings.sparkSession.range(n_shards).toDF("shard").groupBy("shard")
    contexts = (
        valid_df.where(~col("is_secret")).select("shard", "before").groupBy("shard")
    )
    examples_df = valid_df.unionByName(
        shards.cogroup(contexts).applyInArrow(
            generate_examples, from_arrow_type(_EXAMPLE)
        )
    )
    return snapshot(
        examples_df.withColumn("held_out", _hash_bucket("held out", 4) == 0)
    )


def fit_network(examples: DataFrame, steps: int) -> CharacterNetwork:
    """Train on the sharded ``examples`` for ``steps`` steps per shard, or more if needed to use every example."""
    min_steps = math.ceil(steps / _PERIODS)
    n_examples, n_shards = examples.agg(count("*"), count_distinct("shard")).first()
    network = CharacterNetwork.untrained(np.random.default_rng(0))
    if not n_examples:
        return network
    n_slices = min(
        math.ceil(n_examples / (n_shards * max(min_steps, 1) * BATCH_SIZE)), _PERIODS
    )

    def run_period(state: np.ndarray, period: int) -> np.ndarray:
        def train_shard(rows: pa.Table) -> pa.Table:
            rows = rows.sort_by([(name, "ascending") for name in FINDING.names])
            labels = rows["is_secret"].to_numpy()
            new_state = run_adam_period(
                network,
                state,
                _rows_to_candidates(rows),
                labels,
                min_steps,
                period,
                _PERIODS,
            )
            return pa.table({"n": [len(rows)], "state": [new_state.ravel()]})

        slice_df = examples.where(
            _hash_bucket("slice", n_slices) == period % n_slices
        ).repartition(n_shards, "shard")
        replicas_df = slice_df.groupBy("shard").applyInArrow(
            train_shard, "n long, state array<float>"
        )
        mean = (
            (F.sum(col("col").cast("double") * col("n")) / F.sum("n"))
            .cast("float")
            .alias("mean")
        )
        averaged = (
            replicas_df.select("n", posexplode("state"))
            .groupBy("pos")
            .agg(mean)
            .toArrow()
            .sort_by("pos")
        )
        return averaged["mean"].to_numpy().reshape(state.shape)

    state = np.pad(network.weights()[None], [(0, 2), (0, 0)])
    for period in range(_PERIODS):
        state = run_period(state, period)
    return network.with_weights(state[0])


def score_examples(network: CharacterNetwork, examples: DataFrame) -> DataFrame:
    """Score each example and return a snapshot with columns ``shape``, ``is_secret`` and ``logit``."""

    @arrow_udf("double")
    def predict_logits(*fields: pa.Array) -> pa.Array:
        return pa.array(
            network.logits(
                _rows_to_candidates(pa.table(list(fields), list(Candidate._fields)))
            )
        )

    return snapshot(
        examples.select(
            "shape", "is_secret", predict_logits(*Candidate._fields).alias("logit")
        )
    )


def fit_platt_scaling(scored: DataFrame) -> np.ndarray:
    """Fit the calibration slope and intercept by minimising log loss with Newton's method.

    Label smoothing keeps the coefficients finite when the classes are perfectly separable.
    """
    is_secret = col("is_secret")
    logit = col("logit")
    n_positive, n_negative = scored.agg(
        count_if(is_secret), count_if(~is_secret)
    ).first()
    target = when(is_secret, (n_positive + 1) / (n_positive + 2)).otherwise(
        1 / (n_negative + 2)
    )
    coefficients = np.zeros(2)
    for _ in range(30):
        probability = _calibrated_probability(coefficients)
        error = probability - target
        variance = probability * (1 - probability)
        terms = (
            error * logit,
            error,
            variance * logit * logit,
            variance * logit,
            variance,
        )
        *gradient, hess_slope, hess_cross, hess_intercept = (
            total or 0.0 for total in scored.agg(*map(F.sum, terms)).first()
        )
        step = np.linalg.solve(
            np.array([[hess_slope, hess_cross], [hess_cross, hess_intercept]])
            + 1e-6 * np.eye(2),
            gradient,
        )
        coefficients -= step
        if np.abs(step).max() < 1e-8:
            break
    return coefficients


def compute_shape_thresholds(
    scored: DataFrame, calibration: np.ndarray, recall: float
) -> dict[str, float]:
    """Return each shape's decision threshold: the exact quantile that achieves ``recall``, capped at 0.5."""
    probability = _calibrated_probability(calibration).alias("probability")
    counts_df = snapshot(
        scored.where("is_secret").groupBy("shape", probability).count()
    )
    ranked_df = with_running_totals(counts_df, ["shape"], ["probability"], col("count"))
    recalled_df = ranked_df.where(
        col("preceding") + col("count") > floor((col("total") - 1) * (1 - recall))
    )
    cutoffs = dict(recalled_df.groupBy("shape").agg(F.min("probability")).collect())
    return {
        shape: min(_EVEN_ODDS, cutoffs.get(shape, _EVEN_ODDS)) for shape, _ in SHAPES
    }


def _hash_bucket(salt: str, n_buckets: int) -> Column:
    return pmod(xxhash64(lit(salt), *Candidate._fields), lit(n_buckets))


def _calibrated_probability(calibration: np.ndarray) -> Column:
    slope, intercept = calibration.tolist()
    return 1 / (1 + exp(-(col("logit") * slope + intercept)))


def _rows_to_candidates(rows: pa.Table) -> list[Candidate]:
    return list(map(Candidate, *(rows[name].to_pylist() for name in Candidate._fields)))
