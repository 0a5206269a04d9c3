"""Tests for training the secret detection model on all findings. All credentials in this file are fake."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    format_string,
    lit,
    md5,
    repeat,
    when,
)

from offblock.llm import arrays, secret_training
from offblock.llm.secret_network import CharacterNetwork, run_adam_period
from offblock.llm.secret_rules import Candidate
from offblock.llm.secret_scan import train_secret_model


def make_synthetic_findings(spark, count, repeats=1):
    is_secret = col("id") % 2 == 0
    value = when(is_secret, md5(col("id").cast("string"))).otherwise(
        format_string("chapter_number_%d", "id")
    )
    columns = lit("token"), lit("see "), repeat(value, repeats), lit(""), is_secret
    return spark.range(count).select(*columns).toDF(*secret_training.FINDING.names)


def test_single_long_finding_among_thousands_affects_training(spark, monkeypatch):
    monkeypatch.setattr(secret_training, "_FINDINGS_PER_SHARD", 2_000)
    findings = make_synthetic_findings(spark, 5_000)
    extended_findings = findings.union(make_synthetic_findings(spark, 1, repeats=300))
    examples = secret_training.build_sharded_examples(extended_findings, n_generated=0)
    assert examples.agg(F.count("*"), count_distinct("shard")).first() == (5_001, 3)

    candidates = [
        Candidate("token", "see ", value, "")
        for value in ("9f3ab07c" * 4, "chapter_number_77777")
    ]
    base_model, extended_model = (
        train_secret_model(df, n_generated=0, steps=50)
        for df in (findings, extended_findings)
    )
    assert base_model.calibration != pytest.approx(extended_model.calibration, rel=1e-7)
    assert extended_model.probabilities(candidates).round().tolist() == [1, 0]


def test_adam_period_uses_all_examples_regardless_of_step_count(monkeypatch):
    network = CharacterNetwork.untrained(np.random.default_rng(0))
    seen = set()
    monkeypatch.setattr(
        CharacterNetwork,
        "gradients",
        lambda self, batch, _: seen.update(batch) or self.layers,
    )
    examples = [Candidate("token", "", str(n), "") for n in range(1_000)]
    run_adam_period(
        network,
        np.ones((3, network.weights().size), np.float32),
        examples,
        np.zeros(1_000),
        1,
        0,
        1,
    )
    assert seen == set(examples)


def test_calibration_and_thresholds_use_all_held_out_rows(spark, nothing_is_small):
    labels = np.arange(9_000) % 2 == 0
    logits = np.random.default_rng(0).normal(2.0 * labels)
    rows = [("token", *row) for row in zip(labels.tolist(), logits.tolist())]
    scored = spark.createDataFrame(
        rows, "shape string, is_secret boolean, logit double"
    ).localCheckpoint()
    calibration = secret_training.fit_platt_scaling(scored)
    probabilities = arrays.sigmoid(np.polyval(calibration, logits))
    residuals = probabilities - np.where(labels, 4_501 / 4_502, 1 / 4_502)
    assert [residuals.sum(), residuals @ logits] == pytest.approx([0, 0], abs=1e-4)
    expected = {
        "value": 0.5,
        "token": np.quantile(probabilities[labels], 0.02, method="lower"),
    }
    assert secret_training.compute_shape_thresholds(
        scored, calibration, 0.98
    ) == pytest.approx(expected)
