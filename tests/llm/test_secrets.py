"""Tests for secret scanning. All credentials in this file are fake."""

import random
import re
import string

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from offblock.llm.secret_examples import generate_synthetic_findings
from offblock.llm.secret_network import CharacterNetwork
from offblock.llm.secret_rules import Candidate, find_rule_spans
from offblock.llm.secret_scan import SecretModel, label_by_rules, train_secret_model
from tests.llm.corpora import (
    make_edge_case_texts,
    collect_by_doc_id,
    make_documents_df,
    generate_text,
)

FRAGMENTS = [
    "PassWord",
    "api_key",
    "toKen",
    "secret",
    "=",
    ": ",
    '"',
    " ",
    "é",
    "AKIA",
    "Z9" * 4,
    "0af" * 4,
    "x.y",
]


def find_spans_naive(text: str) -> list[tuple]:
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    spans = [
        ("assign", *match.span())
        for match in re.finditer(assignment_pattern, text, re.I | re.A)
        if len(match[2]) >= 6
    ]
    spans += [
        ("access", *match.span())
        for match in re.finditer("AKIA[A-Z0-9]+", text)
        if len(match[0]) >= 20
    ]
    spans += [
        ("hex", *match.span())
        for match in re.finditer("[0-9a-f]+", text)
        if len(match[0]) >= 24
    ]
    return sorted(spans, key=lambda span: span[1])


def make_fake_key(seed: int, length: int) -> str:
    return "".join(
        random.Random(seed).choices(string.ascii_letters + string.digits, k=length)
    )


@pytest.fixture(scope="module")
def model(spark):
    long_words = [
        generate_text(n, 5, ["ba", "ko", "mi", "tu"]).replace(" ", "")
        for n in range(100)
    ]
    texts = {
        n: f'{generate_text(n, 8)} token = "{make_fake_key(n, 30)}" {word}'
        for n, word in enumerate(long_words)
    }
    findings = label_by_rules(make_documents_df(spark, texts))
    assert dict(findings.groupBy("is_secret").count().collect()) == {
        True: 200,
        False: 100,
    }
    edge_case_findings = spark.createDataFrame(
        [(None, None, None, None, None), ("token", "", "", "", True)], findings.schema
    )
    return train_secret_model(findings.union(edge_case_findings))


@given(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join))
def test_rule_spans_match_naive_regex_search(text):
    assert [
        span[:3] for span in find_rule_spans(pa.array([text]))[0]
    ] == find_spans_naive(text)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    layers = CharacterNetwork.untrained(rng).layers
    network = CharacterNetwork(
        layers._make(layer.astype(np.float64) for layer in layers)
    )
    examples = [
        Candidate("value", "pwd=", "x7Kq", " a"),
        Candidate("token", "", "aaaaaaaaé", ""),
    ]
    labels = np.array([1, 0])

    def compute_loss() -> float:
        return np.logaddexp(0, (1 - 2 * labels) * network.logits(examples)).mean()

    for layer, gradient in zip(network.layers, network.gradients(examples, labels)):
        perturbation = 1e-8 * rng.normal(size=layer.shape)
        base_loss = compute_loss()
        layer += perturbation
        assert compute_loss() - base_loss == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-3
        )
        layer -= perturbation


def test_recall_precision_and_calibration_on_unseen_findings(model):
    examples, labels = zip(
        *generate_synthetic_findings(
            4_000, [generate_text(500 + n, 4) for n in range(50)], seed=1
        )
    )
    labels = np.array(labels)
    probabilities = model.probabilities(examples)
    predictions = probabilities >= [
        model.thresholds[example.shape] for example in examples
    ]
    assert predictions[labels].mean() > 0.97
    assert labels[predictions].mean() > 0.97
    assert probabilities.mean() == pytest.approx(labels.mean(), abs=0.01)


def test_long_candidate_is_not_truncated(model):
    filler = "long_name_" * 50_000
    values = [filler, filler + make_fake_key(0, 8_000)]
    prob_without_key, prob_with_key = model.probabilities(
        [Candidate("token", "", value, "") for value in values]
    )
    assert prob_without_key < 0.5 < prob_with_key


def test_model_detects_secrets_missed_by_rules_and_ignores_prose(spark, model):
    key = f"ghp_{make_fake_key(1_000, 36)}"
    password = make_fake_key(1_001, 14)
    injected_texts = {
        500: f"{generate_text(1, 30_000)} 🙂 {key} {generate_text(2, 5)}",
        501: f"PWD={password}\nsecret: abcdef",
        502: "internationalisation of src/main/resources/messages, colour = turquoise, on 2024-05-17",
    }
    texts = make_edge_case_texts() | injected_texts | {None: "no id"}
    actual = {
        doc_id: [
            (span["kind"], texts[doc_id][span["start"] : span["end"]])
            for span in row["spans"]
        ]
        for doc_id, row in collect_by_doc_id(
            model.scan(make_documents_df(spark, texts))
        ).items()
    }
    expected = {
        500: [("model", key)],
        501: [("model", password), ("assign", "secret: abcdef")],
    }
    expected |= {
        doc_id: [("hex", text)]
        for doc_id, text in texts.items()
        if set(text or "") == {"a"}
    }
    assert actual == dict.fromkeys(texts, []) | expected


def test_reloaded_model_finds_same_spans(spark, model, tmp_path):
    model.save(spark, str(tmp_path / "model"))
    texts = pa.array(
        [f"Authorization: Bearer {make_fake_key(seed, 40)}" for seed in range(20)]
    )
    assert any(model.spans(texts))
    assert SecretModel.load(spark, str(tmp_path / "model")).spans(texts) == model.spans(
        texts
    )


def test_redaction_replaces_only_secrets(spark, model):
    digest = "0af1" * 8
    long_text = generate_text(3, 30_000)
    expected = {
        None: None,
        "": "",
        "nothing here": "nothing here",
        f"é token={digest} é": "é # é",
        f"{digest} or {digest}": "# or #",
        f"Authorization: Bearer {make_fake_key(1, 40)}": "Authorization: Bearer #",
        f"{long_text} passwd: letmein99": f"{long_text} #",
    }
    docs = make_documents_df(spark, enumerate(expected))
    redacted = model.redact(docs, marker="#")
    assert redacted.columns == docs.columns
    assert {
        doc_id: row["text"] for doc_id, row in collect_by_doc_id(redacted).items()
    } == dict(enumerate(expected.values()))
    assert model.redact(docs.limit(0)).isEmpty()
