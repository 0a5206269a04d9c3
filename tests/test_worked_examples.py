"""Tests that check queries on small synthetic datasets against hand-computed results."""

import math

import pytest

from offblock.queries import exploration, features, ingestion, quality
from tests.builders import flight, make_plane, report, write_tables

LABEL_MAPS = [
    {"category": category, "label": label, "label_index": index}
    for index, (category, label) in enumerate(
        [("origin", "AAA"), ("uniquecarrier", "C1"), ("planemodel", "M1")]
    )
]


@pytest.fixture
def run(spark, tmp_path):
    return lambda query, **tables: query(
        spark, write_tables(tmp_path, **tables)
    ).collect()


def make_upload_tables(header, *lines):
    return {
        "upload_files": [{"file_id": 1, "file_path": "in.csv", "header_line": header}],
        "upload_lines": [
            {"line_id": n, "file_id": 1, "line_text": text}
            for n, text in enumerate(lines)
        ],
    }


def test_feature_drift_is_zero_for_baseline_data_and_detects_shift(run):
    records = [
        {"depdelay": 0},
        {"depdelay": 10},
        {"depdelay": 20},
        {"depdelay": 500, "arrdelay": 490},
    ]
    baseline = [
        report(n, n, "final", dataset="same", **record)
        for n, record in enumerate(records)
    ]
    superseded = [
        report(8, 0, "takeoff", 1, dataset="same", depdelay=99),
        report(9, 1, "final", -1, dataset="same"),
    ]
    shifted = [
        report(10 + n, n, "final", dataset="moved", depdelay=delay)
        for n, delay in enumerate([5, 25, 45])
    ]
    rows = run(
        features.feature_drift,
        flights=[flight(n, **record) for n, record in enumerate(records)],
        flight_reports=[*baseline, baseline[0], *superseded, *shifted],
        planes=[make_plane(1)],
    )
    drift = {row.dataset: row[2:] for row in rows if row.column_name == "depdelay"}
    assert drift == {"same": (3, 10, 10, 0, 1), "moved": (3, 25, 10, 1.5, 2)}


def test_feature_correlations_compute_pearson_and_spearman_with_ties(run):
    delay_pairs = [(1, 1), (2, 2), (2, 3), (7, 4), (None, 9)]
    flights = [
        flight(n, depdelay=dep_delay, arrdelay=arr_delay)
        for n, (dep_delay, arr_delay) in enumerate(delay_pairs)
    ]
    rows = run(features.feature_correlations, flights=flights, planes=[make_plane(1)])
    [non_null_row] = [
        row for row in rows if row.pearson is not None or row.spearman is not None
    ]
    assert len(rows) == 66 and non_null_row[:3] == ("depdelay", "arrdelay", 4)
    assert non_null_row[3:] == pytest.approx(
        (9 / math.sqrt(22 * 5), 4.5 / math.sqrt(4.5 * 5))
    )


def test_legacy_scoring_table_features(run):
    complete_report = report(1, 1, "final", deptime=1345, crsdeptime=1345, distance=100)
    incomplete_reports = [
        report(2, 2, "final", deptime=1343, crsdeptime=1344, distance=150, taxiout=None)
    ]
    incomplete_reports += [
        report(3, 3, "final", deptime=1341, crsdeptime=1343, distance=200, month=None)
    ]
    tables = {
        "flight_reports": [complete_report, *incomplete_reports],
        "planes": [make_plane(1)],
        "label_maps": LABEL_MAPS,
    }
    [row] = run(features.legacy_scoring_table, **tables)
    assert row[3:] == pytest.approx(
        (6, 15, 4, 0, 20, 2, 58 / 2, 58.45 / 1.01, 1200, 1, 120, 10, 100 / 50, 15, 8)
    )


def test_box_stats(run):
    delays = [-50, 1, 2, 3, 4, 5, 11, 12, 301]
    rows = run(
        exploration.delay_box_stats,
        flights=[flight(n, arrdelay=delay) for n, delay in enumerate(delays)],
    )
    expected_stats = 8, 1.75, 3.5, 6.5, 1, 12, 1, 0
    assert sorted(rows) == [
        ("dayofweek", 4, *expected_stats),
        ("month", 6, *expected_stats),
    ]


def test_density_curve(run):
    rows = run(
        exploration.delay_density_curve,
        flights=[flight(1, arrdelay=0), flight(2, arrdelay=400)],
    )
    bandwidth = 400 / math.sqrt(2) * 2**-0.2
    kernel_sum = math.exp(-2) + math.exp(-((2 + 400 / bandwidth) ** 2) / 2)
    assert sorted(row[:2] for row in rows) == [("raw", point) for point in range(100)]
    assert min(rows)[2:] == pytest.approx(
        (-2 * bandwidth, kernel_sum / 2 / bandwidth / math.sqrt(2 * math.pi), bandwidth)
    )
    assert max(rows).x == pytest.approx(400 + 2 * bandwidth)


def test_csv_schema_inference(run):
    rows = run(
        ingestion.infer_csv_schema,
        **make_upload_tables("A, b,c,d,e", "1,1234567890,1.5,x", "NA,-2,+3,4", "")
    )
    assert sorted(row[1:] for row in rows) == [
        (1, "A", 1, "int", "string"),
        (2, "b", 2, "bigint", "bigint"),
        (3, "c", 2, "double", "double"),
        (4, "d", 2, "string", "string"),
        (5, "e", 0, "string", "string"),
    ]


def test_cast_failures(run):
    header = "DepTime,Distance"
    rows = run(
        ingestion.csv_cast_failures,
        **make_upload_tables(header, "1345.0,NA", "n/a", "12:45, 7", header)
    )
    assert sorted(row[1:] for row in rows) == [
        ("deptime", 3, 0, 1, 2, "n/a"),
        ("distance", 3, 2, 1, 0, None),
    ]


def test_training_row_funnel_counts_rows_per_stage(run):
    cases = [
        {},
        {"tailnum": "T9"},
        {"tailnum": "T2"},
        {"arrdelay": None},
        {"arrdelay": 300},
        {"diverted": 1},
    ]
    flights = [
        flight(n, **overrides) for n, overrides in enumerate([*cases, {"origin": None}])
    ]
    rows = run(
        quality.training_row_funnel,
        flights=flights,
        planes=[make_plane(1), make_plane(2), make_plane(3, tailnum="T2")],
    )
    assert rows == [(2023, 7, 6, 7, 6, 5, 4, 3)]


def test_scoring_row_losses_report_first_drop_reason(run):
    overrides_by_reason = {
        "no_clock": {"deptime": None, "tailnum": "T9"},
        "unknown_plane": {"tailnum": "T9", "origin": "NEW"},
        "unseen_carrier": {"uniquecarrier": None, "tailnum": "T2"},
        "unseen_model": {"tailnum": "T2", "origin": "NEW"},
        "unseen_origin": {"origin": "aaa", "arrdelay": None},
        "no_label": {"arrdelay": None, "month": None},
        "label_out_of_range": {"arrdelay": -120, "month": None},
        "null_feature": {"month": None},
    }
    reports = [
        report(n, n, "final", **overrides)
        for n, overrides in enumerate([*overrides_by_reason.values(), {}, {}])
    ]
    planes = [make_plane(1), make_plane(2, planemodel="M2")]
    rows = run(
        quality.scoring_row_losses,
        flight_reports=reports,
        planes=planes,
        label_maps=LABEL_MAPS,
    )
    assert {row.outcome: row[2:] for row in rows} == dict.fromkeys(
        overrides_by_reason, (1, 10)
    ) | {"scored": (2, 20)}
