"""Tests for every model-fitting query, using production settings and synthetic data with a known solution.

Every valid flight has ``arrdelay = depdelay - 5``. Invalid flights violate this relationship, so including
any of them in training would bias the model.
"""

import json

import pytest

from offblock.models.delay_model import DelayModel
from offblock.queries import scoring, streams, training
from tests.builders import to_csv_text, flight, make_plane, report, write_tables

DELAYS = (-10, 5, 25, 65)
N_DEFAULT_RECORDS = 240

# The default flights, plus one with a missing feature and one that joins to two rows in the planes table.
N_MODEL_ROWS = N_DEFAULT_RECORDS + 1 + 2

APPROX_ZERO = pytest.approx(0, abs=1e-6)


def make_delayed_flight(depdelay, **overrides):
    return {"depdelay": depdelay, "arrdelay": depdelay - 5, **overrides}


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    planes = [
        make_plane(1),
        make_plane(2),
        make_plane(3, tailnum="T2"),
        make_plane(4, manufacturer=None),
    ]
    invalid_cases = [
        {"cancelled": 1},
        {"diverted": None},
        {"origin": None},
        {"tailnum": "T4"},
        {"arrdelay": 300},
    ]
    flights = [
        *(
            flight(
                n,
                **make_delayed_flight(
                    DELAYS[n % 4], year=2022 + n // 120, month=1 + n % 3
                )
            )
            for n in range(N_DEFAULT_RECORDS)
        ),
        flight(300, **make_delayed_flight(25, taxiout=None, year=None)),
        flight(301, **make_delayed_flight(65, tailnum="T2", month=None)),
        *(
            flight(400 + n, **({"depdelay": 5, "arrdelay": 200} | overrides))
            for n, overrides in enumerate(invalid_cases * 3)
        ),
    ]
    arrivals = [
        make_delayed_flight(-10),
        make_delayed_flight(25),
        make_delayed_flight(65, tailnum="T2"),
        make_delayed_flight(25, origin="NEW"),
        make_delayed_flight(25, distance=None),
        make_delayed_flight(305),
    ]
    takeoffs = [
        make_delayed_flight(-10),
        make_delayed_flight(65, tailnum="T2"),
        make_delayed_flight(25, tailnum=None),
        make_delayed_flight(25, uniquecarrier="NEW"),
    ]
    reports = [
        *(report(n, n, "final", **record) for n, record in enumerate(arrivals)),
        *(
            report(10 + n, n, "takeoff", dataset="aloft", **row | {"arrdelay": None})
            for n, row in enumerate(takeoffs)
        ),
    ]
    header, *lines = to_csv_text(
        [flight(0, **record) for record in arrivals]
    ).splitlines()
    return write_tables(
        tmp_path_factory.mktemp("known_answer"),
        flights=flights,
        planes=planes,
        flight_reports=[*reports, reports[1], reports[6]],
        upload_files=[
            {"file_id": file_id, "file_path": "in/same.csv", "header_line": header_line}
            for file_id, header_line in enumerate([header, "arrdelay", None])
        ],
        upload_lines=[
            {"line_id": line_id, "file_id": file_id, "line_text": text}
            for line_id, (file_id, text) in enumerate(
                [*((0, line) for line in [*lines, "", header, "cut"]), (1, "7")]
            )
        ],
    )


@pytest.mark.parametrize(
    ("query", "tolerance"),
    [
        pytest.param(training.fit_linear_regression, 0.1, id="linear"),
        pytest.param(training.fit_decision_tree, 1e-6, id="decision_tree"),
        pytest.param(training.fit_gradient_boosting, 1e-6, id="gradient_boosting"),
    ],
)
def test_predictions_match_labels_on_train_and_test_splits(
    spark, data_dir, query, tolerance
):
    pdf = query(spark, data_dir).toPandas()
    assert len(pdf) == N_MODEL_ROWS and set(pdf.split) == {"train", "test"}
    assert pdf.prediction.tolist() == pytest.approx(
        pdf.arrdelay.tolist(), abs=tolerance
    )


def test_forest_predictions_stay_in_range_and_correlate_with_labels(spark, data_dir):
    pdf = training.fit_random_forest(spark, data_dir).toPandas()
    test_pdf = pdf[pdf.split == "test"]
    assert len(pdf) == N_MODEL_ROWS and pdf.prediction.between(-15, 60).all()
    assert test_pdf.prediction.corr(test_pdf.arrdelay) > 0.95


def test_linear_models_recover_true_coefficients(spark, data_dir):
    ridge = dict(training.ridge_coefficients(spark, data_dir).collect())
    assert ridge.pop("depdelay") == pytest.approx(1, abs=0.001)
    assert ridge.pop("intercept") == pytest.approx(-5, abs=0.05)
    assert max(map(abs, ridge.values())) < 0.001

    lasso = training.elastic_net_coefficients(spark, data_dir).where(
        "l1_share = 1 AND coefficient != 0"
    )
    assert {row.term for row in lasso.collect()} == {"depdelay", "intercept"}


@pytest.mark.parametrize(
    ("query", "n_points"),
    [
        pytest.param(training.tune_decision_tree, 6, id="decision_tree"),
        pytest.param(training.tune_gradient_boosting, 6, id="gradient_boosting"),
        pytest.param(training.tune_random_forest, 18, id="random_forest"),
    ],
)
def test_grid_search_selects_evaluates_and_saves_first_model_with_lowest_rmse(
    spark, data_dir, tmp_path, query, n_points
):
    cv_results = query(spark, data_dir, str(tmp_path)).toPandas()
    saved_model = DelayModel.load(spark, str(tmp_path / "model"))
    best = cv_results.sort_values(["cv_rmse", *saved_model.params]).iloc[0]
    assert (
        len(cv_results.drop_duplicates(list(saved_model.params)))
        == len(cv_results)
        == n_points
    )
    assert (
        cv_results.index[cv_results.is_best].tolist()
        == cv_results.test_rmse.dropna().index.tolist()
        == [best.name]
    )
    assert best[list(saved_model.params)].to_dict() == saved_model.params
    assert best.n_rows == N_MODEL_ROWS and best.test_rmse == pytest.approx(
        best.cv_rmse, rel=0.25, abs=1e-6
    )


def test_model_comparison_breaks_ties_by_family_order(spark, data_dir):
    leaderboard = (
        training.compare_model_families(spark, data_dir).toPandas().set_index("family")
    )
    assert leaderboard.index.tolist() == [
        "linear",
        "decision_tree",
        "gradient_boosting",
        "random_forest",
    ]
    assert leaderboard.index[leaderboard.is_best].tolist() == ["decision_tree"]
    assert leaderboard.loc[
        "gradient_boosting", ["test_rmse", "test_mae", "test_r2"]
    ].tolist() == [APPROX_ZERO, APPROX_ZERO, 1]
    assert (leaderboard.test_rmse < leaderboard.baseline_rmse).all() and set(
        leaderboard.n_rows
    ) == {N_MODEL_ROWS}


def test_model_selection_after_grid_search(spark, data_dir):
    linear, tree, gbt, forest = leaderboard = training.train_and_select_model(
        spark, data_dir
    ).collect()
    assert [(row.grid_points, row.is_best) for row in leaderboard] == [
        (9, False),
        (6, True),
        (6, False),
        (18, False),
    ]
    assert (
        gbt.test_rmse == APPROX_ZERO and forest.test_rmse < 0.8 * forest.baseline_rmse
    )
    assert (linear.is_best, tree.is_best, tree.cv_rmse, tree.test_rmse) == (
        False,
        True,
        APPROX_ZERO,
        APPROX_ZERO,
    )
    assert json.loads(linear.best_params)["penalty"] == 0.01
    assert json.loads(tree.best_params) == {"max_depth": 3, "max_bins": 300}


def test_boosting_error_curve_covers_every_iteration(spark, data_dir):
    curve = (
        training.boosting_error_curve(spark, data_dir).drop("baseline_rmse").collect()
    )
    assert curve == [
        (n_trees, N_MODEL_ROWS, APPROX_ZERO, APPROX_ZERO) for n_trees in range(1, 21)
    ]


def test_backtest_covers_each_month_of_latest_year(spark, data_dir):
    monthly_metrics = (
        training.later_year_backtest(spark, data_dir)
        .orderBy("month")
        .drop("baseline_rmse")
        .collect()
    )
    assert monthly_metrics == [
        (2023, month, n, APPROX_ZERO, APPROX_ZERO)
        for month, n in {None: 2, 1: 40, 2: 40, 3: 40}.items()
    ]


def test_only_departure_delay_has_nonzero_importance(spark, data_dir):
    importances = {
        row.feature: row
        for row in training.feature_importances(spark, data_dir).collect()
    }
    depdelay_row = importances.pop("depdelay")
    assert (
        depdelay_row[1:5] == (11, N_MODEL_ROWS, 1, APPROX_ZERO)
        and depdelay_row.shuffled_rmse > 25
    )
    assert len(importances) == 13
    assert {(row.importance, row.shuffled_rmse) for row in importances.values()} == {
        (0, depdelay_row.test_rmse)
    }


def test_score_datasets_returns_expected_predictions(spark, data_dir):
    scored = (
        scoring.score_datasets(spark, data_dir)
        .orderBy("report_id", "plane_id")
        .drop("dataset")
        .collect()
    )
    assert scored == [
        (0, 1, -15, 0, 15),
        (1, 1, 20, 20, 0),
        (1, 1, 20, 20, 0),
        (2, 2, 60, 60, 0),
        (2, 3, 60, 60, 0),
    ]


def test_score_csv_files_returns_status_and_metrics_per_file(spark, data_dir):
    valid, *invalid = (
        scoring.score_csv_files(spark, data_dir)
        .orderBy("file_id")
        .drop("file_id", "file_path")
        .collect()
    )
    assert valid == ("ok", 7, 4, 7.5, pytest.approx(1 - 225 / 3918.75), 3.75, 25, -25)
    assert invalid == [
        (status, 0, 0, *[None] * 5) for status in ("missing_columns", "unreadable")
    ]


def test_batch_and_streaming_takeoff_predictions_match(spark, data_dir):
    batch_df = scoring.predict_at_takeoff(spark, data_dir).select(
        "report_id", "plane_id", "prediction", "scorable"
    )
    stream_output_df = streams.stream_score_takeoffs(spark, data_dir).select(
        "report_id", "plane_id", "prediction"
    )
    scorable = [(10, 1, 0), (11, 2, 60), (11, 3, 60)]
    unscorable = [(12, None, None, False), (13, 1, None, False)]
    assert sorted(batch_df.collect()) == [
        *((*row, True) for row in scorable),
        *unscorable,
    ]
    assert sorted(stream_output_df.collect()) == scorable


def test_workflow_reports_metrics_for_every_dataset(spark, data_dir):
    metrics = scoring.prepare_train_score(spark, data_dir).select(
        "dataset", "family", "n_rows", "n_scored", "mae"
    )
    assert sorted(metrics.collect()) == [
        ("aloft", "decision_tree", 5, 0, None),
        ("march", "decision_tree", 7, 5, 3),
    ]
