"""Test operators on hand-built rows, using brute-force references where no exact SQL equivalent exists."""

import math

import numpy as np
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from pyspark.sql.types import DoubleType, ShortType

from offblock.operators import histograms, profiling
from offblock.operators.breakdowns import compute_count_bands
from offblock.operators.cleaning import (
    filter_for_analysis,
    cast_columns,
    filter_for_training,
)
from offblock.operators.derived import build_analysis_table
from offblock.operators.indicators import IndicatorEncoder
from offblock.operators.planes import with_planes
from offblock.operators.rank_tests import kruskal_wallis
from offblock.operators.routes import impute_distance
from offblock.operators.splitting import with_split
from offblock.queries import features, quality
from offblock.sources.tables import read_table, create_small_table
from tests.builders import flight, make_dataframe, make_plane
from tests.comparison import assert_same_rows, connect_duckdb


def test_delay_bounds_are_exclusive_for_training_and_inclusive_for_analysis(spark):
    flights = make_dataframe(
        spark,
        "flights",
        [flight(n, arrdelay=d) for n, d in enumerate([-121, -120, 0, 300, 301, None])],
    )
    assert [row.arrdelay for row in filter_for_training(flights).collect()] == [0]
    assert [row.arrdelay for row in filter_for_analysis(flights).collect()] == [
        -120,
        0,
        300,
    ]


def test_invalid_casts_return_null(spark):
    raw_values = ["12", "1345.0", "-2.9", "NA", "1.2.3", "40000", None]
    df = create_small_table(
        spark, zip(raw_values, raw_values), "short string, wide string"
    )
    short, wide = zip(
        *cast_columns(df, {"short": ShortType(), "wide": DoubleType()}).collect()
    )
    assert short == (12, 1345, -2, None, None, None, None)
    assert wide == (12, 1345, -2.9, None, None, 40_000, None)


def test_with_planes_joins_every_usable_matching_plane(spark):
    planes = [
        make_plane(1),
        make_plane(2, tailnum="T1", planeyear="None"),
        make_plane(3, manufacturer=None),
    ]
    flights = [
        flight(1),
        flight(2, tailnum="T3"),
        flight(3, tailnum="t1"),
        flight(4, tailnum=None),
    ]
    joined_df = with_planes(
        make_dataframe(spark, "flights", flights),
        make_dataframe(spark, "planes", planes),
    )
    assert set(joined_df.select("flight_id", "plane_id", "plane_age").collect()) == {
        (1, 1, 20),
        (1, 2, None),
    }


def test_imputes_distance_from_route_then_reverse_route(spark):
    legs = [
        ("A", "B", 500),
        ("A", "B", 510),
        ("A", "B", None),
        ("B", "A", None),
        ("C", "D", None),
        (None, "B", None),
    ]
    flights = [
        flight(n, origin=origin, dest=dest, distance=miles)
        for n, (origin, dest, miles) in enumerate(legs)
    ]
    imputed_df = impute_distance(make_dataframe(spark, "flights", flights)).select(
        "flight_id", "distance", "distance_source"
    )
    assert sorted(imputed_df.collect()) == [
        (0, 500, "own"),
        (1, 510, "own"),
        (2, 500, "route"),
        (3, 500, "reverse"),
    ]


def test_overnight_delay_and_duration_are_negative_only_without_wrapping(spark):
    overnight = flight(1, crsdeptime=2355, deptime=5, crsarrtime=430)
    flights = make_dataframe(spark, "flights", [overnight, flight(2, dest="CCC")])
    for wrap, expected in ((True, (10, 275, 1)), (False, (-1430, -1165, 0))):
        analysis_df = build_analysis_table(
            flights, excluded_routes=[("AAA", "CCC")], wrap=wrap
        )
        assert analysis_df.select(
            "departure_delay", "flight_duration", "is_medium_haul"
        ).collect() == [expected]


def test_nan_counts_as_missing_but_placeholders_do_not(spark):
    values = [(math.nan, ""), (None, "UNKNOWN"), (1.0, None), (2.0, "0")]
    profile = profiling.missing_profile(
        create_small_table(spark, values, "number double, text string"),
        ["number", "text"],
    )
    assert dict(profile.select("column_name", "pct_missing").collect()) == {
        "number": 50,
        "text": 25,
    }


def test_drops_empty_and_constant_columns_for_year(spark, sample_dir):
    columns = set(quality.informative_flights(spark, sample_dir, 2021).columns)
    assert columns.isdisjoint(
        {"year", "cancelled", "tailnum", "taxiout", "cancellationcode"}
    )
    assert columns >= {"flight_id", "month", "origin", "arrdelay"}


def test_count_bands_are_inclusive_and_sorted(spark):
    flights = [
        flight(n, month=1 if n < 3 else 2, dayofweek=min(n, 2) + 1) for n in range(10)
    ]
    bands = compute_count_bands(
        make_dataframe(spark, "flights", flights), ["month", "dayofweek"]
    )
    assert bands.select("dimension", "level", "outside_band").collect() == [
        ("dayofweek", 1, False),
        ("dayofweek", 2, False),
        ("dayofweek", 3, True),
        ("month", 1, False),
        ("month", 2, False),
    ]


@settings(max_examples=6, deadline=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.integers(-5, 5) | st.integers(-(2**31), 2**31 - 1), min_size=1),
        min_size=8,
        max_size=20,
    )
)
@example([[1, 2, 4, 9], [7], [2_000_000_000, 2_000_000_001, 2_000_000_002]])
def test_histogram_statistics_match_row_level_statistics(spark, groups):
    df = create_small_table(
        spark,
        [(key, value) for key, values in enumerate(groups) for value in values],
        "key int, x int",
    )
    counts = histograms.with_cumulative_counts(
        histograms.build_histogram(df, ["key"], "x"), ["key"], bounded=True
    )
    summaries = (
        histograms.summarize_histogram(counts, ["key"])
        .orderBy("key")
        .drop("key")
        .collect()
    )
    for summary, values in zip(summaries, groups, strict=True):
        stddev = np.std(values, ddof=1) if len(values) > 1 else None
        expected = [
            len(values),
            np.mean(values),
            stddev,
            *np.quantile(values, [0, 0.25, 0.5, 0.75, 1]),
        ]
        assert list(summary) == [
            None if value is None else pytest.approx(value, rel=1e-12)
            for value in expected
        ]


def test_kruskal_wallis_corrects_for_ties_and_returns_null_when_undefined(spark):
    values = [1, 1, 1, 2, 2, 2, 2, 2]
    factors = {
        "three": "aaabbbcc",
        "one": "aaaaaaaa",
        "flat": [None, None, None, *"aabbb"],
        "blank": [None] * 8,
    }
    schema = ", ".join(["x int", *(f"{name} string" for name in factors)])
    results = kruskal_wallis(
        create_small_table(spark, zip(values, *factors.values()), schema),
        list(factors),
        "x",
    )
    assert {row.factor: row[1:] for row in results.collect()} == {
        "three": (8, 3, pytest.approx(7.0), pytest.approx(math.exp(-3.5))),
        "one": (8, 1, None, None),
        "flat": (5, 2, None, None),
        "blank": (0, 0, None, None),
    }


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_approx_distinct_counts_are_close_to_exact_counts(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    estimates = quality.approx_category_counts(spark, data_dir).collect()
    with connect_duckdb(data_dir) as connection:
        flights = connection.sql(
            "SELECT *, origin || ' - ' || dest AS route FROM flights"
        )
        exact_counts = {
            (year, name): counts
            for name in ("uniquecarrier", "origin", "dest", "tailnum", "route")
            for year, *counts in flights.aggregate(
                f"year, count({name}), count(DISTINCT {name})"
            ).fetchall()
        }
    assert len(estimates) == len(exact_counts)
    for row in estimates:
        n_values, n_distinct = exact_counts[row.year, row.category]
        assert row.n_values == n_values
        assert row.n_distinct == pytest.approx(n_distinct, rel=0.03)


def test_one_hot_vectors_match_slot_columns(spark, awkward_dir):
    for row in features.one_hot_encode(spark, awkward_dir, with_vectors=True).collect():
        expected = np.zeros(row.vector_size)
        expected[
            [
                slot
                for slot in (row.uniquecarrier_slot, row.origin_slot, row.dest_slot)
                if slot is not None
            ]
        ] = 1
        assert row.indicators.toArray().tolist() == expected.tolist()


def test_indicator_encoder_handles_single_label_and_all_null_columns(spark):
    schema = "single string, blank string"
    encoder = IndicatorEncoder.fit(
        create_small_table(spark, [("a", None)], schema), ["single", "blank"]
    )
    encoded_df = encoder.transform(
        create_small_table(spark, [("a", "new"), ("new", None)], schema)
    ).orderBy("single")
    assert [row.indicators.toArray().tolist() for row in encoded_df.collect()] == [
        [1],
        [0],
    ]


def test_split_and_folds_have_expected_proportions(spark, sample_dir):
    assignments = features.train_test_split(spark, sample_dir).toPandas()
    train = assignments[assignments.split == "train"]
    assert assignments.fold.isna().equals(assignments.split == "test")
    assert len(train) / len(assignments) == pytest.approx(
        0.8, abs=2 / math.sqrt(len(assignments))
    )
    fold_fractions = train.fold.value_counts(normalize=True).to_dict()
    assert fold_fractions == pytest.approx(
        dict.fromkeys(range(5), 0.2), abs=2 / math.sqrt(len(train))
    )


def test_split_depends_only_on_seed_and_flight_id(spark, sample_dir):
    def assign_splits(df, **options):
        return with_split(df, **options).select("flight_id", "split", "fold")

    flights = read_table(spark, sample_dir, "flights")
    assert_same_rows(
        assign_splits(flights.repartition(5).withColumn("arrdelay", lit(0))),
        assign_splits(flights),
    )
    assert (
        not assign_splits(flights, seed=1).exceptAll(assign_splits(flights)).isEmpty()
    )
