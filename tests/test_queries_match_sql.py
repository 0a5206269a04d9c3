"""Test every query that has an exact result against its DuckDB reference SQL."""

import pytest

from offblock.queries import (
    exploration,
    exploration_sql,
    features,
    features_sql,
    ingestion,
    ingestion_sql,
    quality,
    quality_sql,
    scoring,
    scoring_sql,
    streams,
    streams_sql,
)
from tests.comparison import assert_matches_sql

QUERY_SQL_PAIRS = {
    name: (query, getattr(sql_module, name.upper()))
    for module, sql_module in (
        (ingestion, ingestion_sql),
        (quality, quality_sql),
        (features, features_sql),
        (exploration, exploration_sql),
        (scoring, scoring_sql),
        (streams, streams_sql),
    )
    for name, query in vars(module).items()
    if callable(query)
    and query.__module__ == module.__name__
    and hasattr(sql_module, name.upper())
}


def check(spark, name, data_dir):
    query, sql = QUERY_SQL_PAIRS[name]
    assert_matches_sql(query(spark, data_dir), sql, data_dir)


@pytest.mark.parametrize("name", QUERY_SQL_PAIRS)
def test_matches_sql_on_sample_tables(spark, sample_dir, name):
    check(spark, name, sample_dir)


@pytest.mark.parametrize("name", QUERY_SQL_PAIRS)
def test_matches_sql_on_edge_cases_in_non_default_time_zone(
    spark, awkward_dir, configure, name
):
    configure({"spark.sql.session.timeZone": "America/Los_Angeles"})
    check(spark, name, awkward_dir)


@pytest.mark.parametrize(
    "name",
    [
        "upsert_flight_reports",
        "preview_flights",
        "approx_describe_columns",
        "zero_fill_report",
        "one_hot_encode",
        "build_category_dictionaries",
        "prepare_training_table",
        "exploration_report",
        "baseline_error_metrics",
        "feature_correlations",
        "stream_ingest_csv",
        "stream_takeoff_outcomes",
    ],
)
def test_matches_sql_on_empty_tables(spark, empty_dir, name):
    check(spark, name, empty_dir)


@pytest.mark.usefixtures("nothing_is_small")
@pytest.mark.parametrize(
    "name",
    [
        "upsert_flight_reports",
        "impute_route_distance",
        "one_hot_encode",
        "prepare_training_table",
        "describe_arrival_delay",
        "category_rank_tests",
        "feature_correlations",
        "stream_encode_reports",
        "stream_takeoff_outcomes",
    ],
)
def test_matches_sql_without_small_table_optimizations(spark, awkward_dir, name):
    check(spark, name, awkward_dir)
