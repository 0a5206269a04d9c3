"""Test the physical plan properties that determine how queries scale."""

import re
from itertools import takewhile

import pytest

from offblock.queries import (
    exploration,
    features,
    ingestion,
    quality,
    scoring,
    training,
)
from tests.comparison import get_executed_plan

# The JVM interprets methods above this bytecode size instead of JIT-compiling them.
MAX_JIT_METHOD_BYTES = 8_000


def name_of(query):
    return query.__name__


@pytest.mark.parametrize(
    "query",
    [
        ingestion.ingest_csv_files,
        quality.impute_route_distance,
        features.prepare_analysis_table,
        features.category_codes,
        features.scale_per_dataset,
        features.train_test_split,
        features.fit_features_on_train_split,
        features.prepare_scoring_table,
    ],
    ids=name_of,
)
def test_row_level_queries_avoid_shuffles_and_stay_jit_compilable(
    spark, sample_dir, query
):
    result_df = query(spark, sample_dir)
    assert not re.search(
        r"\bExchange|Cartesian|NestedLoop|Python|MapInArrow",
        get_executed_plan(result_df),
    )

    debug_package = getattr(spark._jvm, "org.apache.spark.sql.execution.debug.package")
    stages = debug_package.codegenStringSeq(
        result_df._jdf.queryExecution().executedPlan()
    )
    assert (
        max(stages.apply(n)._3().maxMethodCodeSize() for n in range(stages.size()))
        <= MAX_JIT_METHOD_BYTES
    )


@pytest.mark.parametrize(
    "query",
    [
        quality.missing_profile,
        quality.missing_distance_routes,
        quality.training_row_funnel,
        exploration.calendar_count_bands,
        exploration.factor_mean_delay,
        exploration.delay_box_stats,
        exploration.route_delay_stats,
    ],
    ids=name_of,
)
def test_summary_queries_scan_flights_once(spark, sample_dir, configure, query):
    configure({"spark.sql.maxMetadataStringLength": 1_000})
    plan = get_executed_plan(query(spark, sample_dir))
    assert plan.count("/flights.parquet") == 1
    assert not re.search("Cartesian|NestedLoop|SortAggregate", plan)


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, sample_dir, configure):
    configure({"spark.sql.maxMetadataStringLength": 1_000})
    plan = get_executed_plan(exploration.carrier_mean_delay(spark, sample_dir))
    assert "GreaterThan(arrdelay,-120), LessThan(arrdelay,300)" in plan
    assert (
        "ReadSchema: struct<uniquecarrier:string,tailnum:string,arrdelay:int,cancelled:int,diverted:int>"
        in plan
    )


@pytest.mark.parametrize(
    ("query", "table", "n_scans"),
    [
        (training.fit_linear_regression, "flights", 2),
        (training.fit_decision_tree, "flights", 2),
        (features.feature_correlations, "flights", 1),
        (exploration.exploration_report, "flights", 3),
        (scoring.score_csv_files, "upload_lines", 1),
    ],
)
def test_source_scan_count_across_query_executions(
    spark, sample_dir, configure, query, table, n_scans
):
    def get_plans_since(execution_id):
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        executions = spark._jsparkSession.sharedState().statusStore().executionsList()
        latest_first = (executions.apply(n) for n in reversed(range(executions.size())))
        new_executions = takewhile(
            lambda execution: execution.executionId() > execution_id, latest_first
        )
        return (
            (execution.executionId(), execution.physicalPlanDescription())
            for execution in new_executions
        )

    configure({"spark.sql.maxMetadataStringLength": 1_000})
    last_execution_id, _ = next(get_plans_since(-1), (-1, ""))
    query(spark, sample_dir).collect()
    assert (
        sum(
            f"/{table}.parquet" in plan
            for _, plan in get_plans_since(last_execution_id)
        )
        == n_scans
    )
