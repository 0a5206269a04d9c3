"""Test snapshots, size-aware lookup joins, running totals and the stage log."""

from itertools import accumulate
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, md5, when

from offblock.errors import ConfigurationError, MissingOutputError
from offblock.operators.dictionaries import encode
from offblock.plans.concurrency import map_concurrently
from offblock.plans.lookups import SMALL_TABLE_SETTING, is_small, join_lookup
from offblock.plans.ordering import with_running_totals
from offblock.plans.stages import StageLog
from offblock.plans.workspace import scratch_scope, get_shared_folder, snapshot
from offblock.sources import files
from offblock.sources.tables import create_small_table
from tests.comparison import get_executed_plan


def make_fake_cluster_session(conf):
    context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, setCheckpointDir=lambda path: None
    )
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_cluster_uses_configured_checkpoint_dir():
    assert (
        get_shared_folder(
            make_fake_cluster_session({"spark.checkpoint.dir": "hdfs:///shared"})
        )
        == "hdfs:///shared"
    )


def test_cluster_requires_checkpoint_dir():
    with pytest.raises(ConfigurationError, match="spark.checkpoint.dir"):
        get_shared_folder(make_fake_cluster_session({}))


def test_snapshot_is_written_to_shared_folder_and_has_size_statistics(spark, configure):
    configure({SMALL_TABLE_SETTING: 20_000})
    summary_df = spark.range(100_000).groupBy((col("id") % 3).alias("key")).count()
    snapshot_df = snapshot(summary_df)
    assert all(
        get_shared_folder(spark).removeprefix("file:") in path
        for path in snapshot_df.inputFiles()
    )
    assert is_small(snapshot_df) and not is_small(summary_df)


@pytest.mark.usefixtures("nothing_is_small")
def test_uses_skew_join_when_lookup_is_too_large_to_broadcast(spark, configure):
    configure(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": 1_000,
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": 1_000,
            "spark.sql.shuffle.partitions": 32,
        }
    )
    join_key = when(col("id") % 3 == 0, 0).otherwise(col("id") % 1_000)
    skewed_df = spark.range(60_000, numPartitions=8).select(
        join_key.alias("key"), md5(col("id").cast("string"))
    )
    joined_df = join_lookup(skewed_df, spark.range(1_000).toDF("key"), "key")
    plan = get_executed_plan(joined_df)
    assert "skew=true" in plan and "Broadcast" not in plan
    assert joined_df.count() == 60_000


def test_large_dictionary_does_not_prevent_broadcasting_small_ones(spark, configure):
    configure({SMALL_TABLE_SETTING: 20_000, "spark.sql.autoBroadcastJoinThreshold": -1})
    label_exprs = [
        "if(id < 3, 'few', 'many') AS category",
        "md5(string(id)) AS label",
        "int(id) AS label_index",
    ]
    dictionaries = snapshot(spark.range(20_000).selectExpr(*label_exprs))
    df = spark.range(100).selectExpr(
        "md5(string(id % 3)) AS few", "md5(string(id)) AS many"
    )
    plan = get_executed_plan(encode(df, dictionaries, ["few", "many"]))
    assert "BroadcastHashJoin [few" in plan and "SortMergeJoin [many" in plan


@pytest.mark.parametrize("sliced", [False, True])
def test_running_totals_match_python_cumulative_sum(spark, request, sliced):
    if sliced:
        request.getfixturevalue("nothing_is_small")
    weights = {
        "hot": [n % 7 + 1 for n in range(400)],
        None: [5, 6, 7] * 20,
        "single": [9],
    }
    rows = [
        (key, position, weight)
        for key, values in weights.items()
        for position, weight in enumerate(values)
    ]
    df = create_small_table(spark, rows[::-1], "key string, position int, weight long")

    totals = with_running_totals(df, ["key"], ["position"], col("weight")).collect()

    expected = {
        (key, position): (running_total - weight, sum(values))
        for key, values in weights.items()
        for position, (weight, running_total) in enumerate(
            zip(values, accumulate(values))
        )
    }
    assert len(totals) == len(rows)
    assert {
        (row.key, row.position): (row.preceding, row.total) for row in totals
    } == expected


def test_map_concurrently_preserves_order_and_propagates_errors(spark):
    assert map_concurrently(spark, lambda n: spark.range(n).count(), [3, 1, 2]) == [
        3,
        1,
        2,
    ]
    with pytest.raises(ZeroDivisionError):
        map_concurrently(spark, lambda n: 1 / n, [1, 0, 2])


def test_stage_reruns_only_on_failure_input_change_or_force(spark, tmp_path):
    log, run_ids = StageLog(spark, str(tmp_path)), []

    def interrupt_stage(run_id):
        run_ids.append(run_id)
        raise InterruptedError

    with pytest.raises(InterruptedError):
        log.run("stage", ["a"], interrupt_stage)
    with pytest.raises(MissingOutputError):
        log.finished_run("stage")

    log.run("stage", ["a"], run_ids.append)
    log.run("stage", ["a"], run_ids.append)
    assert run_ids == [log.finished_run("stage")] * 2

    log.run("stage", ["b"], run_ids.append)
    log.run("stage", ["b"], run_ids.append, force=True)
    assert len(run_ids) == 4 and len(set(run_ids)) == 3


def test_scratch_scope_deletes_only_its_own_snapshots_on_exit(spark):
    outer_snapshot = snapshot(spark.range(3))
    with scratch_scope(spark):
        scoped_paths = snapshot(spark.range(3)).inputFiles()
        assert all(files.exists(spark, path) for path in scoped_paths)
    assert scoped_paths and not any(files.exists(spark, path) for path in scoped_paths)
    assert outer_snapshot.count() == 3
