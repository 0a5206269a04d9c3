"""Tests that results are unchanged when tasks are killed and cached blocks are evicted to simulate executor loss."""

from contextlib import contextmanager
from threading import Event, Thread

import pytest

from offblock.queries import features, ingestion, training
from tests.comparison import assert_same_rows

MAX_KILLS = 30


@contextmanager
def losing_work(spark):
    """Periodically kill the latest task and evict all cached partitions. Yield the list of killed task IDs."""
    jsc = spark.sparkContext._jsc
    stop_event = Event()
    killed_task_ids = []

    def inject_failures():
        while len(killed_task_ids) < MAX_KILLS and not stop_event.wait(0.005):
            task_id = jsc.sc().taskScheduler().nextTaskId() - 1
            if jsc.sc().killTaskAttempt(task_id, False, "lost for the test"):
                killed_task_ids.append(task_id)
                for rdd_id in jsc.getPersistentRDDs():
                    jsc.env().blockManager().master().removeRdd(rdd_id, False)
                stop_event.wait(0.5)

    thread = Thread(target=inject_failures)
    thread.start()
    try:
        yield killed_task_ids
    finally:
        stop_event.set()
        thread.join()


@pytest.mark.parametrize(
    "query",
    [
        ingestion.upsert_flight_reports,
        features.prepare_training_table,
        training.fit_random_forest,
    ],
    ids=lambda query: query.__name__,
)
def test_results_are_unchanged_by_task_failures_and_cache_loss(
    spark, sample_dir, query
):
    with losing_work(spark) as killed_task_ids:
        result = query(spark, sample_dir)
    assert killed_task_ids
    assert_same_rows(result, query(spark, sample_dir))
