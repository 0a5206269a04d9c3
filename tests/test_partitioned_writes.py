"""Test that partitioned writes avoid buffering a task's rows in a sort."""

import pytest

from offblock.plans.writing import lean_partitioned_writes
from offblock.queries import ingestion
from tests.builders import flight, report, write_tables
from tests.executed_plans import get_write_plans


def test_history_write_plan_has_no_sort(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, flights=[flight(1), flight(2)], flight_reports=[report(1, 2, "final")]
    )
    assert (
        ingestion.upsert_flight_reports(spark, data_dir, str(tmp_path / "out")).count()
        == 2
    )
    plans = get_write_plans(spark, str(tmp_path / "out" / "history"))
    assert plans and not any("Sort" in plan for plan in plans)


@pytest.mark.parametrize(("given", "used"), [("1g", 16 * 1024**2), ("4k", 4096)])
def test_max_partition_bytes_is_capped_and_restored_after_failure(
    spark, configure, given, used
):
    conf_key = "spark.sql.files.maxPartitionBytes"
    configure({conf_key: given})
    with pytest.raises(OSError), lean_partitioned_writes(spark):
        assert spark.conf.get(conf_key) == str(used)
        raise OSError
    assert spark.conf.get(conf_key) == given
