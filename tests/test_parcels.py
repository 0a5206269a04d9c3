"""Test that batching training rows into blocks gives the same partitioning and order as a native Spark shuffle."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from offblock.models import binning
from offblock.models.binning import CodedTable
from offblock.models.families import DECISION_TREE
from offblock.models.features import FEATURES
from offblock.models.fitting import fit_model
from offblock.models.training_table import ROW_KEY, TrainingTable
from tests.builders import flight, make_dataframe, make_plane


@pytest.mark.parametrize("n_rows", [2, 3_000])
def test_blocks_match_sorted_repartition(spark, n_rows):
    row_id = col("id")
    columns = {name: F.hash(lit(name), "id") % 300 for name in FEATURES}
    columns |= {
        "taxiout": row_id * 20,
        "depdelay": when(row_id > 2_000, row_id / 7).otherwise(1.0),
    }
    columns |= {
        "flight_id": when(row_id % 9 > 0, (row_id % 50 - 20) * 10**12),
        "plane_id": -row_id,
    }
    df = spark.range(n_rows, numPartitions=3).withColumns(
        columns | {"arrdelay": row_id / 2, "fold": row_id % 5}
    )
    partitioned_df = (
        df.repartition(4, *ROW_KEY)
        .sortWithinPartitions(*ROW_KEY)
        .select(*FEATURES, "arrdelay", "fold")
    )
    expected = {
        partition_id: list(map(list, rows))
        for partition_id, rows in enumerate(partitioned_df.rdd.glom().collect())
        if rows
    }

    table = CodedTable.of(df, ROW_KEY, 4)

    assert expected == {
        partition_id: np.column_stack(
            [*map(np.take, block.values, block.codes), block.labels, block.folds]
        ).tolist()
        for partition_id, block in table.blocks.collect()
    }
    fold_sizes = [len(range(fold, n_rows, 5)) for fold in range(5)]
    assert tuple(table.label_summary(10_000)) == (fold_sizes, (n_rows - 1) / 4, False)


def test_tree_fitting_does_not_materialize_training_table(spark, monkeypatch):
    flights = make_dataframe(
        spark,
        "flights",
        [flight(n, depdelay=n, arrdelay=n * n % 90) for n in range(60)],
    )
    table = TrainingTable.build(
        flights, make_dataframe(spark, "planes", [make_plane(1)])
    )
    params = {"max_depth": 2, "max_bins": 32}
    expected = fit_model(table.stored(), DECISION_TREE, params)

    monkeypatch.setattr(
        TrainingTable,
        "stored",
        lambda _: pytest.fail("the rows were stored one by one"),
    )
    model = fit_model(table, DECISION_TREE, params)

    assert (model.n_rows, model.mean_label) == (60, expected.mean_label)
    assert (
        model.regressors[0].toDebugString.splitlines()[1:]
        == expected.regressors[0].toDebugString.splitlines()[1:]
    )


def test_packing_temporarily_overrides_arrow_batch_limits_and_split_size(
    spark, configure, monkeypatch
):
    arrow_prefix = "spark.sql.execution.arrow"
    original_conf = {
        f"{arrow_prefix}.maxBytesPerBatch": "1m",
        f"{arrow_prefix}.maxRecordsPerBatch": "0",
    }
    original_conf |= {"spark.sql.files.maxPartitionBytes": "1g"}
    configure(original_conf)
    observed_values = []

    def spy_checkpoint(df, checkpoint=binning.checkpoint):
        observed_values.extend(map(spark.conf.get, original_conf))
        return checkpoint(df)

    monkeypatch.setattr(binning, "checkpoint", spy_checkpoint)
    df = spark.range(3).withColumns(
        dict.fromkeys((*ROW_KEY, *FEATURES, "arrdelay", "fold"), col("id"))
    )

    assert CodedTable.of(df, ROW_KEY, 1).longest_part == 3
    assert observed_values == [str(2**31 - 1), "10000", str(16 * 1024**2)]
    assert {name: spark.conf.get(name) for name in original_conf} == original_conf
