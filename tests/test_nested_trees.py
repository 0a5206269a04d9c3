"""Tests for evaluating the prediction error of truncated forests."""

import tracemalloc

import numpy as np
import pyarrow as pa
from pyspark.ml.linalg import Vectors

from offblock.models.nested_trees import NodeArrays, evaluate_truncated_ensembles


def test_task_buffers_predictions_for_one_tree_at_a_time(spark, monkeypatch):
    stump = {
        "roots": [0],
        "feature": [0, 0, 0],
        "threshold": [0.5, -np.inf, -np.inf],
        "value": [2.0, 1.0, 3.0],
    }
    stump |= {
        "category_set": [0, 0, 0],
        "goes_left": [[False]],
        "left": [1, 1, 2],
        "right": [2, 1, 2],
    }
    forest = [
        NodeArrays(**{name: np.array(column) for name, column in stump.items()})
    ] * 400
    df = spark.createDataFrame(
        [(Vectors.dense(0), 1.0), (Vectors.dense(1), 3.0)], ["features", "arrdelay"]
    )
    peak_bytes = spark.sparkContext.accumulator(0)

    def profile_map_in_arrow(input_df, func, schema, map_in_arrow=type(df).mapInArrow):
        def profile_large_batch(batches):
            batch = pa.concat_batches(list(batches) * 5_000)
            list(func([batch.slice(0, 1)]))
            tracemalloc.start()
            results = list(func([batch]))
            peak_bytes.add(tracemalloc.get_traced_memory()[1])
            tracemalloc.stop()
            yield from results

        return map_in_arrow(input_df, profile_large_batch, schema)

    monkeypatch.setattr(type(df), "mapInArrow", profile_map_in_arrow)
    param_grid = [{"max_depth": depth, "n_trees": 400} for depth in (0, 1)]
    assert evaluate_truncated_ensembles(forest, df.coalesce(1), param_grid) == [1, 0]
    assert 0 < peak_bytes.value < 4_000_000
