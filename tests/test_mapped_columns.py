"""Tests that tree learners memory-map training data from the shared directory to avoid transferring it on every pass."""

import pickle
from dataclasses import replace
from pathlib import Path

import numpy as np
import pytest

from offblock.models import forest, tree_levels
from offblock.models.families import GRADIENT_BOOSTING, RANDOM_FOREST
from offblock.models.fitting import TreeGroup
from offblock.models.mapped import memory_map_columns
from offblock.sources import files
from tests.test_forest import make_training_set

N_ROWS = 60_000
THREE_TREE_GBT = replace(
    GRADIENT_BOOSTING, fixed={**GRADIENT_BOOSTING.fixed, "maxIter": 3}
)


@pytest.fixture(scope="module")
def training(spark):
    return make_training_set(spark, N_ROWS)


def test_mapped_columns_are_pickled_by_file_path(tmp_path):
    columns = [
        np.arange(10_001, dtype=np.uint16),
        np.linspace(0, 1, 999)[::3],
        np.zeros(0, np.uint8),
    ]
    serialized = pickle.dumps(memory_map_columns(columns, str(tmp_path)))
    assert len(serialized) < 1_000
    for deserialized, column in zip(pickle.loads(serialized), columns, strict=True):
        np.testing.assert_array_equal(deserialized, column, strict=True)


def test_columns_stay_in_memory_when_directory_is_unavailable(tmp_path):
    column = np.arange(3)
    assert memory_map_columns([column], None)[0] is column
    assert memory_map_columns([column], str(tmp_path / "gone"))[0] is column


def test_bytes_per_row_are_bounded_including_mapped_files(training):
    blocks = training._coded(2).blocks.values().collect()
    assert (
        sum(
            len(pickle.dumps(block)) + Path(block.codes.path).stat().st_size
            for block in blocks
        )
        < 40 * N_ROWS
    )


@pytest.mark.parametrize(
    ("family", "size", "module", "one_pass"),
    [
        (THREE_TREE_GBT, {}, tree_levels, "_level_splits"),
        (RANDOM_FOREST, {"n_trees": 2}, forest, "best_splits"),
    ],
    ids=["boosting", "forest"],
)
def test_memory_mapping_limits_serialized_size_without_changing_trees(
    training, monkeypatch, family, size, module, one_pass
):
    group = TreeGroup({"max_depth": 2, "max_bins": 32} | size, 42)
    blocks_per_pass = []
    original = getattr(module, one_pass)

    def capture_blocks(blocks, *args):
        blocks_per_pass.append(blocks.collect())
        return original(blocks, *args)

    with monkeypatch.context() as patch:
        patch.setattr(module, one_pass, capture_blocks)
        model = training.grow(family, group)
    assert max(len(pickle.dumps(blocks)) for blocks in blocks_per_pass) < 3 * N_ROWS
    assert not any(
        Path(block.bins.path).exists() for blocks in blocks_per_pass for block in blocks
    )

    monkeypatch.setattr(files, "mounted_path", lambda *_: None)
    unmapped_model = training.grow(family, group)
    assert (
        model.toDebugString.splitlines()[1:]
        == unmapped_model.toDebugString.splitlines()[1:]
    )


def test_boosting_recomputes_evicted_blocks_after_mapped_files_are_deleted(
    spark, training, monkeypatch
):
    group = TreeGroup({"max_depth": 1, "max_bins": 32}, 42)
    jsc = spark.sparkContext._jsc
    family = replace(GRADIENT_BOOSTING, fixed={**GRADIENT_BOOSTING.fixed, "maxIter": 5})
    expected = training.grow(family, group)

    def evict_cache_and_find_splits(*args, original=tree_levels._level_splits):
        for rdd_id in jsc.getPersistentRDDs():
            jsc.env().blockManager().master().removeRdd(rdd_id, True)
        return original(*args)

    monkeypatch.setattr(tree_levels, "_level_splits", evict_cache_and_find_splits)
    assert (
        training.grow(family, group).toDebugString.splitlines()[1:]
        == expected.toDebugString.splitlines()[1:]
    )
