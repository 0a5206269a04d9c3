"""Test that boosted tree training routes rows incrementally from the previous pass's node assignments."""

import numpy as np

from offblock.models import tree_levels
from offblock.models.mapped import compute_latest_version
from offblock.plans.shipping import ship_library


def test_routes_rows_to_leaves_one_level_per_pass(spark, tmp_path):
    split_evaluations = spark.sparkContext.accumulator(0)
    depth = 9
    bins = (np.arange(80 * 2**depth) % 2**depth).astype(np.uint16)

    class CountingArray(np.ndarray):
        def __mul__(self, other):
            split_evaluations.add(len(self))
            return np.asarray(self) * other

    blocks = spark.sparkContext.range(2, numSlices=2)
    blocks = blocks.map(
        lambda n: tree_levels.Block(
            n, [np.roll(bins, n).view(CountingArray)], np.roll(bins, n) * 1.0
        )
    )
    ship_library(spark)

    trees = tree_levels.grow_trees(blocks, [2**depth], {0}, [depth], str(tmp_path))
    scored_blocks = tree_levels.add_tree_predictions(
        blocks, trees, 1.0, 2**depth, None, str(tmp_path)
    )

    assert scored_blocks.map(
        lambda block: np.array_equal(block.predictions[0], block.labels)
    ).collect() == [True, True]
    assert split_evaluations.value == 2 * len(bins) * depth
    assert len(list(tmp_path.iterdir())) == 2


def test_reuses_cached_version_on_retry_and_recomputes_on_cache_miss(tmp_path):
    applied_revisions = []

    def apply_revision(column, revision):
        applied_revisions.append(revision)
        return column * 10 + revision

    def get_version(n_revisions, cache_dir):
        return compute_latest_version(
            np.ones(1, int), apply_revision, n_revisions, cache_dir, "nodes"
        ).item()

    assert [get_version(n, str(tmp_path)) for n in (0, 1, 2, 2, 3)] == [
        1,
        10,
        101,
        101,
        1012,
    ]
    assert applied_revisions == [0, 1, 2]
    assert [
        get_version(2, cache_dir)
        for cache_dir in (str(tmp_path), str(tmp_path / "gone"), None)
    ] == [101] * 3
