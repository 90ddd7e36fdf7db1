"""Test that boosting workers freeze the GC so that library objects are not rescanned after every short task."""

import gc
import weakref

import numpy as np

from railgauge import runtime
from railgauge.models import boosting
from tests.test_bundles import BINNING, make_block, make_cells


def test_boosting_worker_excludes_library_objects_from_gc(spark):
    block = make_block(make_cells(100))

    def yield_blocks_and_check_gc(_):
        yield block
        assert not any(obj is boosting.BoostedRegressor for obj in gc.get_objects())
        yield block

    blocks_rdd = spark.sparkContext.parallelize(range(2), 2).flatMap(
        yield_blocks_and_check_gc
    )
    weights, _ = boosting._compute_distributed_histograms(
        blocks_rdd, np.ones((1, BINNING.starts[-1]), bool)
    )
    assert weights[0, : BINNING.widths[0]].sum() == 4 * block.weights.sum()


def test_objects_created_after_gc_freeze_are_still_collected(spark):
    def is_collected(_) -> bool:
        runtime.freeze_worker_gc()
        cyclic_obj = boosting.Tree(BINNING, 1)
        cyclic_obj.itself, weak_ref = cyclic_obj, weakref.ref(cyclic_obj)
        runtime.freeze_worker_gc()
        del cyclic_obj
        gc.collect()
        return weak_ref() is None

    assert spark.sparkContext.parallelize([0], 1).map(is_collected).collect() == [True]
