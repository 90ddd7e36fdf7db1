"""Spark session setup and shared helpers for checkpointing, partitioning and concurrency."""

import gc
import posixpath
import tempfile
import uuid
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar
from urllib.parse import urlparse

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

T = TypeVar("T")

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
_MAX_TRACKED_OBJECTS = 10_000

# These only affect performance and cleanup; results do not depend on any session setting.
SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.serializer": "org.apache.spark.serializer.KryoSerializer",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "128",
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "128",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session tuned for this library. If ``master`` is omitted, the launcher sets it."""
    builder = SparkSession.builder.appName("railgauge").config(
        map={**SESSION_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shared_folder(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``, which every executor can reach.

    Only a local session may leave the setting unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(SHARED_FOLDER_SETTING, None)
    current_dir = sc.getCheckpointDir()
    if configured_dir:
        if (
            current_dir is None
            or posixpath.normpath(urlparse(configured_dir).path) not in current_dir
        ):
            sc.setCheckpointDir(configured_dir)
    elif current_dir is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="railgauge-"))
    return sc.getCheckpointDir()


def new_workspace_path(spark: SparkSession) -> str:
    """Return a unique path in the shared folder, for jobs run without an output folder."""
    return f"{get_shared_folder(spark)}/workspace-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared folder so the result survives executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_and_measure(
    rows: DataFrame, *aggregates: str
) -> tuple[DataFrame, *tuple[int, ...]]:
    """Return the result of :func:`checkpoint`, followed by SQL counts or sums computed in the same pass."""
    observation = Observation()
    metric_exprs = {
        f"_{i}": expr(f"zeroifnull({aggregate}) AS _{i}")
        for i, aggregate in enumerate(aggregates)
    }
    checkpointed_df = checkpoint(rows.observe(observation, *metric_exprs.values()))
    metrics = observation.get
    return checkpointed_df, *(metrics[name] for name in metric_exprs)


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a small scan so expensive row processing uses every core. Large scans are not shuffled."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism) if df.rdd.getNumPartitions() < parallelism else df
    )


def freeze_worker_gc() -> None:
    """Exclude the Python worker's current objects from future garbage collections. Call this inside a task.

    A reused worker runs garbage collection after every task, and traversing pandas and PySpark objects takes several
    times as long as a short task. This is a no-op while few objects are tracked, so those are still collected.
    """
    if len(gc.get_objects()) > _MAX_TRACKED_OBJECTS:
        gc.collect()
        gc.freeze()


def run_concurrently(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently and return their results in order.

    Waits for all actions to finish before raising the first failure, if any.
    """
    get_shared_folder(spark)
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
