"""Spark session creation and configuration, and a helper for running independent jobs concurrently."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"

# Settings the CLI applies on top of the cluster configuration. None of them affects results.
RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    # Readings have a wide schema. Keep generated methods small enough to JIT-compile, and cache them.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def get_session() -> SparkSession:
    """Return the active session or create one. Cluster settings come from ``spark-submit``."""
    if active_session := SparkSession.getActiveSession():
        return active_session
    spark = (
        SparkSession.builder.appName("skyledger")
        .config(map=RECOMMENDED_SETTINGS)
        .getOrCreate()
    )
    sc = spark.sparkContext
    if sc.master.startswith("local") and not sc.getConf().contains(
        SHUFFLE_PARTITIONS_SETTING
    ):
        spark.conf.set(SHUFFLE_PARTITIONS_SETTING, sc.defaultParallelism)
    return spark


@contextmanager
def setting(spark: SparkSession, name: str, value: object) -> Iterator[None]:
    """Temporarily override a session setting, restoring the previous value on exit."""
    previous_value = spark.conf.get(name)
    spark.conf.set(name, str(value))
    try:
        yield
    finally:
        spark.conf.set(name, previous_value)


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's shuffle partition count, for shuffles that AQE must not coalesce when small."""
    return int(spark.conf.get(SHUFFLE_PARTITIONS_SETTING))


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently, so that straggler tasks don't leave the cluster idle.

    Waits for all actions, then returns their results in order or raises the first failure.
    """
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]
