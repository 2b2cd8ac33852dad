"""Scratch space on the cluster's shared storage, for results that must survive executor loss."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from skyledger.sources import filesystem

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def get_scratch_root(spark: SparkSession) -> str:
    """The folder named in ``spark.checkpoint.dir``.

    A session on one machine may leave it unset and gets a temporary folder for the life of the
    process. A cluster must set it, because its executors share no local disk.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors can reach."
        )
    temp_dir = tempfile.mkdtemp(prefix="skyledger-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    sc.setCheckpointDir(f"file:{temp_dir}")
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path. Inside a ``scratch_scope``, it is deleted when the scope exits."""
    return f"{_scope_folder.get() or get_scratch_root(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Store the block's intermediate results in a new scratch directory and delete it on exit."""
    fs, scope_dir = filesystem.resolve_hadoop_path(spark, scratch_path(spark, "scope"))
    fs.mkdirs(scope_dir)
    token = _scope_folder.set(scope_dir.toString())
    try:
        yield
    finally:
        _scope_folder.reset(token)
        fs.delete(scope_dir, True)


def _read_materialized(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame) -> DataFrame:
    """Write the DataFrame to scratch storage as Parquet and read it back, so it is computed only once.

    Unlike a checkpoint, the copy is columnar and has a known size, so downstream steps benefit from
    column pruning and joins are planned with accurate size statistics.
    """
    return _read_materialized(rows, scratch_path(rows.sparkSession, "rows"))


def materialize_and_clean_up(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``compute`` and delete its intermediate scratch data."""
    path = scratch_path(spark, "rows")
    with scratch_scope(spark):
        return _read_materialized(compute(), path)
