"""Helpers for running queries concurrently and capturing the physical plans of their writes."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from typing import NamedTuple
from unittest import mock

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from skyledger.catalog import discover_queries
from skyledger.session import setting

_QUERY_PROPERTY = "tests.query"


class QueryRun(NamedTuple):
    """A query's result and the physical plans of every DataFrame it wrote or returned."""

    result: pa.Table
    plans: str


@contextmanager
def cluster_like(spark: SparkSession) -> Iterator[None]:
    """Disable partition coalescing and automatic broadcast joins so small inputs are planned like large ones."""
    with (
        setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", False),
        setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1),
    ):
        yield


@contextmanager
def noting_writes(spark: SparkSession) -> Iterator[list[DataFrame]]:
    """Capture the DataFrames written inside the ``with`` block."""
    written_dfs, df_class = [], type(spark.range(0))
    get_writer = df_class.write.fget
    with mock.patch.object(
        df_class, "write", property(lambda df: written_dfs.append(df) or get_writer(df))
    ):
        yield written_dfs


def run_queries(
    spark: SparkSession, query_names: Iterable[str], data_dir: str
) -> dict[str, Future[QueryRun]]:
    """Return a completed future per query. Small queries spend most of their time waiting, so they run concurrently."""
    queries = discover_queries()
    plans = defaultdict(list)
    df_class = type(spark.range(0))
    get_writer = df_class.write.fget

    def record_plan(df: DataFrame) -> DataFrame:
        plans[spark.sparkContext.getLocalProperty(_QUERY_PROPERTY)].append(
            df._jdf.queryExecution().simpleString()
        )
        return df

    def run_query(name: str) -> QueryRun:
        spark.sparkContext.setLocalProperty(_QUERY_PROPERTY, name)
        result = record_plan(queries[name](spark, data_dir)).toArrow()
        return QueryRun(result, "\n".join(plans[name]))

    with (
        setting(spark, "spark.sql.maxMetadataStringLength", 10_000),
        setting(spark, "spark.sql.debug.maxToStringFields", 1000),
        mock.patch.object(
            df_class, "write", property(lambda df: get_writer(record_plan(df)))
        ),
        ThreadPoolExecutor(5) as pool,
    ):
        return {name: pool.submit(run_query, name) for name in query_names}
