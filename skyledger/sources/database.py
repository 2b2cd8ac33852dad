"""Read and write weather readings in a relational database over JDBC."""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager, suppress
from dataclasses import dataclass, field

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.numbers import nan_as_null
from skyledger.operators.constraints import has_city
from skyledger.schemas import SOURCE_METADATA
from skyledger.sources.scratch import materialize
from skyledger.sources.tables import read_table

URL_SETTING = "spark.skyledger.jdbc.url"
TABLE_SETTING = "spark.skyledger.jdbc.table"
DEFAULT_TABLE = "skyledger_readings"
ROWS_PER_INSERT = 1000

# A uniformly distributed partition column for parallel reads; every natural column is skewed.
_SHARD, _SHARDS = "read_shard", 1024


@dataclass(frozen=True)
class JdbcConfig:
    """A JDBC URL, connection properties such as credentials, and the maximum number of connections."""

    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8


def append_readings(readings: DataFrame, config: JdbcConfig, table: str) -> None:
    """Append the readings that have a city, creating the table if it does not exist."""
    sharded_df = nan_as_null(readings.filter(has_city())).withColumn(
        _SHARD, F.pmod(F.hash(*SOURCE_METADATA.names), F.lit(_SHARDS))
    )
    writer = sharded_df.repartition(config.connections, _SHARD).write.option(
        "batchsize", ROWS_PER_INSERT
    )
    writer.jdbc(config.url, table, "append", dict(config.properties))


def read_readings(spark: SparkSession, config: JdbcConfig, table: str) -> DataFrame:
    """Read a table written by ``append_readings`` in parallel and deduplicate its rows.

    Each write task inserts in one transaction, but a task lost just after committing is retried.
    Readings are unique by source file and position, so identical rows can only come from such retries.
    """
    reader = spark.read.options(
        preferTimestampNTZ=True, fetchsize=ROWS_PER_INSERT, **config.properties
    )
    sharded_df = reader.jdbc(config.url, table, _SHARD, 0, _SHARDS, config.connections)
    return sharded_df.drop(_SHARD).distinct()


@contextmanager
def embedded_database(spark: SparkSession) -> Iterator[JdbcConfig]:
    """Provide a temporary in-memory Derby database. It is visible to one process, so it only works in local mode."""
    url = f"jdbc:derby:memory:skyledger_{uuid.uuid4().hex}"
    # Derby would otherwise leave a log file in the working directory.
    spark._jvm.System.setProperty(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    try:
        yield JdbcConfig(f"{url};create=true", connections=4)
    finally:
        # Derby reports a successful drop as an exception.
        with suppress(Py4JJavaError):
            spark.read.jdbc(f"{url};drop=true", "sys.systables")


def round_trip(
    readings: DataFrame, config: JdbcConfig, table: str = DEFAULT_TABLE
) -> DataFrame:
    """Append the readings to a table, then read the whole table back and materialize the result."""
    append_readings(readings, config, table)
    return materialize(read_readings(readings.sparkSession, config, table))


def database_roundtrip_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the staged readings through the database at ``spark.skyledger.jdbc.url``, or an embedded one."""
    staged_df = read_table(spark, data_dir, "staged_readings")
    if url := spark.conf.get(URL_SETTING, None):
        return round_trip(
            staged_df, JdbcConfig(url), spark.conf.get(TABLE_SETTING, DEFAULT_TABLE)
        )
    with embedded_database(spark) as config:
        return round_trip(staged_df, config)
