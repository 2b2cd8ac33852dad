"""Read named tables from a data directory, which is a warehouse or holds one ``<name>.parquet`` per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.json import allow_duplicate_keys
from skyledger.schemas import TABLES
from skyledger.sources import filesystem
from skyledger.sources.scratch import scratch_path
from skyledger.sources.warehouse import WAREHOUSE_TABLES, Warehouse

# Tables of JSON or CSV text, which take far longer to parse than to scan.
_TEXT_TABLES = (
    "api_responses",
    "raw_readings",
    "raw_files",
    "processed_files",
    "run_logs",
)
# Spark's minimum input split size for a scan task.
_MIN_SPLIT_BYTES = 4 << 20


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in a data directory."""
    return f"{data_dir}/{name}.parquet"


def repartition_if_small(df: DataFrame, path: str) -> DataFrame:
    """Repartition a table that is too small to give every core an input split. Large tables are never shuffled."""
    spark = df.sparkSession
    num_cores = spark.sparkContext.defaultParallelism
    if filesystem.size_in_bytes(spark, path) < num_cores * _MIN_SPLIT_BYTES:
        return df.repartition(num_cores, F.monotonically_increasing_id())
    return df


def read_table(
    spark: SparkSession, data_dir: str, name: str, *, heavy_work: bool | None = None
) -> DataFrame:
    """Read a table from a data directory with its declared schema.

    Set ``heavy_work`` when per-row processing is expensive, to repartition a small table across all
    cores. It defaults to true for text tables.
    """
    schema = TABLES[name]
    if name in WAREHOUSE_TABLES and Warehouse.exists(spark, data_dir):
        return Warehouse(spark, data_dir).table(name).select(*schema.names)
    if name in _TEXT_TABLES:
        allow_duplicate_keys(spark)
    path = table_path(data_dir, name)
    df = spark.read.schema(schema).parquet(path)
    heavy_work = name in _TEXT_TABLES if heavy_work is None else heavy_work
    return repartition_if_small(df, path) if heavy_work else df


def create_trial_warehouse(
    spark: SparkSession, data_dir: str, *table_names: str
) -> Warehouse:
    """Create a warehouse in scratch storage, seeded with the named tables from a data directory."""
    seed_paths = {name: table_path(data_dir, name) for name in table_names}
    return Warehouse.create(spark, scratch_path(spark, "warehouse"), seed_paths)
