"""Loading: validate batches of readings, upsert their cities, append their facts and audit each batch.

A batch is accepted or rejected as a whole. All pending batches are loaded in a single pass, with
the same result as loading them sequentially in name order.
"""

from __future__ import annotations

import time
from datetime import datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyledger import schemas
from skyledger.functions.text import base_name
from skyledger.functions.times import timestamp_literal
from skyledger.functions.weather import observation_date
from skyledger.operators.constraints import first_violation, has_city, shared_names
from skyledger.operators.dimension import upsert_cities
from skyledger.operators.enrich import enrich_readings
from skyledger.operators.ordering import (
    position_block,
    compute_running_and_grand_totals,
)
from skyledger.plans.transform import run_transformation
from skyledger.reports.warehouse_health import warehouse_statistics
from skyledger.session import run_concurrently, shuffle_partitions
from skyledger.sources.folders import read_folder, restore_archive
from skyledger.sources.processed import has_export, read_export, stage_csv_files
from skyledger.sources.raw_batches import inspect_batches
from skyledger.sources.scratch import materialize, scratch_path, scratch_scope
from skyledger.sources.tables import read_table, create_trial_warehouse
from skyledger.sources.versioned import VersionedTable, empty_dataframe, publish
from skyledger.sources.warehouse import (
    FACTS,
    LOADS,
    WAREHOUSE_TABLES,
    LastIds,
    Warehouse,
)

# Trial loads over a data directory use this fixed timestamp so that their results are comparable.
TRIAL_LOAD_TIME = datetime(2024, 3, 20)

_BLOCK_KEYS = ["source_file", "block"]
# Each fact file holds one date and one ID range, so a skewed date is written by many tasks. Ranges
# are sized to give every task some work, within these bounds.
_FEWEST_IDS_PER_FILE = 5_000
_MOST_IDS_PER_FILE = 2_000_000


class LoadReport(NamedTuple):
    """The new audit rows, the names shared by multiple cities, and the post-load warehouse statistics."""

    audit: DataFrame
    shared_names: DataFrame
    statistics: DataFrame


def _plan_blocks(
    readings: DataFrame, batches: DataFrame, error: Column
) -> tuple[DataFrame, list[int]]:
    """Return one row per block of each batch, with the batch's ``error`` and running fact and load counts.

    Each batch also gets a header row with a null block, so that empty batches are audited too.
    Reserving an ID range per block lets each block number its readings independently, which avoids
    a global sort. The total fact and load counts are also returned.
    """
    blocks = readings.groupBy(_BLOCK_KEYS).agg(
        F.count("*").alias("rows"), error.alias("error")
    )
    header_rows = batches.select("source_file", "error", F.lit(1).alias("opens_batch"))
    ordered_window = Window.partitionBy("source_file").orderBy("block")
    batch_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    status_cols = {
        "error": F.first("error", ignorenulls=True).over(batch_window),
        "wanted": F.max("opens_batch").over(batch_window),
    }
    planned_blocks = (
        header_rows.unionByName(blocks, allowMissingColumns=True)
        .withColumns(status_cols)
        .filter("wanted = 1")
        .withColumn("accepted", F.zeroifnull(F.when(F.isnull("error"), F.col("rows"))))
    )
    return compute_running_and_grand_totals(
        planned_blocks, _BLOCK_KEYS, facts_so_far="accepted", loads_so_far="opens_batch"
    )


def _build_fact_rows(
    accepted_readings: DataFrame,
    last_ids: LastIds,
    loaded_at: datetime,
    fact_count: int,
) -> DataFrame:
    block_row_number = F.row_number().over(
        Window.partitionBy(_BLOCK_KEYS).orderBy("source_pos")
    )
    fact_id = (
        last_ids.fact + F.col("facts_so_far") - F.col("accepted") + block_row_number
    )
    facts = accepted_readings.withColumns(
        {
            "id": fact_id,
            "loaded_at": timestamp_literal(loaded_at),
            "date": observation_date(),
        }
    )
    num_partitions = shuffle_partitions(facts.sparkSession)
    ids_per_file = min(
        max(fact_count // num_partitions, _FEWEST_IDS_PER_FILE), _MOST_IDS_PER_FILE
    )
    return facts.repartition(
        num_partitions, "date", F.floor(F.col("id") / ids_per_file)
    )


def _build_audit_rows(
    blocks: DataFrame, last_ids: LastIds, loaded_at: datetime, duration_seconds: float
) -> DataFrame:
    return blocks.groupBy("source_file", "error").agg(
        (last_ids.load + F.max("loads_so_far")).alias("id"),
        timestamp_literal(loaded_at).alias("load_timestamp"),
        F.sum("accepted").alias("records_loaded"),
        F.when(F.isnull("error"), "success").otherwise("failed").alias("status"),
        F.col("error").alias("error_message"),
        F.lit(duration_seconds).alias("duration_seconds"),
        (last_ids.fact + F.max("facts_so_far")).alias("last_fact_id"),
    )


def load_batches(
    warehouse: Warehouse,
    readings: DataFrame,
    batches: DataFrame,
    loaded_at: datetime,
    *,
    facts_only: bool = False,
) -> DataFrame:
    """Load batches atomically and return their audit rows.

    ``batches`` has a ``source_file`` for each batch to load, and an ``error`` for those already
    known to have failed. ``readings`` is scanned more than once and should be materialized. With
    ``facts_only``, validation is skipped and the city dimension is not updated. If the write fails,
    every batch is audited as failed and the exception is re-raised.
    """
    start_time = time.monotonic()
    warehouse.publish_facts()
    readings = readings.withColumn("block", position_block("source_pos"))
    error = F.lit(None).cast("string") if facts_only else first_violation()
    build_plan = partial(_plan_blocks, readings, batches, error)
    (blocks, (fact_count, load_count)), last_ids = run_concurrently(
        warehouse.spark, build_plan, warehouse.last_ids
    )
    if not load_count:
        return empty_dataframe(warehouse.spark, schemas.LOAD_HISTORY)
    accepted_readings = readings.join(blocks.filter(F.isnull("error")), _BLOCK_KEYS)
    version = warehouse.next_version()

    def write_facts() -> None:
        warehouse.pending_facts.write(
            _build_fact_rows(accepted_readings, last_ids, loaded_at, fact_count),
            version,
        )

    def write_cities() -> None:
        if not facts_only:
            warehouse.city_table.write(
                upsert_cities(warehouse.cities(), accepted_readings, loaded_at), version
            )

    def write_audit(block_results: DataFrame, audit_version: int, retry: bool) -> None:
        audit = _build_audit_rows(
            block_results, last_ids, loaded_at, time.monotonic() - start_time
        )
        metadata_cols = {
            "loads_in_pass": F.lit(load_count).cast("bigint"),
            "retry": F.lit(retry),
        }
        warehouse.load_table.write(audit.withColumns(metadata_cols), audit_version)

    try:
        run_concurrently(warehouse.spark, write_facts, write_cities)
    except Exception as exc:
        zero = F.lit(0).cast("bigint")
        failed_blocks = blocks.withColumns(
            {"error": F.lit(str(exc)), "accepted": zero, "facts_so_far": zero}
        )
        # Write this audit under a separate version so that it does not commit partially written data.
        write_audit(failed_blocks, version + 1, retry=True)
        raise
    write_audit(blocks, version, retry=False)
    warehouse.publish_facts()
    return warehouse.load_table.read([version]).select(*schemas.LOAD_HISTORY.names)


def get_batches(readings: DataFrame) -> DataFrame:
    """Return the distinct batches of typed readings, each with a null ``error``."""
    return readings.select(
        "source_file", F.lit(None).cast("string").alias("error")
    ).distinct()


def _successful_loads(warehouse: Warehouse) -> DataFrame:
    return (
        warehouse.own_loads()
        .filter("status = 'success'")
        .select("source_file", "status")
    )


def exclude_loaded_batches(batches: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Return the rows whose ``source_file`` this warehouse has not yet loaded successfully."""
    return batches.join(_successful_loads(warehouse), "source_file", "left_anti")


def exclude_loaded_or_rejected_batches(
    batches: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Return the rows whose ``source_file`` was neither loaded nor rejected. Only write failures are retried."""
    return batches.join(
        warehouse.own_loads().filter("retry IS NOT TRUE"), "source_file", "left_anti"
    )


def load_folder(warehouse: Warehouse, input_dir: str, loaded_at: datetime) -> DataFrame:
    """Load the new batches in a CSV directory and return their audit rows. Idempotent across restarts.

    In a transformation output directory, the latest version of each raw batch is one load. In any
    other directory, each ``.csv`` file with 36 or 48 columns is one load.
    """
    spark = warehouse.spark
    with scratch_scope(spark):
        if has_export(spark, input_dir, "csv"):
            exported = read_export(spark, input_dir, "csv")
            readings = materialize(exported.replace("", None, schemas.READING.names))
            batches = get_batches(readings)
        else:
            readings, batches = stage_csv_files(read_folder(spark, input_dir, "*.csv"))
        return load_batches(
            warehouse,
            readings,
            exclude_loaded_or_rejected_batches(batches, warehouse),
            loaded_at,
        )


def load_csv_files(
    warehouse: Warehouse, files: DataFrame, loaded_at: datetime
) -> LoadReport:
    """Load all given CSV files, even those loaded before. Shared city names are reported, not rejected."""
    readings, batches = stage_csv_files(files)
    reports_dir = f"{warehouse.root}/load_reports"
    audit, shared_city_names = run_concurrently(
        warehouse.spark,
        partial(load_batches, warehouse, readings, batches, loaded_at),
        partial(
            publish,
            shared_names(readings, warehouse.cities()),
            f"{reports_dir}/shared_names",
        ),
    )
    statistics = warehouse_statistics(
        warehouse.facts(), warehouse.cities(), warehouse.loads()
    )
    return LoadReport(
        audit, shared_city_names, publish(statistics, f"{reports_dir}/statistics")
    )


def resume_loads(
    warehouse: Warehouse, files: DataFrame, loaded_at: datetime
) -> DataFrame:
    """Load each CSV file exactly once, even across job restarts.

    Returns each file's ``outcome`` and its number of stored facts. A file is 'skipped' if the
    warehouse's initial audit history shows it as loaded. Successful loads with zero records in that
    history are ignored, because legacy loaders recorded them when their insert had failed.
    """
    previous_loads = warehouse.history(LOADS).filter(
        "status = 'success' AND records_loaded > 0"
    )
    skipped = previous_loads.select(
        base_name(F.col("source_file")).alias("file_name"),
        F.lit("skipped").alias("outcome"),
    )
    file_names = files.select("file_name")

    # Materialize the list so that Spark knows its size and shuffles file contents only if it is large.
    pending_names = materialize(
        file_names.join(
            skipped.union(_successful_loads(warehouse)), "file_name", "left_anti"
        )
    )
    pending_files = files.join(pending_names, "file_name", "left_semi")
    load_batches(warehouse, *stage_csv_files(pending_files), loaded_at)

    outcomes = (
        skipped.union(_successful_loads(warehouse))
        .groupBy("file_name")
        .agg(F.min("outcome").alias("outcome"))
    )
    fact_counts = (
        warehouse.loaded_facts()
        .groupBy("source_file")
        .count()
        .toDF("file_name", "records_loaded")
    )
    report = file_names.join(outcomes, "file_name", "left").join(
        fact_counts, "file_name", "left"
    )
    return report.fillna({"outcome": "failed", "records_loaded": 0})


def _rejected_readings_table(warehouse: Warehouse) -> VersionedTable:
    return VersionedTable(
        warehouse.spark, f"{warehouse.root}/set_aside", schemas.STAGED_READING
    )


def read_rejected_readings(warehouse: Warehouse) -> DataFrame:
    """Return the readings that ``append_facts`` rejected because they have no city."""
    return _rejected_readings_table(warehouse).latest_per("source_file")


def append_facts(warehouse: Warehouse, readings: DataFrame, loaded_at: datetime) -> int:
    """Append the batches that are not yet in the fact table and return the number of new facts.

    This lenient load never rejects a whole batch. Readings without a city are written to the
    rejected readings table, and the city dimension is not updated.
    """
    batches = exclude_loaded_batches(get_batches(readings), warehouse)
    audit, _ = run_concurrently(
        warehouse.spark,
        partial(
            load_batches,
            warehouse,
            readings.filter(has_city()),
            batches,
            loaded_at,
            facts_only=True,
        ),
        partial(
            _rejected_readings_table(warehouse).write, readings.filter(~has_city())
        ),
    )
    return audit.agg(F.zeroifnull(F.sum("records_loaded"))).first()[0]


def load_job_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all archived CSV files on top of the existing tables and return the cities with their fact counts."""
    warehouse = create_trial_warehouse(spark, data_dir, *WAREHOUSE_TABLES)
    load_csv_files(
        warehouse, restore_archive(spark, data_dir, "processed_files"), TRIAL_LOAD_TIME
    )
    fact_counts = (
        warehouse.facts().groupBy("city_id").agg(F.count("*").alias("fact_count"))
    )
    return (
        warehouse.cities().join(fact_counts, "city_id", "left").fillna(0, "fact_count")
    )


def transform_then_load_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transform the archived raw files, load the resulting CSV output and return the new facts."""
    warehouse = create_trial_warehouse(spark, data_dir, *WAREHOUSE_TABLES)
    processed_dir = scratch_path(spark, "processed")
    run_transformation(
        inspect_batches(restore_archive(spark, data_dir, "raw_files")),
        processed_dir,
        quality_report=False,
    )
    load_folder(warehouse, processed_dir, TRIAL_LOAD_TIME)
    return enrich_readings(warehouse.loaded_facts()).select(
        "id", *schemas.PROCESSED_READING.names, "loaded_at"
    )


def load_audit_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the staged batches on top of the existing tables and return the new audit rows."""
    warehouse = create_trial_warehouse(spark, data_dir, *WAREHOUSE_TABLES)
    staged = read_table(spark, data_dir, "staged_readings")
    return load_batches(warehouse, staged, get_batches(staged), TRIAL_LOAD_TIME).drop(
        "duration_seconds"
    )


def resume_loads_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the archived CSV files not yet audited as loaded into an empty fact table."""
    warehouse = create_trial_warehouse(spark, data_dir, LOADS)
    return resume_loads(
        warehouse, read_table(spark, data_dir, "processed_files"), TRIAL_LOAD_TIME
    )


def append_facts_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the staged readings to the existing facts and return the new facts with their IDs."""
    warehouse = create_trial_warehouse(spark, data_dir, FACTS)
    append_facts(
        warehouse, read_table(spark, data_dir, "staged_readings"), TRIAL_LOAD_TIME
    )
    output_cols = (
        "id",
        *schemas.SOURCE_METADATA.names,
        "city_id",
        "city_name",
        "dt_datetime",
        "temp_celsius",
        "loaded_at",
    )
    return warehouse.loaded_facts().select(*output_cols)


def upsert_city_dimension_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the cities of the staged readings into the dimension, then write it and read it back."""
    cities = read_table(spark, data_dir, "city_dimension")
    staged = read_table(spark, data_dir, "staged_readings")
    return publish(
        upsert_cities(cities, staged, TRIAL_LOAD_TIME),
        scratch_path(spark, "city_dimension"),
    )
