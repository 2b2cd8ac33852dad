"""Extraction: add extraction metadata to API responses and write them to the landing zone as JSON."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyledger.functions import json
from skyledger.functions.times import format_iso_timestamp
from skyledger.operators.flatten import parse_records
from skyledger.operators.ordering import position_block
from skyledger.schemas import BIGINT, INT, STRING, columns
from skyledger.sources.scratch import materialize, scratch_path, scratch_scope
from skyledger.sources.service import parse_response_reading
from skyledger.sources.tables import read_table
from skyledger.sources.versioned import VERSION_COLUMN, VersionedTable

SOURCE_LABEL = "weather_api"

_LANDING_SCHEMA = columns(
    run_id=STRING, source_pos=INT, request_pos=INT, city_query=STRING, payload=STRING
)
_COUNTS_SCHEMA = columns(run_id=STRING, requested=BIGINT, successful=BIGINT)


class ExtractionResult(NamedTuple):
    """The landed ``readings`` and the per-run ``counts`` of requested and successful API calls."""

    readings: DataFrame
    counts: DataFrame

    def records(self) -> DataFrame:
        """Parse the readings into input records for the transformation stage, with one batch per run."""
        return parse_records(
            self.readings.selectExpr("run_id AS source_file", "source_pos", "payload")
        )


def _landing_tables(
    spark: SparkSession, landing_dir: str
) -> tuple[VersionedTable, VersionedTable]:
    readings_table = VersionedTable(
        spark, f"{landing_dir}/readings", _LANDING_SCHEMA, format="json"
    )
    return readings_table, VersionedTable(
        spark, f"{landing_dir}/counts", _COUNTS_SCHEMA
    )


def _add_extraction_metadata(responses: DataFrame, source_label: str) -> DataFrame:
    """Flag each response as ``successful`` or not, and add metadata to the ``payload`` of successful ones."""
    metadata = {
        "extracted_at": format_iso_timestamp(F.col("fetched_at")),
        "extraction_source": F.lit(source_label),
    }
    is_successful = F.isnotnull("reading")
    return responses.withColumn(
        "reading", json.with_pushdown_barrier(parse_response_reading())
    ).select(
        "run_id",
        position_block("request_pos").alias("block"),
        "request_pos",
        "city_query",
        is_successful.alias("successful"),
        F.when(
            is_successful,
            json.upsert_members(F.col("body"), F.col("reading"), **metadata),
        ).alias("payload"),
    )


def _assign_source_positions(responses: DataFrame) -> DataFrame:
    """Return the successful responses with ``source_pos``, computed as block offset plus index within the block."""
    block_keys = ["run_id", "block"]
    block_counts = responses.filter("successful").groupBy(block_keys).count()
    offset = F.sum("count").over(Window.partitionBy("run_id").orderBy("block")) - F.col(
        "count"
    )
    position = (
        F.col("before")
        + F.row_number().over(Window.partitionBy(block_keys).orderBy("request_pos"))
        - 1
    )
    with_offsets = responses.filter("successful").join(
        block_counts.select(*block_keys, offset.alias("before")), block_keys
    )
    return with_offsets.withColumn("source_pos", position.cast("int"))


def run_extraction(
    responses: DataFrame, landing_dir: str, source_label: str = SOURCE_LABEL
) -> ExtractionResult:
    """Write the successful responses of any number of runs as JSON Lines and return the landed data.

    Each reading is tagged with its fetch time and source, and numbered within its run. The counts
    are written last and act as the commit marker. Once committed, the readings supersede any
    earlier extraction of the same runs.
    """
    readings_table, counts_table = _landing_tables(responses.sparkSession, landing_dir)
    count_aggs = (
        F.count("*").alias("requested"),
        F.count_if("successful").alias("successful"),
    )
    with scratch_scope(responses.sparkSession):
        # Materialize so that each body is parsed only once and the counts scan only narrow columns.
        parsed_responses = materialize(
            _add_extraction_metadata(responses, source_label)
        )
        version = readings_table.write(_assign_source_positions(parsed_responses))
        counts_table.write(parsed_responses.groupBy("run_id").agg(*count_aggs), version)
    return ExtractionResult(
        readings_table.read([version]).drop(VERSION_COLUMN),
        counts_table.read([version]).drop(VERSION_COLUMN),
    )


def read_landing(spark: SparkSession, landing_dir: str) -> ExtractionResult:
    """Read the latest committed extraction of each run in ``landing_dir``."""
    readings_table, counts_table = _landing_tables(spark, landing_dir)
    latest_versions = (
        counts_table.read()
        .groupBy("run_id")
        .agg(F.max(VERSION_COLUMN).alias(VERSION_COLUMN))
    )
    readings = readings_table.read(counts_table.versions()).join(
        latest_versions, ["run_id", VERSION_COLUMN], "left_semi"
    )
    return ExtractionResult(
        readings.drop(VERSION_COLUMN), counts_table.latest_per("run_id")
    )


def extract_job_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract every recorded run and return the landed readings."""
    readings = run_extraction(
        read_table(spark, data_dir, "api_responses"), scratch_path(spark, "landing")
    ).readings
    metadata_fields = ("extracted_at", "extraction_source")
    return readings.select(
        *readings.columns[:-1],
        F.json_tuple("payload", *metadata_fields).alias(*metadata_fields),
        "payload",
    )
