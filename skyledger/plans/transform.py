"""Transform raw JSON into flattened, cleaned and enriched readings, plus rejected records and a quality report."""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger import schemas
from skyledger.operators.clean import ValidRanges, clean_readings
from skyledger.operators.enrich import enrich_readings
from skyledger.reports.quality import QUALITY_REPORTS
from skyledger.session import run_concurrently
from skyledger.sources.folders import select_file, restore_archive
from skyledger.sources.processed import (
    batch_counts_table,
    export_readings,
    next_export_version,
)
from skyledger.sources.raw_batches import UNUSABLE_STATES, inspect_batches
from skyledger.sources.scratch import materialize, scratch_path, scratch_scope
from skyledger.sources.tables import read_table
from skyledger.sources.versioned import publish


class TransformationResult(NamedTuple):
    """The persisted ``readings`` and the input and output record ``counts`` for each batch."""

    readings: DataFrame
    counts: DataFrame


def rejected(inspected: DataFrame) -> DataFrame:
    """Return malformed records and unusable files with a ``reason``. File-level rows have a null ``source_pos``."""
    is_rejected = F.when(
        F.isnull("source_pos"), F.col("defect").isin(*UNUSABLE_STATES)
    ).otherwise(True)
    invalid_records = inspected.filter(F.isnotnull("defect") & is_rejected)
    return invalid_records.select(
        *schemas.SOURCE_METADATA.names, F.col("defect").alias("reason"), "payload"
    )


def _batch_counts(inspected: DataFrame, readings: DataFrame) -> DataFrame:
    input_counts = inspected.groupBy("source_file").agg(
        F.count("source_pos").alias("records_read"),
        F.count_if(F.isnull("defect")).alias("records_input"),
    )
    output_counts = readings.groupBy("source_file").agg(
        F.count("*").alias("records_output")
    )
    counts = input_counts.join(output_counts, "source_file", "left").fillna(0)
    return counts.withColumn("columns", F.lit(len(schemas.ENRICHED_READING)))


def run_transformation(
    inspected: DataFrame,
    output_dir: str,
    ranges: ValidRanges = ValidRanges(),
    quality_report: bool = True,
) -> TransformationResult:
    """Clean and enrich the output of ``inspect_batches`` or ``flatten_and_validate_records``.

    Publishes ``parquet``, ``csv``, ``rejected``, ``counts`` and the ``quality`` tables under
    ``output_dir``. All outputs after the Parquet export are computed from materialized data.
    """
    spark = inspected.sparkSession
    version = next_export_version(spark, output_dir)

    def publish_report(name: str) -> None:
        publish(
            QUALITY_REPORTS[name](readings.drop(*schemas.SOURCE_METADATA.names)),
            f"{output_dir}/quality/{name}",
        )

    with scratch_scope(spark):
        inspected = materialize(inspected)
        readings = export_readings(
            enrich_readings(clean_readings(inspected, ranges)),
            output_dir,
            "parquet",
            version,
        )
        counts, *_ = run_concurrently(
            spark,
            lambda: batch_counts_table(spark, output_dir).store(
                _batch_counts(inspected, readings), version
            ),
            lambda: publish(rejected(inspected), f"{output_dir}/rejected"),
            lambda: export_readings(readings, output_dir, "csv", version),
            *(
                partial(publish_report, name)
                for name in QUALITY_REPORTS
                if quality_report
            ),
        )
    return TransformationResult(readings, counts)


def transform_job_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore the archived landing folder, transform all of its files and return the persisted readings."""
    files = restore_archive(spark, data_dir, "raw_files")
    return run_transformation(
        inspect_batches(files), scratch_path(spark, "processed")
    ).readings


def transform_latest_file_query(
    spark: SparkSession, data_dir: str, file_name: str | None = None
) -> DataFrame:
    """Transform one raw file (the latest by default) and return its first five readings."""
    file = select_file(
        read_table(spark, data_dir, "raw_files", heavy_work=False), file_name
    )
    result = run_transformation(
        inspect_batches(file), scratch_path(spark, "processed"), quality_report=False
    )
    return result.readings.orderBy("source_pos").limit(5)
