"""Flatten nested JSON readings into 32 typed columns.

The functions here operate on *records*: rows with ``source_file``, ``source_pos``, the parsed JSON
in ``record`` and, when available, the original text in ``payload``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger import schemas
from skyledger.functions import json
from skyledger.functions.parsing import as_type
from skyledger.sources.scratch import scratch_path
from skyledger.sources.tables import read_table
from skyledger.sources.versioned import publish

# Nested fields of a reading, in the order their structure is validated.
NESTED_FIELDS = ("sys", "coord", "weather", "main", "wind", "clouds", "rain", "snow")
# The API omits these in dry weather, so a missing amount means 0 while an explicit null means unknown.
_PRECIPITATION_FIELDS = ("rain", "snow")


def _leaf_schema() -> str:
    """Build a DDL schema that leaves known values untyped, so one invalid value cannot null out the others."""
    fields_by_parent: dict[str, list[str]] = {
        parent: [] for parent in ("", *NESTED_FIELDS)
    }
    for field in schemas.READING_FIELDS:
        parent, _, key = field.path.rpartition(".")
        fields_by_parent[parent].append(
            f"`{key}`: {'variant' if parent in _PRECIPITATION_FIELDS else 'string'}"
        )
    for parent in NESTED_FIELDS:
        struct_ddl = f"struct<{', '.join(fields_by_parent[parent])}>"
        fields_by_parent[""].append(
            f"{parent}: array<{struct_ddl}>"
            if parent == "weather"
            else f"{parent}: {struct_ddl}"
        )
    return f"struct<{', '.join(fields_by_parent[''])}>"


def _nested_field_sql(name: str) -> str:
    """Return SQL for a nested field, null if missing or malformed. Only the first ``weather`` element is used."""
    if name == "weather":
        return "get(leaves.weather, 0)"
    return f"leaves.{name}" if name else "leaves"


def _cast_field_sql(field: schemas.ReadingField) -> str:
    parent, _, key = field.path.rpartition(".")
    value_sql = f"{_nested_field_sql(parent)}.`{key}`"
    if parent in _PRECIPITATION_FIELDS:
        return (
            f"if({value_sql} IS NULL, 0, {as_type(f'string({value_sql})', field.type)})"
        )
    return as_type(value_sql, field.type)


def _malformed_reason_sql() -> str:
    when_clauses = " ".join(
        f"WHEN {_nested_field_sql(name)} IS NULL AND try_variant_get(record, '$.{name}') IS NOT NULL THEN '{name}'"
        for name in NESTED_FIELDS
    )
    return f"CASE WHEN record IS NULL THEN 'not_json' WHEN leaves IS NULL THEN 'not_object' {when_clauses} END"


def parse_records(payloads_df: DataFrame) -> DataFrame:
    """Parse ``payload`` into a ``record`` column, which is null for invalid JSON."""
    return payloads_df.withColumn(
        "record", json.with_pushdown_barrier(json.parse_value("payload"))
    )


def flatten_and_validate_records(records_df: DataFrame) -> DataFrame:
    """Flatten every record into 32 typed columns and add two validation columns.

    ``defect`` is the reason a record is malformed, or null if it is well-formed; only malformed
    records keep their ``payload``. ``located`` indicates whether a record has a name and both
    coordinates, even if the coordinates are not numeric.
    """
    leaves = json.with_pushdown_barrier(
        F.try_variant_get("record", "$", _leaf_schema())
    )
    return records_df.withColumn("leaves", leaves).selectExpr(
        *(name for name in records_df.columns if name not in ("record", "payload")),
        *(
            f"{_cast_field_sql(field)} AS {field.name}"
            for field in schemas.READING_FIELDS
        ),
        f"{_malformed_reason_sql()} AS defect",
        "if(defect IS NULL, NULL, coalesce(payload, to_json(record))) AS payload",
        "leaves.name IS NOT NULL AND leaves.coord.lat IS NOT NULL AND leaves.coord.lon IS NOT NULL AS located",
    )


def flatten_readings(records_df: DataFrame) -> DataFrame:
    """Return the well-formed records as flat rows, without deduplication or plausibility checks."""
    return (
        flatten_and_validate_records(records_df)
        .filter(F.isnull("defect"))
        .drop("payload", "defect", "located")
    )


def malformed_readings(records_df: DataFrame) -> DataFrame:
    """Return the distinct malformed records with their rejection ``reason`` and ``payload`` for repair."""
    malformed_df = flatten_and_validate_records(records_df).filter(
        F.isnotnull("defect")
    )
    return malformed_df.select(
        *schemas.SOURCE_METADATA.names, F.col("defect").alias("reason"), "payload"
    ).distinct()


def read_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw readings in ``data_dir`` and parse them into records."""
    return parse_records(read_table(spark, data_dir, "raw_readings"))


def flatten_readings_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw readings flattened into 32 typed columns."""
    return flatten_readings(read_records(spark, data_dir))


def reject_malformed_readings_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the malformed raw readings and return them with their rejection reasons."""
    return publish(
        malformed_readings(read_records(spark, data_dir)),
        scratch_path(spark, "rejected_records"),
    )
