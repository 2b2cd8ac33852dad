"""Parse and audit raw batch files, each a JSON array of readings from one collector run."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions import json
from skyledger.operators.flatten import flatten_and_validate_records
from skyledger.sources.folders import restore_archive, split_files
from skyledger.sources.pieces import SplitPoint, RecordFormat
from skyledger.sources.scratch import materialize, scratch_path
from skyledger.sources.tables import read_table
from skyledger.sources.versioned import publish

UNUSABLE_STATES = ("unreadable", "corrupt", "not_array")


def _find_json_split_point(start: bytes) -> SplitPoint | None:
    """Find the split point at the last top-level comma in the leading bytes of a JSON array."""
    characters = np.frombuffer(
        start.replace(b"\\\\", b"..").replace(b'\\"', b".."), np.uint8
    )
    token_offsets = np.flatnonzero(np.isin(characters, list(b'"[]{},'), kind="sort"))
    tokens = characters[token_offsets]
    outside_strings = ~np.logical_xor.accumulate(tokens == ord('"'))
    depth_deltas = np.isin(tokens, list(b"[{")).astype(np.int8) - np.isin(
        tokens, list(b"]}")
    )
    comma_offsets = token_offsets[
        outside_strings
        & (tokens == ord(","))
        & (np.cumsum(depth_deltas * outside_strings) == 1)
    ]
    return (
        SplitPoint(
            len(comma_offsets),
            int(comma_offsets[-1]),
            b"]",
            b"[",
            int(comma_offsets[-1]) + 1,
        )
        if len(comma_offsets)
        else None
    )


# An empty chunk is invalid because it indicates an extra comma.
JSON_ARRAY_FORMAT = RecordFormat(
    _find_json_split_point, lambda: F.array_size(json.parse_array("content")) > 0
)


def _with_source_position(elements: DataFrame) -> DataFrame:
    source_exprs = ("file_name AS source_file", "first_pos + place AS source_pos")
    return elements.selectExpr(*source_exprs, "* EXCEPT (file_name, first_pos, place)")


def parse_batches(files: DataFrame) -> DataFrame:
    """Add each file's ``state`` and parsed ``elements``, which is null unless the file is a valid JSON array."""
    content = F.col("content")
    state = (
        F.when(content.isNull(), "unreadable")
        .when(F.array_size("elements") > 0, "ok")
        .when(F.array_size("elements") == 0, "no_records")
        .when(json.parse_value("content").isNull(), "corrupt")
        .otherwise("not_array")
    )
    return files.withColumn(
        "elements", json.with_pushdown_barrier(json.parse_array("content"))
    ).withColumn("state", state)


def split_records(files: DataFrame) -> DataFrame:
    """Return one record per array element of any type. Files that are not valid JSON arrays produce no rows."""

    def parse_records(df: DataFrame) -> DataFrame:
        elements = F.posexplode(json.parse_array_with_payloads("content")).alias(
            "place", "element"
        )
        return _with_source_position(df.select("file_name", "first_pos", elements))

    return split_files(files, JSON_ARRAY_FORMAT, parse_records).select(
        "source_file", "source_pos", "element.*"
    )


def inspect_batches(files: DataFrame) -> DataFrame:
    """Apply ``flatten_and_validate_records`` to whole files, parsing each only once.

    A file without records is kept as one row with a null ``source_pos``, its state as the
    ``defect`` and its content as the ``payload``.
    """

    def parse_records(df: DataFrame) -> DataFrame:
        parsed = parse_batches(df).withColumn(
            "payload", F.expr("if(state = 'ok', NULL, content)")
        )
        elements = F.posexplode_outer("elements").alias("place", "record")
        return _with_source_position(
            parsed.select("file_name", "first_pos", elements, "state", "payload")
        )

    validated = flatten_and_validate_records(
        split_files(files, JSON_ARRAY_FORMAT, parse_records)
    )
    return validated.withColumn(
        "defect", F.expr("if(state = 'ok', defect, state)")
    ).drop("state")


def audit_batches(files: DataFrame) -> DataFrame:
    """Return each file's state and element counts. Unusable files keep their ``content`` for repair."""
    objects = F.filter(
        "elements",
        lambda element: F.try_variant_get(element, "$", "struct<>").isNotNull(),
    )
    return parse_batches(files).select(
        "file_name",
        "state",
        F.zeroifnull(F.array_size("elements")).cast("bigint").alias("records"),
        F.zeroifnull(F.array_size(objects)).cast("bigint").alias("objects"),
        F.when(F.col("state").isin(*UNUSABLE_STATES), F.col("content")).alias(
            "content"
        ),
    )


def unusable_batches(audit: DataFrame) -> DataFrame:
    """Return the audited files to quarantine, with their ``reason`` and ``content``."""
    unusable_files = audit.filter(F.col("state").isin(*UNUSABLE_STATES))
    return unusable_files.select("file_name", F.col("state").alias("reason"), "content")


def scan_raw_files_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore the archived landing directory and list every record with its source file, position and JSON type."""
    return split_records(restore_archive(spark, data_dir, "raw_files")).select(
        "source_file",
        "source_pos",
        json.get_json_type(F.col("payload")).alias("kind"),
        json.get_string(F.col("record"), "$.name").alias("city_name"),
        "payload",
    )


def raw_file_audit_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit every archived raw file and quarantine the unusable ones."""
    audit = materialize(audit_batches(read_table(spark, data_dir, "raw_files")))
    publish(unusable_batches(audit), scratch_path(spark, "rejected_files"))
    return audit.drop("content")
