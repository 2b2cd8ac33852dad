"""Profile the JSON paths and types in raw readings to detect schema drift in the weather API.

Readings vary in their values but rarely in their shape. Spark masks the values and counts each
shape, so only the distinct shapes need to be traversed, to any depth, in Python.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.json import parse_object
from skyledger.functions.numbers import percent
from skyledger.sources.scratch import materialize
from skyledger.sources.tables import read_table

_JSON_TYPE_NAMES = {
    dict: "object",
    list: "array",
    str: "string",
    int: "number",
    bool: "boolean",
    type(None): "null",
}
_STRING = r'"(?:[^"\\]++|\\.)*+"'
# Matches everything up to the next string or number value, keys included, then that value. Assumes valid JSON.
_NEXT_VALUE = (
    rf'\G((?:[^"\d-]++|{_STRING}\s*+:)*+)(?:(?=(")){_STRING}|[-\d][-+.\deE]*+)'
)


def _mask_json_values(column: str) -> Column:
    """Replace every string value with "0" and every number with 0; return null if not a JSON object."""
    return F.when(
        parse_object(column).isNotNull(),
        F.regexp_replace(column, _NEXT_VALUE, r"$1$2\0$2"),
    )


def _count_paths(shape: str) -> Counter:
    """Count the occurrences of each (path, type) pair below the root of a JSON document."""
    path_counts = Counter()
    stack = list(json.loads(shape).items())
    while stack:
        path, value = stack.pop()
        path_counts[path, _JSON_TYPE_NAMES[type(value)]] += 1
        if isinstance(value, dict):
            stack.extend((f"{path}.{key}", child) for key, child in value.items())
        elif isinstance(value, list):
            stack.extend((f"{path}[]", element) for element in value)
    return path_counts


def _profile_shapes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        output_rows = [
            {
                "path": path,
                "kind": json_type,
                "occurrences": path_count * row["count"],
                "records": row["count"],
            }
            for row in batch.to_pylist()
            for (path, json_type), path_count in _count_paths(row["shape"]).items()
        ]
        if output_rows:
            yield pa.RecordBatch.from_pylist(output_rows)


def structure_profile(payloads: DataFrame) -> DataFrame:
    """For each path and JSON type, count its occurrences and the records that contain it."""
    shapes_df = payloads.groupBy(_mask_json_values("payload").alias("shape")).count()
    shapes_df = materialize(shapes_df).filter(F.isnotnull("shape"))
    total_records = shapes_df.agg(F.sum("count")).scalar()
    return (
        shapes_df.mapInArrow(
            _profile_shapes,
            "path string, kind string, occurrences bigint, records bigint",
        )
        .groupBy("path", "kind")
        .agg(
            F.sum("occurrences").alias("occurrences"), F.sum("records").alias("records")
        )
        .withColumn("percent_of_records", percent(F.col("records"), total_records))
    )


def raw_structure_profile_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the JSON paths and value types of all raw readings."""
    return structure_profile(read_table(spark, data_dir, "raw_readings"))
