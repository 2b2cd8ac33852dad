"""SCD Type 2 history of city names, countries and timezone offsets, which the city dimension overwrites."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyledger.operators.ordering import SLICE_COLUMN, partition_by_range
from skyledger.sources.scratch import materialize
from skyledger.sources.tables import read_table

TRACKED_COLUMNS = ("city_name", "country_code", "timezone_offset_sec")


def _find_attribute_runs(facts: DataFrame) -> DataFrame:
    """Find runs of facts with identical attributes, in load order, within equal-sized range partitions (slices).

    ``start`` is the run's zero-based offset among its city's facts in the slice, and ``slice_rows``
    is the number of those facts.
    """
    tracked = facts.select(
        "city_id", "loaded_at", "id", F.struct(*TRACKED_COLUMNS).alias("attributes")
    )
    slice_window = Window.partitionBy("city_id", SLICE_COLUMN).orderBy(
        "loaded_at", "id"
    )
    full_slice_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    flagged = partition_by_range(tracked, ["city_id", "loaded_at", "id"]).withColumns(
        {
            "repeats": F.col("attributes").eqNullSafe(
                F.lag("attributes").over(slice_window)
            ),
            "start": F.row_number().over(slice_window) - 1,
            "slice_rows": F.count("*").over(full_slice_window),
        }
    )
    return materialize(flagged.filter("NOT repeats").drop("repeats", "id"))


def _slice_context(runs: DataFrame) -> DataFrame:
    """Compute the offsets and boundary values needed to merge a city's runs across slices."""
    slices = runs.groupBy("city_id", SLICE_COLUMN).agg(
        F.max("slice_rows").alias("rows"),
        F.count("*").alias("stretches"),
        F.min_by("attributes", "start").alias("opening"),
        F.max_by("attributes", "start").alias("closing"),
        F.min(F.struct("start", "loaded_at")).alias("first"),
        F.min(F.when(F.col("start") > 0, F.struct("start", "loaded_at"))).alias(
            "second"
        ),
    )
    city_window = Window.partitionBy("city_id").orderBy(SLICE_COLUMN)
    earlier = city_window.rowsBetween(Window.unboundedPreceding, -1)
    later = (
        Window.partitionBy("city_id")
        .orderBy(F.desc(SLICE_COLUMN))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    slices = slices.withColumns(
        {
            "continues": F.col("opening").eqNullSafe(
                F.lag("closing").over(city_window)
            ),
            "rows_before": F.zeroifnull(F.sum("rows").over(earlier)),
        }
    )
    change = F.when(F.col("continues"), F.col("second")).otherwise(F.col("first"))
    change = F.when(
        change.isNotNull(),
        change.withField("start", change["start"] + F.col("rows_before")),
    )
    return slices.select(
        "city_id",
        SLICE_COLUMN,
        "continues",
        "rows_before",
        F.zeroifnull(
            F.sum(F.col("stretches") - F.col("continues").cast("int")).over(earlier)
        ).alias("versions_before"),
        F.min(change).over(later).alias("later_change"),
        F.sum("rows").over(Window.partitionBy("city_id")).alias("city_rows"),
    )


def city_attribute_history(facts: DataFrame) -> DataFrame:
    """Return one row per city version: a run of facts, in load order, with identical tracked attributes.

    To avoid skew, no single task has to process all of a city's facts or versions, however often it changes.
    """
    runs = _find_attribute_runs(facts)
    versions = (
        runs.join(_slice_context(runs), ["city_id", SLICE_COLUMN])
        .filter("start > 0 OR NOT continues")
        .withColumn("start", F.col("start") + F.col("rows_before"))
    )
    slice_window = Window.partitionBy("city_id", SLICE_COLUMN).orderBy("start")
    next_version = F.coalesce(
        F.lead(F.struct("start", "loaded_at")).over(slice_window), "later_change"
    )
    return versions.select(
        "city_id",
        (F.col("versions_before") + F.row_number().over(slice_window)).alias("version"),
        "attributes.*",
        F.col("loaded_at").alias("valid_from"),
        next_version["loaded_at"].alias("valid_to"),
        (F.coalesce(next_version["start"], "city_rows") - F.col("start")).alias(
            "readings"
        ),
    )


def city_attribute_history_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild each city's name, country and timezone offset history from the fact table."""
    return city_attribute_history(read_table(spark, data_dir, "weather_fact"))
