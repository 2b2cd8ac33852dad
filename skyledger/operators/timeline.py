"""Time series operations on each city's readings.

Readings can be heavily skewed towards one city, so no window is partitioned by city alone. Windows
are partitioned by city and day, which holds at most one observation per second. Rows needed from
adjacent days are replicated into the partition as an overlap margin.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from skyledger.functions.numbers import nan_as_null
from skyledger.functions.times import DAY, to_epoch_micros, floor_to_multiple


def observations(facts_df: DataFrame, *value_cols: Column | str) -> DataFrame:
    """Deduplicate facts by city and observation time, keeping the most recently loaded ``value_cols``.

    Refetching or reloading an observation is therefore idempotent, and revisions supersede earlier values.
    The result also has the fact's ``id`` and the epoch time as ``micros``; NaN is converted to null.
    """
    timestamped_df = nan_as_null(
        facts_df.filter(F.isnotnull("dt_datetime")).select(
            "city_id", "dt_datetime", "id", *value_cols
        )
    )
    latest_values = [
        F.max_by(name, "id").alias(name) for name in timestamped_df.columns[3:]
    ]
    observations_df = timestamped_df.groupBy("city_id", "dt_datetime").agg(
        F.max("id").alias("id"), *latest_values
    )
    return observations_df.withColumn("micros", to_epoch_micros("dt_datetime"))


def city_day_window() -> WindowSpec:
    """Return a window partitioned by city and ``day`` and ordered by time."""
    return Window.partitionBy("city_id", "day").orderBy("micros")


def assign_days_with_overlap(observations_df: DataFrame, margin: int = 0) -> DataFrame:
    """Assign each row to its UTC ``day`` and replicate it to other days within ``margin`` microseconds.

    ``borrowed`` flags the replicated rows, which should be dropped after the window is evaluated.
    """
    micros = F.col("micros")
    if not margin:
        return observations_df.withColumn("day", floor_to_multiple(micros, DAY))
    days = F.sequence(
        floor_to_multiple(micros - margin, DAY),
        floor_to_multiple(micros + margin, DAY),
        F.lit(DAY),
    )
    return observations_df.withColumn("day", F.explode(days)).withColumn(
        "borrowed", F.col("day") != floor_to_multiple(micros, DAY)
    )


def with_later_observation(
    observations_df: DataFrame, min_offset: int, max_offset: int, *value_cols: str
) -> DataFrame:
    """As-of join each observation to its city's first one ``min_offset`` to ``max_offset`` microseconds later.

    The match's time and ``value_cols`` are in the ``later`` struct; unmatched rows are dropped.
    Each observation also emits a probe row at its lookup time, which is backfilled from the next
    actual observation, so the cost is independent of the number of observations in the interval.
    """
    is_probe = F.col("asks")
    with_probes_df = observations_df.withColumn(
        "asks", F.explode(F.lit([False, True]))
    ).select(
        "city_id",
        "asks",
        (F.col("micros") + F.when(is_probe, min_offset).otherwise(0)).alias("micros"),
        F.when(is_probe, F.struct(*observations_df.columns)).alias("own"),
        F.when(~is_probe, F.struct("micros", "dt_datetime", *value_cols)).alias(
            "later"
        ),
    )
    descending_window = Window.partitionBy("city_id", "day").orderBy(
        F.desc("micros"), "asks"
    )
    next_observation = F.last("later", ignorenulls=True).over(
        descending_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        assign_days_with_overlap(with_probes_df, margin=max_offset - min_offset)
        .filter("NOT (asks AND borrowed)")
        .withColumn("later", next_observation)
        .filter(F.col("later.micros") - F.col("own.micros") <= max_offset)
        .select("own.*", "later")
    )
