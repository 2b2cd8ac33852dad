"""Tables derived from the facts that merge new and late-arriving readings without a full rebuild.

Each table stores mergeable partial aggregates. An update rewrites only the affected dates and
then commits by recording its batches. Batches that are already recorded are skipped, so updates
are idempotent.
"""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from skyledger.functions.numbers import measure
from skyledger.functions.weather import is_raining, observation_date
from skyledger.operators.joins import join_aggregate, date_partition_filter
from skyledger.schemas import BIGINT, DATE, DOUBLE, INT, STRING, TIMESTAMP, columns
from skyledger.sources.scratch import materialize, scratch_path
from skyledger.sources.tables import read_table
from skyledger.sources.versioned import VersionedTable, empty_dataframe


class IncrementalTable(ABC):
    """Base class for incremental updates. Subclasses define how readings map to rows and how rows merge."""

    schema: StructType
    partition_by: str | None = None

    def __init__(self, spark: SparkSession, table_dir: str):
        self.rows = VersionedTable(
            spark, f"{table_dir}/rows", self.schema, self.partition_by
        )
        self.batches = VersionedTable(
            spark, f"{table_dir}/batches", columns(source_file=STRING)
        )

    @abstractmethod
    def contributions(self, readings: DataFrame, *, staged: bool) -> DataFrame:
        """Map each reading to one row in the table's schema. ``readings`` includes a ``date`` column."""

    @abstractmethod
    def combine(self, rows: DataFrame) -> DataFrame:
        """Aggregate rows in the table's schema to one row per key."""

    def stored(self) -> DataFrame:
        """Read the table as of the last committed update."""
        return self.rows.latest_per("date", self.batches.versions())

    def build(self, facts: DataFrame) -> None:
        """Build the table from the facts if it does not already exist."""
        if not self.batches.versions():
            version = self.rows.write(
                self.combine(
                    self.contributions(_with_observation_date(facts), staged=False)
                )
            )
            self.batches.write(
                empty_dataframe(facts.sparkSession, self.batches.schema), version
            )

    def update(self, readings: DataFrame) -> None:
        """Merge the batches in ``readings`` that have not been processed yet."""
        if not self.batches.versions():
            raise RuntimeError("Build the table from the facts before updating it.")
        readings = _with_observation_date(readings)
        processed_batches = self.batches.read().select("source_file")
        new_batch_dates = materialize(
            readings.select("source_file", "date")
            .distinct()
            .join(processed_batches, "source_file", "left_anti")
        )
        if new_batch_dates.isEmpty():
            return
        new_batches = new_batch_dates.select("source_file").distinct()
        new_rows = self.contributions(
            join_aggregate(readings, new_batches, "source_file", "left_semi"),
            staged=True,
        )
        affected_rows = self.stored().filter(date_partition_filter(new_batch_dates))
        self.batches.write(
            new_batches,
            self.rows.write(self.combine(affected_rows.unionByName(new_rows))),
        )


def _with_observation_date(readings: DataFrame) -> DataFrame:
    return readings.filter(F.isnotnull("dt_datetime")).withColumn(
        "date", observation_date()
    )


class ObservationTable(IncrementalTable):
    """Readings deduplicated by city and observation time, keeping the values from the latest fetch."""

    _KEY = columns(city_id=BIGINT, dt_datetime=TIMESTAMP)
    _VALUES = columns(
        city_name=STRING,
        temp_celsius=DOUBLE,
        humidity_percent=DOUBLE,
        wind_speed_mps=DOUBLE,
    )
    # Deduplication keeps the maximum: latest fetch time, then 'staged' over 'fact', then latest arrival.
    _PRECEDENCE = columns(
        extracted_at_datetime=TIMESTAMP,
        origin=STRING,
        id=BIGINT,
        source_file=STRING,
        source_pos=INT,
    )

    schema = StructType(
        [*_KEY, *_VALUES, *_PRECEDENCE, *columns(fetches=BIGINT, date=DATE)]
    )
    partition_by = "date"

    def contributions(self, readings: DataFrame, *, staged: bool) -> DataFrame:
        unused_cols = ["id"] if staged else ["source_file", "source_pos"]
        null_cols = {
            name: F.lit(None).cast(self.schema[name].dataType) for name in unused_cols
        }
        origin = F.lit("staged" if staged else "fact")
        valid_readings = readings.filter(F.isnotnull("city_id"))
        return valid_readings.withColumns(
            {**null_cols, "origin": origin, "fetches": F.lit(1)}
        ).select(*self.schema.names)

    def combine(self, rows: DataFrame) -> DataFrame:
        latest = F.max(F.struct(*self._PRECEDENCE.names, *self._VALUES.names))
        merged = rows.groupBy(self._KEY.names).agg(
            latest.alias("winner"), F.sum("fetches").alias("fetches")
        )
        observations = merged.select(
            *self._KEY.names, "winner.*", "fetches", observation_date().alias("date")
        )
        # Rebalance to split skewed dates across tasks while keeping each small date in a single file.
        return observations.hint("rebalance", "date")

    def read(self) -> DataFrame:
        """Read the observations, each with the ``origin`` of its values and its number of ``fetches``."""
        return self.stored().drop("id", "source_file", "source_pos", "date")


class DailySummary(IncrementalTable):
    """Reading counts, temperature statistics and rain counts per UTC date and country."""

    _SUMS = columns(
        readings=BIGINT,
        sum_temp=DOUBLE,
        count_temp=BIGINT,
        rainy_readings=BIGINT,
        new_readings=BIGINT,
    )

    schema = StructType(
        [
            *columns(date=DATE, country_code=STRING, min_temp=DOUBLE, max_temp=DOUBLE),
            *_SUMS,
        ]
    )

    def contributions(self, readings: DataFrame, *, staged: bool) -> DataFrame:
        temp = measure("temp_celsius")
        return readings.select(
            "date",
            "country_code",
            *(temp.alias(name) for name in ("min_temp", "max_temp", "sum_temp")),
            F.lit(1).alias("readings"),
            temp.isNotNull().cast("int").alias("count_temp"),
            is_raining().cast("int").alias("rainy_readings"),
            F.lit(int(staged)).alias("new_readings"),
        )

    def combine(self, rows: DataFrame) -> DataFrame:
        sum_aggs = [F.sum(name).alias(name) for name in self._SUMS.names]
        min_max_aggs = [
            F.min("min_temp").alias("min_temp"),
            F.max("max_temp").alias("max_temp"),
        ]
        return rows.groupBy("date", "country_code").agg(*min_max_aggs, *sum_aggs)

    def read(self) -> DataFrame:
        """Read the summary. ``new_readings`` counts the readings added by incremental updates."""
        temp_cols = [
            F.try_divide("sum_temp", "count_temp").alias("avg_temp"),
            "min_temp",
            "max_temp",
        ]
        return self.stored().select(
            "date",
            "country_code",
            "readings",
            *temp_cols,
            "rainy_readings",
            "new_readings",
        )


def merge_observations_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the observation table from the facts and merge the staged readings into it."""
    table = ObservationTable(spark, scratch_path(spark, "observations"))
    table.build(read_table(spark, data_dir, "weather_fact"))
    table.update(read_table(spark, data_dir, "staged_readings"))
    return table.read()


def refresh_daily_summary_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily summary from the facts and refresh it with the staged readings."""
    summary = DailySummary(spark, scratch_path(spark, "daily_summary"))
    summary.build(read_table(spark, data_dir, "weather_fact"))
    summary.update(read_table(spark, data_dir, "staged_readings"))
    return summary.read()
