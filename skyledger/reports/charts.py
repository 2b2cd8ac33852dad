"""Datasets for the dashboard's histogram, map and scatter plots, plus inspection views."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.numbers import measure, nan_as_null
from skyledger.operators.enrich import enrich_readings
from skyledger.operators.ordering import top_n_per_key
from skyledger.operators.proximity import has_valid_coordinates
from skyledger.sources.tables import read_table

# Columns plotted by each chart.
CHART_COLUMNS = {
    "map": (
        "city_name",
        "latitude",
        "longitude",
        "temp_celsius",
        "humidity_percent",
        "weather_main",
    ),
    "humidity_wind": (
        "city_name",
        "temp_celsius",
        "humidity_percent",
        "wind_speed_mps",
        "cloudiness_percent",
        "weather_main",
    ),
    "temp_humidity": ("temp_celsius", "humidity_percent", "wind_speed_mps"),
}
# Columns shown in each inspection view, in addition to the city.
TOPIC_COLUMNS = {
    "temperature": ("temp_celsius", "temp_category", "feels_like_celsius"),
    "wind_humidity": (
        "wind_speed_mps",
        "wind_strength",
        "humidity_percent",
        "humidity_category",
    ),
    "conditions": ("weather_main", "weather_description", "cloudiness_percent"),
    "derived": ("weather_severity", "daylight_hours", "is_raining"),
}


def _stack_views(
    df: DataFrame, label: str, common: Sequence[str], views: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Explode each row into one row per view in a single scan, with nulls in columns the view does not use."""
    views_by_column: dict[str, list[str]] = {}
    for view, columns in views.items():
        for name in columns:
            views_by_column.setdefault(name, []).append(view)
    masked = [
        F.when(F.col(label).isin(labels), F.col(name)).alias(name)
        for name, labels in views_by_column.items()
    ]
    return df.withColumn(label, F.explode(F.lit(list(views)))).select(
        label, *common, *masked
    )


def points_of(facts: DataFrame, chart: str) -> DataFrame:
    """Select the data points for one chart in ``CHART_COLUMNS``."""
    return facts.select("id", *CHART_COLUMNS[chart])


def chart_points(facts: DataFrame) -> DataFrame:
    """Return the points for the map and both scatter plots in one table, labelled by ``chart``."""
    points = _stack_views(facts, "chart", ["id"], CHART_COLUMNS)
    return points.select(*points.drop("weather_main").columns, "weather_main")


def topic_views(readings: DataFrame) -> DataFrame:
    """Return one row per reading and ``topic`` for the latest batch."""
    latest = readings.filter(
        F.col("source_file") == readings.agg(F.max("source_file")).scalar()
    )
    return _stack_views(
        enrich_readings(nan_as_null(latest)),
        "topic",
        ["source_pos", "city_name"],
        TOPIC_COLUMNS,
    )


def temp_histogram(
    facts: DataFrame, bins: int = 20, extremes: Sequence[float] | None = None
) -> DataFrame:
    """Compute a temperature histogram with equal-width bins from minimum to maximum, matching NumPy.

    Bins are half-open, except for the last, which includes its upper edge. Counting the values at or
    above each edge bins boundary values exactly, keeps empty bins and shuffles one row per task.
    Pass the finite minimum and maximum as ``extremes``, if already known, to avoid an extra scan.
    """
    temp = F.col("temp_celsius")
    finite = facts.filter((temp > -math.inf) & (temp < math.inf))
    low, high = (
        extremes
        or finite.agg(F.zeroifnull(F.min(temp)), F.zeroifnull(F.max(temp))).first()
    )
    if low == high:
        low, high = low - 0.5, high + 0.5
    edges = [index * ((high - low) / bins) + low for index in range(bins)] + [high]

    tail_counts = F.array(
        *(F.expr(f"count_if(temp_celsius >= double('{edge}'))") for edge in edges[:-1]),
        F.lit(0),
    )
    totals = finite.agg(
        tail_counts.alias("from_edge"), F.avg(temp).alias("mean_temp")
    ).filter("from_edge[0] > 0")
    current_bin = F.col("bin")
    next_bin = F.col("bin") + 1
    edge_array = F.lit(edges)
    return totals.withColumn(
        "bin", F.explode(F.sequence(F.lit(0), F.lit(bins - 1)))
    ).select(
        "bin",
        edge_array[current_bin].alias("bin_start"),
        edge_array[next_bin].alias("bin_end"),
        (F.get("from_edge", current_bin) - F.get("from_edge", next_bin)).alias(
            "readings"
        ),
        "mean_temp",
    )


def map_grid(facts: DataFrame) -> DataFrame:
    """Aggregate readings into one-degree grid cells, each with its most frequent weather condition."""
    cell_keys = ["cell_lat", "cell_lon"]
    gridded = facts.filter(has_valid_coordinates()).withColumns(
        {
            "cell_lat": F.floor("latitude").cast("int"),
            "cell_lon": F.floor("longitude").cast("int"),
        }
    )
    metrics = gridded.groupBy(cell_keys).agg(
        F.count("*").alias("readings"),
        F.count_distinct("city_id").alias("cities"),
        F.avg(measure("temp_celsius")).alias("avg_temp"),
        F.avg(measure("humidity_percent")).alias("avg_humidity"),
    )
    conditions = (
        gridded.filter(F.isnotnull("weather_main"))
        .groupBy(*cell_keys, "weather_main")
        .count()
    )
    most_frequent = F.min_by("weather_main", F.struct(-F.col("count"), "weather_main"))
    return metrics.join(
        conditions.groupBy(cell_keys).agg(most_frequent.alias("main_condition")),
        cell_keys,
        "left",
    )


def sample_chart_points(
    facts: DataFrame, per_country: int = 200, seed: int = 42
) -> DataFrame:
    """Sample readings uniformly, stratified by country so that small countries stay visible in a plot.

    Selects the readings with the lowest hash of seed and id, so the sample is independent of input order.
    """
    points = facts.select(
        "id", "country_code", "city_name", *CHART_COLUMNS["temp_humidity"]
    )
    hashed = points.withColumn("lot", F.xxhash64(F.lit(seed), "id"))
    sampled = top_n_per_key(hashed, ["country_code"], ["lot", "id"], per_country)
    sizes = facts.groupBy(F.col("country_code").alias("group")).agg(
        F.count("*").alias("group_rows")
    )
    return sampled.join(sizes, F.col("country_code").eqNullSafe(F.col("group"))).select(
        *points.columns, "group_rows"
    )


def chart_points_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one point per stored reading for the map and for each scatter plot."""
    return chart_points(read_table(spark, data_dir, "weather_fact"))


def topic_views_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest staged batch by topic."""
    return topic_views(read_table(spark, data_dir, "staged_readings"))


def temp_histogram_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 20-bin histogram of all stored temperatures."""
    return temp_histogram(read_table(spark, data_dir, "weather_fact"))


def map_grid_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate all stored readings into one-degree grid cells."""
    return map_grid(read_table(spark, data_dir, "weather_fact"))


def sample_chart_points_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible random sample of up to 200 readings per country."""
    return sample_chart_points(read_table(spark, data_dir, "weather_fact"))
