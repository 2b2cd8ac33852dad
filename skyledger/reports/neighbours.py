"""Spatial reports: city clustering and temperature comparison with neighbouring cities."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.weather import observation_date
from skyledger.operators.joins import join_aggregate
from skyledger.operators.proximity import (
    AXES,
    Neighbourhoods,
    assign_connected_areas,
    find_neighbourhoods,
    has_valid_coordinates,
    to_cartesian_site,
)
from skyledger.sources.scratch import materialize
from skyledger.sources.tables import read_table

# Prevents floating-point summation order from flagging a difference exactly equal to the tolerance.
_SUMMATION_EPSILON = 1e-10
# Means above this magnitude, such as sensor fill values, are summed separately to avoid precision loss.
_EXTREME_TEMP_THRESHOLD = 1e4
# Number of dates pivoted into one row per patch, with two columns per date.
_BLOCK_DAYS = 16


def _assign_city_sites(cities: DataFrame) -> DataFrame:
    return cities.filter(has_valid_coordinates()).select(
        "city_id", to_cartesian_site().alias("site")
    )


def city_clusters(cities: DataFrame, radius_km: float = 20) -> DataFrame:
    """Cluster cities into connected components, linking cities at most ``radius_km`` apart."""
    areas = materialize(
        assign_connected_areas(_assign_city_sites(cities), radius_km).select(
            "city_id", "area"
        )
    )
    clusters = areas.groupBy("area").agg(
        F.min("city_id").alias("cluster_id"), F.count("*").alias("cluster_size")
    )
    return join_aggregate(areas, clusters, "area").drop("area")


def _sum_within_radius(daily: DataFrame, neighbourhoods: Neighbourhoods) -> DataFrame:
    """Count the ``cities`` within the radius of each site, including its own, and sum their means as ``total``.

    Results are grouped by ``site``, ``date`` and the extreme-value flag ``wild``. Joining sites to
    patches is the expensive step, so it runs once per block of dates.
    """
    epoch_day = F.unix_date("date")
    day_offsets = range(_BLOCK_DAYS)
    day_offset = F.pmod(epoch_day, _BLOCK_DAYS)
    aggregates = {f"cities_{n}": F.count_if(day_offset == n) for n in day_offsets}
    aggregates |= {
        f"total_{n}": F.sum(F.when(day_offset == n, F.col("avg_temp")).otherwise(0.0))
        for n in day_offsets
    }
    by_patch = (
        daily.withColumn("first_day", epoch_day - day_offset)
        .join(neighbourhoods.members, "site")
        .groupBy("patch", "first_day", "wild")
        .agg(*(expr.alias(name) for name, expr in aggregates.items()))
    )
    # This is the largest aggregation, so group by flat columns, which hash much faster than a struct.
    by_site = (
        neighbourhoods.reach.select("site.*", "patch")
        .join(by_patch, "patch")
        .groupBy(*AXES, "first_day", "wild")
        .agg(*(F.sum(name).alias(name) for name in aggregates))
    )
    stack_args = ", ".join(
        f"date_from_unix_date(first_day + {n}), cities_{n}, total_{n}"
        for n in day_offsets
    )
    unpivoted = F.expr(f"stack({_BLOCK_DAYS}, {stack_args})").alias(
        "date", "cities", "total"
    )
    return by_site.select(F.struct(*AXES).alias("site"), "wild", unpivoted).filter(
        "cities > 0"
    )


def neighbour_temperature_check(
    facts: DataFrame, cities: DataFrame, radius_km: float = 50, tolerance: float = 5
) -> DataFrame:
    """Compare each city's daily mean temperature with the mean of the other cities within ``radius_km``.

    Daily means are summed per patch and then across the patches within the radius, which avoids a
    pairwise self-join of cities. Each city's own contribution is then subtracted from its sum.
    """
    city_sites = _assign_city_sites(cities)
    daily = (
        facts.dropna(subset=["dt_datetime", "temp_celsius"])
        .groupBy("city_id", observation_date().alias("date"))
        .agg(F.avg("temp_celsius").alias("avg_temp"))
    )
    is_extreme = F.col("wild")
    daily = materialize(
        daily.join(city_sites, "city_id").withColumn(
            "wild", F.abs("avg_temp") > _EXTREME_TEMP_THRESHOLD
        )
    )

    def split_extremes(count: Column, total: Column) -> dict[str, Column]:
        return {
            "cities": count,
            "total": F.when(~is_extreme, total).otherwise(0.0),
            "wild_cities": F.when(is_extreme, count).otherwise(0),
            "wild_total": F.when(is_extreme, total).otherwise(0.0),
        }

    sums = (
        F.sum(expr).alias(name)
        for name, expr in split_extremes(F.col("cities"), F.col("total")).items()
    )
    by_site = (
        _sum_within_radius(daily, find_neighbourhoods(city_sites, radius_km))
        .groupBy("site", "date")
        .agg(*sums)
    )
    neighbour_sums = {
        name: F.col(name) - own
        for name, own in split_extremes(F.lit(1), F.col("avg_temp")).items()
    }
    extreme_total = F.when(
        neighbour_sums["wild_cities"] > 0, neighbour_sums["wild_total"]
    ).otherwise(0.0)
    neighbour_temp = (neighbour_sums["total"] + extreme_total) / neighbour_sums[
        "cities"
    ]
    return join_aggregate(daily, by_site.filter("cities > 1"), ["site", "date"]).select(
        "city_id",
        "date",
        "avg_temp",
        neighbour_sums["cities"].alias("neighbours"),
        neighbour_temp.alias("neighbour_temp"),
        (
            F.abs(F.col("avg_temp") - neighbour_temp) > tolerance + _SUMMATION_EPSILON
        ).alias("suspect"),
    )


def city_clusters_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group nearby cities into connected clusters."""
    return city_clusters(read_table(spark, data_dir, "city_dimension"))


def neighbour_temperature_check_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag cities whose daily mean temperature is far from their neighbours', which suggests a faulty station."""
    facts = read_table(spark, data_dir, "weather_fact")
    return neighbour_temperature_check(
        facts, read_table(spark, data_dir, "city_dimension")
    )
