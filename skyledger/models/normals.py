"""Per-city normal temperature and standard deviation, computed with sigma clipping.

Each pass removes values more than a given number of standard deviations from the mean, and passes
repeat until nothing is removed. For most cities the values fit in one array and are clipped after a
single shuffle. Cities with too many values for that use iterative distributed aggregation instead.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.operators.timeline import observations
from skyledger.sources.scratch import materialize
from skyledger.sources.tables import read_table

# Prevents floating-point error from clipping the values of a constant series.
_TOLERANCE = 1e-9


def _is_inlier(value: Column, mean: Column, std: Column, sigmas: float) -> Column:
    return ~F.coalesce(F.abs(value - mean) > sigmas * std + _TOLERANCE, F.lit(False))


def _compute_stats(temps: Column) -> Column:
    """Return a struct of the ``temps`` array, its ``mean`` and its sample ``std``, using Welford's algorithm."""

    def update(acc: Column, temp: Column) -> Column:
        n, delta = acc["n"] + 1, temp - acc["mean"]
        sum_squares = acc["squares"] + delta * delta * acc["n"] / n
        return F.struct(
            n.alias("n"),
            (acc["mean"] + delta / n).alias("mean"),
            sum_squares.alias("squares"),
        )

    def finish(acc: Column) -> Column:
        std = F.sqrt(F.try_divide(acc["squares"], acc["n"] - 1))
        return F.struct(
            temps.alias("temps"), acc["mean"].alias("mean"), std.alias("std")
        )

    return F.aggregate(
        temps,
        F.expr("named_struct('n', 0L, 'mean', 0D, 'squares', 0D)"),
        update,
        finish,
    )


def _sigma_clip_arrays(
    temps_df: DataFrame, sigmas: float, max_passes: int
) -> DataFrame:
    def clip_once(state: Column, pass_number: Column) -> Column:
        def in_bounds(temp: Column) -> Column:
            return _is_inlier(temp, state["mean"], state["std"], sigmas)

        temps = state["temps"]
        converged = (state["passes"] < pass_number - 1) | (
            in_bounds(F.array_min(temps)) & in_bounds(F.array_max(temps))
        )
        return F.when(converged, state).otherwise(
            _compute_stats(F.filter(temps, in_bounds)).withField("passes", pass_number)
        )

    initial_state = _compute_stats(F.col("observed")).withField("passes", F.lit(0))
    clipped = F.aggregate(
        F.lit(list(range(1, max_passes + 1))), initial_state, clip_once
    )
    cities = temps_df.groupBy("city_id").agg(
        F.collect_list("temp_celsius").alias("observed")
    )
    return cities.withColumn("clipped", clipped).selectExpr(
        "city_id",
        "bigint(size(clipped.temps)) AS kept",
        "bigint(size(observed) - size(clipped.temps)) AS removed",
        "clipped.passes AS rounds",
        "clipped.mean AS normal_temp",
        "clipped.std AS std_temp",
    )


def _sigma_clip_distributed(
    temps_df: DataFrame, city_counts: DataFrame, sigmas: float, max_passes: int
) -> DataFrame:
    """Sigma-clip with one distributed aggregation per pass.

    A city's inliers always form a contiguous range, so the state between passes is one row per city.
    """
    temp = F.col("temp_celsius")
    low = F.col("low")
    high = F.col("high")

    def in_bounds(value: Column) -> Column:
        return _is_inlier(value, F.col("normal_temp"), F.col("std_temp"), sigmas)

    remaining_df = temps_df.join(city_counts, "city_id")
    results = []
    for pass_number in range(max_passes + 1):
        state_df = remaining_df.groupBy("city_id", "size").agg(
            F.count("*").alias("kept"),
            (F.col("size") - F.count("*")).alias("removed"),
            F.lit(pass_number).alias("rounds"),
            F.avg(temp).alias("normal_temp"),
            F.stddev_samp(temp).alias("std_temp"),
            F.min(temp).alias("low"),
            F.max(temp).alias("high"),
        )
        state_df = materialize(
            state_df.withColumn(
                "settled",
                (in_bounds(low) & in_bounds(high)) | F.lit(pass_number == max_passes),
            )
        )
        results.append(
            state_df.filter("settled").drop("size", "low", "high", "settled")
        )
        unconverged_df = state_df.filter("NOT settled")
        if unconverged_df.isEmpty():
            break
        remaining_df = temps_df.join(unconverged_df, "city_id").filter(
            temp.between(low, high) & in_bounds(temp)
        )
    return reduce(DataFrame.union, results)


def compute_clipped_city_normals(
    facts: DataFrame,
    sigmas: float = 3,
    max_passes: int = 10,
    array_limit: int = 250_000,
) -> DataFrame:
    """Return the mean and standard deviation of each city's observed temperatures after removing outliers.

    ``rounds`` is the number of passes that removed at least one value.
    """
    temps_df = materialize(
        observations(facts, "temp_celsius").select("city_id", "temp_celsius").dropna()
    )
    city_counts = temps_df.groupBy("city_id").agg(F.count("*").alias("size"))
    large_cities = materialize(city_counts.filter(F.col("size") > array_limit))
    if large_cities.isEmpty():
        return _sigma_clip_arrays(temps_df, sigmas, max_passes)
    small_city_normals = _sigma_clip_arrays(
        temps_df.join(large_cities, "city_id", "left_anti"), sigmas, max_passes
    )
    large_city_temps = materialize(temps_df.join(large_cities, "city_id", "left_semi"))
    return small_city_normals.union(
        _sigma_clip_distributed(large_city_temps, large_cities, sigmas, max_passes)
    )


def clipped_city_normals_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's normal temperature and standard deviation, excluding outliers."""
    return compute_clipped_city_normals(read_table(spark, data_dir, "weather_fact"))
