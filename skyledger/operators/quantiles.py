"""Exact quantiles and summary statistics for groups of any size.

Spark's ``percentile`` holds all distinct values of a group in one task's memory, so it is used
only below a size threshold. Larger groups use an approach based on Floyd-Rivest selection:

1. Estimate a narrow *bracket* (lower and upper bound) around each quantile from a sample.
2. Aggregate the values into *bins*: one per distinct value inside a bracket, and one per gap
   (``stretch``) outside the brackets. As a result, only a few percent of the values are shuffled.
3. Range-partition and rank the bins, then look up the target ranks.

Sampling affects only performance. If a rank falls outside its bracket, the search is retried with
one bin per distinct value. Count, mean and standard deviation use the same aggregates at every size.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from functools import partial, reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.operators.ordering import SLICE_COLUMN, partition_by_range
from skyledger.session import run_concurrently
from skyledger.sources.scratch import materialize

Brackets = Sequence[tuple[float, float]]

# At this size, the built-in aggregate uses tens of megabytes per group.
IN_MEMORY_VALUES = 250_000
# Half-width of a bracket, in standard errors of the sample median's rank.
BRACKET_REACH = 6
# Whole-stage codegen has a field limit, so columns are batched. Each batch scans only its own columns.
_COLUMNS_PER_SCAN = 8


def _moment_aggregates(value: str = "value") -> list[Column]:
    return [
        F.count(value).alias("n"),
        F.avg(value).alias("mean"),
        F.stddev_samp(value).alias("std"),
    ]


def _describe_in_memory(
    values: DataFrame, key: str, quantiles: Mapping[str, float]
) -> DataFrame:
    percentiles = F.percentile(
        "value", [float(fraction) for fraction in quantiles.values()]
    )
    return values.groupBy(key).agg(
        *_moment_aggregates(),
        *(percentiles[index].alias(name) for index, name in enumerate(quantiles)),
    )


def _estimate_quantile_bounds(
    sample_df: DataFrame, key: str, quantiles: Mapping[str, float]
) -> DataFrame:
    """Estimate lower and upper bounds for each quantile, for groups with enough sampled values."""
    min_sample_size = IN_MEMORY_VALUES / 2
    margin = BRACKET_REACH * 0.5 / math.sqrt(min_sample_size)
    bound_quantiles = {
        f"low_{name}": max(fraction - margin, 0) for name, fraction in quantiles.items()
    }
    bound_quantiles |= {
        f"high_{name}": min(fraction + margin, 1)
        for name, fraction in quantiles.items()
    }
    return _describe_in_memory(sample_df, key, bound_quantiles).filter(
        F.col("n") >= min_sample_size
    )


def _assign_bins(
    values: DataFrame, key: str, quantiles: Mapping[str, float], largest_group: int
) -> DataFrame:
    """Add ``stretch``, the index of the gap containing each value, or 0 for values inside a bracket."""
    brackets_df = materialize(
        _estimate_quantile_bounds(
            values.sample(IN_MEMORY_VALUES / largest_group, seed=0), key, quantiles
        )
    )
    in_bracket_sql = " OR ".join(
        f"value BETWEEN low_{name} AND high_{name}" for name in quantiles
    )
    brackets_below_sql = " + ".join(f"int(value > high_{name})" for name in quantiles)
    gap_index_sql = (
        f"if(n IS NULL OR {in_bracket_sql}, 0, 1 + {brackets_below_sql}) AS stretch"
    )
    return values.join(brackets_df, key, "left").selectExpr(key, "value", gap_index_sql)


def _slice_summaries(bins: DataFrame, key: str) -> DataFrame:
    """For each group and slice, count the values in preceding slices (``before``) and in the whole group (``n``)."""
    group_window = Window.partitionBy(key)
    slice_size = F.sum("size")
    return bins.groupBy(key, SLICE_COLUMN).agg(
        (F.sum(slice_size).over(group_window.orderBy(SLICE_COLUMN)) - slice_size).alias(
            "before"
        ),
        F.sum(slice_size).over(group_window).alias("n"),
    )


def _value_at_rank_sql(rank: str) -> str:
    """Return a SQL aggregate over ranked bins for the value at ``rank``; null if it is unknown within a gap bin."""
    first_rank = "reached - size"
    last_rank = "reached - 1"
    value_sql = f"CASE WHEN least = greatest OR {rank} = {first_rank} THEN least WHEN {rank} = {last_rank} THEN greatest END"
    return (
        f"min({value_sql}) FILTER (WHERE {rank} BETWEEN {first_rank} AND {last_rank})"
    )


def _quantile_sql(fraction: float) -> str:
    position = f"(n - 1) * {fraction}D"
    lower = _value_at_rank_sql(f"floor({position})")
    upper = _value_at_rank_sql(f"ceil({position})")
    return f"if({lower} = {upper}, {lower}, {lower} + ({position} - floor({position})) * ({upper} - {lower}))"


def _aggregate_bins(values: DataFrame, key: str) -> DataFrame:
    """Compute each bin's ``size``, its ``least`` and ``greatest`` values, and its sort key ``start``."""
    bins = values.groupBy(
        key, "stretch", F.expr("if(stretch = 0, value, 0) AS single")
    ).agg(
        F.count("*").alias("size"),
        F.min("value").alias("least"),
        F.max("value").alias("greatest"),
    )
    return materialize(bins.drop("stretch", "single")).withColumn(
        "start", F.col("least")
    )


def _single_value_bins(values: DataFrame, key: str) -> DataFrame:
    return _aggregate_bins(values.withColumn("stretch", F.lit(0)), key)


def _quantiles_from_bins(
    bins: DataFrame, key: str, quantiles: Mapping[str, float]
) -> DataFrame:
    bins = materialize(partition_by_range(bins, [key, "start"]))
    slice_running_count = F.sum("size").over(
        Window.partitionBy(key, SLICE_COLUMN).orderBy("start")
    )
    return (
        bins.join(_slice_summaries(bins, key), [key, SLICE_COLUMN])
        .withColumn("reached", F.col("before") + slice_running_count)
        .groupBy(key, "n")
        .agg(
            *(
                F.expr(_quantile_sql(fraction)).alias(name)
                for name, fraction in quantiles.items()
            )
        )
        .drop("n")
    )


def _compute_quantiles_with_fallback(
    bins: DataFrame, values: DataFrame, key: str, quantiles: Mapping[str, float]
) -> DataFrame:
    quantiles_df = materialize(_quantiles_from_bins(bins, key, quantiles))
    if quantiles_df.filter(
        " OR ".join(f"{name} IS NULL" for name in quantiles)
    ).isEmpty():
        return quantiles_df
    return _quantiles_from_bins(_single_value_bins(values, key), key, quantiles)


def describe_groups(
    rows: DataFrame,
    key: str,
    value: str,
    quantiles: Mapping[str, float],
    largest_group: int,
) -> DataFrame:
    """Compute ``n``, ``mean``, sample ``std`` and the named quantiles for each non-null key that has a value.

    Quantiles are linearly interpolated between the two nearest ranks; 0 and 1 give the minimum and maximum.
    ``largest_group`` is an upper bound on the row count of any single key.
    """
    values = rows.select(key, F.col(value).alias("value")).dropna()
    if largest_group <= IN_MEMORY_VALUES:
        return _describe_in_memory(values, key, quantiles)
    bins = _aggregate_bins(_assign_bins(values, key, quantiles, largest_group), key)
    return (
        values.groupBy(key)
        .agg(*_moment_aggregates())
        .join(_compute_quantiles_with_fallback(bins, values, key, quantiles), key)
    )


def _unpivot(wide: DataFrame) -> DataFrame:
    def unpivot_batch(offset: int) -> DataFrame:
        values = wide.select(
            F.posexplode(F.array(*wide.columns[offset : offset + _COLUMNS_PER_SCAN]))
        )
        return values.filter("col IS NOT NULL").selectExpr(
            f"pos + {offset} AS position", "col AS value"
        )

    return reduce(
        DataFrame.union,
        map(unpivot_batch, range(0, len(wide.columns), _COLUMNS_PER_SCAN)),
    )


def _estimate_column_bounds(
    sample_df: DataFrame, quantiles: Mapping[str, float]
) -> list[Brackets]:
    """Estimate each column's sorted brackets. Min and max need none; a sparse column gets one unbounded bracket."""
    inner_quantiles = {
        name: quantiles[name]
        for name in sorted(quantiles, key=quantiles.get)
        if 0 < quantiles[name] < 1
    }
    brackets = [[(-math.inf, math.inf)]] * len(sample_df.columns)
    for row in (
        _estimate_quantile_bounds(
            _unpivot(sample_df), "position", inner_quantiles
        ).collect()
        if inner_quantiles
        else ()
    ):
        if not any(map(math.isnan, row[-2 * len(inner_quantiles) :])):
            brackets[row.position] = [
                (row[f"low_{name}"], row[f"high_{name}"]) for name in inner_quantiles
            ]
    return brackets


def _value_within_bounds_sql(name: str, brackets: Brackets) -> str:
    in_bracket_sql = " OR ".join(
        f"{name} >= double('{low}') AND {name} <= double('{high}')"
        for low, high in brackets
    )
    return f"if({in_bracket_sql}, {name}, NULL) AS {name}"


def _bins_outside_bounds(name: str, brackets: Brackets) -> Column:
    """Aggregate the values outside a column's brackets into gap bins, keeping only counts and the column's min and max."""

    def build_gap_bin_sql(
        predicate: str,
        start: float,
        least: str = "double(NULL)",
        greatest: str = "double(NULL)",
    ) -> str:
        return f"struct(count_if({predicate}) AS size, {least} AS least, {greatest} AS greatest, double('{start}') AS start)"

    (lower_bound, _), (_, upper_bound) = brackets[0], brackets[-1]
    bins = [
        build_gap_bin_sql(
            f"{name} < double('{lower_bound}')", -math.inf, least=f"min({name})"
        )
    ]
    for (_, high), (low, _) in pairwise(brackets):
        bins.append(
            build_gap_bin_sql(
                f"{name} > double('{high}') AND {name} < double('{low}')",
                math.nextafter(high, low),
            )
        )
    bins.append(
        build_gap_bin_sql(
            f"{name} > double('{upper_bound}')", math.inf, greatest=f"max({name})"
        )
    )
    return F.array(*map(F.expr, bins)).alias("stretches")


def _aggregate_column_stats(wide: DataFrame, brackets: Sequence[Brackets]) -> DataFrame:
    """Return one row per column with its moments and gap bins (``stretches``)."""
    stats_structs = [
        F.struct(
            F.lit(position).alias("position"),
            *_moment_aggregates(name),
            _bins_outside_bounds(name, brackets[position]),
        )
        for position, name in enumerate(wide.columns)
    ]
    batches = (
        stats_structs[offset : offset + _COLUMNS_PER_SCAN]
        for offset in range(0, len(stats_structs), _COLUMNS_PER_SCAN)
    )
    stats_df = reduce(
        DataFrame.union, (wide.agg(F.array(*batch).alias("lines")) for batch in batches)
    )
    return materialize(stats_df.select(F.inline("lines")))


def describe_columns(
    rows: DataFrame, numeric_cols: Sequence[Column], quantiles: Mapping[str, float]
) -> DataFrame:
    """Compute the ``describe_groups`` statistics for NaN-free double columns, keyed by column ``position``.

    For large tables, only the sample and the values inside the brackets are unpivoted. The remaining
    values are counted in wide format.
    """
    wide = rows.select(
        *(
            column.alias(f"number_{position}")
            for position, column in enumerate(numeric_cols)
        )
    )
    row_count = rows.count()
    if row_count <= IN_MEMORY_VALUES:
        return _describe_in_memory(_unpivot(wide), "position", quantiles)
    brackets = _estimate_column_bounds(
        wide.sample(IN_MEMORY_VALUES / row_count, seed=0), quantiles
    )
    in_bracket_df = _unpivot(
        wide.selectExpr(*map(_value_within_bounds_sql, wide.columns, brackets))
    )
    stats_df, value_bins_df = run_concurrently(
        rows.sparkSession,
        partial(_aggregate_column_stats, wide, brackets),
        partial(_single_value_bins, in_bracket_df, "position"),
    )
    bins = value_bins_df.unionByName(
        stats_df.select("position", F.inline("stretches")).filter("size > 0")
    )
    return stats_df.drop("stretches").join(
        _compute_quantiles_with_fallback(bins, _unpivot(wide), "position", quantiles),
        "position",
    )
