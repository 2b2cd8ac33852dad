"""Top-N, row numbering and running totals that never send a whole table or key to a single task."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, LongType

from skyledger.sources.scratch import materialize

SortOrder = Sequence[Column | str]

SLICE_COLUMN = "_slice"
# Positions in a batch are 32-bit, so a batch has at most 2**20 blocks of at most 2**12 positions.
_BLOCK_BITS = 12


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: SortOrder
) -> DataFrame:
    """Return the first row for each key, treating null keys as equal.

    Spark also applies the window group limit before the shuffle, so a hot key shuffles one row per task.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return rows.withColumn("_rank", rank).filter("_rank = 1").drop("_rank")


def top_n_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: SortOrder,
    limit: int,
    spread: int = 64,
) -> DataFrame:
    """Return the first ``limit`` rows for each key, with a 1-based rank in ``place``.

    Each task emits up to ``limit`` candidates per key. To handle skew, candidates are salted into
    ``spread`` buckets and reduced per bucket before a single task computes the key's final top N.
    """

    def select_top_n(candidates_df: DataFrame, *partition_cols: str) -> DataFrame:
        rank = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order_by)
        )
        return candidates_df.withColumn("place", rank).filter(F.col("place") <= limit)

    salted_df = rows.withColumn("_heat", F.spark_partition_id() % spread)
    return select_top_n(select_top_n(salted_df, *keys, "_heat").drop("_heat"), *keys)


def with_rank(summary_df: DataFrame, order_by: SortOrder) -> DataFrame:
    """Sort and rank a small result, such as a top-k list or one row per country or condition."""
    return summary_df.select(
        F.row_number().over(Window.orderBy(*order_by)).alias("place"), "*"
    ).orderBy("place")


def position_block(position_col: str) -> Column:
    """Bucket a batch's consecutive positions into bounded blocks that can be numbered in parallel."""
    return F.shiftright(position_col, _BLOCK_BITS)


def partition_by_range(rows: DataFrame, order_by: SortOrder) -> DataFrame:
    """Range-partition the rows into slices of similar size, with the partition ID in ``_slice``.

    Range boundaries are sampled and differ between evaluations, so any result derived from them
    must be materialized before it is reused.
    """
    return rows.repartitionByRange(*order_by).withColumn(
        SLICE_COLUMN, F.spark_partition_id()
    )


def _collect_slice_aggregates(sliced_df: DataFrame, *aggregates: Column) -> list[Row]:
    """Collect one aggregate row per slice, in order. The result is bounded by the shuffle partition count."""
    return sorted(sliced_df.groupBy(SLICE_COLUMN).agg(*aggregates).collect())


def _lookup_by_slice(
    slice_stats: Sequence[Row], values: Iterable[float], data_type: DataType
) -> Column:
    """Build a column that looks up the value for each row's slice."""
    value_by_slice = {
        row[SLICE_COLUMN]: value for row, value in zip(slice_stats, values)
    }
    lookup = [
        value_by_slice.get(slice_id, 0)
        for slice_id in range(max(value_by_slice, default=0) + 1)
    ]
    return F.get(
        F.from_json(F.lit(json.dumps(lookup)), ArrayType(data_type)),
        F.col(SLICE_COLUMN),
    )


def with_row_number(rows: DataFrame, order_by: SortOrder, output_col: str) -> DataFrame:
    """Add consecutive 1-based row numbers to a DataFrame of any size, using one distributed sort."""
    sorted_df = partition_by_range(rows, order_by).sortWithinPartitions(*order_by)
    sorted_df = materialize(
        sorted_df.withColumn(output_col, F.monotonically_increasing_id())
    )
    slice_stats = _collect_slice_aggregates(
        sorted_df, F.count("*").alias("size"), F.max(output_col).alias("last")
    )
    offsets = (
        end - row.last
        for end, row in zip(accumulate(row.size for row in slice_stats), slice_stats)
    )
    return sorted_df.select(
        (F.col(output_col) + _lookup_by_slice(slice_stats, offsets, LongType())).alias(
            output_col
        ),
        *rows.columns,
    )


def with_running_totals(
    rows: DataFrame, order_by: SortOrder, **totals: str
) -> DataFrame:
    """Add a cumulative sum, including the current row, for each ``name=column``; nulls count as 0."""
    return compute_running_and_grand_totals(rows, order_by, **totals)[0]


def compute_running_and_grand_totals(
    rows: DataFrame, order_by: SortOrder, **totals: str
) -> tuple[DataFrame, list[float]]:
    """Return the result of ``with_running_totals`` and, at no extra cost, each column's grand total.

    Each slice computes a local cumulative sum, which is offset by the totals of the preceding slices.
    """
    running_window = (
        Window.partitionBy(SLICE_COLUMN)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    local_sums = {
        name: F.zeroifnull(F.sum(column).over(running_window))
        for name, column in totals.items()
    }
    local_sums_df = materialize(
        partition_by_range(rows, order_by).withColumns(local_sums)
    )
    slice_totals = _collect_slice_aggregates(
        local_sums_df,
        *(F.zeroifnull(F.sum(column)).alias(name) for name, column in totals.items()),
    )

    def get_slice_offset(name: str) -> Column:
        return _lookup_by_slice(
            slice_totals,
            accumulate((row[name] for row in slice_totals), initial=0),
            local_sums_df.schema[name].dataType,
        )

    running_df = local_sums_df.withColumns(
        {name: F.col(name) + get_slice_offset(name) for name in totals}
    ).drop(SLICE_COLUMN)
    return running_df, [sum(row[name] for row in slice_totals) for name in totals]


def with_running_aggregates(
    rows: DataFrame, order_by: SortOrder, **aggregates: Callable[[str], Column]
) -> DataFrame:
    """Replace each named column with its cumulative aggregate, such as ``sum`` or ``max``, including the current row.

    Each slice is processed independently, starting from a seed row that aggregates all preceding slices.
    """
    sliced_df = materialize(partition_by_range(rows, order_by))
    slice_aggs_df = sliced_df.groupBy(SLICE_COLUMN).agg(
        *(agg_fn(name).alias(name) for name, agg_fn in aggregates.items())
    )
    preceding_window = Window.orderBy(SLICE_COLUMN).rowsBetween(
        Window.unboundedPreceding, -1
    )
    seeds_df = slice_aggs_df.withColumns(
        {
            name: agg_fn(name).over(preceding_window)
            for name, agg_fn in aggregates.items()
        }
    )
    seeded_df = sliced_df.unionByName(
        seeds_df.withColumn("_leads", F.lit(True)), allowMissingColumns=True
    )
    running_window = (
        Window.partitionBy(SLICE_COLUMN)
        .orderBy(F.desc("_leads"), *order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_df = seeded_df.withColumns(
        {name: agg_fn(name).over(running_window) for name, agg_fn in aggregates.items()}
    )
    return running_df.filter(F.isnull("_leads")).drop(SLICE_COLUMN, "_leads")
