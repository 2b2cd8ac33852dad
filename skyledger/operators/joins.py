"""Helpers for joins that Spark does not optimize well by default."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def join_aggregate(
    df: DataFrame, aggregate_df: DataFrame, on: str | list[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to an aggregate that is grouped by the join keys.

    AQE splits skewed partitions only if both sides come directly from a shuffle, but Spark would
    run the final aggregation in the join stage. Rebalancing the aggregate enables skew join
    optimization and still lets Spark broadcast that side if it is small enough.
    """
    return df.join(aggregate_df.hint("rebalance"), on, how)


def broadcast_if_small(materialized_df: DataFrame, max_rows: int) -> DataFrame:
    """Count a materialized DataFrame of fixed-width rows and add a broadcast hint if it has at most ``max_rows``.

    Broadcasting avoids shuffling the much wider side of the join. Larger inputs use a shuffle join.
    """
    return (
        F.broadcast(materialized_df)
        if materialized_df.count() <= max_rows
        else materialized_df
    )


def date_partition_filter(df: DataFrame) -> Column:
    """Build a predicate that matches ``date`` against the distinct dates in ``df``.

    Dates have low cardinality, so they are safe to collect. A literal IN list enables partition
    pruning, which a semi join may not.
    """
    dates = df.select(F.col("date").cast("string")).dropna().distinct().collect()
    literals = ", ".join(f"DATE '{row.date}'" for row in dates)
    return F.expr(f"date IN ({literals})" if dates else "false")
