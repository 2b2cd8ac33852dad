"""Numeric comparison and rounding helpers. NaN is treated as a missing value throughout the library."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType


def measure(name: str) -> Column:
    """Return a double column with NaN replaced by null."""
    return F.expr(f"nanvl(`{name}`, NULL)")


def finite_or_null(name: str) -> Column:
    """Return a double column with NaN and infinite values replaced by null."""
    return F.expr(f"if(abs(`{name}`) < double('inf'), `{name}`, NULL)")


def nan_as_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every double column."""
    double_cols = [field.name for field in df.schema if field.dataType == DoubleType()]
    return df.replace(math.nan, None, subset=double_cols)


def is_above(name: str, threshold: float) -> Column:
    """Return a ``name > threshold`` predicate that is false for NaN and supports Parquet predicate pushdown."""
    return F.expr(f"`{name}` > {threshold!r}D AND `{name}` <= double('inf')")


def round_scaled(value: Column, decimals: int) -> Column:
    """Round like NumPy: scale, round half to even and scale back, all in double precision."""
    scale = 10**decimals
    return F.rint(value * scale) / scale


def round_two_decimals(mean: Column, *, half_even: bool = False) -> Column:
    """Round a mean to two decimal places.

    Rounding to ten places first removes floating-point error caused by summation order, so halfway
    values round the same way regardless of partitioning.
    """
    pre_rounded = F.round(mean, 10)
    return F.bround(pre_rounded, 2) if half_even else F.round(pre_rounded, 2)


def rounded_mean(name: str) -> Column:
    """Return the mean of a measure, rounded to two decimal places."""
    return round_two_decimals(F.avg(measure(name)))


def percent(part: Column, total: Column) -> Column:
    """Return ``part`` as a percentage of ``total``, or null if the total is zero."""
    return F.try_divide(part * 100.0, total)
