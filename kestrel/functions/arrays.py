"""Array Column functions over numeric vectors (higher-order functions, no UDFs)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def all_finite(arr: Column) -> Column:
    return F.forall(arr, lambda x: ~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))))


def array_sum(arr: Column) -> Column:
    return F.aggregate(arr, F.lit(0.0), lambda acc, x: acc + x)


def positives_doubled(arr: Column) -> Column:
    return F.transform(F.filter(arr, lambda x: x > 0), lambda x: x * 2)


def distinct_in_order(arr: Column) -> Column:
    """Values with later repeats removed, first occurrences kept in order."""
    return F.array_distinct(arr)


def minmax_normalise(arr: Column) -> Column:
    """(x - min)/(max - min) per element; all zeros when max = min."""
    lo = F.array_min(arr)
    hi = F.array_max(arr)
    return F.transform(
        arr, lambda x: F.when(hi == lo, F.lit(0.0)).otherwise((x - lo) / (hi - lo))
    )


def dot(a: Column, b: Column) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda acc, x: acc + x)
