"""Joining each row to the latest row of another table at or before its time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def as_of_join(left: DataFrame, right: DataFrame, left_time: str, right_time: str, by: Sequence[str] = (), slice_seconds: int = 86_400) -> DataFrame:
    """``left`` with the columns of the last row of ``right`` that has the same ``by`` and a time not after its own.

    Time is cut into slices.  The rows of ``right`` in a slice become one list,
    which also holds the last row before the slice, so every left row needs the
    list of its own slice only: an equi-join that finds one row at most.  Only
    the lists are ordered across slices, and a small ``right`` is broadcast.
    ``slice_seconds`` should be short enough that a list stays small.

    Of several rows of one time the greatest counts, by the columns of
    ``right`` in order.  Rows without an earlier partner, a time or a key keep
    NULLs.  The columns of ``right`` but for ``by`` must have names of their own.
    """
    place = lambda time: F.floor(F.unix_micros(time) / (slice_seconds * 1_000_000)).alias("_slice")
    keys = [*by, "_slice"]
    rest = [name for name in right.columns if name not in (*by, right_time)]
    option = F.struct(F.col(right_time).alias("_at"), *rest)
    own = right.where(F.col(right_time).isNotNull()).groupBy(*by, place(F.col(right_time))).agg(F.collect_set(option).alias("_own"))
    slices = left.select(*by, place(F.col(left_time))).distinct().join(own, keys, "full")
    earlier = Window.partitionBy(*(by or [F.lit(0)])).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    before = F.last(F.array_max("_own"), ignorenulls=True).over(earlier)
    options = slices.select(*keys, F.array_compact(F.concat(F.coalesce("_own", F.array()), F.array(before))).alias("_options"))
    found: Column = F.array_max(F.filter("_options", lambda row: row["_at"] <= F.col(left_time)))
    joined = left.withColumn("_slice", place(F.col(left_time))).join(options, keys, "left").withColumn("_found", found)
    return joined.select(*left.columns, F.col("_found._at").alias(right_time), *(F.col(f"_found.{name}").alias(name) for name in rest))
