"""Global order without a single-partition window.

A window with no ``partitionBy`` sorts every row in one task.  Ranks, running
counts, exact quantiles and ROC curves need a global order, so they are built
on :func:`running_totals`, which

1. range-partitions the rows on (group, order) so each task holds a
   contiguous slice of the order,
2. computes running sums inside each slice with a window keyed by the slice,
3. adds the totals of all earlier slices of the same group, taken from a tiny
   per-slice aggregate (at most ``slices + groups`` rows).

Callers usually aggregate to distinct order values first, which also turns a
hot value into a single row before any shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kestrel.session import shared_dir

_PID = "_slice"


def _slices(df: DataFrame, n: int | None) -> int:
    if n:
        return n
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))


def running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column],
    sum_cols: Sequence[str],
    suffix: str = "_cum",
    slices: int | None = None,
) -> DataFrame:
    """Add ``<col><suffix>``: the inclusive running sum of each ``sum_cols``
    column over rows ordered by ``order`` within ``group_cols``.

    Rows that tie on (group, order) receive consecutive sums in an arbitrary
    order, so callers that need tie semantics aggregate ties first.
    """
    group_cols = list(group_cols)
    order = list(order)
    n = _slices(df, slices)
    shared_dir(df.sparkSession)
    # The slice id is read twice below (per-slice totals and local sums).  Range
    # boundaries come from a sample, so two evaluations of the shuffle could
    # disagree; a reliable checkpoint fixes one assignment and cuts lineage.
    ranged = (
        df.repartitionByRange(n, *[F.col(g) for g in group_cols], *order)
        .withColumn(_PID, F.spark_partition_id())
        .checkpoint(eager=True)
    )
    slice_totals = ranged.groupBy(_PID, *group_cols).agg(
        *[F.sum(c).alias(f"_t_{c}") for c in sum_cols]
    )
    earlier = (
        Window.partitionBy(*group_cols)
        .orderBy(_PID)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = slice_totals.select(
        _PID,
        *group_cols,
        *[F.coalesce(F.sum(f"_t_{c}").over(earlier), F.lit(0)).alias(f"_o_{c}") for c in sum_cols],
    )
    local = Window.partitionBy(_PID, *group_cols).orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    with_local = ranged.select(
        "*", *[F.sum(c).over(local).alias(f"_l_{c}") for c in sum_cols]
    )
    joined = with_local.join(offsets, on=[_PID, *group_cols], how="left")
    out_cols = [c for c in df.columns]
    return joined.select(
        *out_cols,
        *[(F.col(f"_l_{c}") + F.col(f"_o_{c}")).alias(f"{c}{suffix}") for c in sum_cols],
    )


def row_positions(
    df: DataFrame, order: Sequence[Column], group_cols: Sequence[str] = (), name: str = "position"
) -> DataFrame:
    """1-based position of each row in a total order (order keys must be unique)."""
    counted = df.withColumn("_one", F.lit(1).cast("long"))
    ranked = running_totals(counted, group_cols, order, ["_one"])
    return ranked.withColumnRenamed("_one_cum", name).drop("_one")


def kth_key(df: DataFrame, order_cols: Sequence[str], k: int, slices: int | None = None):
    """The values of ``order_cols`` at 1-based position ``k`` of the
    ascending total order (keys must be unique), or None when k is out of
    range.  Range slices are counted (a table of at most ``slices`` rows) and
    only the slice holding position k is scanned."""
    if k < 1:
        return None
    n = _slices(df, slices)
    shared_dir(df.sparkSession)
    ranged = (
        df.select(*order_cols)
        .repartitionByRange(n, *[F.col(c) for c in order_cols])
        .withColumn(_PID, F.spark_partition_id())
        .checkpoint(eager=True)
    )
    counts = sorted((r[_PID], r["count"]) for r in ranged.groupBy(_PID).count().collect())
    before = 0
    for pid, c in counts:
        if before < k <= before + c:
            local = Window.partitionBy(_PID).orderBy(*[F.col(x) for x in order_cols])
            row = (
                ranged.where(F.col(_PID) == pid)
                .select(*order_cols, F.row_number().over(local).alias("_rn"))
                .where(F.col("_rn") == k - before)
                .first()
            )
            return tuple(row[c] for c in order_cols)
        before += c
    return None


def competition_rank(
    df: DataFrame,
    order: Sequence[Column],
    key_cols: Sequence[str],
    group_cols: Sequence[str] = (),
    name: str = "rank",
) -> DataFrame:
    """SQL ``rank()``: 1 + number of rows strictly ahead in ``order``.

    Rows are first collapsed to distinct ``key_cols`` (the columns ``order``
    reads), ranked, and the rank is joined back on the key.
    """
    keys = [*group_cols, *key_cols]
    distinct = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    ranked = running_totals(distinct, group_cols, order, ["_n"])
    ranks = ranked.select(*keys, (F.col("_n_cum") - F.col("_n") + 1).cast("int").alias(name))
    return df.join(ranks, on=keys, how="left")


SKETCH_ACCURACY = 10_000
"""A sketched quantile is off by at most one row in this many."""


def _long_values(df: DataFrame, value_cols: Sequence[str], group_cols: list[str], feature_col: str) -> DataFrame:
    pairs = [F.struct(F.lit(c).alias(feature_col), F.col(c).cast("double").alias("value")) for c in value_cols]
    long = df.select(*group_cols, F.explode(F.array(*pairs)).alias("_kv"))
    return long.select(*group_cols, f"_kv.{feature_col}", "_kv.value").where(F.col("value").isNotNull())


def exact_quantiles(
    df: DataFrame,
    value_cols: Sequence[str],
    probs: Sequence[float],
    group_cols: Sequence[str] = (),
    feature_col: str = "feature",
    accuracy: int = SKETCH_ACCURACY,
) -> DataFrame:
    """Linearly interpolated quantiles (NumPy's default, DuckDB's
    ``quantile_cont``) of each column in ``value_cols``, per group.

    One pass sketches each group and brackets every wanted rank between two
    values.  A second pass counts what lies below each bracket and how often
    each value inside it occurs.  Only those values, about four in ``accuracy`` of a
    large group's rows, are sorted, so neither a large group nor a frequent
    value is ever held in one task.

    Returns one row per (group..., feature) with ``n`` and one column
    ``q_<i>`` per probability, in ``probs`` order.
    """
    keys = [*group_cols, feature_col]
    long = _long_values(df, value_cols, list(group_cols), feature_col)
    # A bracket must reach two rows beyond the sketch's error, so small groups need wide ones.
    slacks = [2 / accuracy, max(0.05, 2 / accuracy)]
    edges = [[min(max(p + side, 0.0), 1.0) for p in probs for side in (-slack, slack)] for slack in slacks]
    sketched = long.groupBy(*keys).agg(
        F.count("*").alias("n"),
        F.array(F.min("value"), F.max("value")).alias("_range"),
        *(F.percentile_approx("value", own, accuracy).alias(f"_edges{i}") for i, own in enumerate(edges)),
    )
    bounds = F.flatten(F.array_repeat("_range", len(probs)))
    for i, slack in reversed(list(enumerate(slacks))):
        bounds = F.when(F.col("n") * (slack - 1 / accuracy) >= 2, F.col(f"_edges{i}")).otherwise(bounds)
    places = F.transform(F.array(*[F.lit(float(p)) for p in probs]), lambda p, i: F.struct(i.alias("i"), (p * (F.col("n") - 1)).alias("rank")))
    brackets = F.transform(
        places, lambda at: F.struct(at["i"].alias("i"), at["rank"].alias("rank"), F.col("_bounds")[2 * at["i"]].alias("low"), F.col("_bounds")[2 * at["i"] + 1].alias("high"))
    )
    sketched = sketched.withColumn("_bounds", bounds)
    sketched = sketched.select(*[F.col(k).alias(f"_{k}") for k in keys], "n", brackets.alias("_brackets"))
    same = reduce(and_, (F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys))
    # Values outside a bracket only add to its count: those below it as NULL, those above it not at all.
    inside = (
        # one small row per group; a join by key would send all rows of a group to one task
        long.join(F.broadcast(sketched), same)
        .select(*keys, "n", "value", F.explode("_brackets").alias("_b"))
        .where(F.col("value") <= F.col("_b.high"))
        .groupBy(*keys, "n", "_b.i", "_b.rank", F.when(F.col("value") >= F.col("_b.low"), F.col("value")).alias("value"))
        .agg(F.count("*").alias("_n"))
    )
    upto = Window.partitionBy(*keys, "i").orderBy(F.col("value").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, 0)
    placed = inside.withColumn("_end", F.sum("_n").over(upto))
    at = lambda rank: F.max(F.when((F.col("_end") > rank) & (F.col("_end") - F.col("_n") <= rank), F.col("value")))
    low, high = at(F.floor("rank")), at(F.ceil("rank"))
    found = placed.groupBy(*keys, "n", "i", "rank").agg((low + (high - low) * (F.col("rank") - F.floor("rank"))).alias("q"))
    return found.groupBy(*keys, "n").agg(*[F.max(F.when(F.col("i") == i, F.col("q"))).alias(f"q_{i}") for i in range(len(probs))])
