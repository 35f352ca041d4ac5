"""Reproducible train/test splits and cross-validation folds.

Randomness comes from a seeded hash of the row id, never from row order or
partitioning, so the same seed and data give the same assignment on any
cluster.  Exact-size splits rank rows by that hash with the distributed
positions of :mod:`kestrel.operators.ordered`.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kestrel.operators.ordered import kth_key, row_positions

_UNIT = float(2**53)


def hash_unit(id_col: str, seed: int) -> Column:
    """A deterministic pseudo-random number in [0, 1) per id and seed."""
    h = F.xxhash64(F.lit(seed), F.col(id_col))
    return F.pmod(h, F.lit(2**53)).cast("double") / F.lit(_UNIT)


def split_random(
    df: DataFrame, id_col: str, fractions: Sequence[float], names: Sequence[str], seed: int = 42
) -> Column:
    """Split label per row: the first name whose cumulative fraction exceeds
    the row's hash draw (shares are approximate, assignment exact per id)."""
    u = hash_unit(id_col, seed)
    total = float(sum(fractions))
    acc = 0.0
    expr = None
    for frac, name in zip(fractions[:-1], names[:-1]):
        acc += frac / total
        expr = F.when(u < acc, name) if expr is None else expr.when(u < acc, name)
    return expr.otherwise(names[-1]) if expr is not None else F.lit(names[-1])


def hash_positions(df: DataFrame, id_col: str, seed: int, by: Sequence[str] = (), name: str = "position") -> DataFrame:
    """1-based position of each row in seeded-hash order (ties by id), per group."""
    keyed = df.withColumn("_h", F.xxhash64(F.lit(seed), F.col(id_col)))
    pos = row_positions(keyed, [F.col("_h"), F.col(id_col)], group_cols=by, name=name)
    return pos.drop("_h")


def split_stratified(
    df: DataFrame,
    id_col: str,
    label: str,
    fractions: Sequence[float] = (0.6, 0.2, 0.2),
    names: Sequence[str] = ("train", "validation", "test"),
    seed: int = 42,
) -> DataFrame:
    """Exact per-class split: round(f*n) rows of each class (half up) go to
    each split but the last, which takes the rest."""
    pos = hash_positions(df, id_col, seed, by=[label])
    sizes = df.groupBy(label).agg(F.count(F.lit(1)).alias("_n"))
    placed = pos.join(sizes, on=label, how="inner")
    cut = F.lit(0)
    expr = None
    for frac, name in zip(fractions[:-1], names[:-1]):
        cut = cut + F.floor(F.lit(float(frac)) * F.col("_n") + 0.5)
        cond = F.col("position") <= cut
        expr = F.when(cond, name) if expr is None else expr.when(cond, name)
    return placed.withColumn("split", expr.otherwise(names[-1])).drop("position", "_n")


def split_ordered(df: DataFrame, order: Sequence[str], fraction: float = 0.8) -> DataFrame:
    """First floor(fraction*n) rows in the ascending order of the (unique)
    key columns ``order`` are 'train', the rest 'test'.  Only the boundary
    key is looked up; the split itself is a filter on the key."""
    order = list(order)
    n = df.count()
    k = math.floor(fraction * n)
    boundary = kth_key(df, order, k)
    if boundary is None:
        return df.withColumn("split", F.lit("train" if k >= n and n > 0 else "test"))
    key = F.struct(*[F.col(c) for c in order])
    edge = F.struct(*[F.lit(v).alias(c) for c, v in zip(order, boundary)])
    return df.withColumn("split", F.when(key <= edge, "train").otherwise("test"))


def kfold(df: DataFrame, id_col: str, k: int = 5, seed: int = 42, stratify: str | None = None) -> DataFrame:
    """Fold 0..k-1 per row, dealt round-robin in seeded-hash order (within
    each class when ``stratify``), so fold sizes differ by at most one."""
    by = [stratify] if stratify else []
    pos = hash_positions(df, id_col, seed, by=by)
    return pos.withColumn("fold", F.pmod(F.col("position") - 1, F.lit(k)).cast("int")).drop("position")


def shuffle_splits(
    df: DataFrame, id_col: str, repeats: int = 10, test_fraction: float = 0.2, seed: int = 42, stratify: str | None = None
) -> DataFrame:
    """(id, repeat, is_test): a new random test set of ceil(fraction * n) rows
    per repeat.  With ``stratify`` each class gives its share of them, to
    within one row."""
    by = [stratify] if stratify else []
    sizes = [tuple(r) for r in df.groupBy(*by).count().collect()]
    n = sum(size for *_, size in sizes)
    tested = math.ceil(round(test_fraction * n, 6))
    shares = [(*group, tested * size // n, tested * size % n) for *group, size in sizes]
    left = tested - sum(whole for *_, whole, _ in shares)
    shares.sort(key=lambda r: (-r[-1], str(r[:-2])))
    quotas = [(*group, whole + (i < left)) for i, (*group, whole, _) in enumerate(shares)]
    columns = ", ".join([*(f"{c} {df.schema[c].dataType.simpleString()}" for c in by), "quota bigint"])
    rows = df.select(id_col, *by, F.explode(F.sequence(F.lit(0), F.lit(repeats - 1))).alias("repeat"))
    drawn = rows.withColumn("_h", F.xxhash64(F.lit(seed), "repeat", id_col))
    placed = row_positions(drawn, [F.col("_h"), F.col(id_col)], group_cols=["repeat", *by], name="position")
    quota = F.broadcast(df.sparkSession.createDataFrame(quotas, columns))
    placed = placed.join(quota, by) if by else placed.crossJoin(quota)
    return placed.select(id_col, "repeat", (F.col("position") <= F.col("quota")).alias("is_test"))
