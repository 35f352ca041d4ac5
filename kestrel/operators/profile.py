"""Table profiling: schema, missing values, copies, descriptive statistics,
frequencies, correlations, box-plot numbers and histograms.

Each profile reads its table once: all columns are summarised by a single
aggregate and the wide result is turned into long rows afterwards.  Exact
quantiles come from the distributed order statistics in
:mod:`kestrel.operators.ordered`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.operators.ordered import exact_quantiles


def _long(pairs: list[F.Column], alias: str = "r") -> F.Column:
    return F.explode(F.array(*pairs)).alias(alias)


def schema_profile(df: DataFrame) -> DataFrame:
    """One row per column in table order: position, name, declared Spark type,
    non-NULL count and total row count."""
    fields = df.schema.fields
    wide = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count(F.col(f.name)).alias(f"_nn{i}") for i, f in enumerate(fields)],
    )
    rows = _long(
        [
            F.struct(
                F.lit(i + 1).alias("position"),
                F.lit(f.name).alias("column_name"),
                F.lit(f.dataType.simpleString()).alias("data_type"),
                F.col(f"_nn{i}").alias("non_null"),
            )
            for i, f in enumerate(fields)
        ]
    )
    return wide.select(rows, "_rows").select(
        F.col("r.position").cast("int").alias("position"),
        "r.column_name",
        "r.data_type",
        F.col("r.non_null").cast("long").alias("non_null"),
        F.col("_rows").cast("long").alias("rows"),
    )


def null_profile(df: DataFrame, any_label: str = "*any*") -> DataFrame:
    """NULL count and share per column plus rows missing any value, in one pass."""
    cols = df.columns
    any_null = F.lit(False)
    for c in cols:
        any_null = any_null | F.col(c).isNull()
    wide = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(cols)],
        F.count_if(any_null).alias("_any"),
    )
    pairs = [
        F.struct(F.lit(c).alias("column_name"), F.col(f"_n{i}").alias("nulls"))
        for i, c in enumerate(cols)
    ] + [F.struct(F.lit(any_label).alias("column_name"), F.col("_any").alias("nulls"))]
    return wide.select(_long(pairs), "_rows").select(
        "r.column_name",
        F.col("r.nulls").cast("long").alias("nulls"),
        F.try_divide(F.col("r.nulls").cast("double"), F.col("_rows").cast("double")).alias("share"),
    )


def duplicate_profile(df: DataFrame) -> DataFrame:
    """Each distinct row that occurs more than once, with ``copies`` =
    occurrences - 1 (NULLs compare equal, as grouping treats them)."""
    return (
        df.groupBy(*df.columns)
        .agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") > 1)
        .select(*df.columns, (F.col("_n") - 1).cast("long").alias("copies"))
    )


def describe_numeric(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """count, mean, median, mode (ties: smallest), min, max, range, sample
    variance and deviation, and the quartiles of each column."""
    cols = list(cols)
    moments = df.agg(
        *[
            F.struct(
                F.count(c).alias("count"),
                F.avg(c).alias("mean"),
                F.min(c).cast("double").alias("min"),
                F.max(c).cast("double").alias("max"),
                F.var_samp(c).alias("variance"),
                F.stddev_samp(c).alias("std"),
            ).alias(f"_m{i}")
            for i, c in enumerate(cols)
        ]
    )
    long_m = moments.select(
        _long([F.struct(F.lit(c).alias("column_name"), F.col(f"_m{i}").alias("m")) for i, c in enumerate(cols)])
    ).select("r.column_name", "r.m.*")
    quart = exact_quantiles(df, cols, [0.5, 0.25, 0.75], feature_col="column_name").select(
        "column_name", F.col("q_0").alias("median"), F.col("q_1").alias("q1"), F.col("q_2").alias("q3")
    )
    modes = value_mode(df, cols)
    return (
        long_m.join(quart, on="column_name", how="left")
        .join(modes, on="column_name", how="left")
        .select(
            "column_name",
            F.col("count").cast("long").alias("count"),
            "mean",
            "median",
            "mode",
            "min",
            "max",
            (F.col("max") - F.col("min")).alias("range"),
            "variance",
            "std",
            "q1",
            "q3",
        )
    )


def value_mode(df: DataFrame, cols: Sequence[str], name: str = "column_name") -> DataFrame:
    """Most frequent non-NULL value of each column, ties to the smallest,
    from per-value counts (a hot value is one row after the partial step)."""
    long = df.select(
        _long([F.struct(F.lit(c).alias(name), F.col(c).cast("double").alias("v")) for c in cols])
    ).select(f"r.{name}", "r.v").where(F.col("v").isNotNull())
    counts = long.groupBy(name, "v").agg(F.count(F.lit(1)).alias("n"))
    return counts.groupBy(name).agg(
        F.min_by("v", F.struct(-F.col("n"), F.col("v"))).alias("mode")
    )


def value_counts(df: DataFrame, col: str) -> DataFrame:
    """Frequency and share of each non-NULL value; the most frequent value
    (ties: smallest) is flagged."""
    counts = df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("n"))
    stats = counts.agg(
        F.sum("n").alias("total"),
        F.min_by(col, F.struct(-F.col("n"), F.col(col))).alias("mode"),
    )
    return counts.select(
        col,
        F.col("n").cast("long").alias("n"),
        (F.col("n") / stats.select("total").scalar()).alias("share"),
        (F.col(col) == stats.select("mode").scalar()).alias("is_mode"),
    )


def distinct_counts(df: DataFrame, cols: Sequence[str], list_col: str | None = None) -> DataFrame:
    """Distinct non-NULL values per column (exact), with the sorted distinct
    values of ``list_col``."""
    wide = df.agg(*[F.count_distinct(c).alias(f"_d{i}") for i, c in enumerate(cols)])
    long = wide.select(
        _long([F.struct(F.lit(c).alias("column_name"), F.col(f"_d{i}").alias("n")) for i, c in enumerate(cols)])
    ).select("r.column_name", F.col("r.n").cast("long").alias("n_distinct"))
    if list_col is None:
        return long.select("*", F.lit(None).cast("array<string>").alias("examples"))
    values = (
        df.where(F.col(list_col).isNotNull())
        .select(F.col(list_col).cast("string").alias("v"))
        .distinct()
        .agg(F.array_sort(F.collect_list("v")).alias("examples"))
        .select(F.lit(list_col).alias("column_name"), "examples")
    )
    return long.join(values, on="column_name", how="left")


def correlation_long(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Pearson r for every ordered pair over pairwise-complete rows, from one
    aggregate of per-pair sums."""
    cols = list(cols)
    aggs = []
    for i, x in enumerate(cols):
        for j, y in enumerate(cols):
            if j < i:
                continue
            both = F.col(x).isNotNull() & F.col(y).isNotNull()
            xv = F.when(both, F.col(x).cast("double"))
            yv = F.when(both, F.col(y).cast("double"))
            aggs.append(F.corr(xv, yv).alias(f"_r{i}_{j}"))
    wide = df.agg(*aggs)
    pairs = []
    for i, x in enumerate(cols):
        for j, y in enumerate(cols):
            a, b = (i, j) if i <= j else (j, i)
            r = F.col(f"_r{a}_{b}")
            if i == j:
                r = F.when(r.isNotNull(), F.lit(1.0))
            pairs.append(F.struct(F.lit(x).alias("x"), F.lit(y).alias("y"), r.alias("r")))
    return wide.select(_long(pairs)).select("r.x", "r.y", F.col("r.r").alias("r"))


def box_stats(df: DataFrame, value: str, by: str, k: float = 1.5) -> DataFrame:
    """Quartiles, whiskers (extreme values inside the fences) and outlier
    count per group."""
    rows = df.where(F.col(value).isNotNull()).select(by, value)
    q = exact_quantiles(rows, [value], [0.25, 0.5, 0.75], group_cols=[by]).select(
        by, "n", F.col("q_0").alias("q1"), F.col("q_1").alias("median"), F.col("q_2").alias("q3")
    )
    iqr = F.col("q3") - F.col("q1")
    fences = q.select("*", (F.col("q1") - k * iqr).alias("lo"), (F.col("q3") + k * iqr).alias("hi"))
    inside = (F.col(value) >= F.col("lo")) & (F.col(value) <= F.col("hi"))
    tails = (
        rows.join(fences.select(by, "lo", "hi"), on=by, how="inner")
        .groupBy(by)
        .agg(
            F.min(F.when(inside, F.col(value))).alias("whisker_low"),
            F.max(F.when(inside, F.col(value))).alias("whisker_high"),
            F.count_if(~inside).alias("outliers"),
        )
    )
    return fences.join(tails, on=by, how="inner").select(
        by,
        F.col("n").cast("long").alias("n"),
        "q1",
        "median",
        "q3",
        "whisker_low",
        "whisker_high",
        F.col("outliers").cast("long").alias("outliers"),
    )


def histogram(df: DataFrame, col: str, bins: int = 10) -> DataFrame:
    """Equal-width counts between the smallest and largest value; the maximum
    falls in the last bin; empty bins are listed with n = 0."""
    spark = df.sparkSession
    x = F.col(col).cast("double")
    rng = df.agg(F.min(x).alias("lo"), F.max(x).alias("hi"))
    lo = rng.select("lo").scalar()
    hi = rng.select("hi").scalar()
    width = (hi - lo) / F.lit(float(bins))
    idx = F.when(width == 0, F.lit(1)).otherwise(
        F.least(F.floor((x - lo) / width).cast("int") + 1, F.lit(bins))
    )
    counts = df.where(x.isNotNull()).groupBy(idx.alias("bin")).agg(F.count(F.lit(1)).alias("n"))
    grid = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    edges = grid.select(
        "bin",
        (lo + (F.col("bin") - 1) * width).alias("lo"),
        (lo + F.col("bin") * width).alias("hi"),
    )
    return edges.join(counts, on="bin", how="left").select(
        "bin", "lo", "hi", F.coalesce("n", F.lit(0)).cast("long").alias("n")
    ).where(lo.isNotNull())
