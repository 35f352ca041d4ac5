"""Feature drift between a training period and production.

Snapshots (moments and exact quantiles per feature) are one aggregate plus the
distributed quantile operator.  The population stability index bins
production and training values by training quantile edges; the edges are a
handful of numbers per feature, applied as literal expressions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kestrel.operators.ordered import exact_quantiles

TINY = 1e-12


def _long(df: DataFrame, features: Sequence[str]) -> DataFrame:
    return df.select(
        F.explode(
            F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value")) for f in features])
        ).alias("kv")
    ).select("kv.feature", "kv.value")


def moments(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Per feature over non-NULL values: n, mean, population std, min, max."""
    return (
        _long(df, features)
        .where(F.col("value").isNotNull())
        .groupBy("feature")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.avg("value").alias("mean"),
            F.stddev_pop("value").alias("std"),
            F.min("value").alias("min"),
            F.max("value").alias("max"),
        )
    )


def feature_snapshot(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Moments and the 0, 25, 50, 75 and 100th interpolated percentiles."""
    q = exact_quantiles(df, features, [0.0, 0.25, 0.5, 0.75, 1.0]).select(
        "feature",
        F.col("q_0").alias("q00"),
        F.col("q_1").alias("q25"),
        F.col("q_2").alias("q50"),
        F.col("q_3").alias("q75"),
        F.col("q_4").alias("q100"),
    )
    return moments(df, features).join(q, on="feature", how="left").select(
        "feature", F.col("n").cast("long").alias("n"), "mean", "std", "min", "max", "q00", "q25", "q50", "q75", "q100"
    )


def mean_shift(train: DataFrame, prod: DataFrame, features: Sequence[str], z_threshold: float = 3.0) -> DataFrame:
    """Train and production means and stds, the mean shift in train stds,
    the std ratio and the drift flag."""
    t = moments(train, features).select(
        "feature", F.col("mean").alias("train_mean"), F.col("std").alias("train_std")
    )
    p = moments(prod, features).select("feature", F.col("mean").alias("prod_mean"), F.col("std").alias("prod_std"))
    s = F.when(F.col("train_std").isNull() | (F.col("train_std") < TINY), F.lit(1.0)).otherwise(F.col("train_std"))
    z = (F.col("prod_mean") - F.col("train_mean")) / s
    return t.join(p, on="feature", how="full").select(
        "feature",
        "train_mean",
        "train_std",
        "prod_mean",
        "prod_std",
        z.alias("mean_z"),
        (F.col("prod_std") / s).alias("std_ratio"),
        (F.abs(z) >= z_threshold).alias("flag"),
    )


SNAPSHOT_PROBS = [0.0, 0.25, 0.5, 0.75, 1.0]


def train_quantiles(train: DataFrame, features: Sequence[str], bins: int = 10) -> dict[str, dict[float, float]]:
    """One exact quantile pass giving both the snapshot quantiles and the
    PSI edges of every feature (a few numbers per feature)."""
    probs = sorted(set(SNAPSHOT_PROBS) | {k / bins for k in range(bins + 1)})
    rows = exact_quantiles(train, features, probs).collect()
    return {r["feature"]: {p: r[f"q_{i}"] for i, p in enumerate(probs)} for r in rows}


def psi_edges(
    train: DataFrame, features: Sequence[str], bins: int = 10, quantiles: dict | None = None
) -> dict[str, list[float]]:
    """Training quantile edges at 0, 1/bins, ..., 1; an edge not above its
    predecessor becomes the predecessor + 1e-12."""
    q = quantiles if quantiles is not None else train_quantiles(train, features, bins)
    edges = {}
    for f, by_p in q.items():
        e = [by_p[k / bins] for k in range(bins + 1)]
        for k in range(1, len(e)):
            if not e[k] > e[k - 1]:
                e[k] = e[k - 1] + 1e-12
        edges[f] = e
    return edges


def snapshot_from(train: DataFrame, features: Sequence[str], quantiles: dict) -> DataFrame:
    """Moments of the training rows joined with already computed quantiles."""
    spark = train.sparkSession
    q = spark.createDataFrame(
        [(f, *[quantiles[f][p] for p in SNAPSHOT_PROBS]) for f in quantiles],
        "feature string, q00 double, q25 double, q50 double, q75 double, q100 double",
    )
    return moments(train, features).join(q, on="feature", how="left").select(
        "feature", F.col("n").cast("long").alias("n"), "mean", "std", "min", "max", "q00", "q25", "q50", "q75", "q100"
    )


def _bin_expr(value: Column, edges: list[float]) -> Column:
    """Bin k for e_k <= v < e_k+1, the last bin closed; NULL outside."""
    last = len(edges) - 2
    expr = None
    for k in range(last + 1):
        lo, hi = edges[k], edges[k + 1]
        cond = (value >= lo) & ((value < hi) if k < last else (value <= hi))
        expr = F.when(cond, F.lit(k)) if expr is None else expr.when(cond, F.lit(k))
    return expr


def psi(
    train: DataFrame,
    prod: DataFrame,
    features: Sequence[str],
    bins: int = 10,
    eps: float = 1e-6,
    quantiles: dict | None = None,
) -> DataFrame:
    """Population stability index per feature: sum over bins of
    (p - t) * ln(p / t) with shares floored at ``eps``; values outside the
    training range are ignored."""
    edges = psi_edges(train, features, bins, quantiles)

    def binned(df: DataFrame, period: str) -> DataFrame:
        lng = _long(df, features).where(F.col("value").isNotNull())
        b = None
        for f, e in edges.items():
            cond = F.col("feature") == f
            b = F.when(cond, _bin_expr(F.col("value"), e)) if b is None else b.when(cond, _bin_expr(F.col("value"), e))
        if b is None:
            b = F.lit(None).cast("int")
        return (
            lng.select("feature", b.alias("bin"))
            .where(F.col("bin").isNotNull())
            .groupBy("feature", "bin")
            .agg(F.count(F.lit(1)).alias(period))
        )

    spark = train.sparkSession
    grid = spark.createDataFrame([(f, k) for f in edges for k in range(bins)], "feature string, bin int")
    counts = (
        grid.join(binned(train, "t_n"), on=["feature", "bin"], how="left")
        .join(binned(prod, "p_n"), on=["feature", "bin"], how="left")
        .na.fill(0, ["t_n", "p_n"])
    )
    tot = counts.groupBy("feature").agg(F.sum("t_n").alias("t_tot"), F.sum("p_n").alias("p_tot"))
    shares = counts.join(tot, on="feature").select(
        "feature",
        F.greatest(F.col("t_n") / F.greatest(F.col("t_tot"), F.lit(1)), F.lit(eps)).alias("t"),
        F.greatest(F.col("p_n") / F.greatest(F.col("p_tot"), F.lit(1)), F.lit(eps)).alias("p"),
    )
    return shares.groupBy("feature").agg(
        F.sum((F.col("p") - F.col("t")) * F.log(F.col("p") / F.col("t"))).alias("psi")
    )


def percentile_gaps(
    train: DataFrame, prod: DataFrame, features: Sequence[str], probs: Sequence[float] = (0.05, 0.5, 0.95)
) -> DataFrame:
    """Per feature the mean absolute gap between train and production
    percentiles, plus an 'all' row averaging the feature gaps."""
    k = len(probs)
    qt = exact_quantiles(train, features, probs)
    qp = exact_quantiles(prod, features, probs)
    gap = sum((F.abs(F.col(f"t.q_{i}") - F.col(f"p.q_{i}")) for i in range(k)), F.lit(0.0)) / F.lit(float(k))
    per = qt.alias("t").join(qp.alias("p"), on="feature", how="inner").select("feature", gap.alias("gap"))
    overall = per.agg(F.avg("gap").alias("gap")).select(F.lit("all").alias("feature"), "gap")
    return per.unionByName(overall)
