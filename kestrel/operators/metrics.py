"""Classification and probability metrics over score tables.

A score table has a 0/1 label column and a probability column, plus any
grouping columns (model version, split).  Every metric is an aggregate:

* confusion counts, reports and losses are one ``groupBy`` pass;
* grid sweeps put each score into its grid cell once and take reverse
  cumulative sums over the (small, fixed) grid instead of rescanning per
  threshold;
* exact ROC curves and tie-aware AUC group rows by distinct score and use the
  distributed running totals, so no task ever sorts a whole model's scores.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kestrel.operators.ordered import running_totals


def _ratio0(num: Column, den: Column) -> Column:
    """num/den, 0 when the denominator is 0."""
    return F.when(den == 0, F.lit(0.0)).otherwise(num.cast("double") / den.cast("double"))


def _f1(p: Column, r: Column) -> Column:
    return F.when((p + r) == 0, F.lit(0.0)).otherwise(2 * p * r / (p + r))


def confusion(
    df: DataFrame, by: Sequence[str], label: str = "y_true", score: str = "y_score", threshold: float = 0.5
) -> DataFrame:
    """tn, fp, fn, tp at ``score >= threshold`` with accuracy, precision,
    recall and F1 (each 0 on a zero denominator)."""
    pred = F.col(score) >= threshold
    y = F.col(label) == 1
    c = df.groupBy(*by).agg(
        F.count_if(~y & ~pred).alias("tn"),
        F.count_if(~y & pred).alias("fp"),
        F.count_if(y & ~pred).alias("fn"),
        F.count_if(y & pred).alias("tp"),
    )
    tp, fp, fn, tn = (F.col(x) for x in ("tp", "fp", "fn", "tn"))
    p = _ratio0(tp, tp + fp)
    r = _ratio0(tp, tp + fn)
    return c.select(
        *by,
        *[F.col(x).cast("long").alias(x) for x in ("tn", "fp", "fn", "tp")],
        _ratio0(tp + tn, tp + tn + fp + fn).alias("accuracy"),
        p.alias("precision"),
        r.alias("recall"),
        _f1(p, r).alias("f1"),
    )


def classification_report(
    df: DataFrame, by: Sequence[str], label: str = "y_true", score: str = "y_score", threshold: float = 0.5
) -> DataFrame:
    """Per-class precision, recall, F1 and support, with macro and weighted
    averages (support = total on the average rows)."""
    c = confusion(df, by, label, score, threshold)
    tp, fp, fn, tn = (F.col(x) for x in ("tp", "fp", "fn", "tn"))
    p1, r1 = _ratio0(tp, tp + fp), _ratio0(tp, tp + fn)
    p0, r0 = _ratio0(tn, tn + fn), _ratio0(tn, tn + fp)
    f1_1, f1_0 = _f1(p1, r1), _f1(p0, r0)
    s1, s0 = (tp + fn).cast("long"), (tn + fp).cast("long")
    total = s0 + s1

    def wavg(a: Column, b: Column) -> Column:
        return _ratio0(a * s0 + b * s1, total)

    rows = F.array(
        F.struct(F.lit("0").alias("row_label"), p0.alias("precision"), r0.alias("recall"), f1_0.alias("f1"), s0.alias("support")),
        F.struct(F.lit("1").alias("row_label"), p1.alias("precision"), r1.alias("recall"), f1_1.alias("f1"), s1.alias("support")),
        F.struct(
            F.lit("macro avg").alias("row_label"),
            ((p0 + p1) / 2).alias("precision"),
            ((r0 + r1) / 2).alias("recall"),
            ((f1_0 + f1_1) / 2).alias("f1"),
            total.alias("support"),
        ),
        F.struct(
            F.lit("weighted avg").alias("row_label"),
            wavg(p0, p1).alias("precision"),
            wavg(r0, r1).alias("recall"),
            wavg(f1_0, f1_1).alias("f1"),
            total.alias("support"),
        ),
    )
    return c.select(*by, F.explode(rows).alias("r")).select(*by, "r.*")


def probability_losses(
    df: DataFrame, by: Sequence[str], label: str = "y_true", score: str = "y_score", eps: float = 1e-15
) -> DataFrame:
    """Log loss (probabilities clipped to [eps, 1 - eps]) and Brier score."""
    p = F.least(F.greatest(F.col(score), F.lit(eps)), F.lit(1 - eps))
    y = F.col(label).cast("double")
    return df.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(-(y * F.log(p) + (1 - y) * F.log(1 - p))).alias("log_loss"),
        F.avg(F.pow(F.col(score) - y, 2)).alias("brier"),
    )


def accuracy_and_log_loss(
    df: DataFrame, label: str = "y_true", score: str = "y_score", threshold: float = 0.5, eps: float = 1e-15
) -> tuple[float | None, float | None]:
    """Accuracy at ``threshold`` and clipped log loss in one aggregate."""
    p = F.least(F.greatest(F.col(score), F.lit(eps)), F.lit(1 - eps))
    y = F.col(label).cast("double")
    r = df.agg(
        F.avg(((F.col(score) >= threshold).cast("double") == y).cast("double")).alias("acc"),
        F.avg(-(y * F.log(p) + (1 - y) * F.log(1 - p))).alias("ll"),
    ).first()
    return r["acc"], r["ll"]


def _score_counts(df: DataFrame, by: Sequence[str], label: str, score: str) -> DataFrame:
    return df.groupBy(*by, F.col(score).alias("score")).agg(
        F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) != 1).alias("neg")
    )


def roc_curve(df: DataFrame, by: Sequence[str], label: str = "y_true", score: str = "y_score") -> DataFrame:
    """Exact ROC: one point per distinct score t (rates of score >= t) plus
    the origin with a NULL threshold."""
    by = list(by)
    counts = _score_counts(df, by, label, score)
    cum = running_totals(counts, by, [F.col("score").desc()], ["pos", "neg"])
    totals = counts.groupBy(*by).agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"))
    pts = cum.join(totals, on=by, how="inner").select(
        *by,
        F.col("score").alias("threshold"),
        _ratio0(F.col("neg_cum"), F.col("N")).alias("fpr"),
        _ratio0(F.col("pos_cum"), F.col("P")).alias("tpr"),
    )
    origin = totals.select(
        *by, F.lit(None).cast("double").alias("threshold"), F.lit(0.0).alias("fpr"), F.lit(0.0).alias("tpr")
    )
    return pts.unionByName(origin)


def roc_auc(df: DataFrame, by: Sequence[str], label: str = "y_true", score: str = "y_score") -> DataFrame:
    """Tie-aware AUC: share of (positive, negative) pairs ordered correctly,
    ties counting one half; NULL when a class is absent."""
    return auc_of_counts(_score_counts(df, list(by), label, score), by)


def auc_of_counts(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    """The same from ``pos`` and ``neg`` rows at each distinct ``score``."""
    by = list(by)
    cum = running_totals(counts, by, [F.col("score").asc()], ["neg"])
    below = F.col("neg_cum") - F.col("neg")
    return cum.groupBy(*by).agg(
        F.sum(F.col("pos") * (below + 0.5 * F.col("neg"))).alias("_wins"),
        F.sum("pos").alias("_P"),
        F.sum("neg").alias("_N"),
    ).select(
        *by,
        F.when((F.col("_P") > 0) & (F.col("_N") > 0), F.col("_wins") / (F.col("_P") * F.col("_N"))).alias("auc"),
    )


def grid_index(score: Column, steps: int) -> Column:
    """Largest k with k/steps <= score (as doubles), for scores in [0, 1]:
    the number of grid thresholds a score clears, minus one."""
    k = F.floor(score * steps).cast("int")
    k = F.when((k + 1) / F.lit(float(steps)) <= score, k + 1).otherwise(k)
    return F.when(k / F.lit(float(steps)) > score, k - 1).otherwise(k)


def threshold_sweep(
    df: DataFrame,
    by: Sequence[str],
    steps: int = 100,
    k_from: int = 0,
    k_to: int | None = None,
    c_fp: float = 1.0,
    c_fn: float = 5.0,
    label: str = "y_true",
    score: str = "y_score",
) -> DataFrame:
    """Counts and rates at each grid threshold k/steps (k_from..k_to),
    positive when score >= threshold, with cost = c_fp*fp + c_fn*fn."""
    by = list(by)
    k_to = steps if k_to is None else k_to
    cell = F.least(F.greatest(grid_index(F.col(score), steps), F.lit(-1)), F.lit(steps))
    counts = df.groupBy(*by, cell.alias("cell")).agg(
        F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) != 1).alias("neg")
    )
    groups = counts.groupBy(*by).agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"))
    # every grid cell of every group (at most steps + 2 rows per group)
    cells = groups.select(*by, "P", "N", F.explode(F.sequence(F.lit(-1), F.lit(steps))).alias("cell"))
    filled = cells.join(counts, on=[*by, "cell"], how="left").na.fill(0, ["pos", "neg"])
    at_or_above = Window.partitionBy(*by).orderBy("cell").rowsBetween(
        Window.currentRow, Window.unboundedFollowing
    )
    out = filled.select(
        *by,
        "P",
        "N",
        F.col("cell").alias("k"),
        F.sum("pos").over(at_or_above).alias("tp"),
        F.sum("neg").over(at_or_above).alias("fp"),
    ).where((F.col("k") >= k_from) & (F.col("k") <= k_to))
    out = out.withColumn("threshold", F.col("k") / F.lit(float(steps)))
    tp = F.col("tp").cast("long")
    fp = F.col("fp").cast("long")
    fn = (F.col("P") - tp).cast("long")
    tn = (F.col("N") - fp).cast("long")
    p = _ratio0(tp, tp + fp)
    r = _ratio0(tp, tp + fn)
    return out.select(
        *by,
        "threshold",
        tp.alias("tp"),
        fp.alias("fp"),
        tn.alias("tn"),
        fn.alias("fn"),
        p.alias("precision"),
        r.alias("recall"),
        _f1(p, r).alias("f1"),
        r.alias("tpr"),
        _ratio0(fp, fp + tn).alias("fpr"),
        (F.lit(c_fp) * fp + F.lit(c_fn) * fn).cast("double").alias("cost"),
    )


def threshold_pick(sweep: DataFrame, by: Sequence[str], min_recall: float = 0.95) -> DataFrame:
    """Best-F1, least-cost and best-precision-at-recall thresholds (ties to
    the lowest threshold); the last rule has no row when nothing qualifies."""
    by = list(by)
    cols = ["threshold", "precision", "recall", "f1", "cost"]
    row = F.struct(*cols)
    picks = sweep.groupBy(*by).agg(
        F.min_by(row, F.struct(-F.col("f1"), F.col("threshold"))).alias("best_f1"),
        F.min_by(row, F.struct(F.col("cost"), F.col("threshold"))).alias("min_cost"),
        F.min_by(
            row, F.when(F.col("recall") >= min_recall, F.struct(-F.col("precision"), F.col("threshold")))
        ).alias("precision_at_recall"),
    )
    rules = F.array(
        *[F.struct(F.lit(r).alias("rule"), F.col(r).alias("pick")) for r in ("best_f1", "min_cost", "precision_at_recall")]
    )
    return (
        picks.select(*by, F.explode(rules).alias("x"))
        .where(F.col("x.pick").isNotNull())
        .select(*by, "x.rule", *[F.col(f"x.pick.{c}").alias(c) for c in cols])
    )


def calibration_bins(
    df: DataFrame, by: Sequence[str], n_bins: int = 10, label: str = "y_true", score: str = "y_score"
) -> DataFrame:
    """Mean score and positive rate per equal-width probability bin; 1.0 falls
    in the last bin, scores outside [0, 1] are left out, empty bins omitted."""
    s = F.col(score)
    b = F.least(grid_index(s, n_bins), F.lit(n_bins - 1))
    return (
        df.where((s >= 0) & (s <= 1))
        .groupBy(*by, b.alias("bin"))
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.avg(score).alias("mean_score"),
            F.avg(F.col(label).cast("double")).alias("positive_rate"),
        )
        .select(
            *by,
            F.col("bin").cast("int").alias("bin"),
            (F.col("bin") / F.lit(float(n_bins))).alias("lo"),
            ((F.col("bin") + 1) / F.lit(float(n_bins))).alias("hi"),
            "n",
            "mean_score",
            "positive_rate",
        )
    )

