"""Model evaluation jobs over held-out score tables (``model_scores``):
confusion counts, reports, losses, ROC and AUC, threshold sweeps and picks,
calibration, the versioned threshold policy and a stratified re-split."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.operators import metrics as M
from kestrel.operators.splits import split_stratified as stratified
from kestrel.session import run_dir
from kestrel.sources.sinks import write_table
from kestrel.sources.store import load_version, save_version
from kestrel.sources.tables import read_table

BY = ["model_version"]


def _scores(spark: SparkSession, base_dir: str, split: str | None = None) -> DataFrame:
    s = read_table(spark, base_dir, "model_scores").where(F.col("y_score").isNotNull())
    return s.where(F.col("split") == split) if split else s


def confusion_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Confusion counts and rates at 0.5 per model on the test split."""
    return M.confusion(_scores(spark, base_dir, "test"), BY)


CONFUSION_MATRIX_SQL = """
WITH c AS (
  SELECT model_version,
    count(*) FILTER (WHERE y_true <> 1 AND y_score < 0.5) AS tn,
    count(*) FILTER (WHERE y_true <> 1 AND y_score >= 0.5) AS fp,
    count(*) FILTER (WHERE y_true = 1 AND y_score < 0.5) AS fn,
    count(*) FILTER (WHERE y_true = 1 AND y_score >= 0.5) AS tp
  FROM model_scores WHERE split = 'test' AND y_score IS NOT NULL GROUP BY 1
),
r AS (
  SELECT *, CASE WHEN tp + fp = 0 THEN 0 ELSE tp / (tp + fp) END AS p,
    CASE WHEN tp + fn = 0 THEN 0 ELSE tp / (tp + fn) END AS r
  FROM c
)
SELECT model_version, tn, fp, fn, tp, (tp + tn) / (tp + tn + fp + fn) AS accuracy, p AS precision,
  r AS recall, CASE WHEN p + r = 0 THEN 0 ELSE 2 * p * r / (p + r) END AS f1
FROM r
"""


def classification_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-class and averaged precision, recall and F1 on the test split."""
    return M.classification_report(_scores(spark, base_dir, "test"), BY)


def probability_losses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Log loss and Brier score per model and split."""
    return M.probability_losses(_scores(spark, base_dir), ["model_version", "split"])


PROBABILITY_LOSSES_SQL = """
SELECT model_version, split, count(*) AS n,
  avg(-(y_true * ln(least(greatest(y_score, 1e-15), 1 - 1e-15))
      + (1 - y_true) * ln(1 - least(greatest(y_score, 1e-15), 1 - 1e-15)))) AS log_loss,
  avg((y_score - y_true) ^ 2) AS brier
FROM model_scores WHERE y_score IS NOT NULL GROUP BY 1, 2
"""


def roc_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact ROC points per model on the test split, plus the origin."""
    return M.roc_curve(_scores(spark, base_dir, "test"), BY)


ROC_CURVE_SQL = """
WITH s AS (SELECT * FROM model_scores WHERE split = 'test' AND y_score IS NOT NULL),
t AS (SELECT model_version, sum(y_true) AS P, count(*) - sum(y_true) AS N FROM s GROUP BY 1),
d AS (SELECT model_version, y_score, sum(y_true) AS pos, count(*) - sum(y_true) AS neg FROM s GROUP BY 1, 2),
c AS (
  SELECT model_version, y_score,
    sum(pos) OVER (PARTITION BY model_version ORDER BY y_score DESC) AS tp,
    sum(neg) OVER (PARTITION BY model_version ORDER BY y_score DESC) AS fp
  FROM d
)
SELECT c.model_version, y_score AS threshold, CASE WHEN N = 0 THEN 0 ELSE fp / N END AS fpr,
  CASE WHEN P = 0 THEN 0 ELSE tp / P END AS tpr
FROM c JOIN t USING (model_version)
UNION ALL
SELECT model_version, NULL, 0.0, 0.0 FROM t
"""


def roc_auc(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tie-aware AUC per model and split."""
    return M.roc_auc(_scores(spark, base_dir), ["model_version", "split"])


ROC_AUC_SQL = """
WITH s AS (SELECT * FROM model_scores WHERE y_score IS NOT NULL),
r AS (SELECT model_version, split, y_true, rank() OVER w AS lo, count(*) OVER (PARTITION BY model_version, split, y_score) AS ties
      FROM s WINDOW w AS (PARTITION BY model_version, split ORDER BY y_score)),
a AS (
  SELECT model_version, split, sum(y_true) AS P, count(*) - sum(y_true) AS N,
    sum(CASE WHEN y_true = 1 THEN lo + (ties - 1) / 2.0 END) AS rs
  FROM r GROUP BY 1, 2
)
SELECT model_version, split,
  CASE WHEN P > 0 AND N > 0 THEN (rs - P * (P + 1) / 2.0) / (P * N) END AS auc
FROM a
"""


def threshold_sweep(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts, rates and cost at thresholds 0.00..1.00 on validation scores."""
    return M.threshold_sweep(_scores(spark, base_dir, "validation"), BY, steps=100)


THRESHOLD_SWEEP_SQL = """
WITH s AS (SELECT * FROM model_scores WHERE split = 'validation' AND y_score IS NOT NULL),
g AS (SELECT DISTINCT model_version FROM s),
t AS (SELECT model_version, k / 100 AS threshold FROM g, range(0, 101) r(k)),
c AS (
  SELECT t.model_version, t.threshold,
    count(*) FILTER (WHERE y_true = 1 AND y_score >= threshold) AS tp,
    count(*) FILTER (WHERE y_true <> 1 AND y_score >= threshold) AS fp,
    count(*) FILTER (WHERE y_true <> 1 AND y_score < threshold) AS tn,
    count(*) FILTER (WHERE y_true = 1 AND y_score < threshold) AS fn
  FROM t JOIN s USING (model_version) GROUP BY 1, 2
),
r AS (SELECT *, CASE WHEN tp + fp = 0 THEN 0 ELSE tp / (tp + fp) END AS p,
  CASE WHEN tp + fn = 0 THEN 0 ELSE tp / (tp + fn) END AS rc FROM c)
SELECT model_version, threshold, tp, fp, tn, fn, p AS precision, rc AS recall,
  CASE WHEN p + rc = 0 THEN 0 ELSE 2 * p * rc / (p + rc) END AS f1, rc AS tpr,
  CASE WHEN fp + tn = 0 THEN 0 ELSE fp / (fp + tn) END AS fpr, (1 * fp + 5 * fn)::DOUBLE AS cost
FROM r
"""


def threshold_pick(spark: SparkSession, base_dir: str) -> DataFrame:
    """Best-F1, least-cost and precision-at-recall thresholds from the sweep."""
    return M.threshold_pick(threshold_sweep(spark, base_dir), BY)


THRESHOLD_PICK_SQL = f"""
WITH sw AS ({THRESHOLD_SWEEP_SQL})
SELECT model_version, 'best_f1' AS rule, arg_min(threshold, (-f1, threshold)) AS threshold,
  arg_min(precision, (-f1, threshold)) AS precision, arg_min(recall, (-f1, threshold)) AS recall,
  arg_min(f1, (-f1, threshold)) AS f1, arg_min(cost, (-f1, threshold)) AS cost FROM sw GROUP BY 1
UNION ALL
SELECT model_version, 'min_cost', arg_min(threshold, (cost, threshold)), arg_min(precision, (cost, threshold)),
  arg_min(recall, (cost, threshold)), arg_min(f1, (cost, threshold)), arg_min(cost, (cost, threshold))
FROM sw GROUP BY 1
UNION ALL
SELECT model_version, 'precision_at_recall', arg_min(threshold, (-precision, threshold)),
  arg_min(precision, (-precision, threshold)), arg_min(recall, (-precision, threshold)),
  arg_min(f1, (-precision, threshold)), arg_min(cost, (-precision, threshold))
FROM sw WHERE recall >= 0.95 GROUP BY 1
"""


def calibration_bins(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reliability table in ten probability bins per model, all splits."""
    return M.calibration_bins(_scores(spark, base_dir), BY, 10)


CALIBRATION_BINS_SQL = """
WITH s AS (SELECT *, least(floor(y_score * 10), 9)::INT AS b0 FROM model_scores
           WHERE y_score IS NOT NULL AND y_score >= 0 AND y_score <= 1),
b AS (SELECT *, CASE WHEN (b0 + 1) / 10 <= y_score AND b0 < 9 THEN b0 + 1
                     WHEN b0 / 10 > y_score THEN b0 - 1 ELSE b0 END AS bin FROM s)
SELECT model_version, bin, bin / 10 AS lo, (bin + 1) / 10 AS hi, count(*) AS n, avg(y_score) AS mean_score,
  avg(y_true) AS positive_rate
FROM b GROUP BY 1, 2
"""


SCORE_SPLIT = "score_split"


def threshold_policy_job(spark: SparkSession, base_dir: str, run_date: dt.date | None = None) -> DataFrame:
    """Sweep 19 thresholds (0.05..0.95) on validation scores, keep the best-F1
    threshold with the validation AUC as policy version 1.0 per model, and
    write the sweep and the ROC points as tables.  Each model's policy row is
    stored as the next version of threshold_policy/<model>."""
    val = _scores(spark, base_dir, "validation")
    out = run_dir(spark, "threshold_policy")
    sweep = M.threshold_sweep(val, BY, steps=20, k_from=1, k_to=19).select(
        *BY, "threshold", "precision", "recall", "f1"
    )
    sweep = write_table(sweep.coalesce(1), f"{out}/sweep")
    write_table(M.roc_curve(val, BY), f"{out}/roc")
    auc = M.roc_auc(val, BY).withColumnRenamed("auc", "validation_auc")
    best = sweep.groupBy(*BY).agg(
        F.min_by(F.struct("threshold", "f1"), F.struct(-F.col("f1"), F.col("threshold"))).alias("b")
    )
    day = run_date or dt.datetime.now(dt.timezone.utc).date()
    policy = best.join(auc, on=BY, how="left").select(
        *BY,
        F.lit("1.0").alias("policy_version"),
        F.col("b.threshold").alias("threshold"),
        F.col("b.f1").alias("f1"),
        F.lit("f1").alias("metric_used"),
        "validation_auc",
        F.lit(day).alias("date_utc"),
    )
    policy = write_table(policy.coalesce(1), f"{out}/policy")
    for row in policy.select("model_version").collect():
        save_version(policy.where(F.col("model_version") == row["model_version"]), f"threshold_policy/{row['model_version']}")
    return policy


def split_stratified(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact 60/20/20 per-class split of the score rows, stored as the next version of score_split."""
    s = read_table(spark, base_dir, "model_scores").select("score_id", "y_true")
    out = stratified(s, "score_id", "y_true", seed=42)
    version = save_version(out.select("score_id", "y_true", "split"), SCORE_SPLIT)
    return load_version(spark, SCORE_SPLIT, version).select("score_id", "y_true", "split")
