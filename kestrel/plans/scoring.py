"""Scoring jobs: artifact audits, weight-vector summaries, validated batch
scoring of raw logistic and linear requests, and the daily scoring report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.functions import arrays as A
from kestrel.operators import scoring as S
from kestrel.session import run_dir
from kestrel.sources.sinks import write_table
from kestrel.sources.tables import read_table

LOGISTIC_MODEL_VERSION = "1.1"
LINEAR_MODEL_VERSION = "1.0"


def artifact_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lengths, finiteness and usable scales of every stored model."""
    return S.artifact_audit(read_table(spark, base_dir, "model_artifacts"))


ARTIFACT_AUDIT_SQL = """
WITH a AS (
  SELECT *, len(list_filter(sigma, lambda s: s = 0))::INT AS zc,
    len(weights) <> n_features OR len(mu) <> n_features OR len(sigma) <> n_features AS bad_len,
    len(list_filter(list_concat(weights, mu, sigma, [bias]), lambda v: isnan(v) OR isinf(v))) > 0 AS bad_num
  FROM model_artifacts
)
SELECT kind, model_version,
  NOT (bad_len OR bad_num OR (kind = 'linear' AND zc > 0)) AS valid,
  CASE WHEN bad_len THEN 'length_mismatch' WHEN bad_num THEN 'non_finite'
       WHEN kind = 'linear' AND zc > 0 THEN 'zero_sigma' END AS problem,
  zc AS zero_sigma_count
FROM a
"""


def array_ops(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sum, maximum, doubled positives, distinct values and min-max
    normalisation of each model's weight vector (NULL when any weight is not
    finite)."""
    a = read_table(spark, base_dir, "model_artifacts")
    w = F.col("weights")
    ok = A.all_finite(w)

    def guard(c):
        return F.when(ok, c)

    return a.select(
        "kind",
        "model_version",
        guard(A.array_sum(w)).alias("w_sum"),
        guard(F.array_max(w)).alias("w_max"),
        guard(A.positives_doubled(w)).alias("pos_doubled"),
        guard(A.distinct_in_order(w)).alias("w_distinct"),
        guard(A.minmax_normalise(w)).alias("w_norm"),
    )


def _requests(spark: SparkSession, base_dir: str, endpoint: str) -> DataFrame:
    return read_table(spark, base_dir, "score_requests").where(F.col("endpoint") == endpoint)


def logistic_scores(spark: SparkSession, base_dir: str, model_version: str = LOGISTIC_MODEL_VERSION) -> DataFrame:
    """Validated logistic scores of every logistic request (not persisted)."""
    model = S.load_model(read_table(spark, base_dir, "model_artifacts"), "logistic", model_version, require_valid=False)
    policies = read_table(spark, base_dir, "threshold_policies")
    return S.score_logistic_requests(_requests(spark, base_dir, "logistic"), model, policies)


def _split_outputs(scored: DataFrame, job: str) -> DataFrame:
    """Write scored rows, quarantined rows and reject counts; return all rows."""
    spark = scored.sparkSession
    out = run_dir(spark, job)
    table = write_table(scored, f"{out}/all")
    table.where(F.col("reason").isNull()).write.mode("overwrite").parquet(f"{out}/results")
    table.where(F.col("reason").isNotNull()).write.mode("overwrite").parquet(f"{out}/quarantine")
    S.reject_counts(table).coalesce(1).write.mode("overwrite").parquet(f"{out}/reject_counts")
    return table


def logistic_request_scoring(spark: SparkSession, base_dir: str) -> DataFrame:
    """Validate raw logistic requests, score valid ones with model 1.1 and the
    policy in force, quarantine the rest with a reason."""
    return _split_outputs(logistic_scores(spark, base_dir), "logistic_scoring")


def linear_request_scoring(spark: SparkSession, base_dir: str, model_version: str = LINEAR_MODEL_VERSION) -> DataFrame:
    """Validate raw linear requests with the linear profile, predict with the
    audited linear model, quarantine the rest.  Refuses to run when the model
    fails its audit."""
    model = S.load_model(read_table(spark, base_dir, "model_artifacts"), "linear", model_version, require_valid=True)
    scored = S.score_linear_requests(_requests(spark, base_dir, "linear"), model)
    return _split_outputs(scored, "linear_scoring")


def scoring_monitor_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily volume, reject mix, mean probability and positive share of
    logistic scoring."""
    return S.daily_monitor(logistic_scores(spark, base_dir))


def model_rollout_replay(spark: SparkSession, base_dir: str, current: str = "1.0", candidate: str = LOGISTIC_MODEL_VERSION) -> DataFrame:
    """Past requests scored by the current and a candidate model: decisions
    that a rollout would flip, per threshold policy.  The flipped requests are
    written as a table; a model that fails its audit is refused."""
    artifacts = read_table(spark, base_dir, "model_artifacts")
    models = [S.load_model(artifacts, "logistic", version) for version in (current, candidate)]
    replay = S.replay_rollout(_requests(spark, base_dir, "logistic"), *models, read_table(spark, base_dir, "threshold_policies"))
    out = run_dir(spark, "model_rollout_replay")
    replay = write_table(replay, f"{out}/replay")
    replay.where("current_label <> candidate_label").write.parquet(f"{out}/flipped")
    gap = F.col("candidate_probability") - F.col("current_probability")
    return replay.groupBy("policy_version").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(F.col("current_label") == 1).alias("positive_current"),
        F.count_if(F.col("candidate_label") == 1).alias("positive_candidate"),
        F.count_if(F.col("candidate_label") > F.col("current_label")).alias("turned_positive"),
        F.count_if(F.col("candidate_label") < F.col("current_label")).alias("turned_negative"),
        F.avg(gap).alias("mean_gap"),
        F.max(F.abs(gap)).alias("max_gap"),
    )
