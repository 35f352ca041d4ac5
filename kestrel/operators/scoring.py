"""Model artifacts, request validation and batch scoring.

Requests arrive as raw JSON text.  Parsing, validation and scoring are native
expressions (``from_json``, regular expressions, higher-order array
functions), so a request is validated and scored in the task that reads it,
without a shuffle.  A model is one row and is applied as literal expressions;
threshold policies are joined as of the time a request was received.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kestrel.functions.arrays import all_finite
from kestrel.operators.asof import as_of_join
from kestrel.operators.classify import sigmoid

MAX_BODY_BYTES = 8192


@dataclass(frozen=True)
class Model:
    """A scoring model: ((x - mu)/sigma) . weights + bias."""

    kind: str
    model_version: str
    schema_version: str
    n_features: int
    weights: tuple[float, ...]
    bias: float
    mu: tuple[float, ...]
    sigma: tuple[float, ...]


# ---------------------------------------------------------------- artifacts


def artifact_audit(artifacts: DataFrame) -> DataFrame:
    """First failing check per (kind, model_version): 'length_mismatch',
    'non_finite', 'zero_sigma' (linear models only; the logistic profile reads
    a zero sigma as 1), else NULL; with the count of zero sigmas."""
    n = F.col("n_features")
    length_bad = (
        (F.size("weights") != n) | (F.size("mu") != n) | (F.size("sigma") != n)
    )
    finite = (
        all_finite(F.col("weights"))
        & all_finite(F.col("mu"))
        & all_finite(F.col("sigma"))
        & ~F.isnan("bias")
        & (F.abs("bias") != F.lit(float("inf")))
    )
    zero_count = F.size(F.filter("sigma", lambda s: s == 0))
    problem = (
        F.when(length_bad, "length_mismatch")
        .when(~finite, "non_finite")
        .when((F.col("kind") == "linear") & (zero_count > 0), "zero_sigma")
    )
    return artifacts.select(
        "kind",
        "model_version",
        problem.isNull().alias("valid"),
        problem.alias("problem"),
        zero_count.cast("int").alias("zero_sigma_count"),
    )


def load_model(artifacts: DataFrame, kind: str, model_version: str, require_valid: bool = True) -> Model:
    """Collect one model artifact (a single small row) to the driver."""
    rows = (
        artifacts.where((F.col("kind") == kind) & (F.col("model_version") == model_version))
        .limit(2)
        .collect()
    )
    if not rows:
        raise ValueError(f"no {kind} model {model_version}")
    if require_valid:
        audit = artifact_audit(
            artifacts.where((F.col("kind") == kind) & (F.col("model_version") == model_version))
        ).first()
        if not audit.valid:
            raise ValueError(f"{kind} model {model_version} fails its audit: {audit.problem}")
    r = rows[0]
    return Model(
        kind=r.kind,
        model_version=r.model_version,
        schema_version=r.schema_version,
        n_features=int(r.n_features),
        weights=tuple(r.weights),
        bias=float(r.bias),
        mu=tuple(r.mu),
        sigma=tuple(r.sigma),
    )


# ----------------------------------------------------------------- requests


def parse_request(body: Column) -> Column:
    """Parse a request body into (ok, schema_version, features).

    A body is well formed if it is one JSON object and nothing else, with a
    text ``schema_version`` and ``features`` an array of number tokens (NaN
    and Infinity count as such; quoted text, booleans and nulls do not).
    """
    # A checksum follows the body inside brackets: only after exactly one JSON value is it the second element.
    end = F.hex(F.xxhash64(body))
    options = {"allowNonNumericNumbers": "true", "allowSingleQuotes": "false"}
    parsed = F.from_json(F.concat(F.lit("["), body, F.lit(',"'), end, F.lit('"]')), "array<variant>", options)
    request = F.try_element_at(parsed, F.lit(1))
    closed = F.try_variant_get(F.try_element_at(parsed, F.lit(2)), "$", "string") == end
    version, features = (F.try_variant_get(request, f"$.{name}", "variant") for name in ("schema_version", "features"))
    numbers = F.try_variant_get(features, "$", "array<double>")
    ok = (
        (F.size(parsed) == 2)
        & closed
        & F.schema_of_variant(request).startswith("OBJECT<")
        & (F.schema_of_variant(version) == "STRING")
        & F.schema_of_variant(features).rlike(r"^ARRAY<(BIGINT|DOUBLE|DECIMAL\(\d+,\d+\)|VOID)>$")
        & ~F.exists(numbers, lambda x: x.isNull())
    )
    ok = F.coalesce(ok, F.lit(False))
    return F.struct(
        ok.alias("ok"),
        F.try_variant_get(version, "$", "string").alias("schema_version"),
        F.when(ok, numbers).alias("features"),
    )


def _any(arr: Column, pred) -> Column:
    return F.exists(arr, pred)


def _non_finite(x: Column) -> Column:
    return F.isnan(x) | (F.abs(x) == F.lit(float("inf")))


def linear_predictor(features: Column, model: Model, zero_sigma_as_one: bool) -> Column:
    """sum_i ((x_i - mu_i)/sigma_i) * w_i + bias with literal parameters."""
    sig = [(1.0 if (s == 0 and zero_sigma_as_one) else s) for s in model.sigma]
    params = F.array(
        *[
            F.struct(F.lit(float(m)).alias("mu"), F.lit(float(s)).alias("sigma"), F.lit(float(w)).alias("w"))
            for m, s, w in zip(model.mu, sig, model.weights)
        ]
    )
    terms = F.zip_with(features, params, lambda x, p: (x - p["mu"]) / p["sigma"] * p["w"])
    return F.aggregate(terms, F.lit(0.0), lambda acc, t: acc + t) + F.lit(float(model.bias))


def with_policy(requests: DataFrame, policies: DataFrame, at: str) -> DataFrame:
    """Each request with the threshold and policy_version in force at its time ``at``, or NULLs.

    Of policies with the same start the one with the greatest version counts.
    """
    rules = policies.select("effective_ts", "policy_version", "threshold")
    return as_of_join(requests, rules, at, "effective_ts").drop("effective_ts")


def score_logistic_requests(requests: DataFrame, model: Model, policies: DataFrame, detail: bool = False) -> DataFrame:
    """Validate and score logistic requests.  ``reason`` is the first failing
    check (malformed, non_finite, wrong_version, wrong_length, too_large,
    no_policy) or NULL; valid rows get probability and label under the policy
    in force when the request was received.  With ``detail`` the rows also
    carry their features and threshold."""
    parsed = requests.select("request_id", "received_ts", parse_request(F.col("body")).alias("_p"))
    parsed = with_policy(parsed, policies, "received_ts")
    x, thr, ver = F.col("_p.features"), F.col("threshold"), F.col("policy_version")
    reason = (
        F.when(~F.col("_p.ok"), "malformed")
        .when(_any(x, _non_finite), "non_finite")
        .when(F.col("_p.schema_version") != F.lit(model.schema_version), "wrong_version")
        .when(F.size(x) != model.n_features, "wrong_length")
        .when(_any(x, lambda v: F.abs(v) > 1e6), "too_large")
        .when(thr.isNull(), "no_policy")
    )
    staged = parsed.select(
        "request_id",
        "received_ts",
        reason.alias("reason"),
        x.alias("_x"),
        thr.alias("_thr"),
        ver.alias("_ver"),
    )
    valid = F.col("reason").isNull()
    prob = F.when(valid, sigmoid(linear_predictor(F.col("_x"), model, zero_sigma_as_one=True)))
    return staged.select(
        "request_id",
        "received_ts",
        "reason",
        prob.alias("probability"),
        F.when(valid, (prob >= F.col("_thr")).cast("int")).alias("label"),
        F.lit(model.model_version).alias("model_version"),
        F.when(valid, F.col("_ver")).alias("policy_version"),
        *([F.col("_x").alias("features"), F.col("_thr").alias("threshold")] if detail else []),
    )


def replay_rollout(requests: DataFrame, current: Model, candidate: Model, policies: DataFrame) -> DataFrame:
    """Every valid request scored by two models: both probabilities and labels."""
    if current.n_features != candidate.n_features:
        raise ValueError(f"the models read {current.n_features} and {candidate.n_features} features")
    scored = score_logistic_requests(requests, candidate, policies, detail=True).where("reason IS NULL")
    before = sigmoid(linear_predictor(F.col("features"), current, zero_sigma_as_one=True))
    return scored.withColumn("current_probability", before).select(
        "request_id",
        "received_ts",
        "policy_version",
        "current_probability",
        F.col("probability").alias("candidate_probability"),
        (F.col("current_probability") >= F.col("threshold")).cast("int").alias("current_label"),
        F.col("label").alias("candidate_label"),
    )


def score_linear_requests(requests: DataFrame, model: Model, expected_version: str = "1.0") -> DataFrame:
    """Validate with the linear profile and predict.  ``reason`` is the first
    failing check (oversized, malformed, wrong_length for an empty list,
    non_finite, too_large at 1e6 or more, wrong_length, wrong_version,
    non_finite_result) or NULL."""
    parsed = requests.select("*", parse_request(F.col("body")).alias("_p"))
    x = F.col("_p.features")
    pred = linear_predictor(x, model, zero_sigma_as_one=False)
    reason = (
        F.when(F.octet_length("body") > MAX_BODY_BYTES, "oversized")
        .when(~F.col("_p.ok"), "malformed")
        .when(F.size(x) == 0, "wrong_length")
        .when(_any(x, _non_finite), "non_finite")
        .when(_any(x, lambda v: F.abs(v) >= 1e6), "too_large")
        .when(F.size(x) != model.n_features, "wrong_length")
        .when(F.col("_p.schema_version") != F.lit(expected_version), "wrong_version")
        .when(_non_finite(pred), "non_finite_result")
    )
    staged = parsed.select("request_id", "received_ts", reason.alias("reason"), x.alias("_x"))
    return staged.select(
        "request_id",
        "received_ts",
        "reason",
        F.when(F.col("reason").isNull(), linear_predictor(F.col("_x"), model, zero_sigma_as_one=False)).alias(
            "prediction"
        ),
        F.lit(model.model_version).alias("model_version"),
    )


def reject_counts(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    return scored.where(F.col("reason").isNotNull()).groupBy(*by, "reason").agg(F.count(F.lit(1)).alias("n"))


def daily_monitor(scored: DataFrame) -> DataFrame:
    """Per UTC day and reason (NULL = scored): volume, mean probability and
    positive share of scored rows, reject share of the day for rejects."""
    from kestrel.functions.columns import utc_date

    per = scored.groupBy(utc_date("received_ts").alias("day"), "reason").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("probability").alias("mean_probability"),
        F.avg(F.col("label").cast("double")).alias("positive_share"),
    )
    days = per.groupBy(F.col("day").alias("_d")).agg(F.sum("n").alias("_day_n"))
    scored_row = F.col("reason").isNull()
    return per.join(days, per["day"] == days["_d"], "inner").select(
        "day",
        "reason",
        F.col("n").cast("long").alias("n"),
        F.when(scored_row, F.col("mean_probability")).alias("mean_probability"),
        F.when(scored_row, F.col("positive_share")).alias("positive_share"),
        F.when(~scored_row, F.col("n") / F.col("_day_n")).alias("reject_share"),
    )
