"""Binary classifiers trained as Spark jobs.

* :func:`fit_logistic` minimises the L2-penalised log loss exactly with
  Newton's method: each iteration is one aggregate that returns the gradient
  and Hessian (model-sized) for optional row weights; the intercept is not
  penalised.  It converges in a handful of passes.
* :func:`fit_logistic_many` fits many weighted members at once (bagging): rows
  are replicated per member with their weights and every Newton iteration is
  one ``groupBy(member)`` aggregate.
* :func:`logistic_gd` is full-batch gradient descent with a fixed learning
  rate: one aggregate per epoch over cached rows.
"""

from __future__ import annotations

import json
import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def sigmoid(z: Column) -> Column:
    ez = F.exp(-F.abs(z))
    return F.when(z >= 0, 1.0 / (1.0 + ez)).otherwise(ez / (1.0 + ez))


def softplus(z: Column) -> Column:
    """log(1 + exp(z)) without overflow."""
    return F.greatest(z, F.lit(0.0)) + F.log1p(F.exp(-F.abs(z)))


@dataclass
class LogisticModel:
    features: list[str]
    coef: np.ndarray
    intercept: float

    def logit(self) -> Column:
        z = F.lit(float(self.intercept))
        for c, w in zip(self.features, self.coef):
            z = z + F.col(c).cast("double") * F.lit(float(w))
        return z

    def probability(self) -> Column:
        return sigmoid(self.logit())

    def to_json(self) -> str:
        return json.dumps({"features": self.features, "coef": list(map(float, self.coef)), "intercept": self.intercept})

    @staticmethod
    def from_json(text: str) -> LogisticModel:
        d = json.loads(text)
        return LogisticModel(list(d["features"]), np.array(d["coef"], dtype=float), float(d["intercept"]))


def _newton_step_stats(rows: DataFrame, features: Sequence[str], label: str, beta: np.ndarray, weight: Column):
    """Loss, gradient and Hessian sums at ``beta`` in one aggregate.  The
    logit, probability and row weights are projected once per row first, so
    the many sums reuse them."""
    x = [F.lit(1.0)] + [F.col(c).cast("double") for c in features]
    z = F.lit(0.0)
    for xi, b in zip(x, beta):
        z = z + xi * F.lit(float(b))
    y = F.col(label).cast("double")
    staged = rows.select(*[F.col(c).cast("double").alias(c) for c in features], y.alias("_y"), weight.alias("_w"), z.alias("_z"))
    staged = staged.select(
        *features,
        (F.col("_w") * (softplus(F.col("_z")) - F.col("_y") * F.col("_z"))).alias("_l"),
        sigmoid(F.col("_z")).alias("_p"),
        "_y",
        "_w",
    ).select(
        *features,
        "_l",
        (F.col("_w") * (F.col("_p") - F.col("_y"))).alias("_r"),
        (F.col("_w") * F.col("_p") * (1 - F.col("_p"))).alias("_s"),
    )
    xs = [F.lit(1.0)] + [F.col(c) for c in features]
    d = len(xs)
    aggs = [F.sum("_l").alias("loss")]
    aggs += [F.sum(F.col("_r") * xi).alias(f"g{i}") for i, xi in enumerate(xs)]
    aggs += [F.sum(F.col("_s") * xs[i] * xs[j]).alias(f"h{i}_{j}") for i in range(d) for j in range(i, d)]
    return staged.agg(*aggs).first(), d


def fit_logistic(
    df: DataFrame,
    features: Sequence[str],
    label: str,
    C: float = 1.0,
    weight: Column | None = None,
    max_iter: int = 200,
    tol: float = 1e-10,
    start: LogisticModel | None = None,
) -> LogisticModel:
    """argmin sum_i w_i * logloss_i + |coef|^2/(2C), intercept free."""
    features = list(features)
    w = weight if weight is not None else F.lit(1.0)
    rows = df.select(*features, label, w.alias("_w")).where(F.col(label).isNotNull())
    rows = rows.cache()
    beta = np.zeros(len(features) + 1)
    if start is not None:
        beta = np.concatenate([[start.intercept], start.coef])
    pen = np.ones(len(beta)) / C
    pen[0] = 0.0
    prev_obj = math.inf
    try:
        for _ in range(max_iter):
            r, d = _newton_step_stats(rows, features, label, beta, F.col("_w"))
            obj = (r["loss"] or 0.0) + 0.5 * float(np.sum(pen * beta * beta))
            g = np.array([r[f"g{i}"] or 0.0 for i in range(d)]) + pen * beta
            h = np.zeros((d, d))
            for i in range(d):
                for j in range(i, d):
                    h[i, j] = h[j, i] = r[f"h{i}_{j}"] or 0.0
            h += np.diag(pen)
            step = np.linalg.lstsq(h, g, rcond=None)[0]
            if obj > prev_obj + 1e-12 * abs(prev_obj):
                # overshoot: go back half way towards the previous point
                beta = beta + 0.5 * last_step
                last_step = 0.5 * last_step
                continue
            beta_new = beta - step
            last_step = step
            prev_obj = obj
            # stop when the step is tiny or the Newton decrement (the predicted
            # objective change) is negligible; the last step is still applied
            decrement = float(g @ step)
            if np.max(np.abs(step)) < tol * max(1.0, np.max(np.abs(beta))) or decrement < 1e-13 * max(1.0, abs(obj)):
                beta = beta_new
                break
            beta = beta_new
        else:
            raise RuntimeError(f"logistic regression did not converge in {max_iter} steps")
    finally:
        rows.unpersist()
    return LogisticModel(features, beta[1:].copy(), float(beta[0]))


def fit_logistic_many(
    replicated: DataFrame,
    member_col: str,
    member_features: dict[int, list[str]],
    label: str,
    C: float | dict[int, float] = 1.0,
    weight_col: str = "_w",
    max_iter: int = 200,
    tol: float = 1e-9,
) -> dict[int, LogisticModel]:
    """Fit one weighted logistic model per member over rows replicated per
    member (``member_col``, ``weight_col``).  Members may use different
    feature subsets (a feature outside a member's subset gets coefficient 0)
    and different penalties ``C``."""
    c_of = C if isinstance(C, dict) else {m: float(C) for m in member_features}
    all_feats = sorted({f for fs in member_features.values() for f in fs})
    d = len(all_feats) + 1
    params = {m: np.zeros(d) for m in member_features}
    masks = {m: np.array([1.0] + [1.0 if f in fs else 0.0 for f in all_feats]) for m, fs in member_features.items()}
    spark = replicated.sparkSession
    rows = replicated.select(member_col, label, weight_col, *all_feats).cache()
    done: set[int] = set()
    try:
        for _ in range(max_iter):
            table = spark.createDataFrame(
                [(int(m), [float(v) for v in params[m]]) for m in member_features if m not in done],
                f"{member_col} int, _beta array<double>",
            )
            if table.isEmpty():
                break
            x = [F.lit(1.0)] + [F.col(c).cast("double") for c in all_feats]
            z = F.lit(0.0)
            for i, xi in enumerate(x):
                z = z + xi * F.col("_beta")[i]
            p = sigmoid(z)
            y = F.col(label).cast("double")
            wv = F.col(weight_col)
            aggs = [F.sum(wv * (p - y) * xi).alias(f"g{i}") for i, xi in enumerate(x)]
            aggs += [F.sum(wv * p * (1 - p) * x[i] * x[j]).alias(f"h{i}_{j}") for i in range(d) for j in range(i, d)]
            # the parameter table has one row per member: bounded by the ensemble size
            stats = rows.join(F.broadcast(table), on=member_col, how="inner").groupBy(member_col).agg(*aggs).collect()
            for r in stats:
                m = r[member_col]
                mask = masks[m]
                pen = mask / c_of[m]
                pen[0] = 0.0
                beta = params[m]
                g = (np.array([r[f"g{i}"] or 0.0 for i in range(d)]) + pen * beta) * mask
                h = np.zeros((d, d))
                for i in range(d):
                    for j in range(i, d):
                        h[i, j] = h[j, i] = r[f"h{i}_{j}"] or 0.0
                h = h * np.outer(mask, mask) + np.diag(pen) + np.diag(1.0 - mask)
                step = np.linalg.lstsq(h, g, rcond=None)[0] * mask
                params[m] = beta - step
                if np.max(np.abs(step)) < tol * max(1.0, np.max(np.abs(beta))):
                    done.add(m)
            if len(done) == len(member_features):
                break
        else:
            raise RuntimeError(f"{len(member_features) - len(done)} models did not converge in {max_iter} steps")
    finally:
        rows.unpersist()
    return {
        m: LogisticModel([f for f in all_feats if f in fs], np.array([params[m][1 + all_feats.index(f)] for f in all_feats if f in fs]), float(params[m][0]))
        for m, fs in member_features.items()
    }


def logistic_gd(
    df: DataFrame,
    features: Sequence[str],
    label: str,
    lr: float = 0.1,
    epochs: int = 1000,
    reg_lambda: float = 0.0,
    tol: float = 1e-6,
) -> tuple[list[tuple[float, float]], np.ndarray, float]:
    """Full-batch gradient descent from zero.  Per epoch (one aggregate over
    cached rows): loss mean(softplus(z) - y z) + lambda |w|^2/(2n) and
    accuracy before the update, then the update; stop when the loss changed
    by less than ``tol``."""
    features = list(features)
    rows = df.select(*[F.col(c).cast("double").alias(c) for c in features], F.col(label).cast("double").alias("_y"))
    rows = rows.cache()
    n = rows.count()
    w = np.zeros(len(features))
    b = 0.0
    history: list[tuple[float, float]] = []
    prev = math.inf
    try:
        for _ in range(epochs):
            z = F.lit(float(b))
            for c, wi in zip(features, w):
                z = z + F.col(c) * F.lit(float(wi))
            p = sigmoid(z)
            y = F.col("_y")
            r = rows.agg(
                F.avg(softplus(z) - y * z).alias("loss"),
                F.avg(((p >= 0.5).cast("double") == y).cast("double")).alias("acc"),
                F.avg(p - y).alias("db"),
                *[F.avg((p - y) * F.col(c)).alias(f"g{i}") for i, c in enumerate(features)],
            ).first()
            loss = r["loss"] + reg_lambda * float(w @ w) / (2 * n)
            dw = np.array([r[f"g{i}"] for i in range(len(features))]) + reg_lambda * w / n
            w = w - lr * dw
            b = b - lr * r["db"]
            history.append((float(loss), float(r["acc"])))
            if abs(prev - loss) < tol:
                break
            prev = loss
    finally:
        rows.unpersist()
    return history, w, b
