"""Least squares and friends from sufficient statistics.

Every linear-model fit here needs only the means and the centred
cross-product matrix of (features, label).  Those come from two aggregates
over the rows (means first, then centred products, which keeps the condition
number of the problem instead of squaring large raw magnitudes); the d x d
algebra then runs on the Spark driver.  Gradient descent reuses the same
matrix, so thousands of epochs cost no further passes over the data.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TINY = 1e-12


@dataclass
class Moments:
    """n, column means and the centred cross-product matrix of ``cols``."""

    cols: list[str]
    n: int
    mean: np.ndarray
    cross: np.ndarray

    def std(self) -> np.ndarray:
        return np.sqrt(np.diag(self.cross) / self.n)

    def index(self, c: str) -> int:
        return self.cols.index(c)


def complete_rows(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond)


def moments(df: DataFrame, cols: Sequence[str], weight: Column | None = None) -> Moments:
    """Two aggregates: means, then sums of centred products (i <= j)."""
    cols = list(cols)
    x = [F.col(c).cast("double") for c in cols]
    w = weight if weight is not None else F.lit(1.0)
    first = df.agg(F.sum(w).alias("n"), *[F.sum(w * xi).alias(f"s{i}") for i, xi in enumerate(x)]).first()
    n = first["n"] or 0.0
    mean = np.array([(first[f"s{i}"] or 0.0) / n if n else float("nan") for i in range(len(cols))])
    centred = [xi - F.lit(float(m)) for xi, m in zip(x, mean)]
    aggs = []
    for i in range(len(cols)):
        for j in range(i, len(cols)):
            aggs.append(F.sum(w * centred[i] * centred[j]).alias(f"c{i}_{j}"))
    second = df.agg(*aggs).first()
    d = len(cols)
    cross = np.zeros((d, d))
    for i in range(d):
        for j in range(i, d):
            cross[i, j] = cross[j, i] = second[f"c{i}_{j}"] or 0.0
    return Moments(cols, int(round(n)), mean, cross)


@dataclass
class Sums:
    """Count, sums and cross products of columns, all taken from a fixed
    centre, so that the sums of several groups of rows add up."""

    cols: list[str]
    centre: np.ndarray
    n: float
    total: np.ndarray
    cross: np.ndarray

    def __add__(self, other: Sums) -> Sums:
        return Sums(self.cols, self.centre, self.n + other.n, self.total + other.total, self.cross + other.cross)

    def moments(self) -> Moments:
        cross = self.cross - np.outer(self.total, self.total) / self.n
        return Moments(self.cols, int(self.n), self.centre + self.total / self.n, cross)

    def squared_error(self, fit: LinearFit, label: str) -> float:
        """Sum of squared errors of a model on the rows behind the sums."""
        v = np.array([1.0 if c == label else 0.0 for c in self.cols])
        v[[self.cols.index(f) for f in fit.features]] -= fit.coef
        shift = v @ self.centre - fit.intercept
        return float(v @ self.cross @ v + 2 * shift * (v @ self.total) + self.n * shift * shift)


def group_sums(df: DataFrame, cols: Sequence[str], group: str) -> dict[int, Sums]:
    """Sums of ``cols`` per value of ``group`` in two aggregates, whatever the number of groups."""
    cols = list(cols)
    centre = np.array(df.agg(*[F.avg(c) for c in cols]).first(), dtype=float)
    x = [F.col(c).cast("double") - F.lit(float(m)) for c, m in zip(cols, centre)]
    upper = [(i, j) for i in range(len(cols)) for j in range(i, len(cols))]
    out = {}
    for key, n, *sums in df.groupBy(group).agg(F.count(F.lit(1)), *[F.sum(c) for c in x], *[F.sum(x[i] * x[j]) for i, j in upper]).collect():
        cross = np.zeros((len(cols), len(cols)))
        for (i, j), value in zip(upper, sums[len(cols) :]):
            cross[i, j] = cross[j, i] = value
        out[key] = Sums(cols, centre, float(n), np.array(sums[: len(cols)]), cross)
    return out


def uncentred_gram(df: DataFrame, cols: Sequence[str]) -> np.ndarray:
    """sum of x x' over rows (no intercept column), one aggregate."""
    cols = list(cols)
    x = [F.col(c).cast("double") for c in cols]
    aggs = [F.sum(x[i] * x[j]).alias(f"g{i}_{j}") for i in range(len(cols)) for j in range(i, len(cols))]
    r = df.agg(*aggs).first()
    d = len(cols)
    g = np.zeros((d, d))
    for i in range(d):
        for j in range(i, d):
            g[i, j] = g[j, i] = r[f"g{i}_{j}"] or 0.0
    return g


@dataclass
class LinearFit:
    features: list[str]
    coef: np.ndarray
    intercept: float

    def predict(self) -> Column:
        z = F.lit(float(self.intercept))
        for c, w in zip(self.features, self.coef):
            z = z + F.col(c).cast("double") * F.lit(float(w))
        return z

    def table(self, spark, name: str = "coef"):
        rows = [(f, float(w)) for f, w in zip(self.features, self.coef)] + [("intercept", float(self.intercept))]
        return spark.createDataFrame(rows, f"term string, {name} double")


def _split(m: Moments, features: Sequence[str], label: str):
    fi = [m.index(f) for f in features]
    li = m.index(label)
    sxx = m.cross[np.ix_(fi, fi)]
    sxy = m.cross[fi, li]
    return fi, li, sxx, sxy


def ols_from_moments(m: Moments, features: Sequence[str], label: str) -> LinearFit:
    """Least squares with a free intercept; minimum-norm slopes if singular."""
    fi, li, sxx, sxy = _split(m, features, label)
    w = np.linalg.pinv(sxx, rcond=1e-12, hermitian=True) @ sxy
    b = m.mean[li] - m.mean[fi] @ w
    return LinearFit(list(features), w, float(b))


def ridge_from_moments(m: Moments, features: Sequence[str], label: str, alpha: float = 1.0) -> LinearFit:
    """RSS + alpha*|w|^2 with an unpenalised intercept."""
    fi, li, sxx, sxy = _split(m, features, label)
    w = np.linalg.solve(sxx + alpha * np.eye(len(fi)), sxy)
    b = m.mean[li] - m.mean[fi] @ w
    return LinearFit(list(features), w, float(b))


def fit_ols(df: DataFrame, features: Sequence[str], label: str) -> LinearFit:
    rows = complete_rows(df, [*features, label])
    return ols_from_moments(moments(rows, [*features, label]), features, label)


def fit_ridge(df: DataFrame, features: Sequence[str], label: str, alpha: float = 1.0) -> LinearFit:
    rows = complete_rows(df, [*features, label])
    return ridge_from_moments(moments(rows, [*features, label]), features, label, alpha)


def standardised(m: Moments, features: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Means and population stds (std below 1e-12 becomes 1) of features."""
    fi = [m.index(f) for f in features]
    sd = np.sqrt(np.diag(m.cross)[fi] / m.n)
    sd = np.where(sd < TINY, 1.0, sd)
    return m.mean[fi], sd


def standardised_problem(m: Moments, features: Sequence[str], label: str):
    """Centred cross products of standardised features with the label."""
    fi, li, sxx, sxy = _split(m, features, label)
    _, sd = standardised(m, features)
    szz = sxx / np.outer(sd, sd)
    szy = sxy / sd
    return szz, szy, m.cross[li, li], m.mean[li]


def elastic_net(
    m: Moments, features: Sequence[str], label: str, alpha: float = 1.0, l1_ratio: float = 0.5,
    tol: float = 1e-13, max_iter: int = 100_000,
) -> LinearFit:
    """min RSS/(2n) + alpha*l1_ratio*|w|_1 + alpha*(1-l1_ratio)/2*|w|^2 on
    standardised features, intercept free: cyclic coordinate descent on the
    centred Gram matrix (model-sized)."""
    szz, szy, _, ybar = standardised_problem(m, features, label)
    n = m.n
    d = len(features)
    w = np.zeros(d)
    l1 = alpha * l1_ratio
    l2 = alpha * (1 - l1_ratio)
    diag = np.diag(szz) / n
    for _ in range(max_iter):
        max_step = 0.0
        for j in range(d):
            rho = (szy[j] - szz[j] @ w + szz[j, j] * w[j]) / n
            new = np.sign(rho) * max(abs(rho) - l1, 0.0) / (diag[j] + l2) if diag[j] + l2 > 0 else 0.0
            max_step = max(max_step, abs(new - w[j]))
            w[j] = new
        if max_step < tol * max(1.0, np.max(np.abs(w))):
            break
    # intercept: mean of y (standardised features have mean zero)
    return LinearFit(list(features), w, float(ybar))


def elastic_net_grid(
    m: Moments, features: Sequence[str], label: str, alpha: np.ndarray, l1_ratio: np.ndarray, tol: float = 1e-10, max_iter: int = 100_000
) -> list[LinearFit]:
    """Elastic nets for many penalties at once, with features and label
    standardised; the fits are given in raw units."""
    szz, szy, syy, ybar = standardised_problem(m, features, label)
    mean, deviation = standardised(m, features)
    spread = np.sqrt(syy / m.n) or 1.0
    gram, target = szz / m.n, szy / m.n / spread
    l1, l2 = alpha * l1_ratio, alpha * (1 - l1_ratio)
    w = np.zeros((len(alpha), len(features)))
    for _ in range(max_iter):
        before = w.copy()
        for j in range(len(features)):
            rho = target[j] - w @ gram[j] + gram[j, j] * w[:, j]
            w[:, j] = np.sign(rho) * np.maximum(np.abs(rho) - l1, 0) / (gram[j, j] + l2)
        if np.abs(w - before).max(initial=0) < tol:
            break
    else:
        raise RuntimeError(f"elastic net did not converge in {max_iter} rounds")
    raw = w * spread / deviation
    return [LinearFit(list(features), c, float(ybar - c @ mean)) for c in raw]


def elastic_net_objective(m: Moments, features, label, fit: LinearFit, alpha: float, l1_ratio: float) -> float:
    szz, szy, syy, _ = standardised_problem(m, features, label)
    w = fit.coef
    rss = syy - 2 * w @ szy + w @ szz @ w
    return rss / (2 * m.n) + alpha * l1_ratio * np.abs(w).sum() + 0.5 * alpha * (1 - l1_ratio) * (w @ w)


def descent(
    m: Moments, features: Sequence[str], label: str, lr: float, epochs: int, reg_lambda: float = 0.0, max_norm: float | None = None
) -> Iterator[tuple[float, np.ndarray, float]]:
    """Full-batch gradient descent on standardised features from zero: per epoch
    the loss before the update, and the weights and bias after it.

    With ``max_norm``, a longer gradient of the weights is shortened to that
    length and the gradient of the bias is clamped to it.  Loss and gradient
    are exact functions of the centred moments, so an epoch reads no rows.
    """
    szz, szy, syy, ybar = standardised_problem(m, features, label)
    n = float(m.n)
    w, b = np.zeros(len(features)), 0.0
    for _ in range(epochs):
        with np.errstate(over="ignore", invalid="ignore"):
            db = b - ybar
            sse = w @ szz @ w - 2 * w @ szy + syy + n * db * db
            loss = sse / (2 * n) + reg_lambda * (w @ w) / (2 * n)
            dw = (szz @ w - szy) / n + reg_lambda * w / n
            if max_norm is not None:
                dw = dw * (max_norm / max(max_norm, float(np.linalg.norm(dw))))
                db = min(max(db, -max_norm), max_norm)
            w, b = w - lr * dw, b - lr * db
        yield float(loss), w, b


def gradient_descent(
    m: Moments, features: Sequence[str], label: str, lr: float = 0.01, epochs: int = 2000,
    reg_lambda: float = 0.0, tol: float = 1e-9,
) -> tuple[list[float], np.ndarray, float]:
    """The losses of :func:`descent`, mean(e^2)/2 + lambda*|w|^2/(2n) with
    e = Zw + b - y, until one differs by less than ``tol`` from the last, and
    the weights and bias reached.  A non-finite loss raises."""
    w, b = np.zeros(len(features)), 0.0
    history: list[float] = []
    prev = float("inf")
    for loss, w, b in descent(m, features, label, lr, epochs, reg_lambda):
        if not np.isfinite(loss):
            raise FloatingPointError(f"loss became {loss}")
        history.append(loss)
        if abs(prev - loss) < tol:
            break
        prev = loss
    return history, w, b


def regression_metrics(df: DataFrame, label: str, prediction: Column, p: int) -> DataFrame:
    """MSE, RMSE, MAE, MAPE (rows with a non-zero label), R2 and adjusted R2."""
    y = F.col(label).cast("double")
    e = y - prediction
    mean_y = df.agg(F.avg(y)).scalar()
    agg = df.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(e * e).alias("mse"),
        F.avg(F.abs(e)).alias("mae"),
        (100 * F.avg(F.when(y != 0, F.abs(e) / F.abs(y)))).alias("mape"),
        F.sum(e * e).alias("ss_res"),
        F.sum((y - mean_y) * (y - mean_y)).alias("ss_tot"),
    )
    r2 = F.when(F.col("ss_tot") != 0, 1 - F.col("ss_res") / F.col("ss_tot"))
    n = F.col("n")
    return agg.select(
        "n",
        "mse",
        F.sqrt("mse").alias("rmse"),
        "mae",
        "mape",
        r2.alias("r2"),
        F.when(n > p + 1, 1 - (1 - r2) * (n - 1) / (n - p - 1)).alias("adj_r2"),
    )


def vif_uncentred(g: np.ndarray) -> list[float | None]:
    """VIF_j = 1/(1 - R2_j) with uncentred R2 of feature j on the others
    (no intercept) = G_jj * (G^-1)_jj; NULL when feature j is an exact
    combination of the others."""
    d = g.shape[0]
    out: list[float | None] = []
    for j in range(d):
        others = [k for k in range(d) if k != j]
        if not others:
            out.append(1.0)
            continue
        goo = g[np.ix_(others, others)]
        goj = g[others, j]
        beta = np.linalg.pinv(goo, hermitian=True) @ goj
        rss = g[j, j] - goj @ beta
        if g[j, j] == 0 or rss <= 1e-12 * g[j, j]:
            out.append(None)
        else:
            out.append(float(g[j, j] / rss))
    return out


def pca_from_moments(m: Moments, features: Sequence[str], k: int) -> list[tuple[int, float, list[float]]]:
    """Components of the standardised features: (index, variance ratio,
    unit loadings signed so the largest-magnitude entry is positive)."""
    fi = [m.index(f) for f in features]
    sd = np.sqrt(np.diag(m.cross)[fi] / m.n)
    sd = np.where(sd < TINY, 1.0, sd)
    cov = m.cross[np.ix_(fi, fi)] / m.n / np.outer(sd, sd)
    vals, vecs = np.linalg.eigh(cov)
    order = np.argsort(vals)[::-1]
    vals = np.clip(vals[order], 0.0, None)
    vecs = vecs[:, order]
    total = vals.sum()
    out = []
    for i in range(min(k, len(vals))):
        v = vecs[:, i]
        if v[np.argmax(np.abs(v))] < 0:
            v = -v
        out.append((i + 1, float(vals[i] / total) if total > 0 else None, [float(x) for x in v]))
    return out


def normal_quantile(p: float) -> float:
    """Inverse standard normal distribution function."""
    from statistics import NormalDist

    return NormalDist().inv_cdf(p)
