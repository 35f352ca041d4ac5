"""House price regression jobs: least squares, ridge, elastic net, gradient
descent, diagnostics (VIF, F statistics, PCA, residual Q-Q), error metrics
and the influence of suspect rows.  All fits use the sufficient statistics
of :mod:`kestrel.operators.linear`; rows never leave the cluster."""

from __future__ import annotations

from itertools import takewhile

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.operators import linear as L
from kestrel.operators.ordered import exact_quantiles
from kestrel.operators.splits import split_random
from kestrel.sources.tables import read_table

FEATURES = ["living_area", "bathrooms", "bedrooms", "lot_size", "age", "fireplace"]
LABEL = "price"


def _houses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct house rows (exact repeats dropped)."""
    return read_table(spark, base_dir, "house_sales").dropDuplicates()


def _moments(df: DataFrame) -> L.Moments:
    return L.moments(L.complete_rows(df, [*FEATURES, LABEL]), [*FEATURES, LABEL])


def ols(spark: SparkSession, base_dir: str) -> DataFrame:
    """Least-squares coefficients with a free intercept."""
    fit = L.ols_from_moments(_moments(_houses(spark, base_dir)), FEATURES, LABEL)
    return fit.table(spark)


def ridge(spark: SparkSession, base_dir: str, alpha: float = 1.0) -> DataFrame:
    """Ridge coefficients in raw units, intercept unpenalised."""
    fit = L.ridge_from_moments(_moments(_houses(spark, base_dir)), FEATURES, LABEL, alpha)
    return fit.table(spark)


def lasso_elastic_net(spark: SparkSession, base_dir: str, alpha: float = 1.0, l1_ratio: float = 0.5) -> DataFrame:
    """Elastic-net coefficients on standardised features."""
    fit = L.elastic_net(_moments(_houses(spark, base_dir)), FEATURES, LABEL, alpha, l1_ratio)
    return fit.table(spark)


def linear_gd(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gradient-descent loss history (lr 0.01, up to 2000 epochs, tol 1e-9)
    with the final weights and bias on the last row."""
    history, w, b = L.gradient_descent(_moments(_houses(spark, base_dir)), FEATURES, LABEL)
    last = len(history)
    rows = [
        (i + 1, loss, [float(x) for x in w] if i + 1 == last else None, float(b) if i + 1 == last else None)
        for i, loss in enumerate(history)
    ]
    return spark.createDataFrame(rows, "epoch int, loss double, weights array<double>, bias double")


def learning_rate_check(spark: SparkSession, base_dir: str, epochs: int = 2000) -> DataFrame:
    """For five learning rates, with and without a limited gradient: whether
    descent diverges, and the first epoch whose loss is within 1% of the least
    possible one.  All ten runs use one set of moments of the houses."""
    m = _moments(_houses(spark, base_dir))
    szz, szy, syy, _ = L.standardised_problem(m, FEATURES, LABEL)
    least = max(float(syy - szy @ np.linalg.pinv(szz, hermitian=True) @ szy), 0.0) / (2 * m.n)
    rows = []
    for lr in (0.01, 0.05, 0.1, 0.2, 1.0):
        for limit in (None, 10_000.0):
            losses = list(takewhile(np.isfinite, (loss for loss, _, _ in L.descent(m, FEATURES, LABEL, lr, epochs, max_norm=limit))))
            near = next((i for i, loss in enumerate(losses, 1) if loss <= 1.01 * least), None)
            rows.append((lr, limit, len(losses) < epochs, near))
    return spark.createDataFrame(rows, "learning_rate double, grad_limit double, diverged boolean, epochs int")


def solver_comparison(spark: SparkSession, base_dir: str) -> DataFrame:
    """Closed form against gradient descent on standardised features: both
    coefficient sets, raw-unit GD weights, weight gap and prediction gap."""
    m = _moments(_houses(spark, base_dir))
    szz, szy, _, ybar = L.standardised_problem(m, FEATURES, LABEL)
    w_cf = np.linalg.pinv(szz, hermitian=True) @ szy
    b_cf = ybar
    _, w_gd, b_gd = L.gradient_descent(m, FEATURES, LABEL)
    mu, sd = L.standardised(m, FEATURES)
    raw_w = w_gd / sd
    raw_b = b_gd - float(np.sum(mu * w_gd / sd))
    delta = w_cf - w_gd
    db = b_cf - b_gd
    pred_gap = float(np.sqrt(max((delta @ szz @ delta + m.n * db * db) / m.n, 0.0)))
    weight_gap = float(np.linalg.norm(delta))
    rows = [
        (f, float(a), float(g), float(r), weight_gap, pred_gap) for f, a, g, r in zip(FEATURES, w_cf, w_gd, raw_w)
    ] + [("intercept", float(b_cf), float(b_gd), float(raw_b), weight_gap, pred_gap)]
    return spark.createDataFrame(
        rows, "term string, cf_coef double, gd_coef double, raw_gd_coef double, weight_gap double, pred_rmse_gap double"
    )


def vif(spark: SparkSession, base_dir: str) -> DataFrame:
    """Uncentred variance inflation factor per feature."""
    g = L.uncentred_gram(L.complete_rows(_houses(spark, base_dir), FEATURES), FEATURES)
    return spark.createDataFrame(list(zip(FEATURES, L.vif_uncentred(g))), "feature string, vif double")


def _f_stats(m: L.Moments) -> list[tuple[str, float | None, float | None]]:
    li = m.index(LABEL)
    out = []
    for f in FEATURES:
        i = m.index(f)
        den = np.sqrt(m.cross[i, i] * m.cross[li, li])
        r = float(m.cross[i, li] / den) if den > 0 else None
        fs = None if (r is None or r * r >= 1) else r * r / (1 - r * r) * (m.n - 2)
        out.append((f, r, fs))
    return out


def regression_f(spark: SparkSession, base_dir: str) -> DataFrame:
    """Univariate F statistic and Pearson r of each feature against price."""
    return spark.createDataFrame(_f_stats(_moments(_houses(spark, base_dir))), "feature string, r double, f_stat double")


def pca(spark: SparkSession, base_dir: str, k: int = 3) -> DataFrame:
    """Explained variance ratios and loadings of the standardised features."""
    m = L.moments(L.complete_rows(_houses(spark, base_dir), FEATURES), FEATURES)
    comps = L.pca_from_moments(m, FEATURES, k)
    return spark.createDataFrame(comps, "component int, ratio double, loadings array<double>")


def regression_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """In-sample error metrics of the least-squares model."""
    h = L.complete_rows(_houses(spark, base_dir), [*FEATURES, LABEL])
    fit = L.ols_from_moments(_moments(h), FEATURES, LABEL)
    return L.regression_metrics(h, LABEL, fit.predict(), p=len(FEATURES))


def residual_diagnostics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Normal Q-Q points of the least-squares residuals at p = 0.01..0.99."""
    h = L.complete_rows(_houses(spark, base_dir), [*FEATURES, LABEL])
    fit = L.ols_from_moments(_moments(h), FEATURES, LABEL)
    res = h.select((F.col(LABEL).cast("double") - fit.predict()).alias("residual"))
    probs = [k / 100 for k in range(1, 100)]
    q = exact_quantiles(res, ["residual"], probs).first()
    st = res.agg(F.avg("residual").alias("m"), F.stddev_pop("residual").alias("s")).first()
    rows = [
        (p, q[f"q_{i}"], st["m"] + st["s"] * L.normal_quantile(p)) for i, p in enumerate(probs)
    ]
    return spark.createDataFrame(rows, "p double, sample double, theoretical double")


def contamination_impact(spark: SparkSession, base_dir: str) -> DataFrame:
    """Coefficient shift and test error change when floor-valued (suspect)
    rows are dropped from training, for least squares and ridge.  Test rows
    are those with sale_id divisible by 5."""
    h = L.complete_rows(_houses(spark, base_dir), [*FEATURES, LABEL])
    is_test = (F.col("sale_id") % 5) == 0
    suspect = (F.col("price") == 5000) | (F.col("living_area") == 500)
    train = h.where(~is_test)
    clean = train.where(~suspect)
    test = h.where(is_test)
    m_all = _moments(train)
    m_clean = _moments(clean)
    n_suspect = train.where(suspect).count()
    rows = []
    for variant in ("ols", "ridge"):
        if variant == "ols":
            a, b = L.ols_from_moments(m_all, FEATURES, LABEL), L.ols_from_moments(m_clean, FEATURES, LABEL)
        else:
            a, b = L.ridge_from_moments(m_all, FEATURES, LABEL, 1.0), L.ridge_from_moments(m_clean, FEATURES, LABEL, 1.0)
        err = test.agg(
            F.sqrt(F.avg(F.pow(F.col(LABEL) - a.predict(), 2))).alias("w"),
            F.sqrt(F.avg(F.pow(F.col(LABEL) - b.predict(), 2))).alias("wo"),
        ).first()
        rows.append(
            (variant, int(n_suspect), float(np.linalg.norm(a.coef - b.coef)), abs(a.intercept - b.intercept), err["w"], err["wo"])
        )
    return spark.createDataFrame(
        rows, "variant string, n_suspect bigint, weight_shift double, bias_shift double, rmse_with double, rmse_without double"
    )


def house_price_regression(spark: SparkSession, base_dir: str, seed: int = 42) -> DataFrame:
    """80/20 random split, least squares on train, with VIF and F statistics
    on the training rows and test R2 and RMSE."""
    h = L.complete_rows(_houses(spark, base_dir), [*FEATURES, LABEL])
    h = h.withColumn("_split", split_random(h, "sale_id", [0.8, 0.2], ["train", "test"], seed))
    train = h.where(F.col("_split") == "train")
    test = h.where(F.col("_split") == "test")
    m = _moments(train)
    fit = L.ols_from_moments(m, FEATURES, LABEL)
    vifs = L.vif_uncentred(L.uncentred_gram(train, FEATURES))
    fstats = {f: s for f, _, s in _f_stats(m)}
    met = L.regression_metrics(test, LABEL, fit.predict(), p=len(FEATURES)).first()
    rows = [
        (f, float(w), v, fstats[f], met["r2"], met["rmse"]) for f, w, v in zip(FEATURES, fit.coef, vifs)
    ] + [("intercept", float(fit.intercept), None, None, met["r2"], met["rmse"])]
    return spark.createDataFrame(
        rows, "feature string, coef double, vif double, f_stat double, test_r2 double, test_rmse double"
    )


def house_price_penalty(spark: SparkSession, base_dir: str, folds: int = 5, alphas: int = 100) -> DataFrame:
    """Ridge and elastic net penalties chosen by cross-validation, with the
    chosen models' R2 on held-out houses.  Every fit and every error comes from
    one table of sums per fold, so more penalties cost no further scans."""
    houses = L.complete_rows(_houses(spark, base_dir), [*FEATURES, LABEL])
    fold = F.when(F.pmod("sale_id", F.lit(5)) != 0, F.pmod(F.floor(F.col("sale_id") / 5), F.lit(folds)))
    sums = L.group_sums(houses.withColumn("fold", F.coalesce(fold, F.lit(-1)).cast("int")), [*FEATURES, LABEL], "fold")
    test = sums.pop(-1)
    whole = sum(list(sums.values())[1:], next(iter(sums.values())))
    training = {k: sum(others[1:], others[0]).moments() for k in sums if (others := [s for i, s in sums.items() if i != k])}

    def ridges(m: L.Moments, grid: np.ndarray) -> list[L.LinearFit]:
        return [L.ridge_from_moments(m, FEATURES, LABEL, a) for a in grid]

    def chosen(model: str, l1_ratio: float | None, grid: np.ndarray, fit) -> tuple:
        errors = np.mean([[sums[k].squared_error(f, LABEL) / sums[k].n for f in fit(m, grid)] for k, m in training.items()], axis=0)
        best = int(np.argmin(errors))
        final = fit(whole.moments(), grid[best : best + 1])[0]
        spread = test.moments().cross[-1, -1]
        return model, l1_ratio, float(grid[best]), float(errors[best]), float(1 - test.squared_error(final, LABEL) / spread)

    rows = [chosen("ridge", None, np.array([0.1, 1.0, 2.0, 4.0, 5.0, 10.0]), ridges)]
    _, szy, syy, _ = L.standardised_problem(whole.moments(), FEATURES, LABEL)
    for l1_ratio in (0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7):
        top = np.abs(szy).max() / np.sqrt(whole.n * syy) / l1_ratio
        grid = np.geomspace(top, top / 1000, alphas)
        rows.append(chosen("elastic_net", l1_ratio, grid, lambda m, a: L.elastic_net_grid(m, FEATURES, LABEL, a, np.full(len(a), l1_ratio))))
    best = min(rows, key=lambda r: r[3])
    return spark.createDataFrame([(*r, r is best) for r in rows], "model string, l1_ratio double, alpha double, cv_mse double, test_r2 double, is_best boolean")
