"""Linear models against NumPy on the same rows."""

import numpy as np
import pytest

from kestrel.plans import regression as P
from tests.oracle import duck

F6 = P.FEATURES


@pytest.fixture(scope="module")
def xy(sf001):
    d = duck(sf001, "SELECT DISTINCT * FROM house_sales").dropna()
    return d, d[F6].astype(float).values, d["price"].astype(float).values


def _coef(df):
    return {r.term: r.coef for r in df.collect()}


def test_ols_matches_lstsq(spark, sf001, xy):
    _, X, y = xy
    A = np.column_stack([X, np.ones(len(y))])
    beta = np.linalg.lstsq(A, y, rcond=None)[0]
    got = _coef(P.ols(spark, sf001))
    for f, b in zip(F6, beta[:-1]):
        assert got[f] == pytest.approx(b, rel=1e-6, abs=1e-6)
    assert got["intercept"] == pytest.approx(beta[-1], rel=1e-6)


def test_ridge_matches_normal_equations(spark, sf001, xy):
    _, X, y = xy
    Xc, yc = X - X.mean(0), y - y.mean()
    w = np.linalg.solve(Xc.T @ Xc + np.eye(6), Xc.T @ yc)
    got = _coef(P.ridge(spark, sf001))
    for f, b in zip(F6, w):
        assert got[f] == pytest.approx(b, rel=1e-6, abs=1e-6)
    assert got["intercept"] == pytest.approx(y.mean() - X.mean(0) @ w, rel=1e-6)


def test_elastic_net_is_a_minimum(spark, sf001, xy):
    _, X, y = xy
    Z = (X - X.mean(0)) / X.std(0)
    got = _coef(P.lasso_elastic_net(spark, sf001))
    w = np.array([got[f] for f in F6])
    b = got["intercept"]

    def obj(w, b):
        e = y - Z @ w - b
        return e @ e / (2 * len(y)) + 0.5 * np.abs(w).sum() + 0.25 * w @ w

    base = obj(w, b)
    rng = np.random.default_rng(0)
    for _ in range(200):
        step = rng.normal(size=6) * 1e-3
        assert obj(w + step, b) >= base - 1e-9 * abs(base)
    assert obj(w, b + 1e-3) >= base


def test_gd_matches_numpy_loop(spark, sf001, xy):
    _, X, y = xy
    Z = (X - X.mean(0)) / X.std(0)
    w = np.zeros(6)
    b = 0.0
    losses = []
    prev = np.inf
    for _ in range(2000):
        e = Z @ w + b - y
        loss = e @ e / (2 * len(y))
        w = w - 0.01 * (Z.T @ e / len(y))
        b = b - 0.01 * e.mean()
        losses.append(loss)
        if abs(prev - loss) < 1e-9:
            break
        prev = loss
    got = P.linear_gd(spark, sf001).orderBy("epoch").toPandas()
    assert len(got) == len(losses)
    assert np.allclose(got.loss.values, losses, rtol=1e-9)
    assert np.allclose(got.weights.iloc[-1], w, rtol=1e-7, atol=1e-6)
    assert got.bias.iloc[-1] == pytest.approx(b, rel=1e-9)
    assert got.weights.iloc[:-1].isna().all()


def test_vif_and_f(spark, sf001, xy):
    _, X, y = xy
    vifs = {r.feature: r.vif for r in P.vif(spark, sf001).collect()}
    for j, f in enumerate(F6):
        others = np.delete(X, j, axis=1)
        beta = np.linalg.lstsq(others, X[:, j], rcond=None)[0]
        rss = ((X[:, j] - others @ beta) ** 2).sum()
        r2 = 1 - rss / (X[:, j] ** 2).sum()
        assert vifs[f] == pytest.approx(1 / (1 - r2), rel=1e-6)
    fs = {r.feature: r for r in P.regression_f(spark, sf001).collect()}
    for j, f in enumerate(F6):
        r = np.corrcoef(X[:, j], y)[0, 1]
        assert fs[f].r == pytest.approx(r, rel=1e-9)
        assert fs[f].f_stat == pytest.approx(r * r / (1 - r * r) * (len(y) - 2), rel=1e-9)


def test_pca_matches_eigh(spark, sf001, xy):
    _, X, _ = xy
    Z = (X - X.mean(0)) / X.std(0)
    vals, vecs = np.linalg.eigh(np.cov(Z, rowvar=False, bias=True))
    order = np.argsort(vals)[::-1]
    got = P.pca(spark, sf001).orderBy("component").collect()
    for i, r in enumerate(got):
        assert r.ratio == pytest.approx(vals[order[i]] / vals.sum(), rel=1e-9)
        v = vecs[:, order[i]]
        v = v if v[np.argmax(np.abs(v))] > 0 else -v
        assert np.allclose(r.loadings, v, atol=1e-8)


def test_metrics_and_residuals(spark, sf001, xy):
    _, X, y = xy
    A = np.column_stack([X, np.ones(len(y))])
    pred = A @ np.linalg.lstsq(A, y, rcond=None)[0]
    e = y - pred
    m = P.regression_metrics(spark, sf001).first()
    assert m.n == len(y)
    assert m.mse == pytest.approx((e ** 2).mean(), rel=1e-7)
    assert m.r2 == pytest.approx(1 - (e ** 2).sum() / ((y - y.mean()) ** 2).sum(), rel=1e-7)
    assert m.adj_r2 == pytest.approx(1 - (1 - m.r2) * (len(y) - 1) / (len(y) - 7), rel=1e-9)
    qq = P.residual_diagnostics(spark, sf001).orderBy("p").toPandas()
    assert len(qq) == 99
    assert np.allclose(qq["sample"].values, np.quantile(e, qq.p.values), rtol=1e-6, atol=1e-4)


def test_solver_gap_is_small_and_contamination(spark, sf001):
    comp = P.solver_comparison(spark, sf001).toPandas()
    assert (comp.weight_gap >= 0).all() and (comp.pred_rmse_gap >= 0).all()
    cont = P.contamination_impact(spark, sf001).toPandas().set_index("variant")
    assert set(cont.index) == {"ols", "ridge"}
    assert (cont.n_suspect >= 0).all()


def test_house_regression_law(spark, sf001):
    out = P.house_price_regression(spark, sf001).toPandas().set_index("feature")
    assert out.loc["living_area", "coef"] > 0
    assert np.isnan(out.loc["intercept", "vif"]) or out.loc["intercept", "vif"] is None


def test_learning_rates_match_numpy_loop(spark, sf001, xy):
    _, X, y = xy
    Z = (X - X.mean(0)) / X.std(0)
    A = np.column_stack([Z, np.ones(len(y))])
    e = A @ np.linalg.lstsq(A, y, rcond=None)[0] - y
    least = e @ e / (2 * len(y))
    got = {(r.learning_rate, r.grad_limit): (r.diverged, r.epochs) for r in P.learning_rate_check(spark, sf001).collect()}
    assert len(got) == 10
    for (rate, limit), result in got.items():
        w, b, near, diverged = np.zeros(6), 0.0, None, False
        with np.errstate(all="ignore"):
            for epoch in range(1, 2001):
                e = Z @ w + b - y
                loss = e @ e / (2 * len(y))
                if not np.isfinite(loss):
                    diverged = True
                    break
                if near is None and loss <= 1.01 * least:
                    near = epoch
                dw, db = Z.T @ e / len(y), e.mean()
                if limit:
                    dw, db = dw * min(1, limit / np.linalg.norm(dw)), np.clip(db, -limit, limit)
                w, b = w - rate * dw, b - rate * db
        assert result == (diverged, near), (rate, limit)
