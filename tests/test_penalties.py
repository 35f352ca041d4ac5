"""Cross-validated penalties and the multinomial education model against plain NumPy fits."""

import numpy as np
import pytest

from kestrel.operators import linear
from kestrel.plans import education, regression
from tests.oracle import duck

F6 = regression.FEATURES


def test_house_price_penalty(spark, sf001):
    got = regression.house_price_penalty(spark, sf001).toPandas()
    assert len(got) == 8 and got.is_best.sum() == 1 and got.cv_mse[got.is_best].item() == got.cv_mse.min()
    houses = duck(sf001, "SELECT DISTINCT * FROM house_sales").astype(float)
    test, train = houses[houses.sale_id % 5 == 0], houses[houses.sale_id % 5 != 0]
    fold = train.sale_id // 5 % 5

    def ridge(rows, a):
        X, y = rows[F6].to_numpy(), rows.price.to_numpy()
        w = np.linalg.solve((X - X.mean(0)).T @ (X - X.mean(0)) + a * np.eye(6), (X - X.mean(0)).T @ (y - y.mean()))
        return lambda d: y.mean() + (d[F6].to_numpy() - X.mean(0)) @ w

    errors = {a: np.mean([((ridge(train[fold != k], a)(train[fold == k]) - train.price[fold == k]) ** 2).mean() for k in range(5)]) for a in (0.1, 1, 2, 4, 5, 10)}
    row = got[got.model == "ridge"].iloc[0]
    assert row.alpha == min(errors, key=errors.get) and row.cv_mse == pytest.approx(min(errors.values()), rel=1e-8)
    left = ((ridge(train, row.alpha)(test) - test.price) ** 2).sum()
    assert row.test_r2 == pytest.approx(1 - left / ((test.price - test.price.mean()) ** 2).sum(), rel=1e-8)


def test_elastic_net_grid_is_optimal(spark, odd):
    m = linear.moments(regression._houses(spark, odd), [*F6, "price"])
    szz, szy, syy, _ = linear.standardised_problem(m, F6, "price")
    _, deviation = linear.standardised(m, F6)
    spread = np.sqrt(syy / m.n)
    alpha, ratio = np.array([0.5, 0.05, 0.001]), np.array([0.3, 0.5, 0.7])
    for fit, a, r in zip(linear.elastic_net_grid(m, F6, "price", alpha, ratio), alpha, ratio):
        w = fit.coef * deviation / spread
        slope = szy / m.n / spread - szz @ w / m.n - a * (1 - r) * w
        assert np.allclose(slope[w != 0], a * r * np.sign(w[w != 0]), atol=1e-7)
        assert (np.abs(slope[w == 0]) <= a * r + 1e-7).all()


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_education_model(spark, request, which):
    base = request.getfixturevalue(which)
    got = education.education_model(spark, base).toPandas()
    survey = duck(base, "SELECT * FROM salary_survey").set_index("resp_id").loc[got.resp_id]
    X = survey[education.FEATURES].to_numpy(float)
    train = (got.part == "train").to_numpy()
    X = np.where(np.isnan(X), np.nanmean(X[train], axis=0), X)
    X = np.column_stack([(X - X[train].mean(0)) / X[train].std(0), np.ones(len(X))])
    names = sorted(got.level[train].unique())
    Y = (got.level.to_numpy()[:, None] == np.array(names, object)).astype(float)
    w = np.zeros((4, len(names)))
    penalty = np.array([[1.0], [1.0], [1.0], [0.0]])
    for _ in range(20_000):
        z = np.exp(X[train] @ w)
        w -= (X[train].T @ (z / z.sum(1, keepdims=True) - Y[train]) + penalty * w) / train.sum()
    z = np.exp(X @ w)
    p = z / z.sum(1, keepdims=True)
    assert np.allclose(got.probability, p.max(1), atol=1e-4)
    known = Y.sum(1) > 0
    assert np.allclose(got.loss[known], -np.log((p * Y).sum(1)[known]), atol=1e-3)
    assert got.loss[got.part == "fill"].isna().all() and got.loss[got.part != "fill"].notna().all()
