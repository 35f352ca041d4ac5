"""Claims models: exact logistic optimum, folds, splits and model laws."""

import numpy as np
import pytest

from kestrel.plans import claims_models as P
from tests.oracle import duck


def test_logistic_is_the_penalised_optimum(spark, sf001):
    d = duck(sf001, "SELECT DISTINCT * FROM claims").dropna(subset=P.FEATURES)
    X = d[P.FEATURES].astype(float).values
    y = d[P.LABEL].astype(float).values
    got = {r.term: r for r in P.logistic_regression(spark, sf001).collect()}
    w = np.array([got[f].coef for f in P.FEATURES])
    b = got["intercept"].coef
    z = X @ w + b
    p = 1 / (1 + np.exp(-z))
    grad_w = X.T @ (p - y) + w  # C = 1
    grad_b = (p - y).sum()
    assert np.max(np.abs(grad_w)) < 1e-5 * max(1, len(y))
    assert abs(grad_b) < 1e-5 * max(1, len(y))
    ll = np.mean(np.logaddexp(0, z) - y * z)
    assert got["intercept"].train_log_loss == pytest.approx(ll, rel=1e-9)


def test_margin_robustness_law(spark, sf001):
    r = P.margin_robustness(spark, sf001).first()
    assert r.eps == 0.8 and r.accuracy_after <= r.accuracy_before


def test_anova_matches_numpy(spark, sf001):
    d = duck(sf001, "SELECT DISTINCT * FROM claims")
    got = {r.feature: r for r in P.anova_f(spark, sf001).collect()}
    for f in P.FEATURES:
        sub = d[[f, P.LABEL]].dropna()
        groups = [g[f].astype(float).values for _, g in sub.groupby(P.LABEL)]
        n, k = len(sub), len(groups)
        grand = sub[f].astype(float).mean()
        ssb = sum(len(g) * (g.mean() - grand) ** 2 for g in groups)
        ssw = sum(((g - g.mean()) ** 2).sum() for g in groups)
        assert got[f].f_stat == pytest.approx((ssb / (k - 1)) / (ssw / (n - k)), rel=1e-9)
    ranks = sorted(r.rank for r in got.values() if r.rank is not None)
    assert ranks[0] == 1


def test_split_random_is_order_independent(spark, sf001):
    a = {r.casenum: r.split for r in P.split_random_claims(spark, sf001).collect()}
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = {r.casenum: r.split for r in P.split_random_claims(spark, sf001).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert a == b
    c = {r.casenum: r.split for r in P.split_random_claims(spark, sf001, seed=7).collect()}
    assert a != c


def test_folds_are_balanced(spark, sf001):
    folds = P.cv_folds(spark, sf001).toPandas()
    labels = duck(sf001, "SELECT DISTINCT ON (casenum) casenum, attorney FROM claims")
    plain = folds[folds.scheme == "kfold"].fold.value_counts()
    assert plain.max() - plain.min() <= 1
    strat = folds[folds.scheme == "stratified"].merge(labels, on="casenum")
    for _, g in strat.groupby("attorney"):
        c = g.fold.value_counts()
        assert c.max() - c.min() <= 1 and len(c) == 5


def test_cross_validate_and_grid(spark, sf001):
    cv = P.cross_validate(spark, sf001).toPandas()
    folds = cv[cv.fold.notna()]
    assert len(folds) == 5
    mean = cv[cv.fold.isna()].iloc[0]
    assert mean.test_accuracy == pytest.approx(folds.test_accuracy.mean())
    assert ((folds.test_accuracy >= 0) & (folds.test_accuracy <= 1)).all()
    grid = P.grid_search(spark, sf001).toPandas()
    assert grid.is_best.sum() == 1


def test_training_and_scoring(spark, sf001):
    t = P.claims_model_training(spark, sf001).first()
    assert t.n_train + t.n_test == t.n_rows
    assert 0.13 <= t.n_test / t.n_rows <= 0.17 or t.n_rows < 1000
    s = P.claims_scoring(spark, sf001).toPandas()
    assert s.casenum.is_unique
    assert ((s.probability >= 0) & (s.probability <= 1)).all()
    assert set(s.decision) <= {"eligible", "not_eligible"}
    assert ((s.probability >= 0.5) == (s.decision == "eligible")).all()


def test_scaler_comparison_laws(spark, sf001):
    s = P.scaler_comparison(spark, sf001).toPandas().set_index("scaler")
    assert (s.drop("minmax").clipped_cells == 0).all()
    assert abs(s.loc["standard", "test_auc"] - s.loc["none", "test_auc"]) < 0.01


def test_ensembles(spark, sf001):
    b = P.bagging(spark, sf001, n_members=10).first()
    assert 0 <= b.test_accuracy <= 1 and 0 <= b.test_auc <= 1
    a = P.adaboost(spark, sf001, rounds=5).toPandas()
    assert list(a["round"]) == list(range(1, len(a) + 1))
    assert ((a.weighted_error >= 0) & (a.weighted_error < 0.5)).all() and (a.alpha > 0).all()


def test_saved_model_scores_rows_independently(spark, sf001, tmp_path):
    from pyspark.sql import functions as F

    from kestrel.operators.dedup import one_per_key

    out = str(tmp_path / "claims_model")
    P.train_claims_model(spark, sf001, out)
    claims = one_per_key(P._claims(spark, sf001), ["casenum"])
    full = {r.casenum: (r.probability, r.decision) for r in P.score_with_saved(spark, claims).collect()}
    again = {r.casenum: (r.probability, r.decision) for r in P.score_with_saved(spark, claims).collect()}
    assert full == again
    part = claims.where(F.col("casenum") % 7 == 0)
    alone = {r.casenum: (r.probability, r.decision) for r in P.score_with_saved(spark, part).collect()}
    assert alone and all(full[k] == v for k, v in alone.items())
