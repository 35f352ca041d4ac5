"""Jobs that keep models in order: feature intake, daily updates, rollout replays, suspect rows."""

import datetime as dt

import numpy as np
import pytest

from kestrel.plans import claims_models, features, scoring
from kestrel.sources.store import load_version
from tests.oracle import assert_same, duck


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_intake_matches_sql(spark, request, which):
    base = request.getfixturevalue(which)
    got = features.visit_feature_intake(spark, base)
    assert_same(got, duck(base, features.VISIT_FEATURE_INTAKE_SQL), keys=["visit_id"], rel=1e-7, abs_=1e-7)


def test_intake_reasons(spark):
    nan, endless = float("nan"), float("inf")
    rows = [(1, 1.0, 30, 5.0, 2.0), (2, nan, None, 5.0, 2.0), (3, nan, 30, -5.0, 2.0), (4, 1.0, 30, -endless, 2.0), (5, 1.0, 30, -0.5, 2.0)]
    visits = spark.createDataFrame(rows, "visit_id long, time_on_site double, age int, area_income double, internet_usage double")
    got = {r.visit_id: r.reason for r in features.checked_visits(visits).collect()}
    assert got == {1: None, 2: "missing", 3: "not_finite", 4: "not_finite", 5: "negative"}


def test_rollout_replay_adds_up(spark, sf001):
    replay = scoring.model_rollout_replay(spark, sf001).toPandas()
    accepted = scoring.logistic_scores(spark, sf001).where("reason IS NULL").toPandas()
    assert replay.requests.sum() == len(accepted) > 0
    assert replay.positive_candidate.sum() == accepted.label.sum()
    assert (replay.positive_candidate - replay.positive_current == replay.turned_positive - replay.turned_negative).all()
    same = scoring.model_rollout_replay(spark, sf001, current="1.1").toPandas()
    assert same.turned_positive.sum() == same.turned_negative.sum() == same.max_gap.max() == 0


def test_contamination_variants(spark, sf001):
    got = claims_models.claims_contamination(spark, sf001).toPandas().set_index("variant")
    claims = duck(sf001, "SELECT DISTINCT * FROM claims").dropna().astype(float)
    train = claims[claims.casenum % 5 != 0]
    q1, q3 = np.quantile(train.loss, [0.25, 0.75])
    assert got.n_train["all"] == got.n_train["clipped"] == len(train)
    assert got.n_train["without"] == (train.loss <= q3 + 1.5 * (q3 - q1)).sum()
    test = claims[claims.casenum % 5 == 0]
    for variant, rows, bound in (("all", train, np.inf), ("without", train[train.loss <= q3 + 1.5 * (q3 - q1)], np.inf), ("clipped", train, 8)):
        mean, deviation = rows[claims_models.FEATURES].mean(), rows[claims_models.FEATURES].std(ddof=0)
        X, T = (np.column_stack([((d[claims_models.FEATURES] - mean) / deviation).clip(-bound, bound), np.ones(len(d))]) for d in (rows, test))
        w, penalty = np.zeros(6), np.diag([1.0] * 5 + [0])
        for _ in range(30):
            p = 1 / (1 + np.exp(-X @ w))
            w -= np.linalg.solve(X.T * (p * (1 - p)) @ X + penalty, X.T @ (p - rows.attorney) + penalty @ w)
        p = 1 / (1 + np.exp(-T @ w))
        assert got.log_loss[variant] == pytest.approx(-np.log(np.where(test.attorney == 1, p, 1 - p)).mean(), rel=1e-6)
        assert got.brier[variant] == pytest.approx(((p - test.attorney) ** 2).mean(), rel=1e-6)
        assert got.accuracy[variant] == pytest.approx(((p >= 0.5) == test.attorney).mean())


def test_repeated_holdout(spark, sf001):
    got = claims_models.repeated_holdout(spark, sf001, repeats=3).toPandas()
    claims = duck(sf001, "SELECT DISTINCT ON (casenum) * FROM claims")
    share = claims.attorney.mean()
    assert len(got) == 6 and (got.n_test == -(-len(claims) // 5)).all() and (got.n_train + got.n_test == len(claims)).all()
    stratified = got[got.scheme == "stratified_shuffle"]
    assert ((stratified.test_positives - stratified.n_test * share).abs() <= 1).all()
    assert (got.groupby("scheme").test_accuracy.mean() >= max(share, 1 - share) - 0.05).all()
    splits = load_version(spark, "claims_holdouts").where("is_test").toPandas()
    tested = splits.groupby(["scheme", "repeat"]).casenum.apply(frozenset)
    assert tested.map(len).eq(got.n_test[0]).all() and tested.nunique() == 6
