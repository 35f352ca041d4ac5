import math

import numpy as np
import pandas as pd
import pytest

from kestrel.plans import features as P
from tests.oracle import assert_same, duck

CASES = [
    (P.feature_snapshot, P.FEATURE_SNAPSHOT_SQL, ["feature"]),
    (P.standard_scale, P.STANDARD_SCALE_SQL, ["visit_id"]),
    (P.robust_scale, P.ROBUST_SCALE_SQL, ["visit_id"]),
    (P.minmax_scale, P.MINMAX_SCALE_SQL, ["visit_id"]),
    (P.ordinal_encode, P.ORDINAL_ENCODE_SQL, ["visit_id"]),
    (P.split_ordered, P.SPLIT_ORDERED_SQL, ["visit_id"]),
    (P.log1p_transform, P.LOG1P_TRANSFORM_SQL, ["casenum"]),
    (P.chained_transform, P.CHAINED_TRANSFORM_SQL, ["casenum"]),
    (P.one_hot, P.ONE_HOT_SQL, ["resp_id", "level"]),
]


@pytest.mark.parametrize("job,sql,keys", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, job, sql, keys):
    base = request.getfixturevalue(which)
    assert_same(job(spark, base), duck(base, sql), keys, rel=1e-9, abs_=1e-9)


def _periods(base):
    v = duck(base, "SELECT DISTINCT ON (visit_id) * FROM ad_visits")
    cut = pd.Timestamp("2026-09-01", tz="UTC")
    return v[v.ts < cut], v[v.ts >= cut]


def test_drift_monitor_against_numpy(spark, sf001):
    got = P.drift_monitor(spark, sf001).toPandas().set_index("feature")
    train, prod = _periods(sf001)
    for f in P.VISIT_FEATURES:
        t = train[f].dropna().astype(float).values
        p = prod[f].dropna().astype(float).values
        s = t.std() if t.std() >= 1e-12 else 1.0
        z = (p.mean() - t.mean()) / s
        r = got.loc[f]
        assert r.mean_z == pytest.approx(z, rel=1e-9)
        assert r.std_ratio == pytest.approx(p.std() / s, rel=1e-9)
        assert bool(r.flag) == (abs(z) >= 3)
        edges = list(np.quantile(t, np.linspace(0, 1, 11)))
        for k in range(1, 11):
            if not edges[k] > edges[k - 1]:
                edges[k] = edges[k - 1] + 1e-12

        def shares(x):
            x = x[(x >= edges[0]) & (x <= edges[-1])]
            idx = np.searchsorted(edges, x, side="right") - 1
            idx = np.minimum(idx, 9)
            c = np.bincount(idx, minlength=10)
            return np.maximum(c / max(len(x), 1), 1e-6)

        ts, ps = shares(t), shares(p)
        assert r.psi == pytest.approx(float(np.sum((ps - ts) * np.log(ps / ts))), rel=1e-9)


def test_percentile_drift_against_numpy(spark, sf001):
    got = {r.feature: r.gap for r in P.percentile_drift(spark, sf001).collect()}
    train, prod = _periods(sf001)
    gaps = []
    for f in P.VISIT_FEATURES:
        t = train[f].dropna().astype(float).values
        p = prod[f].dropna().astype(float).values
        g = float(np.mean(np.abs(np.quantile(t, [0.05, 0.5, 0.95]) - np.quantile(p, [0.05, 0.5, 0.95]))))
        gaps.append(g)
        assert got[f] == pytest.approx(g, rel=1e-9)
    assert got["all"] == pytest.approx(sum(gaps) / 4, rel=1e-9)


def test_transform_edge_cases(spark):
    from kestrel.operators import transforms as T

    train = spark.createDataFrame([(0.0,), (0.0,), (0.0,)], "x double")
    # fit on three zeros, apply to a far value: no leakage from the new row
    sc = T.StandardScaler(["x"]).fit(train)
    assert sc.params == {"mean": [0.0], "std": [1.0]}
    far = spark.createDataFrame([(1000.0,)], "x double")
    assert sc.apply(far).first().x > 100
    const = spark.createDataFrame([(5.0,), (5.0,)], "x double")
    assert [r.x for r in T.StandardScaler(["x"]).fit(const).apply(const).collect()] == [0.0, 0.0]
    mm = T.MinMaxScaler(["x"], clip=True).fit(spark.createDataFrame([(0.0,), (10.0,)], "x double"))
    test = spark.createDataFrame([(-5.0,), (15.0,)], "x double")
    out = mm.apply(test, prefix="m_").select("m_x", mm.clipped_cells().alias("c")).collect()
    assert [r.m_x for r in out] == [0.0, 1.0] and sum(r.c for r in out) == 2
    neg = spark.createDataFrame([(-1.0,)], "x double")
    with pytest.raises(ValueError):
        T.Log1p(["x"]).fit(neg)
    with pytest.raises(ValueError):
        T.check_finite(spark.createDataFrame([(float("nan"),)], "x double"), ["x"])


def test_pipeline_roundtrip_and_unknown_type(spark, tmp_path):
    from kestrel.operators import transforms as T

    df = spark.createDataFrame([(float(i), float(i * i)) for i in range(1, 20)], "a double, b double")
    pipe = T.Pipeline([T.Log1p(["a", "b"]), T.StandardScaler(["a", "b"])]).fit(df)
    out = pipe.apply(df)
    means = out.agg({"a": "avg", "b": "avg"}).first()
    assert abs(means[0]) < 1e-9 and abs(means[1]) < 1e-9
    path = str(tmp_path / "pipe")
    T.save_pipeline(spark, pipe, path)
    again = T.load_pipeline(spark, path).apply(df)
    assert out.collect() == again.collect()
    bad = str(tmp_path / "bad")
    spark.createDataFrame([(0, "mystery", ["a"], "{}", "{}")], "step int, type string, columns array<string>, params string, options string").write.json(bad)
    with pytest.raises(ValueError):
        T.load_pipeline(spark, bad)


def test_unseen_country_fails(spark):
    from kestrel.operators import transforms as T

    df = spark.createDataFrame([(1, "A"), (2, "B"), (3, None)], "id int, c string")
    codes = df.select(T.ordinal_codes("c", ["A", "B"]).alias("k")).collect()
    assert [r.k for r in codes] == [0, 1, None]
    with pytest.raises(Exception):
        spark.createDataFrame([(1, "Z")], "id int, c string").select(T.ordinal_codes("c", ["A"])).collect()
    assert math.isfinite(1.0)
