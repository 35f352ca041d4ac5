"""Request validation and scoring against a plain-Python reading of the rules."""

import json
import math

import pandas as pd
import pytest

from kestrel.plans import scoring as P
from tests.oracle import assert_same, duck


def _parse(body):
    if body is None:
        return None
    try:
        obj = json.loads(body)
    except ValueError:
        return None
    if not isinstance(obj, dict):
        return None
    ver = obj.get("schema_version")
    feats = obj.get("features")
    if not isinstance(ver, str) or not isinstance(feats, list):
        return None
    if not all(isinstance(x, (int, float)) and not isinstance(x, bool) for x in feats):
        return None
    return ver, [float(x) for x in feats]


def _finite(v):
    return not (math.isnan(v) or math.isinf(v))


def _z(x, m, zero_as_one):
    s = [1.0 if (v == 0 and zero_as_one) else v for v in m["sigma"]]
    return sum((a - mu) / sg * w for a, mu, sg, w in zip(x, m["mu"], s, m["weights"])) + m["bias"]


def plain_logistic(requests, model, policies):
    out = []
    pol = sorted(policies, key=lambda p: p["effective_ts"])
    for r in requests:
        p = _parse(r["body"])
        reason = None
        if p is None:
            reason = "malformed"
        else:
            ver, x = p
            active = [q for q in pol if q["effective_ts"] <= r["received_ts"]]
            if not all(_finite(v) for v in x):
                reason = "non_finite"
            elif ver != model["schema_version"]:
                reason = "wrong_version"
            elif len(x) != model["n_features"]:
                reason = "wrong_length"
            elif any(abs(v) > 1e6 for v in x):
                reason = "too_large"
            elif not active:
                reason = "no_policy"
        if reason is None:
            z = _z(x, model, True)
            prob = 1 / (1 + math.exp(-z)) if z >= 0 else math.exp(z) / (1 + math.exp(z))
            q = active[-1]
            out.append((r["request_id"], r["received_ts"], reason, prob, int(prob >= q["threshold"]), q["policy_version"]))
        else:
            out.append((r["request_id"], r["received_ts"], reason, None, None, None))
    return out


def plain_linear(requests, model):
    out = []
    for r in requests:
        b = r["body"]
        p = _parse(b)
        reason = None
        if b is not None and len(b.encode("utf-8")) > 8192:
            reason = "oversized"
        elif p is None:
            reason = "malformed"
        else:
            ver, x = p
            if len(x) == 0:
                reason = "wrong_length"
            elif not all(_finite(v) for v in x):
                reason = "non_finite"
            elif any(abs(v) >= 1e6 for v in x):
                reason = "too_large"
            elif len(x) != model["n_features"]:
                reason = "wrong_length"
            elif ver != "1.0":
                reason = "wrong_version"
            elif not _finite(_z(x, model, False)):
                reason = "non_finite_result"
        pred = _z(p[1], model, False) if reason is None else None
        out.append((r["request_id"], r["received_ts"], reason, pred))
    return out


def _records(base, sql):
    return duck(base, sql).to_dict("records")


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_logistic_scoring_matches_plain_reading(spark, request, which):
    base = request.getfixturevalue(which)
    reqs = _records(base, "SELECT * FROM score_requests WHERE endpoint = 'logistic'")
    model = _records(base, "SELECT * FROM model_artifacts WHERE kind = 'logistic' AND model_version = '1.1'")[0]
    pols = _records(base, "SELECT * FROM threshold_policies")
    exp = pd.DataFrame(plain_logistic(reqs, model, pols), columns=["request_id", "received_ts", "reason", "probability", "label", "policy_version"])
    got = P.logistic_request_scoring(spark, base).toPandas()
    assert len(got) == len(exp)
    assert got.reason.fillna("-").value_counts().to_dict() == exp.reason.fillna("-").value_counts().to_dict()
    got["_k"] = got.reason.fillna("-")
    exp["_k"] = exp.reason.fillna("-")
    exp["received_ts"] = pd.to_datetime(exp.received_ts).dt.tz_localize(None)
    m = got.sort_values(["request_id", "received_ts", "_k"]).reset_index(drop=True)
    e = exp.sort_values(["request_id", "received_ts", "_k"]).reset_index(drop=True)
    assert (m.request_id.values == e.request_id.values).all()
    assert (m.reason.fillna("-").values == e.reason.fillna("-").values).all()
    ok = e.reason.isna()
    assert ((m.probability[ok] - e.probability[ok]).abs() < 1e-12).all()
    assert (m.label[ok].astype(int).values == e.label[ok].astype(int).values).all()
    assert (m.policy_version[ok].values == e.policy_version[ok].values).all()
    assert m.probability[~ok].isna().all() and m.policy_version[~ok].isna().all()


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_linear_scoring_matches_plain_reading(spark, request, which):
    base = request.getfixturevalue(which)
    reqs = _records(base, "SELECT * FROM score_requests WHERE endpoint = 'linear'")
    model = _records(base, "SELECT * FROM model_artifacts WHERE kind = 'linear' AND model_version = '1.0'")[0]
    exp = pd.DataFrame(plain_linear(reqs, model), columns=["request_id", "received_ts", "reason", "prediction"])
    got = P.linear_request_scoring(spark, base).toPandas()
    assert got.reason.fillna("-").value_counts().to_dict() == exp.reason.fillna("-").value_counts().to_dict()
    got["_k"] = got.reason.fillna("-")
    exp["_k"] = exp.reason.fillna("-")
    exp["received_ts"] = pd.to_datetime(exp.received_ts).dt.tz_localize(None)
    m = got.sort_values(["request_id", "received_ts", "_k"]).reset_index(drop=True)
    e = exp.sort_values(["request_id", "received_ts", "_k"]).reset_index(drop=True)
    assert (m.reason.fillna("-").values == e.reason.fillna("-").values).all()
    ok = e.reason.isna()
    assert ((m.prediction[ok] - e.prediction[ok]).abs() < 1e-9).all()


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_artifact_audit_matches_sql(spark, request, which):
    base = request.getfixturevalue(which)
    assert_same(P.artifact_audit(spark, base), duck(base, P.ARTIFACT_AUDIT_SQL), ["kind", "model_version"])


def test_array_ops(spark, sf001):
    got = {(r.kind, r.model_version): r for r in P.array_ops(spark, sf001).collect()}
    for rec in _records(sf001, "SELECT * FROM model_artifacts"):
        r = got[(rec["kind"], rec["model_version"])]
        w = list(rec["weights"])
        if not all(_finite(v) for v in w):
            assert r.w_sum is None and r.w_norm is None
            continue
        assert r.w_sum == pytest.approx(sum(w)) and r.w_max == max(w)
        assert r.pos_doubled == [2 * v for v in w if v > 0]
        assert r.w_distinct == list(dict.fromkeys(w))
        lo, hi = min(w), max(w)
        assert r.w_norm == pytest.approx([0.0 if hi == lo else (v - lo) / (hi - lo) for v in w])


def test_monitor_shares(spark, sf001):
    mon = P.scoring_monitor_daily(spark, sf001).toPandas()
    for day, g in mon.groupby("day"):
        rej = g[g.reason.notna()]
        total = g.n.sum()
        assert ((rej.reject_share - rej.n / total).abs() < 1e-12).all()
        sc = g[g.reason.isna()]
        assert sc.reject_share.isna().all()
        assert ((sc.positive_share >= 0) & (sc.positive_share <= 1)).all()


def test_malformed_shapes_are_rejected(spark):
    from kestrel.operators.scoring import parse_request
    from pyspark.sql import functions as F

    bodies = [
        '{"schema_version": "1.0", "features": [1, 2]}',
        '{"schema_version": 1.0, "features": [1, 2]}',
        '{"schema_version": "1.0", "features": [1, "NaN"]}',
        '{"schema_version": "1.0", "features": [1, null]}',
        '{"schema_version": "1.0", "features": [1, NaN], "extra": 3}',
        "[1, 2]",
        "not json",
        None,
    ]
    df = spark.createDataFrame([(b,) for b in bodies], "body string")
    ok = [r.ok for r in df.select(parse_request(F.col("body")).alias("p")).select("p.ok").collect()]
    assert ok == [True, False, False, False, True, False, False, False]


def test_bodies_are_read_as_json_loads_reads_them(spark):
    from pyspark.sql import functions as F

    from kestrel.operators.scoring import parse_request

    good = '{"schema_version": "1.0", "features": [1, -2.5e3]}'
    # deliberately damaged requests, made up for this test
    bodies = [
        good, f" \n{good}\t", f"{good}]", f"{good}] junk", f"{good} junk", f"{good},{good}", f"[{good}]", f'{good},"x"', f'{good}, "x"] "', "",
        good.replace('"', "'"), good.replace("1,", "NaN,"), good.replace("1,", "-Infinity,"), good.replace("1,", "nan,"), good.replace("1,", "01,"),
        good.replace("[1", '[["1"]'), good.replace('"1.0"', "null"), good.replace("features", "feature"), "{}", "[]", "null", '"text"', "1", "{", good[:-1],
    ]
    rows = spark.createDataFrame(list(enumerate(bodies)), "i int, body string").select("i", parse_request(F.col("body")).alias("p"))
    for row in rows.collect():
        plain = _parse(bodies[row.i])
        assert row.p.ok == (plain is not None), bodies[row.i]
        if plain:
            assert row.p.schema_version == plain[0] and str(row.p.features) == str(plain[1])
