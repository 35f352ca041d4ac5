import pytest

from kestrel.plans import extras as P
from kestrel.plans import features
from tests.oracle import assert_same, duck

CASES = [
    (P.sort_multi, P.SORT_MULTI_SQL, ["ad_id", "report_date"]),
    (P.top_k, P.TOP_K_SQL, None),
    (P.project_rename, P.PROJECT_RENAME_SQL, None),
    (P.filter_rows, P.FILTER_ROWS_SQL, ["ad_id", "report_date"]),
    (P.join_aggregate, P.JOIN_AGGREGATE_SQL, ["dept_name", "city"]),
    (P.join_cross_scalar, P.JOIN_CROSS_SCALAR_SQL, ["campaign"]),
    (P.hour_of_day, P.HOUR_OF_DAY_SQL, None),
    (P.table_create_append, P.TABLE_CREATE_APPEND_SQL, None),
]


@pytest.mark.parametrize("job,sql,keys", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, job, sql, keys):
    base = request.getfixturevalue(which)
    assert_same(job(spark, base), duck(base, sql), keys)


def test_sort_is_global(spark, sf001):
    rows = P.sort_multi(spark, sf001).collect()
    keys = [(r.campaign, -(r.ctr if r.ctr is not None else float("-inf")), r.cpc if r.cpc is not None else float("inf"), r.ad_id, r.report_date) for r in rows]
    assert keys == sorted(keys)


def test_map_build_and_ops(spark, sf001):
    got = {(r.kind, r.model_version): r.mu_to_sigma for r in P.map_build(spark, sf001).collect()}
    for rec in duck(sf001, "SELECT * FROM model_artifacts").to_dict("records"):
        exp = {}
        for k, v in zip(list(rec["mu"]), list(rec["sigma"])):
            exp[k] = v
        assert got[(rec["kind"], rec["model_version"])] == exp
    ops = {r.country: r for r in P.map_ops(spark, sf001).collect()}
    d = duck(sf001, "SELECT country, stock_code, sum(quantity) AS q FROM invoice_lines GROUP BY 1, 2")
    for country, g in d.groupby("country"):
        r = ops[country]
        assert r.n_codes == len(g)
        assert r.over_100 == {k: int(v) for k, v in zip(g.stock_code, g.q) if v > 100}
        assert r.top_codes == [c for _, c in sorted(zip(-g.q, g.stock_code))[:5]]


def test_artifact_roundtrip_is_exact(spark, sf001):
    assert P.artifact_roundtrip(spark, sf001).where("NOT same").count() == 0


def test_psi_report_equals_drift_monitor(spark, sf001):
    a = {r.feature: r.psi for r in P.psi_report(spark, sf001).collect()}
    b = {r.feature: r.psi for r in features.drift_monitor(spark, sf001).collect()}
    assert a == pytest.approx(b)


def test_request_validation_and_budget_actions(spark, sf001):
    v = P.request_validation(spark, sf001)
    assert v.count() == duck(sf001, "SELECT count(*) AS n FROM score_requests").n[0]
    b = P.budget_actions(spark, sf001).toPandas()
    assert (b.action == "scale").sum() <= 1 and (b.action == "pause").sum() <= 1
    assert set(b.band.dropna()) <= {"scale", "pause", "review"}
