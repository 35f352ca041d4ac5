import numpy as np
import pytest

from kestrel.plans import scores as P
from tests.oracle import assert_same, duck

CASES = [
    (P.confusion_matrix, P.CONFUSION_MATRIX_SQL, ["model_version"]),
    (P.probability_losses, P.PROBABILITY_LOSSES_SQL, ["model_version", "split"]),
    (P.roc_curve, P.ROC_CURVE_SQL, ["model_version", "threshold"]),
    (P.roc_auc, P.ROC_AUC_SQL, ["model_version", "split"]),
    (P.threshold_sweep, P.THRESHOLD_SWEEP_SQL, ["model_version", "threshold"]),
    (P.threshold_pick, P.THRESHOLD_PICK_SQL, ["model_version", "rule"]),
    (P.calibration_bins, P.CALIBRATION_BINS_SQL, ["model_version", "bin"]),
]


@pytest.mark.parametrize("job,sql,keys", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, job, sql, keys):
    base = request.getfixturevalue(which)
    assert_same(job(spark, base), duck(base, sql), keys, rel=1e-9, abs_=1e-12)


def test_auc_equals_trapezoid_area(spark, sf001):
    roc = P.roc_curve(spark, sf001).toPandas()
    auc = {r.model_version: r.auc for r in P.roc_auc(spark, sf001).collect() if r.split == "test"}
    for mv, g in roc.groupby("model_version"):
        g = g.sort_values(["fpr", "tpr"])
        area = np.trapezoid(g.tpr.values, g.fpr.values)
        assert abs(area - auc[mv]) < 1e-9


def test_report_rows_and_supports(spark, sf001):
    rep = P.classification_report(spark, sf001).toPandas()
    conf = P.confusion_matrix(spark, sf001).toPandas().set_index("model_version")
    for mv, g in rep.groupby("model_version"):
        g = g.set_index("row_label")
        assert set(g.index) == {"0", "1", "macro avg", "weighted avg"}
        c = conf.loc[mv]
        assert g.loc["1", "support"] == c.tp + c.fn and g.loc["0", "support"] == c.tn + c.fp
        assert abs(g.loc["1", "precision"] - c.precision) < 1e-12
        assert g.loc["macro avg", "support"] == c.tp + c.fn + c.tn + c.fp


def test_one_class_auc_is_null(spark):
    from kestrel.operators.metrics import roc_auc

    df = spark.createDataFrame([("a", 1, 0.3), ("a", 1, 0.7)], "m string, y_true int, y_score double")
    assert roc_auc(df, ["m"]).first().auc is None


def test_ties_count_half(spark):
    from kestrel.operators.metrics import roc_auc

    df = spark.createDataFrame(
        [("a", 1, 0.5), ("a", 0, 0.5), ("a", 1, 0.9), ("a", 0, 0.1)], "m string, y_true int, y_score double"
    )
    # pairs: (0.5 vs 0.5) half, (0.5 vs 0.1) win, (0.9 vs 0.5) win, (0.9 vs 0.1) win
    assert roc_auc(df, ["m"]).first().auc == pytest.approx(3.5 / 4)


def test_policy_and_stratified_split(spark, sf001):
    import datetime as dt

    pol = P.threshold_policy_job(spark, sf001, run_date=dt.date(2026, 12, 1)).toPandas()
    exp = duck(
        sf001,
        """WITH s AS (SELECT * FROM model_scores WHERE split='validation' AND y_score IS NOT NULL),
        t AS (SELECT model_version, k / 20 AS threshold FROM (SELECT DISTINCT model_version FROM s), range(1, 20) r(k)),
        c AS (SELECT t.model_version, threshold,
          count(*) FILTER (WHERE y_true=1 AND y_score>=threshold) tp, count(*) FILTER (WHERE y_true<>1 AND y_score>=threshold) fp,
          count(*) FILTER (WHERE y_true=1 AND y_score<threshold) fn FROM t JOIN s USING (model_version) GROUP BY 1,2),
        f AS (SELECT *, CASE WHEN tp+fp=0 THEN 0 ELSE tp/(tp+fp) END p, CASE WHEN tp+fn=0 THEN 0 ELSE tp/(tp+fn) END r FROM c)
        SELECT model_version, arg_min(threshold, (-(CASE WHEN p+r=0 THEN 0 ELSE 2*p*r/(p+r) END), threshold)) AS threshold
        FROM f GROUP BY 1""",
    ).set_index("model_version")
    for r in pol.itertuples():
        assert r.threshold == pytest.approx(exp.loc[r.model_version, "threshold"])
        assert r.policy_version == "1.0" and r.metric_used == "f1"
    split = P.split_stratified(spark, sf001).toPandas()
    for y, g in split.groupby("y_true"):
        n = len(g)
        assert (g.split == "train").sum() == int(np.floor(0.6 * n + 0.5))
        assert (g.split == "validation").sum() == int(np.floor(0.2 * n + 0.5))
    again = P.split_stratified(spark, sf001).toPandas()
    assert split.sort_values("score_id").split.tolist() == again.sort_values("score_id").split.tolist()
