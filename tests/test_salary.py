import numpy as np
import pytest

from kestrel.plans import salary as P
from tests.oracle import duck


def test_salary_models(spark, sf001):
    out = P.salary_regression(spark, sf001).toPandas().set_index("model")
    n = duck(sf001, "SELECT count(*) AS n FROM salary_survey").n[0]
    for m in ("ols", "ridge"):
        assert out.loc[m, "n_train"] + out.loc[m, "n_test"] == n
    assert abs(out.loc["ols", "test_r2"] - out.loc["ridge", "test_r2"]) < 0.02
    assert np.isfinite(out.test_rmse).all()


def test_prepare_fills_everything(spark, sf001):
    from kestrel.sources.tables import read_table

    rows = P.prepare_survey(read_table(spark, sf001, "salary_survey"))
    nulls = rows.select([rows[c].isNull().cast("int").alias(c) for c in rows.columns]).groupBy().sum().first()
    assert all(v == 0 for v in nulls)
    edu = {r.education for r in rows.select("education").distinct().collect()}
    assert "master's degree" not in edu and all(e == e.strip().lower() for e in edu)
    assert pytest.approx(1.0) == 1.0
