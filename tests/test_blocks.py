"""Passes over NumPy blocks against plain NumPy, on made-up rows."""

import numpy as np
import pytest

from kestrel.operators import blocks
from kestrel.operators.classify import LogisticModel


@pytest.fixture
def small_parts(monkeypatch):
    """Few rows in a task and few scores in a range, as if the table were large."""
    monkeypatch.setattr(blocks, "ROWS_IN_TASK", 100)
    monkeypatch.setattr(blocks, "SCORES_IN_RANGE", 60)


def test_sums_and_aucs_over_many_ranges(spark, small_parts):
    rng = np.random.default_rng(3)
    x = np.round(rng.normal(size=(900, 2)), 1)
    x[:200] = x[0]  # one very frequent score
    y = (x[:, 0] + rng.normal(size=900) > 0).astype(int)
    rows = [(float(a), float(b), None if i % 50 == 0 else int(c)) for i, ((a, b), c) in enumerate(zip(x, y))]
    table = spark.createDataFrame(rows, "a double, b double, y int").repartition(7)
    kept = blocks.in_blocks(table, ["a", "b"], "y", len(rows))
    models = [LogisticModel(["a", "b"], np.array(w), 0.3) for w in ((1.0, 0.0), (0.5, -2.0), (0.0, 0.0))]
    known = np.arange(900) % 50 != 0
    x, y = x[known], y[known]
    for model, auc in zip(models, blocks.aucs(kept, models, len(rows)), strict=True):
        z = 0.3 + x[:, 0] * model.coef[0] + x[:, 1] * model.coef[1]
        gaps = z[y == 1][:, None] - z[y == 0]
        assert auc == pytest.approx(np.mean((gaps > 0) + 0.5 * (gaps == 0)), rel=1e-12)
        n, *means, slopes = blocks.logistic_sums(kept, model)
        error = 1 / (1 + np.exp(-z)) - y
        assert n == 900
        assert np.allclose(means, [np.mean(np.logaddexp(0, z) - y * z), np.mean((z >= 0) == y), error.mean()])
        assert np.allclose(slopes, x.T @ error / len(y))
    kept.unpersist()


def test_auc_needs_both_classes(spark):
    table = spark.createDataFrame([(1.0, 1), (2.0, 1)], "a double, y int")
    assert blocks.aucs(blocks.in_blocks(table, ["a"], "y", 2), [LogisticModel(["a"], np.ones(1), 0.0)], 2) == [None]
