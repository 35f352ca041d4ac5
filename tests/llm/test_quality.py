"""The quality classifier: its kernel, its calibration, and accuracy on texts it has not seen."""

import random

import numpy as np
import pyarrow as pa
import pytest

from kestrel.llm.quality import N_STATISTICS, QualityModel, measure, pool_adjacent, score_quality, statistics, train_quality
from tests.llm.rows import ODD, frame

WORDS = "the river runs slowly past old mills while people walk home along its green banks every evening and talk".split()


def made_up(chooser, good):
    """Plain sentences, or the same words shouted, repeated or full of signs."""
    words = chooser.choices(WORDS, k=chooser.randint(20, 200))
    if good:
        return " ".join(words).capitalize() + "."
    return chooser.choice([" ".join(w.upper() + "!!" for w in words), " ".join([words[0]] * len(words)), " | ".join(words), " ".join(w + "$$$" for w in words)])


def test_products_of_features_approximate_the_gaussian_kernel():
    rows = np.random.default_rng(1).normal(0, 1, (40, N_STATISTICS))
    model = QualityModel(np.zeros(N_STATISTICS), np.ones(N_STATISTICS), np.zeros(1), np.zeros(1), np.zeros(1))
    waves = model.features(rows)[:, :-1]
    exact = np.exp(-((rows[:, None] - rows[None]) ** 2).sum(axis=2) / (2 * N_STATISTICS))
    assert np.abs(waves @ waves.T - exact).mean() < 0.06


def test_calibration_is_the_closest_rising_curve():
    x, good, total = np.arange(6.0), np.array([0, 3, 1, 4, 2, 9.0]), np.array([10, 10, 10, 10, 10, 10.0])
    middles, heights = pool_adjacent(x, good, total)
    assert np.allclose(middles, [0, 1.5, 3.5, 5]) and np.allclose(heights, [0, 0.2, 0.3, 0.9])


def test_a_text_scores_the_same_in_any_batch():
    texts = [text for _, text in ODD] + ["a\nb\nb", "Ä B"]
    together = statistics(pa.array(texts, pa.string()))
    assert np.isfinite(together).all()
    for row, text in zip(together, texts, strict=True):
        assert np.allclose(row, statistics(pa.array([text], pa.string()))[0])
    assert statistics(pa.array([], pa.string())).shape == (0, N_STATISTICS)


def test_unseen_texts_and_odd_rows(spark):
    chooser = random.Random(2)
    rows = [(i, made_up(chooser, i % 3 > 0)) for i in range(100, 700)]
    docs = measure(frame(spark, rows + ODD)).persist()
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(100, 500)] + [(7, None), (None, 1), (100, 0)], "doc_id long, quality int")
    found = [tuple(row) for row in score_quality(docs, train_quality(docs, labels)).collect()]
    assert sorted(map(str, (row[0] for row in found))) == sorted(str(row[0]) for row in rows + ODD)
    assert all(0 <= score <= 1 and predicted == (score >= 0.3) for _, score, predicted in found)
    unseen = [predicted == (i % 3 > 0) for i, _, predicted in found if i and i >= 500]
    assert np.mean(unseen) > 0.97


@pytest.mark.parametrize(("labels", "score"), [([], 0.5), ([(1, 1)], 1.0), ([(1, 0)], 0.0)])
def test_without_labels_of_both_classes(spark, labels, score):
    docs = measure(frame(spark, ODD[:4]))
    model = train_quality(docs, spark.createDataFrame(labels, "doc_id long, quality int"))
    assert {row["score"] for row in score_quality(docs, model).collect()} == {score}
    assert score_quality(measure(frame(spark, [])), model).count() == 0
