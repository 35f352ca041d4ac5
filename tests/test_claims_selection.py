"""Model selection: settings judged in rounds, the stored winner, and nothing learned from test folds."""

import numpy as np
import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F

from kestrel.operators.boosting import cells, round_margins
from kestrel.operators.dedup import one_per_key
from kestrel.plans import claims_selection as P
from kestrel.sources.store import latest_version
from kestrel.sources.tables import read_table


@pytest.fixture(scope="module")
def claims(spark, sf001):
    return one_per_key(read_table(spark, sf001, "claims"), ["casenum"]).persist()


def test_every_round_of_a_boosted_model_scores_as_the_model_itself(spark):
    random = np.random.default_rng(4)
    x = random.normal(0, 1, (600, 2)).round(1)
    rows = spark.createDataFrame([(float(a), float(b), int(a * b + n > 0)) for (a, b), n in zip(x, random.normal(0, 0.3, 600), strict=True)], "a double, b double, y int")
    vectors = VectorAssembler(inputCols=["a", "b"], outputCol="features").transform(rows)
    longest = GBTClassifier(labelCol="y", maxIter=8, maxDepth=3, seed=1).fit(vectors)
    few = round_margins(cells(rows, longest, ["a", "b"], "y"), longest, ["a", "b"])
    for rounds in (3, 8):
        model = GBTClassifier(labelCol="y", maxIter=rounds, maxDepth=3, seed=1).fit(vectors)
        hits = few.agg(F.sum(F.when(F.col("margins")[rounds - 1] > 0, F.col("pos")).otherwise(F.col("neg")))).first()[0]
        assert hits == model.transform(vectors).where("prediction = y").count()
    assert few.agg(F.sum(F.col("pos") + F.col("neg"))).first()[0] == 600
    assert few.count() < 600


def test_the_winner_is_stored_and_predicts_the_same_later(spark, claims):
    choices = P.candidates(claims.count(), depths=(1, 3), rounds=(2, 4), rates=(0.5,), penalties=(1,))
    means, best = P.select_model(claims, choices)
    assert len(means) == 7 and means[best] == max(means.values())
    share = claims.agg(F.avg("attorney")).first()[0]
    assert all(0 <= mean <= 1 for mean in means.values()) and means[best] >= max(share, 1 - share) - 0.05
    version = latest_version(spark, P.SELECTED_MODEL)
    first = {tuple(row) for row in P.predict_with_selected(claims).collect()}
    again, chosen = P.select_model(claims, choices)
    assert (again, chosen) == (means, best)
    assert latest_version(spark, P.SELECTED_MODEL) == version + 1
    assert {tuple(row) for row in P.predict_with_selected(claims).collect()} == first
    part = claims.where("casenum % 7 = 0")
    assert {tuple(row) for row in P.predict_with_selected(part, version).collect()} <= first
