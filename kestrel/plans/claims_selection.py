"""The choice of a claims classifier among trees, boosted trees and support vector machines."""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Model, PipelineModel
from pyspark.ml.classification import DecisionTreeClassifier, GBTClassifier
from pyspark.ml.feature import SQLTransformer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.operators import clean as K
from kestrel.operators import transforms as T
from kestrel.operators.bins import WEIGHT, bin_columns, count_by_bins, fit_bins, in_pieces
from kestrel.operators.boosting import round_margins
from kestrel.operators.dedup import one_per_key
from kestrel.operators.selection import Candidate, Form, Preparation, cross_validate
from kestrel.operators.splits import kfold
from kestrel.operators.svm import fit_svm
from kestrel.plans.claims_models import FEATURES, LABEL, SEED, fit_capper, fit_imputer, impute
from kestrel.session import run_dir
from kestrel.sources.sinks import write_table
from kestrel.sources.store import load_version, save_version
from kestrel.sources.tables import read_table

SELECTED_MODEL = "claims_selected_model"
"""Name of the stored winner."""
SETTING = "model string, criterion string, max_depth int, n_estimators int, learning_rate double, c double"


def learned(rows: DataFrame) -> dict:
    """Fills, fences, means and deviations of the training rows, as they are stored."""
    fills = fit_imputer(rows)
    imputed = impute(rows, fills)
    caps = fit_capper(imputed)
    scaler = T.StandardScaler(["clmage", "loss"]).fit(K.cap(imputed, caps))
    return {"fills": fills, "caps": caps, "scaled": scaler.columns, "scaler": scaler.params}


def preparation(values: dict) -> Preparation:
    """Imputing, capping and scaling with stored values."""
    caps = {name: tuple(fences) for name, fences in values["caps"].items()}
    scaler = T.StandardScaler(values["scaled"], values["scaler"])
    return lambda rows: scaler.apply(K.cap(impute(rows, values["fills"]), caps))


def tree_rows(n_rows: int) -> Form:
    """About ``n_rows`` training rows, and the test rows, counted by the bins that trees can tell apart."""

    def form(training: DataFrame, test: DataFrame) -> tuple[DataFrame, DataFrame]:
        bins = fit_bins(training, FEATURES)
        return in_pieces(count_by_bins(training, bins, FEATURES, LABEL, 2), n_rows), count_by_bins(test, bins, FEATURES, LABEL, 2)

    return form


@dataclass(frozen=True)
class Lines:
    """Linear support vector machines with several penalties, each fitted from the one before."""

    penalties: Sequence[float]

    def fit(self, rows: DataFrame) -> list[SQLTransformer]:
        found = []
        for c in self.penalties:
            found.append(fit_svm(rows, FEATURES, LABEL, lambda x: x, c, near=found[-1] if found else None))
        return [predicting(*beta.tolist()) for beta in found]


def predicting(intercept: float, *weights: float) -> SQLTransformer:
    """Adds the ``prediction`` of a linear machine, as a stage that can be stored."""
    value = " + ".join([f"{intercept!r}D", *(f"{weight!r}D * {name}" for weight, name in zip(weights, FEATURES, strict=True))])
    return SQLTransformer(statement=f"SELECT *, IF({value} >= 0, 1D, 0D) AS prediction FROM __THIS__")


def line_accuracies(models: list[SQLTransformer], rows: DataFrame, label: str) -> list[float]:
    """Share of the rows whose label each machine predicts, in one pass."""
    for i, model in enumerate(models):
        rows = model.transform(rows).withColumnRenamed("prediction", f"prediction_{i}")
    return list(rows.agg(*(F.avg((F.col(f"prediction_{i}") == F.col(label)).cast("double")) for i in range(len(models)))).first())


def boosted_accuracy(rounds: tuple[int, ...]):
    """Judges a boosted model after some of its rounds, all from one fit."""

    def judge(model: Model, rows: DataFrame, label: str) -> list[float]:
        scored = round_margins(rows.drop(model.getFeaturesCol()), model, bin_columns(FEATURES))
        margins = [F.col("margins")[F.least(F.lit(r), F.size("margins")) - 1] for r in rounds]
        *hits, n = scored.agg(*(F.sum(F.when((margin > 0) == (F.col(label) == 1), F.col(WEIGHT)).otherwise(0.0)) for margin in margins), F.sum(WEIGHT)).first()
        return [hit / n for hit in hits]

    return judge


def candidates(n_rows: int, depths=range(1, 8), rounds=(50, 100), rates=(0.1, 0.5, 1.0), penalties=range(1, 11)) -> list[Candidate]:
    """All settings to compare; boosted models with fewer rounds are judged within those with the most."""
    counted = tree_rows(n_rows)
    of_bins = {"featuresCol": "bins", "labelCol": LABEL, "weightCol": WEIGHT, "seed": SEED}
    found = [
        Candidate(
            GBTClassifier(**of_bins, maxIter=max(rounds), stepSize=rate, subsamplingRate=0.9, maxDepth=3),
            [("gradient_boosting", None, None, n, rate, None) for n in rounds],
            boosted_accuracy(tuple(rounds)),
            counted,
        )
        for rate in rates
    ]
    for criterion in ("gini", "entropy"):
        for depth in depths:
            estimator = DecisionTreeClassifier(**of_bins, impurity=criterion, maxDepth=depth)
            found.append(Candidate(estimator, [("decision_tree", criterion, depth, None, None, None)], form=counted))
    found.append(Candidate(Lines(penalties), [("svm_linear", None, None, None, None, float(c)) for c in penalties], line_accuracies))
    return found


def select_model(claims: DataFrame, choices: list[Candidate], folds: int = 5) -> tuple[dict[tuple, float], tuple]:
    """Judge all settings on distinct claims, refit the best one on all of them and store it as the next version.

    Of equally accurate settings the first in the order of ``choices`` wins.
    Returns the mean accuracies and the chosen setting.
    """
    assigned = kfold(claims.select("casenum", LABEL), "casenum", folds, SEED, stratify=LABEL).select("casenum", "fold")
    spark = claims.sparkSession
    folder = run_dir(spark, SELECTED_MODEL)
    rows = write_table(claims.join(assigned, "casenum"), f"{folder}/rows")
    means = cross_validate(rows, lambda training: preparation(learned(training)), choices, LABEL, folds)
    best = max(means, key=means.get)
    values = learned(rows)
    prepared = preparation(values)(rows).cache()
    if best[0] == "svm_linear":
        stages = Lines([best[5]]).fit(prepared)
    else:
        winner = next(choice for choice in choices if best in choice.settings)
        estimator = winner.estimator.copy({winner.estimator.maxIter: best[3]}) if best[3] else winner.estimator
        stages = [fit_bins(prepared, FEATURES), estimator.fit(winner.form(prepared, prepared)[0])]
    PipelineModel(stages).save(f"{folder}/model")
    prepared.unpersist()
    save_version(spark.createDataFrame([(json.dumps(values), f"{folder}/model")], "preparation string, folder string"), SELECTED_MODEL)
    return means, best


def predict_with_selected(claims: DataFrame, version: int | None = None) -> DataFrame:
    """casenum and prediction (0 or 1) of a stored winner, by default the newest."""
    stored = load_version(claims.sparkSession, SELECTED_MODEL, version).first()
    rows = preparation(json.loads(stored["preparation"]))(claims)
    return PipelineModel.load(stored["folder"]).transform(rows).select("casenum", F.col("prediction").cast("int").alias("prediction"))


def claims_model_selection(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cross-validated accuracy of 30 settings of three kinds of classifiers; the best is stored for later jobs."""
    claims = one_per_key(read_table(spark, base_dir, "claims"), ["casenum"])
    means, best = select_model(claims, candidates(claims.count() * 4 // 5))
    return spark.createDataFrame([(*setting, mean, setting == best) for setting, mean in means.items()], f"{SETTING}, mean_test_accuracy double, is_best boolean")
