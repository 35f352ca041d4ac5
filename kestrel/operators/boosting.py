"""What a boosted ensemble of trees predicts after every round.

Trees only ask whether a feature is at most some threshold, so rows between the
same thresholds get the same prediction from every tree.  Such rows form a
cell, and the trees are applied to one row of each cell.
"""

from __future__ import annotations

import math
import re

from pyspark.ml.classification import GBTClassificationModel
from pyspark.ml.feature import Bucketizer, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

THRESHOLD = re.compile(r"If \(feature (\d+) <= ([^)]+)\)")


def thresholds(model: GBTClassificationModel, features: list[str]) -> dict[str, list[float]]:
    """The distinct thresholds of each feature in all trees, in order."""
    found: dict[str, set[float]] = {name: set() for name in features}
    for number, value in (pair for tree in model.trees for pair in THRESHOLD.findall(tree.toDebugString)):
        found[features[int(number)]].add(float(value))
    return {name: sorted(values) for name, values in found.items()}


def cells(rows: DataFrame, model: GBTClassificationModel, features: list[str], label: str) -> DataFrame:
    """One row per cell with the features of one of its rows, and how many rows have label 1 (``pos``) and 0 (``neg``)."""
    used = {name: values for name, values in thresholds(model, features).items() if values}
    keys = [f"{name}_cell" for name in used]
    if used:
        # a bucket begins just above a threshold, since trees send equal values to the left
        splits = [[-math.inf, *(math.nextafter(value, math.inf) for value in values), math.inf] for values in used.values()]
        rows = Bucketizer(splitsArray=splits, inputCols=list(used), outputCols=keys).transform(rows)
    counts = F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) == 0).alias("neg")
    return rows.groupBy(*keys).agg(F.first(F.struct(*features)).alias("own"), *counts).select("own.*", "pos", "neg")


def round_margins(rows: DataFrame, model: GBTClassificationModel, features: list[str]) -> DataFrame:
    """Adds ``margins``: for each round the weighted sum of the trees so far; a positive one means class 1."""
    scored = VectorAssembler(inputCols=features, outputCol=model.getFeaturesCol()).transform(rows)
    trees = [f"tree_{i}" for i in range(len(model.trees))]
    for name, tree in zip(trees, model.trees, strict=True):
        scored = tree.setPredictionCol(name).transform(scored)
    steps = F.array(*(F.col(name) * F.lit(float(weight)) for name, weight in zip(trees, model.treeWeights, strict=True)))
    start = F.array(F.lit(0.0))
    margins = F.aggregate(steps, start, lambda sums, step: F.concat(sums, F.array(F.element_at(sums, -1) + step)))
    return scored.select(*rows.columns, F.slice(margins, 2, len(trees)).alias("margins"))
