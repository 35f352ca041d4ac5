"""Rows counted by the bins that their features fall in.

Trees compare few thresholds of each feature, so rows that fall in the same bins
can be learned from as one weighted row.  How many such rows there are depends
on the bins, not on the number of rows counted.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.feature import Bucketizer, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WEIGHT = "n_rows"
"""Column with the number of rows that a row stands for."""
GRID = 1000
"""Quantiles among which the bins' lower ends are chosen."""
PIECES = 10_000
"""Equal rows that a sample takes or leaves together are at most about this part of all rows."""


def bin_columns(features: Sequence[str]) -> list[str]:
    return [f"{name}_bin" for name in features]


def fit_bins(rows: DataFrame, features: Sequence[str], bins: int = 32) -> PipelineModel:
    """Adds each feature's bin, and all of them as the vector ``bins``.

    A feature with few values has a bin for each, others have about equally full bins.
    """
    wanted = [F.percentile_approx(name, [i / GRID for i in range(GRID + 1)]) for name in features]
    splits = []
    for found in rows.agg(*wanted).first():
        ends = sorted(set(found or [0.0]))
        if len(ends) > bins:
            ends = sorted({found[i * GRID // bins] for i in range(bins)})
        splits.append([-math.inf, *map(float, ends), math.inf])
    names = bin_columns(features)
    return PipelineModel([Bucketizer(splitsArray=splits, inputCols=list(features), outputCols=names), VectorAssembler(inputCols=names, outputCol="bins")])


def count_by_bins(rows: DataFrame, bins: PipelineModel, features: Sequence[str], label: str, partitions: int) -> DataFrame:
    """One row for each label and combination of bins, with the number of rows.

    The order is fixed, since models that sample rows do so by their place.
    """
    keys = [*bin_columns(features), label]
    # as plain numbers the bins keep their order; trees would take marked ones for unordered categories
    binned = bins.stages[0].transform(rows).withColumns({name: F.col(name).cast("int") for name in bin_columns(features)})
    counted = binned.groupBy(*keys).agg(F.count(F.lit(1)).cast("double").alias(WEIGHT))
    return bins.stages[1].transform(counted.repartition(partitions, *keys).sortWithinPartitions(*keys))


def in_pieces(counted: DataFrame, n_rows: int) -> DataFrame:
    """The same with frequent rows cut into pieces, so that a sample of the pieces is about as even as one of the ``n_rows`` rows."""
    pieces = F.ceil(F.col(WEIGHT) / max(1, n_rows // PIECES)).cast("int")
    return counted.withColumn(WEIGHT, F.explode(F.array_repeat(F.col(WEIGHT) / pieces, pieces)))
