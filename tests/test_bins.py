"""Models learn from counted bins, whose number does not grow with the rows."""

import numpy as np
import pytest
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.sql import functions as F

from kestrel.operators.bins import WEIGHT, count_by_bins, fit_bins, in_pieces
from kestrel.plans.claims_selection import FEATURES


def test_counted_rows_are_bounded_and_complete(spark):
    rows = spark.range(40000).select((F.col("id") % 9973).cast("double").alias("a"), (F.col("id") % 200 == 0).cast("double").alias("b"), (F.col("id") % 2).cast("int").alias("y"))
    bins = fit_bins(rows, ["a", "b"], 8)
    counted = count_by_bins(rows, bins, ["a", "b"], "y", 2)
    assert counted.count() <= 8 * 2 * 2
    assert counted.agg(F.sum(WEIGHT)).first()[0] == 40000
    # a rare value of a feature with few values keeps its own bin
    assert counted.groupBy("b_bin").agg(F.sum(WEIGHT).alias("n")).orderBy("n").first()["n"] == 200
    pieces = in_pieces(counted, 40000).agg(F.max(WEIGHT), F.sum(WEIGHT)).first()
    assert pieces[0] <= 4 and pieces[1] == pytest.approx(40000)


def test_trees_take_bins_for_ordered_numbers(spark):
    rows = spark.range(5000).select(F.col("id").cast("double").alias("a"), (F.col("id") % 1000 > 500).cast("int").alias("y"))
    counted = count_by_bins(rows, fit_bins(rows, ["a"]), ["a"], "y", 1)
    tree = DecisionTreeClassifier(featuresCol="bins", labelCol="y", weightCol=WEIGHT).fit(counted)
    assert "<=" in tree.toDebugString and " in {" not in tree.toDebugString
