"""Order primitives against NumPy on random data with a hot group and ties."""

import numpy as np
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from kestrel.operators.ordered import competition_rank, exact_quantiles, kth_key


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    seed=st.integers(0, 10_000),
    slices=st.integers(1, 9),
    n=st.integers(1, 300),
)
def test_quantiles_and_ranks_match_numpy(spark, seed, slices, n):
    rng = np.random.default_rng(seed)
    # one group holds about a third of the rows; values have many ties
    groups = rng.choice(["hot", "a", "b"], size=n, p=[0.34, 0.33, 0.33])
    values = rng.integers(-5, 6, size=n).astype(float)
    df = spark.createDataFrame([(str(g), float(v)) for g, v in zip(groups, values)], "g string, v double")
    probs = [0.0, 0.3, 0.5, 0.9, 1.0]
    got = {r.g: r for r in exact_quantiles(df, ["v"], probs, group_cols=["g"], accuracy=10 * slices).collect()}
    for g in set(groups):
        x = values[groups == g]
        exp = np.quantile(x, probs)
        assert got[g].n == len(x)
        assert [got[g][f"q_{i}"] for i in range(len(probs))] == pytest.approx(list(exp), abs=1e-12)
    spark.conf.set("spark.sql.shuffle.partitions", str(slices))
    try:
        ranked = competition_rank(df.withColumn("id", F.monotonically_increasing_id()), [F.col("v").desc()], ["v"], name="r")
        rows = ranked.select("v", "r").collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    for r in rows:
        assert r.r == 1 + int((values > r.v).sum())
    keyed = spark.createDataFrame([(float(v), i) for i, v in enumerate(values)], "v double, i long")
    k = int(rng.integers(1, n + 1))
    order = sorted((float(v), i) for i, v in enumerate(values))
    assert kth_key(keyed, ["v", "i"], k, slices=slices) == order[k - 1]


def test_quantiles_do_not_gather_a_group_in_one_task(spark):
    rows = spark.range(100).selectExpr("id % 2 AS g", "cast(id AS double) AS v")
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(threshold)
    spark.conf.set(threshold, "-1")
    try:
        plan = exact_quantiles(rows, ["v"], [0.5], group_cols=["g"])._jdf.queryExecution().toString()
    finally:
        spark.conf.set(threshold, before)
    assert "SortMergeJoin" not in plan and "BroadcastHashJoin" in plan
