"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.llm.tables import written


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("node", "least").cast("decimal(38,0)"))).first())


def components(edges: DataFrame) -> DataFrame:
    """The smallest node that each node of an edge table (a, b) can reach, as node, least.

    Every round links each node's larger neighbours to its smallest one, then
    the same for its smaller neighbours, until nothing changes.  The number of
    edges never grows and the rounds grow with the logarithm of the longest
    path.  Minima are aggregated before they are shuffled, so a node may have
    any number of edges.  Nodes without an edge to another node are left out.
    """
    least, greatest = F.least("a", "b"), F.greatest("a", "b")
    links = written(edges.filter("a <> b").select(greatest.alias("node"), least.alias("least")).distinct(), "components")
    state = _state(links)
    while state[0]:
        both = links.unionByName(links.select(F.col("least").alias("node"), F.col("node").alias("least")))
        smallest = both.groupBy("node").agg(F.min("least").alias("to"))
        smallest = smallest.select("node", F.least("node", "to").alias("to"))
        large = both.filter("least > node").join(smallest, "node").select(F.col("least").alias("node"), F.col("to").alias("least"))
        large = large.distinct()
        smallest = large.groupBy("node").agg(F.min("least").alias("to"))
        small = large.join(smallest, "node").filter("least <> to").select(F.col("least").alias("node"), F.col("to").alias("least"))
        links = written(small.unionByName(smallest.withColumnRenamed("to", "least")).filter("node <> least").distinct(), "components")
        before, state = state, _state(links)
        if state == before:
            break
    return links
