"""Hard negatives against a plain comparison of all items."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from kestrel.llm import hard_negatives
from kestrel.llm.hard_negatives import SplitTree, mine_hard_negatives

SCHEMA = "vec_id long, label int, vector array<float>, leaf string, slot string"


def plain(rows, anchors):
    """Expected result from rows (id, label, vector) by sorting all scores of every anchor."""
    rows = {row[0]: row for row in rows}.values()
    vectors = {i: np.floor(np.array(v, np.float32).astype(float) * 256) for i, _, v in rows}
    labels = {i: label for i, label, _ in rows}
    out = set()
    for a in filter(anchors, vectors):
        ranked = sorted((-int(vectors[a] @ vectors[i]), i) for i in vectors if i != a)
        for positive, p in [(-s, i) for s, i in ranked if labels[i] == labels[a]][:5]:
            fitting = [(-s, i) for s, i in ranked if labels[i] != labels[a] and 50 * positive <= -100 * s <= 95 * positive]
            out |= {(a, p, rank, i, positive, score) for rank, (score, i) in enumerate(fitting[:3], 1)}
    return out


@pytest.mark.parametrize("part_rows", [40, 1 << 18])
def test_equals_comparing_all_items(spark, monkeypatch, part_rows):
    monkeypatch.setattr(hard_negatives, "PART_ROWS", part_rows)
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", 30)
    random = np.random.default_rng(part_rows)
    centres = random.normal(0, 1, (6, 8))
    vectors = centres[random.integers(0, 6, 400)] + random.normal(0, 0.3, (400, 8))
    vectors[:130] = vectors[0]
    rows = [(i, int(random.integers(0, 4)), [float(x) for x in v]) for i, v in enumerate(vectors)]
    odd = [(900, None, rows[0][2]), (901, 1, None), (902, 1, [None] * 8), (903, 1, [float("nan")] * 8), (904, 1, [float("inf")] * 8), (905, 2, [1.0]), (None, 1, rows[0][2]), rows[5], rows[10]]
    items = spark.createDataFrame([(*row, "x", "x") for row in rows + odd], SCHEMA)
    found = mine_hard_negatives(items, F.col("vec_id") % 10 == 0).collect()
    assert len(found) == len(set(found))
    assert {tuple(row) for row in found} == plain(rows, lambda i: i % 10 == 0)


def test_few_and_no_items(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert mine_hard_negatives(empty, F.lit(True)).count() == 0
    two = spark.createDataFrame([(1, 1, [1.0, 0.0], "", ""), (2, 1, [0.5, 0.5], "", "")], SCHEMA)
    assert mine_hard_negatives(two, F.lit(True)).count() == 0


def test_tree_skips_only_leaves_out_of_reach():
    random = np.random.default_rng(3)
    rows = np.floor(256 * (random.normal(0, 1, (12, 5))[random.integers(0, 12, 3000)] + random.normal(0, 0.02, (3000, 5))))
    tree = SplitTree()
    tree.root = tree.grow(rows[:500])
    leaf = tree.place(rows)
    scores = rows[:20] @ rows.T
    low = np.sort(scores, axis=1)[:, -20]
    visited = {(int(i), at) for at, own in tree.visits(rows[:20], low, np.full(20, np.inf)) for i in own}
    assert {(i, int(leaf[j])) for i, j in np.argwhere(scores >= low[:, None])} <= visited
    assert len(visited) < 20 * tree.leaves / 2
