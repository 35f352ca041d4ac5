"""Hard negatives for contrastive training: items of another label that are nearly as similar as the positives.

A tree of split points parts the space; every item lies in the leaf of its
nearest points.  Each split point knows how near and how far the items of every
subtree beside it are.  A search for scores within a window is a search within
a ring around the anchor, and subtrees that the ring cannot reach are left out.
All items of the leaves that remain are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kestrel.llm.tables import written
from kestrel.llm.words import mix

SAMPLE_ROWS = 20_000
"""Most items that choose the split points; all items are placed and searched."""
FANOUT = 8
DEPTH = 2
BLOCK_ROWS = 4096
"""Items that are compared at once."""
ANCHOR_ROWS = 512
"""Anchors that are compared at once."""
PART_ROWS = 1 << 18
"""Items of a leaf that one task compares; larger leaves, such as those of equal items, have several parts."""


def distances(rows: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Distance of each row to each point."""
    squares = (rows**2).sum(axis=1)[:, None] + (points**2).sum(axis=1) - 2 * rows @ points.T
    return np.sqrt(np.maximum(squares, 0))


@dataclass
class SplitTree:
    """Inner nodes with their split points; a child is another node, or -1 - leaf.

    ``near[node][i, j]`` and ``far[node][i, j]`` bound the distances from split
    point i to the items under child j.  The last i is the origin, so that row
    bounds the items' lengths.
    """

    root: int = -1
    points: list[np.ndarray] = field(default_factory=list)
    children: list[np.ndarray] = field(default_factory=list)
    near: list[np.ndarray] = field(default_factory=list)
    far: list[np.ndarray] = field(default_factory=list)
    leaves: int = 0

    def grow(self, rows: np.ndarray, depth: int = DEPTH) -> int:
        """Split the rows around points far from each other; returns the new node or leaf."""
        distinct = np.unique(rows, axis=0)
        if not depth or len(distinct) <= FANOUT:
            self.leaves += 1
            return -self.leaves
        points = distinct[:1]
        for _ in range(FANOUT - 1):
            points = np.vstack([points, distinct[distances(distinct, points).min(axis=1).argmax()]])
        node = len(self.points)
        self.points.append(np.vstack([points, np.zeros(rows.shape[1])]))
        self.children.append(np.zeros(FANOUT, int))
        self.near.append(np.full((FANOUT + 1, FANOUT), np.inf))
        self.far.append(np.full((FANOUT + 1, FANOUT), -np.inf))
        nearest = distances(rows, points).argmin(axis=1)
        self.children[node][:] = [self.grow(rows[nearest == j], depth - 1) for j in range(FANOUT)]
        return node

    def place(self, rows: np.ndarray) -> np.ndarray:
        """The leaf of each row; widens the bounds so that they hold for the rows."""
        at = np.full(len(rows), self.root)
        for node in range(len(self.points)):
            own = np.flatnonzero(at == node)
            if len(own):
                away = distances(rows[own], self.points[node])
                child = away[:, :-1].argmin(axis=1)
                for j in np.unique(child):
                    self.near[node][:, j] = np.minimum(self.near[node][:, j], away[child == j].min(axis=0))
                    self.far[node][:, j] = np.maximum(self.far[node][:, j], away[child == j].max(axis=0))
                at[own] = self.children[node][child]
        return -1 - at

    def visits(self, anchors: np.ndarray, low: np.ndarray, high: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Leaves that may hold items whose inner product with an anchor lies in its window, each with its anchors."""
        lengths = (anchors**2).sum(axis=1)
        waiting = [(self.root, np.flatnonzero(low <= high))]
        while waiting:
            node, own = waiting.pop()
            if node < 0:
                yield -1 - node, own
                continue
            away = distances(anchors[own], self.points[node])[:, :, None]
            near, far = self.near[node], self.far[node]
            least = np.maximum(away - far, near - away).max(axis=1)
            most = (away + far).min(axis=1)
            inner = np.sqrt(np.maximum(lengths[own, None] + near[-1] ** 2 - 2 * high[own, None], 0))
            outer = lengths[own, None] + np.maximum(far[-1], 0) ** 2 - 2 * low[own, None]
            slack = 1e-6 * (1 + np.sqrt(lengths[own, None]) + np.maximum(far[-1], 0))
            reached = (far[-1] >= 0) & (least <= np.sqrt(np.maximum(outer, 0)) + slack) & (most >= inner - slack) & (outer >= -(slack**2))
            waiting += [(child, own[reached[:, j]]) for j, child in enumerate(self.children[node]) if reached[:, j].any()]


def leading(columns: np.ndarray, take: int) -> np.ndarray:
    """Of rows (anchor, slot, other, score), as columns, the first ``take`` of each anchor and slot by falling score and rising id."""
    anchors, slots, others, scores = columns
    columns = columns[:, np.lexsort((others, -scores, slots, anchors))]
    at = np.arange(columns.shape[1])
    new = np.ones(len(at), bool)
    new[1:] = (columns[:2, 1:] != columns[:2, :-1]).any(axis=0)
    return columns[:, at - np.maximum.accumulate(np.where(new, at, 0)) < take]


class Items:
    """Items in blocks by leaf, written once, and the tree that says which leaves a search must visit.

    Vectors are scaled and cut to whole numbers, so a score is the same wherever
    it is computed, as long as it stays below 2^53.
    """

    def __init__(self, items: DataFrame, anchors: Column, scale: float) -> None:
        columns = F.col("vec_id").cast("long"), F.col("label").cast("long"), F.coalesce(anchors, F.lit(False)).alias("anchor"), F.col("vector").cast("array<double>")
        rows = items.select(*columns).filter("vec_id IS NOT NULL AND label IS NOT NULL AND vector IS NOT NULL")
        common = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
        self.size, self.scale = common["size"] if common else 0, scale
        self.tree, self.dtype = SplitTree(), np.dtype(np.float64)
        sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_ROWS).toArrow()
        self.tree.root = self.tree.grow(np.concatenate([np.zeros((0, self.size)), *(vectors for *_, vectors in self._read(sample.to_batches()))]))
        self.parts = self._survey(rows)
        self.blocks = written(self._blocks(rows), "hard_negatives")

    def _read(self, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, ...]]:
        """Ids, labels, anchor marks and scaled vectors of the rows that have a finite vector of the common size."""
        for batch in batches:
            batch = batch.filter(pc.equal(pc.list_value_length(batch["vector"]), self.size))
            values = batch["vector"].flatten().to_numpy(zero_copy_only=False).astype(float)
            vectors = np.floor(values.reshape(batch.num_rows, self.size) * self.scale)
            finite = np.isfinite(vectors).all(axis=1)
            yield *(batch[name].to_numpy(zero_copy_only=False)[finite] for name in ("vec_id", "label", "anchor")), vectors[finite]

    def _survey(self, rows: DataFrame) -> np.ndarray:
        """Set the tree's bounds from all rows; returns how many parts each leaf has."""
        tree, read = self.tree, self._read

        def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sizes, largest = np.zeros(tree.leaves, np.int64), 0.0
            for *_, vectors in read(batches):
                sizes += np.bincount(tree.place(vectors), minlength=tree.leaves)
                largest = max(largest, np.abs(vectors).max(initial=0))
            bounds = np.concatenate([[largest], *(-x.ravel() for x in tree.near), *(x.ravel() for x in tree.far)])
            most, n = np.append(np.zeros(tree.leaves), bounds), np.append(sizes, np.zeros(len(bounds), np.int64))
            yield pa.record_batch([pa.array(np.arange(len(n))), pa.array(most), pa.array(n)], ["place", "most", "n"])

        found = rows.mapInArrow(measure, "place long, most double, n long").groupBy("place").agg(F.max("most"), F.sum("n")).orderBy("place").collect()
        if not found:
            return np.ones(tree.leaves, np.int64)
        most = np.array([row[1] for row in found[tree.leaves :]])
        if most[0] < 1 << 15:
            self.dtype = np.dtype(np.int16)
        near, far = most[1:].reshape(2, -1, FANOUT + 1, FANOUT)
        tree.near, tree.far = list(-near), list(far)
        return np.array([max(1, -(-row[2] // PART_ROWS)) for row in found[: tree.leaves]])

    def _blocks(self, rows: DataFrame) -> DataFrame:
        """The rows in blocks of one leaf and part each; exact repeats of an item stay once."""
        tree, parts, read, dtype = self.tree, self.parts, self._read, self.dtype

        def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for ids, labels, anchors, vectors in read(batches):
                leaf = tree.place(vectors)
                part = mix(ids.astype(np.uint64)) % parts[leaf].astype(np.uint64)
                packed = pa.array([vector.tobytes() for vector in vectors.astype(dtype)], pa.binary())
                yield pa.record_batch([*map(pa.array, (leaf, part.astype(np.int64), ids, labels, anchors.astype(bool))), packed], ["leaf", "part", "vec_id", "label", "anchor", "vector"])

        def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            last = None
            for batch in batches:
                blocks: list[list[tuple]] = []
                for row in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                    if row != last:
                        if not blocks or blocks[-1][0][:2] != row[:2] or len(blocks[-1]) == BLOCK_ROWS:
                            blocks.append([])
                        blocks[-1].append(row)
                    last = row
                out = []
                for block in blocks:
                    leaf, part, ids, labels, anchors, vectors = zip(*block, strict=True)
                    out.append((leaf[0], part[0], np.array(ids).tobytes(), np.array(labels).tobytes(), np.array(anchors).tobytes(), b"".join(vectors)))
                yield _batch(out, "leaf", "part", "ids", "labels", "anchors", "vectors")

        columns = ["leaf", "part", "vec_id", "label", "anchor", "vector"]
        placed = rows.mapInArrow(place, "leaf long, part long, vec_id long, label long, anchor boolean, vector binary")
        ordered = placed.repartition("leaf", "part").sortWithinPartitions(*columns)
        return ordered.mapInArrow(gather, "leaf long, part long, ids binary, labels binary, anchors binary, vectors binary")

    def anchors(self) -> DataFrame:
        """The anchors alone, as anchor_id, label, leaf, vector."""
        dtype, size = self.dtype, self.size

        def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for leaf, ids, labels, anchors, vectors in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                    chosen = np.flatnonzero(np.frombuffer(anchors, bool))
                    rows = np.frombuffer(vectors, dtype).reshape(-1, size)[chosen]
                    ids, labels = (np.frombuffer(x, np.int64)[chosen] for x in (ids, labels))
                    packed = pa.array([row.tobytes() for row in rows], pa.binary())
                    yield pa.record_batch([pa.array(ids), pa.array(labels), pa.array(np.full(len(ids), leaf)), packed], ["anchor_id", "label", "leaf", "vector"])

        return self.blocks.select("leaf", "ids", "labels", "anchors", "vectors").mapInArrow(unpack, "anchor_id long, label long, leaf long, vector binary")

    def search(self, anchors: DataFrame, take: int, same_label: bool, leaves: str = "all") -> DataFrame:
        """For every anchor and window (low, high) of its ``windows``, the first ``take`` other items with scores inside.

        ``leaves`` may restrict the search to the anchor's "own" leaf or to the
        "other" ones.  Returns anchor_id, slot (of the window), other_id, score.
        """
        tree, parts, dtype, size = self.tree, self.parts, self.dtype, self.size

        def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            """For each leaf part to visit, the anchors that visit it."""
            for batch in batches:
                ids, labels, home = (batch[name].to_numpy() for name in ("anchor_id", "label", "leaf"))
                vectors = np.frombuffer(b"".join(batch["vector"].to_pylist()), dtype).reshape(-1, size)
                slots = max((len(own) for own in batch["windows"].to_pylist()), default=0)
                windows = np.tile([np.inf, -np.inf], (len(ids), slots, 1))
                for i, own in enumerate(batch["windows"].to_pylist()):
                    windows[i, : len(own)] = [(window["low"], window["high"]) for window in own]
                low, high = windows[:, :, 0].min(axis=1, initial=np.inf), windows[:, :, 1].max(axis=1, initial=-np.inf)
                out = []
                for leaf, own in tree.visits(vectors.astype(float), low, high):
                    own = own if leaves == "all" else own[(home[own] == leaf) == (leaves == "own")]
                    for at in range(0, len(own), ANCHOR_ROWS):
                        some = own[at : at + ANCHOR_ROWS]
                        message = [x[some].tobytes() for x in (ids, labels, vectors, windows)]
                        out += [(leaf, part, *message) for part in range(parts[leaf])]
                yield _batch(out, "leaf", "part", "anchor_ids", "anchor_labels", "anchor_vectors", "windows")

        def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            found = [np.zeros((4, 0), np.int64)]
            for batch in batches:
                for row in range(batch.num_rows):
                    data = [np.frombuffer(batch[name][row].as_buffer(), np.int64) for name in ("anchor_ids", "anchor_labels", "ids", "labels")]
                    own, others = (np.frombuffer(batch[name][row].as_buffer(), dtype).reshape(-1, size) for name in ("anchor_vectors", "vectors"))
                    windows = np.frombuffer(batch["windows"][row].as_buffer()).reshape(len(own), -1, 2)
                    found.append(_inside(*data, own.astype(float) @ others.astype(float).T, windows, take, same_label))
                if sum(x.shape[1] for x in found) > 500_000:
                    found = [leading(np.concatenate(found, axis=1), take)]
            yield pa.record_batch([pa.array(x) for x in leading(np.concatenate(found, axis=1), take)], SCORES)

        messages = anchors.select("anchor_id", "label", "leaf", "vector", "windows").mapInArrow(
            route, "leaf long, part long, anchor_ids binary, anchor_labels binary, anchor_vectors binary, windows binary"
        )
        found = messages.join(self.blocks.drop("anchors"), ["leaf", "part"]).mapInArrow(compare, ", ".join(f"{name} long" for name in SCORES))
        return first_scores(found, take)


SCORES = ["anchor_id", "slot", "other_id", "score"]


def _batch(rows: list[tuple], *names: str) -> pa.RecordBatch:
    """Rows of two whole numbers and further bytes."""
    columns = list(zip(*rows, strict=True)) or [()] * len(names)
    return pa.record_batch([pa.array(column, pa.int64() if i < 2 else pa.binary()) for i, column in enumerate(columns)], names)


def _inside(
    anchor_ids: np.ndarray, anchor_labels: np.ndarray, ids: np.ndarray, labels: np.ndarray, scores: np.ndarray, windows: np.ndarray, take: int, same_label: bool
) -> np.ndarray:
    """The leading scores in each window between some anchors and a block of items."""
    low, high = windows[:, :, 0].min(axis=1), windows[:, :, 1].max(axis=1)
    fits = (scores >= low[:, None]) & (scores <= high[:, None]) & ((anchor_labels[:, None] == labels) == same_label) & (anchor_ids[:, None] != ids)
    anchor, other = np.nonzero(fits)
    scores = scores[anchor, other]
    found = [np.zeros((4, 0), np.int64)]
    for slot in range(windows.shape[1]):
        own = np.flatnonzero((scores >= windows[anchor, slot, 0]) & (scores <= windows[anchor, slot, 1]))
        rows = np.stack([anchor_ids[anchor[own]], np.full(len(own), slot), ids[other[own]], scores[own].astype(np.int64)])
        found.append(leading(rows, take))
    return np.concatenate(found, axis=1)


def first_scores(found: DataFrame, take: int) -> DataFrame:
    """The first ``take`` rows of each anchor and slot, by falling score and rising id, with their rank."""
    order = Window.partitionBy("anchor_id", "slot").orderBy(F.desc("score"), "other_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= take)


def _window(low: Column, high: Column) -> Column:
    return F.struct(low.cast("double").alias("low"), high.cast("double").alias("high"))


def mine_hard_negatives(
    items: DataFrame, anchors: Column, positives: int = 5, negatives: int = 3, low_percent: int = 50, high_percent: int = 95, scale: float = 256
) -> DataFrame:
    """Find for each anchor and each of its closest items of the same label the closest ones of other labels.

    ``items`` has vec_id, label and vector; ``anchors`` says which of them are
    anchors.  A score is the inner product of two vectors whose numbers were
    multiplied by ``scale`` and rounded down.  The positives of an anchor are
    the ``positives`` other items of its label with the highest scores.  Its
    hard negatives for one of them are the ``negatives`` items of other labels
    with the highest scores between ``low_percent`` and ``high_percent`` of the
    positive's score: close, but not so close that the label is in doubt.
    Of equal scores the smaller vec_id comes first.

    Rows with a NULL in vec_id, label or vector, with numbers that are NULL or
    not finite, or with a vector of another size than most take no part, and
    exact repeats of a row count once.  Other columns are ignored.

    Returns anchor_id, positive_id, rank, negative_id, positive_score and
    negative_score.  An anchor without such items has no rows.
    """
    held = Items(items, anchors, scale)
    chosen = written(held.anchors(), "hard_negatives")
    everything = F.array(_window(F.lit(float("-inf")), F.lit(float("inf"))))
    near = written(held.search(chosen.withColumn("windows", everything), positives, True, "own"), "hard_negatives")
    reached = near.groupBy("anchor_id").agg(F.count("*").alias("n"), F.min("score").alias("least")).filter(F.col("n") >= positives)
    least = F.coalesce(F.col("least").cast("double"), F.lit(float("-inf")))
    bounded = chosen.join(reached, "anchor_id", "left").withColumn("windows", F.array(_window(least, F.lit(float("inf")))))
    best = near.unionByName(held.search(bounded, positives, True, "other")).drop("rank")
    best = written(first_scores(best, positives), "hard_negatives")
    window = _window(F.ceil(F.col("score") * low_percent / 100), F.floor(F.col("score") * high_percent / 100))
    ordered = F.sort_array(F.collect_list(F.struct("rank", window.alias("window"))))
    windows = best.groupBy("anchor_id").agg(F.transform(ordered, lambda own: own["window"]).alias("windows"))
    found = held.search(chosen.join(windows, "anchor_id"), negatives, False)
    found = found.select("anchor_id", F.col("slot") + 1, "rank", "other_id", "score").toDF("anchor_id", "positive_rank", "rank", "negative_id", "negative_score")
    best = best.select("anchor_id", "rank", "other_id", "score").toDF("anchor_id", "positive_rank", "positive_id", "positive_score")
    return found.join(best, ["anchor_id", "positive_rank"]).select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
