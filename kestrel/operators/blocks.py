"""Rows kept as NumPy blocks, for models that pass over them many times.

A block has a line for each feature and a last one for the label, which is NaN
where it is NULL.  A pass is then one short Spark job that returns a few sums.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.operators.classify import LogisticModel

ROWS_IN_TASK = 100_000
"""About so many rows are passed over by one task."""
SCORES_IN_RANGE = 1_000_000
"""About so many scores are sorted together."""


def in_blocks(rows: DataFrame, features: Sequence[str], label: str, n_rows: int) -> RDD:
    """The ``n_rows`` rows as blocks, kept by the executors until unpersisted."""
    names = [*features, label]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            block = np.stack([column.to_numpy(zero_copy_only=False) for column in batch.columns])
            yield pa.RecordBatch.from_pydict({"block": [block.tobytes()]})

    packed = rows.select(*[F.col(c).cast("double").alias(c) for c in names]).mapInArrow(pack, "block binary").rdd
    blocks = packed.map(lambda row: np.frombuffer(row["block"]).reshape(len(names), -1))
    return blocks.repartition(math.ceil(n_rows / ROWS_IN_TASK)).persist(StorageLevel.MEMORY_AND_DISK)


def _logit(block: np.ndarray, coef: np.ndarray, intercept: float) -> np.ndarray:
    # term by term, so that equal rows get equal numbers wherever they stand
    z = np.full(block.shape[1], intercept)
    for values, weight in zip(block, coef):
        z += values * weight
    return z


def logistic_sums(blocks: RDD, model: LogisticModel) -> tuple[int, float, float, float, np.ndarray]:
    """The number of rows; over those with a label the mean loss, the share
    predicted right, the mean error and the mean of error times features."""
    coef, intercept = model.coef, model.intercept

    def add_up(block: np.ndarray) -> np.ndarray:
        known = block[:, ~np.isnan(block[-1])]
        x, y, z = known[:-1], known[-1], _logit(known, coef, intercept)
        small = np.exp(-np.abs(z))
        error = np.where(z >= 0, 1.0, small) / (1.0 + small) - y
        losses = np.maximum(z, 0.0) + np.log1p(small) - y * z
        return np.array([block.shape[1], len(y), losses.sum(), ((z >= 0) == y).sum(), error.sum(), *(x @ error)])

    n, known, *sums = blocks.map(add_up).reduce(np.add)
    loss, right, error, *slopes = np.array(sums) / max(known, 1.0)
    return int(n), float(loss), float(right), float(error), np.array(slopes)


def _count_scores(scores: np.ndarray, pos: np.ndarray, neg: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct scores in ascending order with their summed counts."""
    order = np.argsort(scores)
    scores = scores[order]
    first = np.flatnonzero(np.append(True, scores[1:] != scores[:-1]))
    return scores[first], *(np.add.reduceat(counts[order], first, dtype=counts.dtype) for counts in (pos, neg))


def aucs(blocks: RDD, models: Sequence[LogisticModel], n_rows: int) -> list[float | None]:
    """The exact AUC of each model over all blocks, ties counting one half;
    None when a class is absent.

    Scores are dealt by range.  Pairs within a range are counted by sorting it,
    pairs of different ranges follow from how many of each class those hold.
    """
    params = [(model.coef, model.intercept) for model in models]
    ranges = math.ceil(n_rows / SCORES_IN_RANGE)
    bounds = [np.array([])] * len(params)
    if ranges > 1:
        # drawn rows only make the ranges about equally full; any bounds give the same result
        share = min(1.0, 100 * ranges / n_rows)
        draw = lambda block: block[:, np.random.default_rng().random(block.shape[1]) < share]
        drawn = np.concatenate(blocks.map(draw).collect(), axis=1)
        if drawn.shape[1]:
            bounds = [np.unique(np.quantile(_logit(drawn, *p), np.arange(1, ranges) / ranges)) for p in params]

    def deal(part: Iterable[np.ndarray]) -> Iterator[tuple]:
        found = list(part)
        block = np.concatenate(found, axis=1) if found else np.empty((1, 0))
        block = block[:, ~np.isnan(block[-1])]
        if not block.shape[1]:
            return
        pos = (block[-1] == 1).astype(np.int32)
        for i, p in enumerate(params):
            counted = _count_scores(_logit(block, *p), pos, 1 - pos)
            cuts = np.searchsorted(counted[0], bounds[i])
            for place, piece in enumerate(zip(*(np.split(values, cuts) for values in counted))):
                if len(piece[0]):
                    yield i, place, *(values.tobytes() for values in piece)

    def judge(pieces: pa.Table) -> pa.Table:
        joined = [np.frombuffer(b"".join(pieces[c].to_pylist()), t) for c, t in (("scores", float), ("pos", np.int32), ("neg", np.int32))]
        _, pos, neg = _count_scores(joined[0], *(counts.astype(float) for counts in joined[1:]))
        wins = pos @ (np.cumsum(neg) - neg / 2)
        return pa.table({"model": pieces["model"][:1], "place": pieces["place"][:1], "wins": [wins], "pos": [pos.sum()], "neg": [neg.sum()]})

    schema = "model int, place int, scores binary, pos binary, neg binary"
    dealt = SparkSession.active().createDataFrame(blocks.mapPartitions(deal), schema)
    dealt = dealt.repartition(math.ceil(len(params) * ranges / 4), "model", "place")
    judged = dealt.groupBy("model", "place").applyInArrow(judge, "model int, place int, wins double, pos double, neg double")
    totals = np.zeros((len(params), 3))  # pairs ordered right, positives, negatives
    for model, _, wins, pos, neg in sorted(judged.collect()):
        totals[model] += wins + pos * totals[model, 2], pos, neg
    return [float(wins / (pos * neg)) if pos and neg else None for wins, pos, neg in totals]
