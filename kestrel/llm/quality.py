"""A quality score of documents from their statistics.

A text is described by a few shares and lengths: kinds of characters, lengths
of its words, and how much it repeats itself.  Random Fourier features of these
numbers approximate a Gaussian kernel, so a linear fit on them draws curved
borders.  Ridge regression needs only sums over the labelled rows, which every
partition adds up for itself; isotonic calibration then turns the fitted values
into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.tables import read, written
from kestrel.llm.words import hash_words, portions, text_buffers, word_spans

GOOD_AT = 0.3
"""Scores from here on mean good quality."""
KINDS = (b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", bytes(range(128, 256)), b"\n")
"""Kinds of bytes whose shares are measured; what is left are spaces and signs."""
N_STATISTICS = 7 + len(KINDS) + 2
FEATURES = 256
"""Random Fourier features; the sums that a fit needs are this number squared."""
FOLDS = 5
BINS = 1000
"""Steps of the fitted value, from -0.5 to 1.5, at which the calibration is learned."""


def _variety(keys: np.ndarray, owners: np.ndarray, texts: int) -> tuple[np.ndarray, np.ndarray]:
    """The share of different keys of each text, and the share of its commonest one."""
    order = np.lexsort((keys, owners))
    keys, owners = keys[order], owners[order]
    new = np.flatnonzero(np.concatenate([[True], (keys[1:] != keys[:-1]) | (owners[1:] != owners[:-1])])[: len(keys)])
    runs = np.diff(np.append(new, len(keys)))
    most = np.zeros(texts)
    np.maximum.at(most, owners[new], runs)
    total = np.maximum(np.bincount(owners, minlength=texts), 1)
    return np.bincount(owners[new], minlength=texts) / total, most / total


def _word_statistics(texts: pa.Array, raw: np.ndarray, bounds: np.ndarray) -> list[np.ndarray]:
    first, last, starts = word_spans(raw, bounds)
    counts, texts_n = np.diff(starts), len(texts)
    owners = np.repeat(np.arange(texts_n), counts)
    mean_of = lambda values: np.bincount(owners, values, texts_n) / np.maximum(counts, 1)
    lengths = (last - first).astype(float)
    mean = mean_of(lengths)
    spread = np.sqrt(np.maximum(mean_of(lengths**2) - mean**2, 0))
    plain = np.isin(np.arange(256), np.frombuffer(b"".join(KINDS[:4]), np.uint8))
    hashes = hash_words(texts).hashes
    again = np.zeros(len(hashes))
    again[1:] = (hashes[1:] == hashes[:-1]) & (owners[1:] == owners[:-1])
    signs_after = ~plain[raw[last - 1]] if len(last) else again
    return [np.log1p(counts), np.log1p(mean), np.log1p(spread), mean_of(signs_after), mean_of(again), *_variety(hashes, owners, texts_n)]


def _line_variety(texts: pa.Array) -> np.ndarray:
    lines = pc.split_pattern(texts.fill_null(""), "\n")
    numbers = lines.flatten().dictionary_encode().indices.to_numpy()
    return _variety(numbers, pc.list_parent_indices(lines).to_numpy(), len(texts))[0]


def statistics(texts: pa.Array) -> np.ndarray:
    """N_STATISTICS numbers for each text; a NULL text is empty."""
    raw, bounds = text_buffers(texts)
    sizes = np.maximum(np.diff(bounds), 1)
    kinds = np.zeros((256, len(KINDS)))
    for i, kind in enumerate(KINDS):
        kinds[np.frombuffer(kind, np.uint8), i] = 1
    counts = np.zeros((len(texts), 256))
    doubled = np.zeros(len(texts))
    for i, (a, b) in enumerate(zip(bounds[:-1], bounds[1:], strict=True)):
        counts[i] = np.bincount(raw[a:b], minlength=256)
        doubled[i] = np.count_nonzero(raw[a + 1 : b] == raw[a : max(b - 1, a)])
    words = _word_statistics(texts, raw, bounds)
    return np.stack([*(counts @ kinds / sizes[:, None]).T, doubled / sizes, *words, _line_variety(texts)], axis=1)


def measure(docs: DataFrame) -> DataFrame:
    """The statistics of every whole text, as doc_id, numbers."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in portions(batch, size=4 << 20):
                numbers = pa.array(list(statistics(part.column("text"))), pa.list_(pa.float64()))
                yield pa.record_batch([part.column("doc_id"), numbers], ["doc_id", "numbers"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(work, "doc_id long, numbers array<double>")


@dataclass
class QualityModel:
    """Scaling of the statistics, a linear fit on their Fourier features, and the calibration curve."""

    mean: np.ndarray
    deviation: np.ndarray
    weights: np.ndarray
    fitted: np.ndarray
    chance: np.ndarray
    seed: int = 11

    def features(self, numbers: np.ndarray) -> np.ndarray:
        """Cosines whose products average to exp(-distance^2 / 2 width^2) of the scaled statistics, and a constant."""
        random = np.random.default_rng(self.seed)
        width = np.sqrt(len(self.mean))
        directions = random.normal(0, 1 / width, (len(self.mean), FEATURES))
        scaled = np.clip((numbers - self.mean) / self.deviation, -8, 8)
        waves = np.cos(scaled @ directions + random.uniform(0, 2 * np.pi, FEATURES)) * np.sqrt(2 / FEATURES)
        return np.concatenate([waves, np.ones((len(numbers), 1))], axis=1)

    def raw_scores(self, numbers: np.ndarray) -> np.ndarray:
        return self.features(numbers) @ self.weights

    def scores(self, numbers: np.ndarray) -> np.ndarray:
        """Probability of good quality."""
        return np.interp(self.raw_scores(numbers), self.fitted, self.chance)


def _numbers(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column("numbers").flatten().to_numpy().reshape(batch.num_rows, -1)


def _normal_equations(labelled: DataFrame, model: QualityModel) -> np.ndarray:
    """For each fold, sums over its rows of the products of each two features, with the label as the last one."""
    size = FEATURES + 2

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((FOLDS, size, size))
        for batch in batches:
            rows = np.column_stack([model.features(_numbers(batch)), batch.column("good").to_numpy()])
            fold = batch.column("fold").to_numpy()
            for i in range(FOLDS):
                total[i] += rows[fold == i].T @ rows[fold == i]
        lines = [line.tobytes() for line in total.reshape(-1, size)]
        yield pa.record_batch([pa.array(range(len(lines)), pa.int32()), pa.array(lines)], ["line", "sums"])

    def merge(table: pa.Table) -> pa.Table:
        total = np.sum([np.frombuffer(x.as_buffer()) for x in table["sums"]], axis=0)
        return pa.table({"line": table["line"][:1], "sums": pa.array([total.tobytes()])})

    parts = labelled.mapInArrow(add_up, "line int, sums binary")
    rows = parts.groupBy("line").applyInArrow(merge, "line int, sums binary").collect()
    return np.stack([np.frombuffer(row["sums"]) for row in sorted(rows, key=lambda row: row["line"])]).reshape(FOLDS, size, size)


def _solve(sums: np.ndarray, penalty: float) -> np.ndarray:
    """Ridge weights from summed products; the constant is not penalised."""
    ridge = np.diag(np.append(np.full(FEATURES, penalty * max(sums[-2, -2], 1)), 1e-9))
    return np.linalg.solve(sums[:-1, :-1] + ridge, sums[:-1, -1])


def pool_adjacent(x: np.ndarray, good: np.ndarray, total: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The rising curve closest to the shares good / total at rising x, as the middles and heights of its steps."""
    blocks: list[list[float]] = []
    for row in zip(x * total, good, total, strict=True):
        blocks.append(list(row))
        while len(blocks) > 1 and blocks[-2][1] * blocks[-1][2] >= blocks[-1][1] * blocks[-2][2]:
            last = blocks.pop()
            blocks[-1] = [a + b for a, b in zip(blocks[-1], last, strict=True)]
    middle, good, total = np.array(blocks).T
    return middle / total, good / total


def _calibrate(labelled: DataFrame, model: QualityModel, others: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The calibration curve of all rows, each fitted with the weights that the other folds gave (``others``, by fold)."""

    def bins(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fitted = (model.features(_numbers(batch)) * others[batch.column("fold").to_numpy()]).sum(axis=1)
            place = np.clip((fitted + 0.5) * BINS / 2, 0, BINS - 1)
            yield pa.record_batch([pa.array(place.astype(np.int32)), batch.column("good")], ["bin", "good"])

    rows = labelled.mapInArrow(bins, "bin int, good int").groupBy("bin").agg(F.sum("good").alias("good"), F.count("*").alias("n")).orderBy("bin").collect()
    place, good, total = (np.array([row[c] for row in rows], float) for c in ("bin", "good", "n"))
    return pool_adjacent((place + 0.5) * 2 / BINS - 0.5, good, total)


def train_quality(measured: DataFrame, labels: DataFrame, penalty: float = 1e-4) -> QualityModel:
    """Fit the model to all measured rows whose id has a label ``quality`` of 0 or 1; no row is left out.

    The calibration sees every row as the fit on the other folds scores it.  Of
    several labels of one id the greatest counts.  Without labels of both
    classes every text scores the share of good ones, or 0.5 without any.
    """
    known = labels.filter("quality IN (0, 1)").groupBy("doc_id").agg(F.max("quality").cast("int").alias("good"))
    fold = F.pmod(F.xxhash64("doc_id"), F.lit(FOLDS)).cast("int").alias("fold")
    labelled = written(measured.join(known, "doc_id").select("numbers", "good", fold), "quality")
    aggregates = [f(F.col("numbers")[i]) for f in (F.avg, F.stddev_pop) for i in range(N_STATISTICS)]
    n, share, *moments = labelled.agg(F.count("*"), F.avg("good"), *aggregates).first()
    if not n or share in (0, 1):
        chance = 0.5 if share is None else share
        return QualityModel(np.zeros(N_STATISTICS), np.ones(N_STATISTICS), np.zeros(FEATURES + 1), np.zeros(1), np.array([chance]))
    mean, deviation = np.array(moments).reshape(2, -1)
    model = QualityModel(mean, np.where(deviation > 1e-9, deviation, 1), np.zeros(FEATURES + 1), np.zeros(1), np.array([share]))
    sums = _normal_equations(labelled, model)
    model.fitted, model.chance = _calibrate(labelled, model, np.stack([_solve(sums.sum(axis=0) - own, penalty) for own in sums]))
    model.weights = _solve(sums.sum(axis=0), penalty)
    return model


def score_quality(measured: DataFrame, model: QualityModel) -> DataFrame:
    """A score for every measured row, also repeated ones and those without an id; returns doc_id, score and predicted."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = model.scores(_numbers(batch))
            yield pa.record_batch([batch.column("doc_id"), pa.array(scores), pa.array((scores >= GOOD_AT).astype(np.int32))], ["doc_id", "score", "predicted"])

    return measured.mapInArrow(work, "doc_id long, score double, predicted int")


def _held_out() -> Column:
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))


def quality_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality of all ``documents``; a fifth of the ids is never learned from."""
    measured = written(measure(read(spark, base_dir, "documents")), "quality")
    model = train_quality(measured, read(spark, base_dir, "labels").filter(~_held_out()))
    return score_quality(measured, model).select("doc_id", _held_out().alias("held_out"), "score", "predicted")
