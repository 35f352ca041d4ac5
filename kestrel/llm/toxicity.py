"""A convolutional text classifier for toxicity.

Each word is the sum of hashed embeddings of itself and of its first letters,
so that unseen inflections share what their stem has taught.  Filters over
one, two and three words respond to the word vectors; the strongest response
of each filter anywhere in the text decides.  The network is small and is
trained with numpy on a bounded sample; scoring runs over whole texts in
Arrow batches.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.tables import keep_rows, read
from kestrel.llm.words import hash_words, portions

BUCKETS = 1 << 17
STEMS = (4, 5, 6, 7)
"""Lengths in bytes of the word beginnings that have embeddings of their own."""
WIDTHS = (1, 2, 3)
FILTERS = 4
"""Filters of each width."""
DIMENSIONS = 8
TOXIC_AT = 0.7
"""Scores from here on mean toxic, in every language."""

FUNCTION_WORDS = {
    "en": "the of and to in is that for with was it this",
    "de": "der die und das ist nicht mit für von ein den auch",
    "fr": "le les et des est que dans pour pas une du sur",
    "es": "el los y del que las por con para una se al",
}
"""Words that tell a text's language; a text with none of them has no language."""
LANGUAGES = (*FUNCTION_WORDS, "")


def _features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Embedding rows of every word (one column for the word and each stem) and the texts' bounds."""
    words = hash_words(texts, STEMS)
    columns = [words.hashes, *words.prefixes]
    return np.stack([(c % np.uint64(BUCKETS)).astype(np.int32) for c in columns], axis=1), words.bounds


def _features_in_parts(texts: pa.Array, size: int = 200) -> tuple[np.ndarray, np.ndarray]:
    """The same for many texts, with little memory besides the result."""
    parts = [_features(texts.slice(at, size)) for at in range(0, len(texts), size)]
    counts = np.concatenate([np.zeros(1, np.int64), *(np.diff(bounds) for _, bounds in parts)])
    return np.concatenate([np.zeros((0, 1 + len(STEMS)), np.int32), *(found for found, _ in parts)]), np.cumsum(counts)


def _language_votes() -> np.ndarray:
    votes = np.zeros((BUCKETS, len(FUNCTION_WORDS)), np.float32)
    for i, words in enumerate(FUNCTION_WORDS.values()):
        votes[_features(pa.array([words]))[0][:, 0], i] = 1
    return votes


def _by_text(reduce: np.ufunc, values: np.ndarray, bounds: np.ndarray, empty: float) -> np.ndarray:
    """Reduce the rows of each text; texts without rows get ``empty``."""
    out = np.full((len(bounds) - 1, values.shape[1]), empty, np.float32)
    full = bounds[1:] > bounds[:-1]
    if full.any():
        out[full] = reduce.reduceat(values, bounds[:-1][full], axis=0)
    return out


@dataclass
class ToxicityModel:
    """Embeddings (bucket, dimension), filters[i] (width, dimension, filter), and the dense layer."""

    embeddings: np.ndarray
    filters: list[np.ndarray]
    biases: np.ndarray
    dense: np.ndarray
    intercept: float
    thresholds: np.ndarray

    def responses(self, features: np.ndarray, bounds: np.ndarray, projected: np.ndarray | None = None) -> np.ndarray:
        """Response of every filter at every word; a filter does not reach beyond its text."""
        if projected is None:
            vectors = self.embeddings[features].sum(axis=1)
            projected = vectors @ self.projection()
        out = np.empty((len(features), len(self.biases)), np.float32)
        column = 0
        ends = np.repeat(bounds[1:], np.diff(bounds))
        for i, width in enumerate(WIDTHS):
            total = projected[:, column : column + FILTERS].copy()
            for ahead in range(1, width):
                part = projected[ahead:, column + ahead * FILTERS : column + (ahead + 1) * FILTERS]
                reached = (np.arange(len(part)) + ahead < ends[: len(part)])[:, None]
                total[: len(part)] += part * reached
            out[:, i * FILTERS : (i + 1) * FILTERS] = total
            column += width * FILTERS
        return out + self.biases

    def projection(self) -> np.ndarray:
        """All filters side by side, as one matrix from word vectors to responses."""
        return np.concatenate([f.transpose(1, 0, 2).reshape(DIMENSIONS, -1) for f in self.filters], axis=1)

    def logits(self, pooled: np.ndarray) -> np.ndarray:
        return np.maximum(pooled, 0) @ self.dense + self.intercept


class Scorer:
    """A model with its filters already applied to every embedding row: scoring only adds rows up."""

    def __init__(self, model: ToxicityModel) -> None:
        self.model = model
        self.table = np.concatenate([model.embeddings @ model.projection(), _language_votes()], axis=1).astype(np.float32)

    def measure(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Raw logit and language number of each text."""
        features, bounds = _features(texts)
        languages = len(FUNCTION_WORDS)
        projected = self.table[features[:, 0]]
        votes = _by_text(np.add, projected[:, -languages:], bounds, 0)
        projected = projected[:, :-languages]
        for column in range(1, features.shape[1]):
            projected += self.table[features[:, column], :-languages]
        pooled = _by_text(np.maximum, self.model.responses(features, bounds, projected), bounds, 0)
        language = np.where(votes.max(axis=1) > 0, votes.argmax(axis=1), languages)
        return self.model.logits(pooled), language

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Probabilities, shifted so that each language's threshold lies at TOXIC_AT."""
        logits, language = self.measure(texts)
        shifted = logits - self.model.thresholds[language] + np.log(TOXIC_AT / (1 - TOXIC_AT))
        return 1 / (1 + np.exp(-np.clip(shifted.astype(np.float64), -60, 60)))


def _first_guess(features: np.ndarray, bounds: np.ndarray, rows: np.ndarray, toxic: np.ndarray, prior: float = 8.0) -> np.ndarray:
    """How much more toxic texts with each embedding row are than all texts, as log odds, for the first dimension.

    ``prior`` texts of the usual mix are added to each row, so that words seen
    in a few texts start near zero.
    """
    counts = np.zeros((2, BUCKETS))
    for i in rows:
        counts[int(toxic[i]), np.unique(features[bounds[i] : bounds[i + 1]])] += 1
    share = np.clip(toxic[rows].mean() if len(rows) else 0.5, 0.01, 0.99)
    odds = (counts[1] + prior * share) / (counts[0] + prior * (1 - share))
    return np.clip(np.log(odds * (1 - share) / share), -3, 3)


def fit(texts: pa.Array, toxic: np.ndarray, epochs: int = 6, batch: int = 32, rate: float = 0.05, seed: int = 7) -> ToxicityModel:
    """Train on all but a fifth of the texts; that fifth sets the thresholds.

    Adagrad on the logistic loss.  Only the word with a filter's strongest
    response passes the gradient on, so each step touches a few embeddings.
    """
    random = np.random.default_rng(seed)
    features, bounds = _features_in_parts(texts)
    toxic = np.asarray(toxic, np.float32)
    order = random.permutation(len(toxic))
    held, used = order[::5], np.setdiff1d(order, order[::5])
    take = lambda rows: (
        np.concatenate([features[bounds[i] : bounds[i + 1]] for i in rows] or [features[:0]]),
        np.concatenate([[0], np.cumsum([bounds[i + 1] - bounds[i] for i in rows], dtype=np.int64)]).astype(np.int64),
    )
    embeddings = random.normal(0, 0.05, (BUCKETS, DIMENSIONS)).astype(np.float32)
    embeddings[:, 0] = _first_guess(features, bounds, used, toxic)
    filters = [random.normal(0, 0.1, (w, DIMENSIONS, FILTERS)).astype(np.float32) for w in WIDTHS]
    for kernel in filters:
        kernel[:, 0] += 0.5 / len(kernel)
    n = len(WIDTHS) * FILTERS
    model = ToxicityModel(embeddings, filters, np.zeros(n, np.float32), np.full(n, 0.3, np.float32), -1.0, np.zeros(len(LANGUAGES)))
    steps = [np.full(p.shape, 1e-2, np.float32) for p in (embeddings, *filters, model.biases, model.dense)]
    intercept_step = 1e-2

    def adjust(values: np.ndarray, gradient: np.ndarray, step: np.ndarray) -> None:
        step += gradient**2
        values -= rate * gradient / np.sqrt(step)

    for _ in range(epochs):
        random.shuffle(used)
        for at in range(0, len(used), batch):
            rows = used[at : at + batch]
            words, ends = take(rows)
            vectors = model.embeddings[words].sum(axis=1)
            found = model.responses(words, ends, vectors @ model.projection())
            best = np.zeros((len(rows), n), np.int64)
            full = np.flatnonzero(np.diff(ends))
            for i in full:
                best[i] = ends[i] + found[ends[i] : ends[i + 1]].argmax(axis=0)
            pooled = np.zeros((len(rows), n), np.float32)
            pooled[full] = np.take_along_axis(found, best[full], axis=0) if len(full) else 0
            error = (1 / (1 + np.exp(-np.clip(model.logits(pooled), -30, 30))) - toxic[rows]) / len(rows)
            back = error[:, None] * model.dense * (pooled > 0)
            dense_gradient = np.maximum(pooled, 0).T @ error
            touched, pushes = [], []
            for i, width in enumerate(WIDTHS):
                mine = slice(i * FILTERS, (i + 1) * FILTERS)
                gradient = np.zeros_like(model.filters[i])
                for ahead in range(width):
                    where = best[:, mine] + ahead
                    g = back[:, mine] * (where < ends[1:, None])
                    where = np.minimum(where, max(len(words) - 1, 0))
                    if len(words):
                        gradient[ahead] = np.einsum("rf,rfd->df", g, vectors[where])
                        touched.append(words[where].reshape(-1, words.shape[1]))
                        pushes.append((g[:, :, None] * model.filters[i][ahead].T[None]).reshape(-1, DIMENSIONS))
                adjust(model.filters[i], gradient, steps[1 + i])
            if touched:
                where, push = np.concatenate(touched), np.concatenate(pushes)
                unique, inverse = np.unique(where, return_inverse=True)
                total = np.zeros((len(unique), DIMENSIONS), np.float32)
                np.add.at(total, inverse.reshape(where.shape), push[:, None, :])
                step = steps[0][unique] + total**2
                steps[0][unique] = step
                model.embeddings[unique] -= rate * total / np.sqrt(step)
            adjust(model.biases, back.sum(axis=0), steps[-2])
            adjust(model.dense, dense_gradient, steps[-1])
            intercept_step += float(error.sum()) ** 2
            model.intercept -= rate * float(error.sum()) / intercept_step**0.5
    scorer, held = Scorer(model), np.sort(held)
    measured = [scorer.measure(texts.take(pa.array(held[at : at + 200], pa.int64()))) for at in range(0, len(held), 200)]
    if measured:
        model.thresholds = calibrate(*(np.concatenate(x) for x in zip(*measured, strict=True)), toxic[held])
    return model


def _best_cut(logits: np.ndarray, toxic: np.ndarray, steps: int = 50) -> float:
    """Where a logistic curve through the labels crosses one half; a few wrong labels hardly move it."""
    centre, spread = logits.mean(), max(float(logits.std()), 1e-6)
    x = np.stack([(logits - centre) / spread, np.ones(len(logits))], axis=1).astype(np.float64)
    weights, ridge = np.array([1.0, 0.0]), np.diag([0.1, 1e-3])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        hessian = (x * (p * (1 - p))[:, None]).T @ x + ridge
        step = np.linalg.solve(hessian, x.T @ (p - toxic) + ridge @ weights)
        weights -= step / max(1.0, np.abs(step).max())
    return float(centre - spread * weights[1] / max(weights[0], 0.1))


def calibrate(logits: np.ndarray, language: np.ndarray, toxic: np.ndarray, least: int = 20) -> np.ndarray:
    """A threshold for each language; languages with under ``least`` texts of either class use the common one."""
    if not 0 < toxic.sum() < len(toxic):
        return np.zeros(len(LANGUAGES))
    out = np.full(len(LANGUAGES), _best_cut(logits, toxic))
    for i in range(len(LANGUAGES)):
        own = language == i
        if min(toxic[own].sum(), (1 - toxic[own]).sum()) >= least:
            out[i] = _best_cut(logits[own], toxic[own])
    return out


def _held_out() -> Column:
    """True for a third of the ids; rows without an id are not held out."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))


def labelled_sample(docs: DataFrame, labels: DataFrame, sample_rows: int, max_chars: int) -> pa.Table:
    """Texts and labels to train on: up to half of ``sample_rows`` of either class, in an order fixed by the ids."""
    known = labels.filter("toxic IN (0, 1)").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    picked = [known.filter(F.col("toxic") == c).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows // 2) for c in (0, 1)]
    chosen = F.broadcast(picked[0].unionByName(picked[1]))
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).filter(F.char_length("text") <= max_chars)
    return rows.join(chosen, "doc_id").select("doc_id", "text", "toxic").toArrow().sort_by([("doc_id", "ascending"), ("text", "ascending")])


def train_toxicity(docs: DataFrame, labels: DataFrame, sample_rows: int = 5000, max_chars: int = 50_000) -> ToxicityModel:
    """Fit the classifier on a sample of the labelled rows.

    ``sample_rows`` bounds the rows that reach the driver and ``max_chars``
    the length of a text among them; every row can be scored, however long.
    Without labels of both classes all scores lie under the threshold.
    """
    sample = labelled_sample(docs, labels, sample_rows, max_chars)
    toxic = sample["toxic"].to_numpy()
    texts = sample["text"].combine_chunks() if len(sample) else pa.array([], pa.string())
    model = fit(texts, toxic)
    if not 0 < toxic.sum() < len(toxic):
        model.thresholds[:] = 50
    return model


def _scorer(spark: SparkSession, model: ToxicityModel) -> Callable[[pa.Array], np.ndarray]:
    """A function for workers that scores texts; each worker prepares the model once per task."""
    shared = spark.sparkContext.broadcast(model)
    cache: list[Scorer] = []

    def scores(texts: pa.Array) -> np.ndarray:
        if not cache:
            cache.append(Scorer(shared.value))
        return cache[0].scores(texts)

    return scores


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Score whole texts; returns doc_id, score and predicted.

    Every input row gets a row, also repeated ones and those without an id.  A
    NULL text is empty and scores as one.  Other columns are ignored.
    """
    scores_of = _scorer(docs.sparkSession, model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in portions(batch, size=1 << 20):
                scores = scores_of(part.column("text"))
                yield pa.record_batch(
                    [part.column("doc_id"), pa.array(scores), pa.array((scores >= TOXIC_AT).astype(np.int32))],
                    ["doc_id", "score", "predicted"],
                )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(score, "doc_id long, score double, predicted int")


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` without the rows whose texts are toxic, in all their columns."""
    scores_of = _scorer(docs.sparkSession, model)
    return keep_rows(docs, lambda texts: scores_of(texts) < TOXIC_AT)


def toxicity_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of all ``documents``; a third of the ids is never learned from."""
    docs, labels = read(spark, base_dir, "documents"), read(spark, base_dir, "labels")
    model = train_toxicity(docs, labels.filter(~_held_out()))
    return score_toxicity(docs, model).select("doc_id", _held_out().alias("held_out"), "score", "predicted")
