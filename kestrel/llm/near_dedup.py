"""Near-duplicate detection: circulant MinHash, banding, exact Jaccard verification."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.components import components
from kestrel.llm.tables import keep_ids, read, written
from kestrel.llm.words import hash_words, mix, portions

BLOCK = 1 << 15
"""Shingles permuted at once, to stay in the processor's cache."""
FILTER_WORDS = 1 << 18
"""Size of the filter that holds texts back from the shuffle, in words of 64 bits."""
TASK_SHINGLES = 3_000_000
"""Shingles of candidate documents that one task compares at once."""


@dataclass(frozen=True)
class Similarity:
    """Which texts are near duplicates, and how thoroughly they are searched.

    With rows r and bands b, a pair of Jaccard similarity s is a candidate
    with probability 1 - (1 - s^r)^b: 0.99999 for the defaults at 0.85.
    """

    shingle_words: int = 3
    percent: int = 85
    rows: int = 6
    bands: int = 24


def shingle_sets(texts: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-word shingles of every text, as sorted hashes, with the texts' bounds.

    A shorter text is one shingle as a whole; a text without words has none.
    """
    words = hash_words(texts)
    counts = words.counts()
    sizes = np.where(counts > 0, np.maximum(counts - n + 1, 1), 0)
    owner = np.repeat(np.arange(len(counts)), sizes)
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    first = words.bounds[:-1][owner] + np.arange(len(owner)) - bounds[:-1][owner]
    hashes = np.zeros(len(owner), np.uint64)
    end = words.bounds[1:][owner]
    for ahead in range(n):
        inside = first + ahead < end
        word = words.hashes[np.minimum(first + ahead, max(len(words.hashes) - 1, 0))]
        hashes = np.where(inside, mix(hashes * np.uint64(3) + word + np.uint64(ahead + 1)), hashes)
    order = np.lexsort((hashes, owner))
    hashes, owner = hashes[order], owner[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    hashes, owner = hashes[new], owner[new]
    return hashes, np.searchsorted(owner, np.arange(len(counts) + 1))


def _permute(x: np.ndarray) -> np.ndarray:
    """A fixed permutation of 32-bit integers."""
    x = x * np.uint32(0x7FEB352D)
    x ^= x >> np.uint32(15)
    x *= np.uint32(0x846CA68B)
    x ^= x >> np.uint32(16)
    return x


def signatures(hashes: np.ndarray, bounds: np.ndarray, size: int) -> np.ndarray:
    """MinHash signatures of ``size`` values from two permutations.

    The first permutation scatters the shingles (here: bits of their hashes)
    on a circle of 2^32 places; the second one, shifted by one step more for
    each coordinate, ranks the places, and the lowest rank is the coordinate.
    """
    out = np.full((len(bounds) - 1, size), 0xFFFFFFFF, np.uint32)
    places = (hashes >> np.uint64(16)).astype(np.uint32)
    full = np.flatnonzero(np.diff(bounds))
    row = 0
    while row < len(full):
        start = bounds[full[row]]
        upto = max(row + 1, int(np.searchsorted(bounds[full + 1], start + BLOCK, side="right")))
        stop = int(bounds[full[upto - 1] + 1])
        for at in range(start, stop, BLOCK):
            end = min(at + BLOCK, stop)
            cuts = np.maximum(bounds[full[row:upto]], at) - at
            block = places[at:end]
            own = full[row:upto]
            for k in range(size):
                lowest = np.minimum.reduceat(_permute(block - np.uint32(k * 0x9E3779B1 & 0xFFFFFFFF)), cuts)
                out[own, k] = np.minimum(out[own, k], lowest)
        row = upto
    return out


def describe(docs: DataFrame, how: Similarity) -> DataFrame:
    """doc_id, n_shingles, a 128-bit hash of the shingle set (low, high), and the band keys."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in portions(batch, size=4 << 20):
                hashes, bounds = shingle_sets(part.column("text"), how.shingle_words)
                low, high = (np.concatenate([[0], np.cumsum(mix(hashes + np.uint64(i)), dtype=np.uint64)]) for i in (1, 2))
                found = signatures(hashes, bounds, how.rows * how.bands).reshape(-1, how.bands, how.rows)
                keys = np.tile(np.arange(how.bands, dtype=np.uint64), (len(found), 1))
                for i in range(how.rows):
                    keys = mix(keys + found[:, :, i].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
                yield pa.record_batch(
                    [
                        part.column("doc_id"),
                        pa.array(np.diff(bounds)),
                        pa.array((low[bounds[1:]] - low[bounds[:-1]]).view(np.int64)),
                        pa.array((high[bounds[1:]] - high[bounds[:-1]]).view(np.int64)),
                        pa.FixedSizeListArray.from_arrays(pa.array(keys.ravel().view(np.int64)), how.bands).cast(pa.list_(pa.int64())),
                    ],
                    ["doc_id", "n_shingles", "low", "high", "bands"],
                )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        work, "doc_id long, n_shingles long, low long, high long, bands array<long>"
    )


def linked(hashes: np.ndarray, bounds: np.ndarray, percent: int) -> np.ndarray:
    """Component (smallest member) of each set in the graph of all pairs at or above ``percent`` similarity.

    The search goes from set to set and compares each only with the sets not
    reached yet whose sizes allow a link.  In a group of near copies almost
    all are reached at once, so the work grows with the group, not its square.
    """
    n = len(bounds) - 1
    label = np.arange(n)
    if n < 2:
        return label
    _, codes = np.unique(hashes, return_inverse=True)
    mark = np.zeros(codes.max(initial=0) + 1, bool)
    sizes = np.diff(bounds)
    left = np.argsort(sizes, kind="stable")

    def gather(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        ends = np.cumsum(sizes[rows])
        places = np.arange(ends[-1] if len(ends) else 0) + np.repeat(bounds[rows] - ends + sizes[rows], sizes[rows])
        return codes[places], np.concatenate([[0], ends])

    flat, cuts = gather(left)
    gone = np.zeros(len(left), bool)
    for seed in range(n):
        place = np.flatnonzero(left == seed)
        if not len(place) or gone[place[0]] or not sizes[seed]:
            continue
        gone[place[0]] = True
        waiting = [seed]
        while waiting:
            own = waiting.pop()
            size = int(sizes[own])
            low = np.searchsorted(sizes[left], -(-percent * size // 100))
            high = np.searchsorted(sizes[left], 100 * size // percent, side="right")
            if low == high or gone[low:high].all():
                continue
            mine = codes[bounds[own] : bounds[own + 1]]
            mark[mine] = True
            shared = np.add.reduceat(mark[flat[cuts[low] : cuts[high]]], cuts[low:high] - cuts[low], dtype=np.int64)
            mark[mine] = False
            union = size + sizes[left[low:high]] - shared
            near = low + np.flatnonzero((100 * shared >= percent * union) & ~gone[low:high])
            gone[near] = True
            label[left[near]] = seed
            waiting.extend(left[near].tolist())
            if gone.mean() > 0.5:
                left, gone = left[~gone], np.zeros((~gone).sum(), bool)
                flat, cuts = gather(left)
    return label


def _cells(members: DataFrame, how: Similarity) -> DataFrame:
    """Where candidates meet: doc_id and cell, so that each pair that may be linked shares a cell.

    A cluster that fits in one task is one cell.  A larger one is cut by set
    size, since linked sets differ little in size, and what is still too large
    by blocks of ids, each pair of blocks being a cell.
    """
    step = -F.log(F.lit(how.percent / 100))
    volume = members.groupBy("cluster").agg(F.sum("n_shingles").alias("volume"))
    level = F.floor(F.log("n_shingles") / step + 1e-9)
    levels = F.when(F.col("volume") > TASK_SHINGLES, F.array(level, level + 1)).otherwise(F.array(F.lit(-1).cast("long")))
    rows = members.join(volume, "cluster").select("doc_id", "cluster", "n_shingles", F.explode(levels).alias("level"))
    blocks = rows.groupBy("cluster", "level").agg(F.ceil(2 * F.sum("n_shingles") / TASK_SHINGLES).alias("blocks"), F.sum("n_shingles").alias("total"))
    blocks = blocks.withColumn("blocks", F.when(F.col("total") <= TASK_SHINGLES, 1).otherwise(F.col("blocks")))
    own = F.pmod(F.xxhash64("doc_id"), F.col("blocks"))
    pairs = F.transform(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1), lambda other: F.xxhash64("cluster", "level", F.least(own, other), F.greatest(own, other)))
    return rows.join(blocks, ["cluster", "level"]).select("doc_id", "n_shingles", F.explode(pairs).alias("cell"))


def possible_members(docs: DataFrame, members: DataFrame) -> DataFrame:
    """``docs`` without most rows whose id is not in ``members``, so that their texts are not shuffled.

    The members' hashed ids set bits in FILTER_WORDS words of 64 bits at most;
    that table is all that is broadcast, whatever the number of members.
    """
    place = F.xxhash64("doc_id")
    word, bit = F.pmod(place, F.lit(FILTER_WORDS)), F.shiftrightunsigned(place, 58).cast("int")
    marks = members.select(word.alias("word"), F.call_function("shiftleft", F.lit(1).cast("long"), bit).alias("mark"))
    marks = marks.groupBy("word").agg(F.bit_or("mark").alias("marks"))
    found = docs.withColumns({"word": word, "bit": bit}).join(F.broadcast(marks), "word")
    return found.filter(F.getbit("marks", F.col("bit")) == 1).drop("word", "bit", "marks")


def verified_links(docs: DataFrame, cells: DataFrame, how: Similarity) -> DataFrame:
    """Links (a, b) that tie together what is connected within each cell, checked on full shingle sets."""
    total = cells.agg(F.sum("n_shingles")).first()[0] or 0
    tasks = max(1, 2 * total // TASK_SHINGLES)

    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by([("cell", "ascending"), ("doc_id", "ascending")])
        ids, cell = table["doc_id"].to_numpy(), table["cell"].to_numpy()
        hashes, bounds = shingle_sets(table["text"], how.shingle_words)
        edges = np.concatenate([[0], np.flatnonzero(cell[1:] != cell[:-1]) + 1, [len(cell)]])
        a, b = [], []
        for start, end in zip(edges[:-1], edges[1:], strict=True):
            own = bounds[start : end + 1]
            label = linked(hashes[own[0] : own[-1]], own - own[0], how.percent)
            other = np.flatnonzero(label != np.arange(len(label)))
            a.append(ids[start:end][other])
            b.append(ids[start:end][label[other]])
        return pa.table({"a": pa.array(np.concatenate(a)), "b": pa.array(np.concatenate(b))})

    texts = possible_members(docs.select(F.col("doc_id").cast("long"), "text"), cells)
    placed = texts.join(cells.select("doc_id", "cell"), "doc_id")
    task = F.pmod(F.xxhash64("cell"), F.lit(tasks))
    return placed.groupBy(task.alias("task")).applyInArrow(compare, "a long, b long")


def near_duplicates(docs: DataFrame, how: Similarity = Similarity()) -> DataFrame:
    """Group documents that are linked, directly or through others, by near-equal shingle sets.

    Documents with the same set collapse to one representative first.
    Representatives that share a band are candidates; their connected clusters
    are compared on their full sets in tasks of bounded size, and the verified
    links are joined up again.

    Every input row gets a row.  Rows with the same id are one document: a link
    of one counts for all.  Texts without words and rows without an id are
    linked with nothing.  Extra columns are ignored; an empty table gives an
    empty result.

    Returns doc_id, n_shingles, component_id (the smallest id reachable) and
    kept (whether that is the row's own).
    """
    rows = written(describe(docs, how), "near_dedup")
    real = rows.filter("doc_id IS NOT NULL AND n_shingles > 0")
    same = real.groupBy("low", "high").agg(F.min("doc_id").alias("least"), F.max("doc_id").alias("most"))
    equal = real.join(same.filter("least < most"), ["low", "high"]).select(F.col("doc_id").alias("a"), F.col("least").alias("b"))
    one = real.groupBy("low", "high").agg(F.min_by(F.struct("doc_id", "n_shingles", "bands"), "doc_id").alias("r")).select("r.*")
    keys = one.select("doc_id", F.explode("bands").alias("band"))
    buckets = keys.groupBy("band").agg(F.min("doc_id").alias("least"), F.max("doc_id").alias("most")).filter("least < most")
    candidates = components(keys.join(buckets, "band").select(F.col("doc_id").alias("a"), F.col("least").alias("b")))
    heads = candidates.select(F.col("least").alias("doc_id"), F.col("least").alias("cluster")).distinct()
    members = candidates.select(F.col("node").alias("doc_id"), F.col("least").alias("cluster")).unionByName(heads)
    sizes = one.select("doc_id", "n_shingles").groupBy("doc_id").agg(F.max("n_shingles").alias("n_shingles"))
    cells = written(_cells(members.join(sizes, "doc_id"), how), "near_dedup")
    found = components(verified_links(docs, cells, how).unionByName(equal))
    least = F.coalesce("least", "doc_id")
    return rows.join(found, rows["doc_id"] == found["node"], "left").select(
        "doc_id", "n_shingles", least.alias("component_id"), F.col("doc_id").eqNullSafe(least).alias("kept")
    )


def drop_near_copies(docs: DataFrame, how: Similarity) -> DataFrame:
    """``docs`` with one document of each group of near duplicates, in all its columns."""
    return keep_ids(docs, near_duplicates(docs, how).filter("kept"))


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate groups of ``documents``: three-word shingles, 85 percent."""
    return near_duplicates(read(spark, base_dir, "documents"))
