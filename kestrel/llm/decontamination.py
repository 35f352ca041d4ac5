"""Finding benchmark items inside documents, also after small edits.

Random walks over the words turn edits into substitutions: a walk puts out the
word it stands on and goes on or stays, as random bits of that word say, so two
texts that differ by an edit are soon in step again.  A few places of the
output make a key.  Keys of walks from every word of the items are looked up
for every word of the documents, repeatedly with new random bits, and what
shares a key is compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.tables import keep_rows, read
from kestrel.llm.words import hash_words, mix, portions

ITEMS_PER_PASS = 20_000
"""Items whose keys are sent to the workers at once; more items take more passes over the documents."""
STEPS = 8
"""Steps of a walk; it reads about half as many words."""
SAMPLED = 6
"""Places of a walk's output that make its key."""
LEAST_READ = 4
"""Words that an item's walk must read to be looked up; fewer would match too much."""
REPEATS = 5
"""Walks from each word; see the tests for the share of edited items that they find."""
WALKED_FROM = 13
"""Words of the shortest item that is found by walks; in shorter ones a run of words that stay as they are is looked up."""
FILTER_BITS = 20


def edit_distance(item: list[int], words: list[int]) -> int:
    """Fewest word edits that turn ``item`` into some stretch of ``words`` (bit-parallel, row by row)."""
    size = len(item)
    places: dict[int, int] = {}
    for i, word in enumerate(item):
        places[word] = places.get(word, 0) | 1 << i
    full, last = (1 << size) - 1, 1 << (size - 1)
    up, down, score, best = full, 0, size, size
    for word in words:
        equal = places.get(word, 0)
        vertical = equal | down
        horizontal = (((equal & up) + up) ^ up) | equal
        rise = down | (~(horizontal | up) & full)
        fall = up & horizontal
        score += bool(rise & last) - bool(fall & last)
        best = min(best, score)
        rise, fall = rise << 1 & full, fall << 1 & full
        up = fall | (~(vertical | rise) & full)
        down = rise & vertical
    return best


@dataclass
class KeyTable:
    """Keys of some items that are looked up together."""

    keys: np.ndarray
    owners: np.ndarray
    """Item and offset in the item of each key."""
    present: np.ndarray
    """Which first bits the keys have."""


def unedited_run(size: int, edits: int) -> int:
    """Words in a row that stay as they are somewhere in ``size`` words, wherever the edits fall.

    So many edits leave at least ``size - edits`` words, in at most
    ``edits + 1`` runs.
    """
    return max(1, -(-(size - edits) // (edits + 1)))


def run_keys(words: np.ndarray, longest: int) -> Iterator[tuple[int, np.ndarray]]:
    """For each length up to ``longest``, the keys of the runs that start at each word."""
    keys = np.zeros(len(words), np.uint64)
    for length in range(1, min(longest, len(words)) + 1):
        keys = (keys[: len(words) - length + 1] ^ words[length - 1 :]) * np.uint64(0xD6E8FEB86659FD93)
        yield length, mix(keys)


def walk_keys(words: np.ndarray, repeat: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys of the walks that start at each word, and how many words they read."""
    symbols = np.concatenate([mix(words + np.uint64((repeat + 1) * 0x9E3779B97F4A7C15 & (1 << 64) - 1)), np.zeros(STEPS, np.uint64)])
    sampled = set(np.random.default_rng(repeat).permutation(STEPS)[:SAMPLED].tolist())
    start = np.arange(len(words))
    at, keys = start.copy(), np.zeros(len(words), np.uint64)
    for step in range(STEPS):
        symbol = symbols[at]
        if step in sampled:
            keys ^= symbol
            keys *= np.uint64(0xD6E8FEB86659FD93)
        if step < STEPS - 1:
            at += (symbol >> np.uint64(step + 8) & np.uint64(1)).astype(np.int64)
    return mix(keys), at - start + 1


class ItemIndex:
    """Keys of a set of items, one of which a text has too if it has the item with few enough edits."""

    def __init__(self, ids: list[int], texts: pa.Array, edits: float) -> None:
        found = hash_words(texts)
        self.ids, self.edits = ids, edits
        self.lists = [found.hashes[a:b].tolist() for a, b in zip(found.bounds[:-1], found.bounds[1:], strict=True)]
        runs: dict[int, list[tuple[int, np.ndarray, np.ndarray]]] = {}
        walked: list[tuple[int, np.ndarray]] = []
        for i, (a, b) in enumerate(zip(found.bounds[:-1], found.bounds[1:], strict=True)):
            size, words = int(b - a), found.hashes[a:b]
            if size >= WALKED_FROM:
                walked.append((i, words))
            elif size:
                length = unedited_run(size, int(edits * size))
                runs.setdefault(length, []).append((i, np.arange(size - length + 1), dict(run_keys(words, length))[length]))
        self.runs = {length: self._table(own) for length, own in runs.items()}
        self.walks = [self._table([self._walks(i, words, repeat) for i, words in walked]) for repeat in range(REPEATS if walked else 0)]

    @staticmethod
    def _walks(item: int, words: np.ndarray, repeat: int) -> tuple[int, np.ndarray, np.ndarray]:
        """The item's walks that read enough words and end inside it."""
        keys, read = walk_keys(words, repeat)
        starts = np.flatnonzero((read >= LEAST_READ) & (np.arange(len(words)) + read <= len(words)))
        return item, starts, keys[starts]

    def _table(self, items: list[tuple[int, np.ndarray, np.ndarray]]) -> KeyTable:
        keys = np.concatenate([own for *_, own in items])
        owners = np.concatenate([np.stack([np.full(len(starts), i), starts], axis=1) for i, starts, _ in items])
        order = np.argsort(keys, kind="stable")
        present = np.zeros(1 << FILTER_BITS, bool)
        present[keys >> np.uint64(64 - FILTER_BITS)] = True
        return KeyTable(keys[order], owners[order], present)

    def candidates(self, words: np.ndarray) -> np.ndarray:
        """Rows (item, word where the item would begin) of all keys that an item has too."""
        found = [np.zeros((0, 2), np.int64)]
        looked_up = [(self.runs[length], keys) for length, keys in run_keys(words, max(self.runs, default=0)) if length in self.runs]
        for table, keys in chain(looked_up, ((table, walk_keys(words, repeat)[0]) for repeat, table in enumerate(self.walks))):
            maybe = np.flatnonzero(table.present[keys >> np.uint64(64 - FILTER_BITS)])
            low = np.searchsorted(table.keys, keys[maybe])
            count = np.searchsorted(table.keys, keys[maybe], side="right") - low
            row = np.repeat(np.arange(len(maybe)), count)
            owner = table.owners[low[row] + np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)]
            found.append(np.stack([owner[:, 0], maybe[row] - owner[:, 1]], axis=1))
        return np.unique(np.concatenate(found), axis=0)

    def matches(self, texts: pa.Array) -> Iterator[tuple[int, int, int]]:
        """Text, item and edit distance wherever an item occurs with few enough edits; the closest of a pair."""
        found = hash_words(texts)
        pairs = self.candidates(found.hashes)
        best: dict[tuple[int, int], int] = {}
        for item, start in pairs.tolist():
            words = self.lists[item]
            allowed = int(self.edits * len(words))
            middle = min(max(start + len(words) // 2, 0), len(found.hashes) - 1)
            text = int(np.searchsorted(found.bounds, middle, side="right")) - 1
            if best.get((text, item), allowed + 1) == 0:
                continue
            low = max(int(found.bounds[text]), start - allowed)
            high = min(int(found.bounds[text + 1]), start + len(words) + allowed)
            distance = edit_distance(words, found.hashes[low:high].tolist())
            if distance <= allowed:
                best[text, item] = min(distance, best.get((text, item), distance))
        for (text, item), distance in best.items():
            yield text, item, distance


def _indexes(benchmark: DataFrame, edits: float) -> Iterator[Broadcast[ItemIndex]]:
    """The items' index, in as many parts as keep each below ITEMS_PER_PASS items or near it."""
    items = benchmark.select(F.col("item_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    passes = max(1, -(-items.count() // ITEMS_PER_PASS))
    for i in range(passes):
        rows = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == i).toArrow()
        texts = rows["text"].combine_chunks() if len(rows) else pa.array([], pa.string())
        yield benchmark.sparkSession.sparkContext.broadcast(ItemIndex(rows["item_id"].to_pylist(), texts, edits))


def _matches(docs: DataFrame, index: Broadcast[ItemIndex]) -> DataFrame:
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in portions(batch, size=2 << 20):
                held = index.value
                ids = part.column("doc_id").to_pylist()
                out = [(ids[text], held.ids[item], distance, len(held.lists[item])) for text, item, distance in held.matches(part.column("text"))]
                columns = zip(*out, strict=True) if out else [()] * 4
                yield pa.record_batch([pa.array(c, pa.int64()) for c in columns], ["doc_id", "item_id", "edits", "item_words"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(work, "doc_id long, item_id long, edits long, item_words long")


def contaminations(docs: DataFrame, benchmark: DataFrame, edits: float = 0.15) -> DataFrame:
    """Which documents contain which benchmark items.

    An item is found where its words, with A-Z lower-cased, occur in a row with
    at most ``edits`` times their number of words inserted, dropped or
    replaced.  Unchanged items are practically always found, and so are at
    least 95 of 100 with all the edits allowed, whatever their length.

    Only items travel to the workers, at most ITEMS_PER_PASS at once.  Empty
    items and texts match nothing.  Rows with repeated ids are searched one by
    one, and those without an id give rows without one.

    Returns doc_id, item_id, edits and item_words for each match.
    """
    return reduce(DataFrame.unionByName, (_matches(docs, index) for index in _indexes(benchmark, edits)))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, edits: float = 0.15) -> DataFrame:
    """``docs`` without the rows that contain an item of ``benchmark``, in all their columns."""

    def clean(texts: pa.Array, index: Broadcast[ItemIndex]) -> np.ndarray:
        keep = np.ones(len(texts), bool)
        keep[[text for text, _, _ in index.value.matches(texts)]] = False
        return keep

    for index in _indexes(benchmark, edits):
        docs = keep_rows(docs, partial(clean, index=index))
    return docs


def contaminated_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Items of ``benchmark`` found in ``documents``."""
    return contaminations(read(spark, base_dir, "documents"), read(spark, base_dir, "benchmark"))
