"""An interpolated modified Kneser-Ney model of word triples, counted in Spark.

Counts travel as packed arrays, sorted by key and cut into ranges of the key
space, so a task sends one row per range instead of one per word.  Each range
becomes a sorted array in the shared folder.  Workers map those arrays into
memory and look up whole batches of words at once.

Disk is what such a model needs most.  Keys are therefore sent as compressed
steps from one to the next, and stored by their low halves where enough of them
share the high half.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.arrays import map_array, save_array
from kestrel.llm.tables import read, written
from kestrel.llm.words import hash_words, portions
from kestrel.session import run_dir

END = np.uint64(0xE5D0F7E87)
"""Stands for the end of a text, which is counted and predicted like a word."""
DOCS_PER_RANGE = 8_000
"""Documents for each range of the key space; sets how much one task merges."""
UNKNOWN = -1


LOW = np.uint64(32)
"""Bits of a key's low half."""


def _even(ranges: int, bits: int = 64) -> np.ndarray:
    """Where the second and later of so many equal ranges of a key space begin."""
    return np.array([(i << bits) // ranges for i in range(1, ranges)], np.uint64)


def _packed(values: np.ndarray) -> bytes:
    """Whole numbers from 0, compressed byte by byte: all lowest bytes first, the mostly empty highest last."""
    return zstandard.compress(np.ascontiguousarray(values.astype("<u8").view(np.uint8).reshape(-1, 8).T), 1)


def _unpacked(data: pa.BinaryScalar) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(data.as_buffer()), np.uint8).reshape(8, -1)
    return np.ascontiguousarray(planes.T).view("<u8").ravel()


def _packed_keys(keys: np.ndarray) -> bytes:
    """Sorted keys as steps from one to the next."""
    return _packed(np.diff(keys.astype(np.uint64), prepend=np.uint64(0)))


def _unpacked_keys(data: pa.BinaryScalar) -> np.ndarray:
    return np.cumsum(_unpacked(data), dtype=np.uint64)


PACKED = "part int, keys binary, counts binary"


def _sum_by_key(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    if not len(keys):
        return keys, counts
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    new = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    return keys[new], np.add.reduceat(counts[order], new)


def _merged(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """All keys of a range with their total counts."""
    keys = np.concatenate([_unpacked_keys(x) for x in table["keys"]])
    return _sum_by_key(keys, np.concatenate([_unpacked(x) for x in table["counts"]]).astype(np.int64))


def _save_keys(folder: str, name: str, keys: np.ndarray) -> None:
    """Write sorted keys; by their low halves, with an index of the high ones, if that index is small beside them."""
    high = (keys >> LOW).astype(np.int64)
    if not len(keys) or int(high[-1] - high[0]) * 16 > len(keys):
        save_array(folder, name, keys)
        return
    starts = np.searchsorted(high, np.arange(high[0], high[-1] + 2))
    save_array(folder, f"{name}.index", np.concatenate([high[:1], starts]))
    save_array(folder, name, keys.astype(np.uint32))


def _load_keys(folder: str, name: str) -> np.ndarray:
    """The keys as they were saved."""
    held = map_array(folder, name)
    if held.dtype == np.uint64:
        return held
    index = map_array(folder, f"{name}.index")
    high = index[0] + np.repeat(np.arange(len(index) - 2), np.diff(index[1:]))
    return (high.astype(np.uint64) << LOW) | held


def _search(folder: str, name: str, keys: np.ndarray) -> np.ndarray:
    """Place of each of the keys among the saved ones, or UNKNOWN."""
    held = map_array(folder, name)
    if held.dtype == np.uint64:
        place = np.minimum(np.searchsorted(held, keys), len(held) - 1)
        return np.where(held[place] == keys, place, UNKNOWN)
    index = map_array(folder, f"{name}.index")
    high, low = (keys >> LOW).astype(np.int64) - index[0], keys.astype(np.uint32)
    inside = (high >= 0) & (high < len(index) - 2)
    high = np.where(inside, high, 0)
    start, stop = index[1 + high], index[2 + high]
    end = stop
    for _ in range(int((stop - start).max(initial=0)).bit_length()):
        middle = (start + end) >> 1
        less = (start < end) & (held[np.minimum(middle, len(held) - 1)] < low)
        start, end = np.where(less, middle + 1, start), np.where(less, end, middle)
    found = inside & (start < stop) & (held[np.minimum(start, len(held) - 1)] == low)
    return np.where(found, start, UNKNOWN)


def _with_ends(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes with an END after each text, and the texts' bounds."""
    words = hash_words(texts)
    return np.insert(words.hashes, words.bounds[1:], END), words.bounds + np.arange(len(words.bounds))


@dataclass
class Lookup:
    """Sorted arrays, one per range of the key space, searched for many keys at once."""

    folder: str
    name: str
    sizes: np.ndarray
    limits: np.ndarray

    def starts(self) -> np.ndarray:
        """The place where each range begins, and the end."""
        return np.concatenate([[0], np.cumsum(self.sizes)])

    def with_mark(self) -> Lookup:
        """The same with one more place at the end, for the start of a text."""
        return replace(self, sizes=self.sizes + (np.arange(len(self.sizes)) == len(self.sizes) - 1))

    def cut(self, keys: np.ndarray) -> np.ndarray:
        """Where each range of the key space begins in sorted keys, and the end."""
        return np.concatenate([[0], np.searchsorted(keys, self.limits), [len(keys)]])

    def find(self, keys: np.ndarray, cuts: np.ndarray) -> np.ndarray:
        """Place in the whole array, or UNKNOWN, of each of the keys, which are cut by range."""
        out = np.full(len(keys), UNKNOWN, np.int64)
        starts = self.starts()
        for part in np.flatnonzero((np.diff(cuts) > 0) & (self.sizes > 0)):
            own = slice(cuts[part], cuts[part + 1])
            place = _search(self.folder, f"{self.name}-{part}", keys[own])
            out[own] = np.where(place == UNKNOWN, UNKNOWN, place + starts[part])
        return out

    def values(self, name: str, places: np.ndarray, column: int | None = None) -> np.ndarray:
        """Values beside the keys at sorted places, or one column of rows saved there; 0 for UNKNOWN ones."""
        out = np.zeros(len(places), np.float64)
        starts = self.starts()
        cuts = np.searchsorted(places, starts)
        for part in np.flatnonzero(np.diff(cuts)):
            own = slice(cuts[part], cuts[part + 1])
            held = map_array(self.folder, f"{name}-{part}")[places[own] - starts[part]]
            out[own] = held if column is None else map_array(self.folder, f"{name}.rows-{part}")[held, column]
        return out


def _save_rows(folder: str, name: str, part: int, *columns: np.ndarray) -> None:
    """Write rows of values as a table of the different ones and a small number for each row."""
    code = np.zeros(len(columns[0]), np.int64)
    for column in columns:
        distinct, own = np.unique(column, return_inverse=True)
        _, code = np.unique(code * len(distinct) + own, return_inverse=True)
    _, first, code = np.unique(code, return_index=True, return_inverse=True)
    save_array(folder, f"{name}.rows-{part}", np.stack([column[first] for column in columns], axis=1).astype(np.float64))
    save_array(folder, f"{name}-{part}", code.astype(np.min_scalar_type(len(first))))


def discounts(counts_of_counts: np.ndarray) -> np.ndarray:
    """The modified Kneser-Ney discounts for counts of 0, 1, 2, and 3 or more, from how many counts are 1 to 4."""
    n1, n2, n3, n4 = (float(n) for n in counts_of_counts[:4])
    if min(n1, n2, n3, n4) <= 0:
        return np.array([0, 0.5, 1.0, 1.5])
    y = n1 / (n1 + 2 * n2)
    return np.clip([0, 1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3], 0, [0, 1, 2, 3])


@dataclass
class KneserNey:
    """Where the counted arrays lie, and the few totals that scoring needs besides."""

    words: Lookup
    pairs: Lookup
    triples: Lookup
    tokens: int
    triple_discounts: np.ndarray = field(default_factory=lambda: discounts(np.zeros(4)))
    pair_discounts: np.ndarray = field(default_factory=lambda: discounts(np.zeros(4)))
    word_discounts: np.ndarray = field(default_factory=lambda: discounts(np.zeros(4)))
    spread: float = 1.0
    """Share of the lower model that is spread evenly over all words and an unknown one."""

    @property
    def vocabulary(self) -> int:
        return int(self.words.sizes.sum())

    @property
    def pair_types(self) -> int:
        return int(self.pairs.sizes.sum())

    @property
    def word_bits(self) -> int:
        """Bits for the id of a word, of the start mark after them, and of an unknown word after that."""
        return (self.vocabulary + 1).bit_length()

    def word_ids(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the distinct words, and for every word its place among the distinct ones."""
        unique, inverse = np.unique(hashes, return_inverse=True)
        return self.words.find(unique, self.words.cut(unique)), inverse

    def pair_keys(self, ids: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """A key for each word and the one before it; the first word of a text follows a start mark."""
        ids = np.where(ids == UNKNOWN, self.vocabulary + 1, ids).astype(np.uint64)
        before = np.empty_like(ids)
        before[1:] = ids[:-1]
        before[bounds[:-1]] = self.vocabulary
        return _scatter((before << np.uint64(self.word_bits)) | ids, self.word_bits)

    def pair_places(self, ids: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places of the pair that ends with each word and of the pair before it; two start marks come before a text."""
        keys, back = np.unique(self.pair_keys(ids, bounds), return_inverse=True)
        places = self.pairs.find(keys, self.pairs.cut(keys))[back]
        before = np.empty_like(places)
        before[1:] = places[:-1]
        before[bounds[:-1]] = self.pair_types
        return places, before

    def triple_keys(self, before: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Distinct triples, from the places of their first and second pairs.

        Triples lie in the range of their first pair, and their keys count from
        its start, so that keys stay small however many pairs there are.
        Returns the keys, where each range begins, and for every triple its
        place among the distinct ones.
        """
        starts, span = self.pairs.with_mark().starts(), self.pair_types + 1
        firsts, rank = np.unique(before, return_inverse=True)
        distinct, back = np.unique(rank * span + places, return_inverse=True)
        first = firsts[distinct // span]
        cuts = np.searchsorted(first, starts)
        keys = (first - np.repeat(starts[:-1], np.diff(cuts))) * span + distinct % span
        return keys.astype(np.uint64), cuts, back


ODD = 0xD6E8FEB86659FD93


def _scatter(x: np.ndarray, half: int) -> np.ndarray:
    """Spread numbers of 2 * half bits evenly over all such numbers, each to its own."""
    mask, shift = np.uint64((1 << 2 * half) - 1), np.uint64(half)
    for _ in range(2):
        x = ((x ^ (x >> shift)) * np.uint64(ODD)) & mask
    return x ^ (x >> shift)


def _gather(x: np.ndarray, half: int) -> np.ndarray:
    """The inverse of _scatter."""
    mask, shift = np.uint64((1 << 2 * half) - 1), np.uint64(half)
    for _ in range(2):
        x = ((x ^ (x >> shift)) * np.uint64(pow(ODD, -1, 1 << 64))) & mask
    return x ^ (x >> shift)


Found = tuple[np.ndarray, np.ndarray, np.ndarray]
"""Distinct keys, where each range begins among them, and for every occurrence the place of its key."""


def _count(docs: DataFrame, find: Callable[[pa.Array], Found]) -> DataFrame:
    """Packed counts of the keys that ``find`` sees in the texts, one row per range and batch."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for portion in portions(batch):
                keys, cuts, back = find(portion.column("text"))
                found.append((keys, cuts, np.bincount(back, minlength=len(keys))))
            if not found:
                continue
            rows = []
            for part in np.flatnonzero(np.sum([np.diff(cuts) for _, cuts, _ in found], axis=0)).tolist():
                own = [(keys[cuts[part] : cuts[part + 1]], counts[cuts[part] : cuts[part + 1]]) for keys, cuts, counts in found]
                keys, counts = _sum_by_key(*(np.concatenate(x) for x in zip(*own, strict=True)))
                rows.append((part, _packed_keys(keys), _packed(counts)))
            parts, keys, counts = zip(*rows, strict=True)
            yield pa.record_batch([pa.array(parts, pa.int32()), pa.array(keys, pa.binary()), pa.array(counts, pa.binary())], ["part", "keys", "counts"])

    return docs.select("text").mapInArrow(work, PACKED)


def _count_words(docs: DataFrame, folder: str, ranges: int) -> tuple[Lookup, int]:
    """Write the sorted words with their counts; returns where they are and the number of tokens."""

    def write(table: pa.Table) -> pa.Table:
        keys, counts = _merged(table)
        part = table["part"][0].as_py()
        _save_keys(folder, f"words-{part}", keys)
        save_array(folder, f"count-{part}", counts.astype(np.min_scalar_type(int(counts.max()))))
        return pa.table({"part": pa.array([part], pa.int32()), "size": [len(keys)], "total": [int(counts.sum())]})

    words = Lookup(folder, "words", np.zeros(ranges, np.int64), _even(ranges))

    def find(texts: pa.Array) -> Found:
        keys, back = np.unique(_with_ends(texts)[0], return_inverse=True)
        return keys, words.cut(keys), back

    counted = _count(docs, find)
    sizes, tokens = words.sizes.copy(), 0
    for row in counted.groupBy("part").applyInArrow(write, "part int, size long, total long").collect():
        sizes[row["part"]] = row["size"]
        tokens += row["total"]
    return replace(words, sizes=sizes), tokens


def _by_word(ids: np.ndarray, *columns: np.ndarray) -> tuple[np.ndarray, ...]:
    """Totals of the columns for each distinct id."""
    order = np.argsort(ids, kind="stable")
    ids = ids[order]
    new = np.flatnonzero(np.concatenate([[True], ids[1:] != ids[:-1]]))
    return ids[new], *(np.add.reduceat(c[order], new) for c in columns)


GATHERED = pa.schema([("part", pa.int32()), ("kind", pa.string()), ("keys", pa.binary()), ("counts", pa.binary())])


def _how_many(counts: np.ndarray) -> bytes:
    """How many of the counts are 1 to 4."""
    return np.array([(counts == n).sum() for n in (1, 2, 3, 4)], np.int64).tobytes()


def _discounts_of(gathered: DataFrame) -> np.ndarray:
    rows = gathered.filter("kind = 'totals'").select("counts").collect()
    return discounts(np.sum([np.frombuffer(row["counts"], np.int64) for row in rows], axis=0))


def train(docs: DataFrame) -> KneserNey:
    """Count words, pairs and triples of all texts and write the model's arrays to the shared folder.

    Triples are weighed by how often they occur, pairs and words by how many
    different words come before them.  No count is pruned or capped, so the
    model grows with the texts.  The driver sees only sizes and totals of the
    ranges.  Without texts every word is as unknown as any other.  There may be
    up to 2^32 - 2 different words, and any number of pairs and triples.
    """
    spark = docs.sparkSession
    folder = run_dir(spark, "language_model")
    ranges = 8 + docs.count() // DOCS_PER_RANGE
    words, tokens = _count_words(docs, folder, ranges)
    none = np.zeros(ranges, np.int64)
    model = KneserNey(words, Lookup(folder, "pairs", none, _even(ranges)), Lookup(folder, "triples", none.copy(), _even(ranges)), tokens)
    if not tokens:
        return model
    if model.word_bits > 32:
        raise ValueError("more than 2^32 - 2 different words")
    model.pairs.limits = _even(ranges, 2 * model.word_bits)
    starts = words.with_mark().starts()

    def known_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        hashes, bounds = _with_ends(texts)
        ids, inverse = model.word_ids(hashes)
        return ids[inverse], bounds

    def find_pairs(texts: pa.Array) -> Found:
        keys, back = np.unique(model.pair_keys(*known_words(texts)), return_inverse=True)
        return keys, model.pairs.cut(keys), back

    def write_pairs(table: pa.Table) -> pa.Table:
        keys, _ = _merged(table)
        part = table["part"][0].as_py()
        _save_keys(folder, f"pairs-{part}", keys)
        return pa.table({"part": pa.array([part], pa.int32()), "size": [len(keys)]})

    pairs = _count(docs, find_pairs)
    sizes = none.copy()
    for row in pairs.groupBy("part").applyInArrow(write_pairs, "part int, size long").collect():
        sizes[row["part"]] = row["size"]
    model.pairs = replace(model.pairs, sizes=sizes)
    pair_starts = model.pairs.with_mark().starts()
    span = np.uint64(model.pair_types + 1)

    def find_triples(texts: pa.Array) -> Found:
        places, before = model.pair_places(*known_words(texts))
        return model.triple_keys(before, places)

    def write_triples(table: pa.Table) -> pa.Table:
        """Write the triples that begin with a range of pairs; returns the pairs they end with, by ranges."""
        keys, counts = _merged(table)
        part = table["part"][0].as_py()
        _save_keys(folder, f"triples-{part}", keys)
        save_array(folder, f"triple_count-{part}", counts.astype(np.min_scalar_type(int(counts.max()))))
        ends = np.sort((keys % span).astype(np.int64))
        cuts = np.searchsorted(ends, pair_starts)
        full = sorted({part, *np.flatnonzero(np.diff(cuts)).tolist()})
        rows = [(i, "pairs", _packed_keys(ends[cuts[i] : cuts[i + 1]] - pair_starts[i]), b"") for i in full]
        rows.append((part, "totals", np.array([len(keys)], np.int64).tobytes(), _how_many(counts)))
        return pa.table([pa.array(column, kind) for column, kind in zip(zip(*rows, strict=True), GATHERED.types, strict=True)], schema=GATHERED)

    columns = "part int, kind string, keys binary, counts binary"
    endings = written(_count(docs, find_triples).groupBy("part").applyInArrow(write_triples, columns), "language_model")
    for row in endings.filter("kind = 'totals'").select("part", "keys").collect():
        model.triples.sizes[row["part"]] = np.frombuffer(row["keys"], np.int64)[0]
    model.triple_discounts = _discounts_of(endings)

    def describe_pairs(table: pa.Table) -> pa.Table:
        """Write for a range of pairs how many words they follow and how much of their triples' weight is free.

        Returns what words gather from the range, packed by ranges of word ids.
        """
        part = table["part"][0].as_py()
        size = int(pair_starts[part + 1] - pair_starts[part])
        counts = np.zeros(size, np.int64)
        for ends in table["keys"]:
            counts += np.bincount(_unpacked_keys(ends).astype(np.int64), minlength=size)
        total, free = np.zeros(size), np.zeros(size)
        if model.triples.sizes[part]:
            first = (_load_keys(folder, f"triples-{part}") // span).astype(np.int64)
            times = map_array(folder, f"triple_count-{part}")
            total = np.bincount(first, times, size)
            free = np.bincount(first, model.triple_discounts[np.minimum(times, 3)], size)
        _save_rows(folder, "pair", part, counts, total, (free / np.maximum(total, 1)).astype(np.float32))
        rows = [(part, "totals", b"", _how_many(counts))]
        if model.pairs.sizes[part]:
            pairs, counts = _gather(_load_keys(folder, f"pairs-{part}"), model.word_bits), counts[: model.pairs.sizes[part]]
            few = [(counts == n).astype(np.int64) for n in (1, 2)]
            ids, *context = _by_word((pairs >> np.uint64(model.word_bits)).astype(np.int64), counts, *few, np.ones_like(counts))
            after, before = _by_word((pairs & np.uint64((1 << model.word_bits) - 1)).astype(np.int64), np.ones_like(counts))
            for kind, own, values in (("context", ids, np.stack(context)), ("word", after, before[None])):
                cuts = np.searchsorted(own, starts)
                for i in np.flatnonzero(np.diff(cuts)).tolist():
                    part_of = slice(cuts[i], cuts[i + 1])
                    rows.append((i, kind, _packed_keys(own[part_of] - starts[i]), _packed(values[:, part_of].ravel())))
        return pa.table([pa.array(column, kind) for column, kind in zip(zip(*rows, strict=True), GATHERED.types, strict=True)], schema=GATHERED)

    gathered = written(endings.filter("kind = 'pairs'").groupBy("part").applyInArrow(describe_pairs, columns), "language_model")
    model.pair_discounts = _discounts_of(gathered)

    def describe(table: pa.Table) -> pa.Table:
        """Write for a range of words how much of their pairs' weight is free, and how many words they follow."""
        part = table["part"][0].as_py()
        size = int(starts[part + 1] - starts[part])
        context, before = np.zeros((4, size)), np.zeros(size, np.int64)
        for kind, keys, counts in zip(*(table[c] for c in ("kind", "keys", "counts")), strict=True):
            at, values = _unpacked_keys(keys).astype(np.int64), _unpacked(counts).astype(np.int64)
            if kind.as_py() == "context":
                context[:, at] += values.reshape(4, -1)
            else:
                before[at] += values
        total, ones, twos, types = context
        free = np.stack([ones, twos, types - ones - twos], axis=1) @ model.pair_discounts[1:]
        save_array(folder, f"total-{part}", total.astype(np.float32))
        save_array(folder, f"free-{part}", (free / np.maximum(total, 1)).astype(np.float32))
        save_array(folder, f"before-{part}", before.astype(np.min_scalar_type(int(before.max(initial=0)))))
        counted = [int((before == n).sum()) for n in (1, 2, 3, 4)] + [int((before > 4).sum())]
        return pa.table({"counted": pa.array([counted], pa.list_(pa.int64()))})

    counted = gathered.filter("kind <> 'totals'").groupBy("part").applyInArrow(describe, "counted array<long>").collect()
    by_count = np.sum([row["counted"] for row in counted], axis=0)
    model.word_discounts = discounts(by_count)
    weights = model.word_discounts[[1, 2, 3, 3, 3]]
    model.spread = float(by_count @ weights) / model.pair_types
    return model


def score(docs: DataFrame, model: KneserNey) -> DataFrame:
    """Log10 probabilities of whole texts under the model and under plain word frequencies.

    Each text is its words, with A-Z lower-cased, and an end mark.  Every input
    row gets a row; a NULL text is empty and has the end mark alone.  Other
    columns are ignored.

    Returns doc_id, n_tokens, n_known (tokens that training had), base_score,
    score and perplexity.
    """
    vocabulary = model.vocabulary
    mark, pair_contexts = model.words.with_mark(), model.pairs.with_mark()

    def discounted(counts: np.ndarray, steps: np.ndarray) -> np.ndarray:
        return counts - steps[np.minimum(counts, 3).astype(np.int64)]

    def measure(texts: pa.Array) -> tuple[np.ndarray, ...]:
        hashes, bounds = _with_ends(texts)
        ids, inverse = model.word_ids(hashes)
        known = np.flatnonzero(ids != UNKNOWN)
        seen, lower = np.zeros(len(ids)), np.full(len(ids), model.spread / (vocabulary + 1))
        total, free = np.zeros(len(ids)), np.ones(len(ids))
        if len(known):
            own = ids[known]
            seen[known] = model.words.values("count", own)
            lower[known] += discounted(model.words.values("before", own), model.word_discounts) / model.pair_types
            total[known], free[known] = model.words.values("total", own), model.words.values("free", own)
        base = np.log10((seen + 0.5) / (model.tokens + 0.5 * (vocabulary + 1)))
        previous = np.concatenate([[0], inverse[:-1]])
        first = bounds[:-1]
        context_total, context_free = total[previous], free[previous]
        if model.tokens:
            start = np.array([vocabulary])
            context_total[first], context_free[first] = mark.values("total", start), mark.values("free", start)
        chance = context_free * lower[inverse]
        every = ids[inverse]
        if model.tokens:
            places, before = model.pair_places(every, bounds)
            pairs, back = np.unique(places, return_inverse=True)
            counts = discounted(model.pairs.values("pair", pairs, 0), model.pair_discounts)[back]
            chance += counts / np.maximum(context_total, 1)
            contexts, back = np.unique(before, return_inverse=True)
            pair_total = pair_contexts.values("pair", contexts, 1)[back]
            chance *= np.where(before != UNKNOWN, pair_contexts.values("pair", contexts, 2)[back], 1)
            both = np.flatnonzero((places != UNKNOWN) & (before != UNKNOWN))
            keys, cuts, back = model.triple_keys(before[both], places[both])
            found = model.triples.find(keys, cuts)
            counts = discounted(model.triples.values("triple_count", found[found != UNKNOWN]), model.triple_discounts)
            own = np.zeros(len(keys))
            own[found != UNKNOWN] = counts
            chance[both] += own[back] / pair_total[both]
        sums = lambda values: np.add.reduceat(values, first)
        return np.diff(bounds), sums((seen > 0)[inverse].astype(np.int64)), sums(base[inverse]), sums(np.log10(chance))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in portions(batch):
                tokens, known, base, own = measure(part.column("text"))
                yield pa.record_batch(
                    [part.column("doc_id"), *map(pa.array, (tokens, known, base, own, 10 ** np.minimum(-own / tokens, 300)))],
                    ["doc_id", "n_tokens", "n_known", "base_score", "score", "perplexity"],
                )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        work, "doc_id long, n_tokens long, n_known long, base_score double, score double, perplexity double"
    )


def language_model_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scores of all ``documents`` by a model of four fifths of them, chosen by id."""
    docs = read(spark, base_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1, F.lit(False))
    model = train(docs.filter(~held_out))
    return score(docs, model).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score", "perplexity"
    )
