"""Vectorised hashing of the words of a batch of texts.

A word is a maximal run of characters other than space and ``\\x09-\\x0D``, with
A-Z lower-cased.  Words are hashed without creating Python strings: the bytes,
weighted by powers of an odd base, are summed along the UTF-8 buffer, so the
hash of any span is a difference of two prefix sums times the inverse power at
its start.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SPACES = b"\x20\x09\x0a\x0b\x0c\x0d"
SECTION = 1 << 15
"""Bytes hashed at once; longer texts are cut at white space, between words."""

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit integers whose output bits all depend on all input bits."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


_IS_SPACE = bytes(int(i in SPACES) for i in range(256))
_LOWER = bytes(range(256)).lower()
_tables: dict[str, np.ndarray] = {}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_tables.get("up", ())) < n:
        _tables["up"], _tables["down"] = _powers(_BASE, n), _powers(_INVERSE, n)
    return _tables["up"], _tables["down"]


@dataclass
class Words:
    """Hashes of all words of a batch, text after text; text i owns [bounds[i], bounds[i+1])."""

    hashes: np.ndarray
    bounds: np.ndarray
    prefixes: list[np.ndarray]

    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)


def text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes and offsets of a string column; NULL counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = texts.fill_null("")
    texts = texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8) if len(texts) else np.zeros(1, np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[bounds[0] : bounds[-1]], bounds - bounds[0]


def word_spans(raw: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Byte starts and ends of all words, and the index of each text's first word."""
    space = np.frombuffer(raw.tobytes().translate(_IS_SPACE), bool)
    edge = np.zeros(len(raw) + 1, bool)
    edge[bounds] = True
    inside = ~space
    starts = inside.copy()
    starts[1:] &= space[:-1] | edge[1:-1]
    ends = inside.copy()
    ends[:-1] &= space[1:] | edge[1:-1]
    first, last = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    return first, last, np.searchsorted(first, bounds)


def hash_words(texts: pa.Array, prefixes: tuple[int, ...] = ()) -> Words:
    """Hash every word of every text; for each length in prefixes, also the word's first bytes."""
    raw, bounds = text_buffers(texts)
    first, last, word_bounds = word_spans(raw, bounds)
    lower = np.frombuffer(raw.tobytes().translate(_LOWER), np.uint8)
    hashes = np.empty(len(first), np.uint64)
    starts = [np.empty(len(first), np.uint64) for _ in prefixes]
    at = word = 0
    while word < len(first):
        upto = max(word + 1, int(np.searchsorted(last, at + SECTION, side="right")))
        end = int(last[upto - 1])
        up, down = _power_tables(end - at + 1)
        sums = np.zeros(end - at + 1, np.uint64)
        np.cumsum(np.multiply(lower[at:end], up[: end - at], dtype=np.uint64), out=sums[1:])
        s, e = first[word:upto] - at, last[word:upto] - at
        hashes[word:upto] = mix((sums[e] - sums[s]) * down[s])
        for out, length in zip(starts, prefixes, strict=True):
            out[word:upto] = mix((sums[np.minimum(s + length, e)] - sums[s]) * down[s] + np.uint64(length))
        at, word = end, upto
    return Words(hashes, word_bounds, starts)


def portions(batch: pa.RecordBatch, column: str = "text", size: int = 8 << 20):
    """Slices of a batch with about ``size`` bytes of text each, so that a worker's arrays stay small.

    After the last one, memory that Arrow holds in reserve goes back to the
    system: workers live on through many jobs and share their machine.
    """
    _, bounds = text_buffers(batch.column(column))
    at = 0
    while at < batch.num_rows:
        end = max(at + 1, int(np.searchsorted(bounds, bounds[at] + size, side="right")) - 1)
        yield batch.slice(at, end - at)
        at = end
    pa.default_memory_pool().release_unused()
