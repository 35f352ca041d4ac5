"""Tokenising documents and packing them into training sequences."""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from kestrel.llm.tables import read
from kestrel.llm.words import hash_words, portions, text_buffers, word_spans

WINDOW = 2048
END_OF_TEXT = 1
VOCABULARY = "word_bpe_49k.json"
PLAIN = re.compile(rb"[!-~]+")
PARTS = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-z]+|[0-9]|[^a-z0-9]+")
"""How the vocabulary cuts lower-case ASCII text into parts before merging letters."""


class WordTokens:
    """Token ids of whole texts, with each distinct word tokenised once.

    The vocabulary drops white space, lower-cases, and never joins letters
    across white space, so a text's ids are those of its words in turn.  Words
    are kept by hash; beyond ``most`` of them the memory starts afresh.
    """

    def __init__(self, path: str, most: int = 1_500_000) -> None:
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.most = most
        self._forget()

    def _forget(self) -> None:
        self.known = np.zeros(0, np.uint64)
        self.starts = np.zeros(0, np.int64)
        self.sizes = np.zeros(0, np.int32)
        self.ids = np.zeros(0, np.uint16)

    def _tokenize(self, words: list[bytes]) -> list[list[int]]:
        out: list[list[int]] = [[]] * len(words)
        others = []
        for i, word in enumerate(words):
            if PLAIN.fullmatch(word) and b"<|" not in word:
                parts = PARTS.findall(word.decode().lower())
                out[i] = [token.id for part in parts for token in self.model.tokenize(part)]
            else:
                others.append(i)
        found = self.tokenizer.encode_batch_fast([words[i].decode() for i in others], add_special_tokens=False)
        for i, encoding in zip(others, found, strict=True):
            out[i] = encoding.ids
        return out

    def _learn(self, hashes: np.ndarray, words: list[bytes]) -> None:
        if len(self.known) + len(hashes) > self.most:
            self._forget()
        ids = self._tokenize(words)
        sizes = np.fromiter(map(len, ids), np.int32, len(ids))
        starts = len(self.ids) + np.concatenate([[0], np.cumsum(sizes[:-1], dtype=np.int64)])
        at = np.searchsorted(self.known, hashes)
        self.known = np.insert(self.known, at, hashes)
        self.starts = np.insert(self.starts, at, starts)
        self.sizes = np.insert(self.sizes, at, sizes)
        self.ids = np.concatenate([self.ids, np.array([x for own in ids for x in own], np.uint16)])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, text after text, and the texts' bounds."""
        words = hash_words(texts)
        unique, first, inverse = np.unique(words.hashes, return_index=True, return_inverse=True)
        new = ~np.isin(unique, self.known, assume_unique=True)
        if new.any():
            if len(self.known) + new.sum() > self.most:
                self._forget()
                new[:] = True
            raw, bounds = text_buffers(texts)
            start, end, _ = word_spans(raw, bounds)
            data = raw.tobytes()
            self._learn(unique[new], [data[start[i] : end[i]] for i in first[new]])
        place = np.searchsorted(self.known, unique)[inverse]
        sizes = self.sizes[place].astype(np.int64)
        ends = np.cumsum(sizes)
        total = int(ends[-1]) if len(ends) else 0
        ids = self.ids[np.arange(total) + np.repeat(self.starts[place] - ends + sizes, sizes)]
        return ids, np.concatenate([[0], ends])[words.bounds]


class OpenWindows:
    """Partly filled windows by fill level, and the sum-of-squares rule that picks among them.

    Of the levels a piece fits on, the rule takes the one after which the sum
    over all levels of the squared number of windows at that level is smallest.
    Level 0 stands for a new window; full and empty ones do not count.
    """

    def __init__(self, size: int) -> None:
        self.size = size
        self.counts = np.zeros(size + 1, np.int64)
        self.windows: dict[int, list[int]] = {}

    def place(self, length: int, new: int) -> tuple[int, int]:
        """The window for a piece of ``length`` and its level; ``new`` names a window if one must be opened."""
        levels = np.arange(self.size - length + 1)
        counts = self.counts[levels]
        above = self.counts[levels + length]
        cost = np.where(levels > 0, 1 - 2 * counts, 0) + np.where(levels + length < self.size, 2 * above + 1, 0)
        cost[1:][counts[1:] == 0] = np.iinfo(np.int64).max
        level = int(len(cost) - 1 - cost[::-1].argmin())
        if level:
            window = self.windows[level].pop()
            self.counts[level] -= 1
        else:
            window = new
        if level + length < self.size:
            self.windows.setdefault(level + length, []).append(window)
            self.counts[level + length] += 1
        return window, level


Piece = tuple[int | None, int, np.ndarray, int]
"""doc_id, start in the document, ids, tokens of the document."""


class Packer:
    """Turns the documents of one partition into pieces with a sequence and an offset each."""

    def __init__(self, first_sequence: int, window: int = WINDOW) -> None:
        self.sequence = first_sequence
        self.window = window
        self.open = OpenWindows(window)
        self.waiting: dict[int, list[Piece]] = {}
        self.rows: list[tuple] = []

    def _new(self) -> int:
        self.sequence += 1
        return self.sequence - 1

    def _emit(self, sequence: int, pieces: list[Piece]) -> None:
        offset = 0
        for doc_id, start, ids, tokens in pieces:
            self.rows.append((doc_id, start, len(ids), crc32(ids.astype("<u4").tobytes()), tokens, sequence, offset))
            offset += len(ids)

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        """Whole windows of a long document go out at once; the rest joins an open window."""
        whole = len(ids) // self.window * self.window
        for start in range(0, whole, self.window):
            self._emit(self._new(), [(doc_id, start, ids[start : start + self.window], len(ids))])
        if whole < len(ids):
            window, level = self.open.place(len(ids) - whole, self.sequence)
            if not level:
                self._new()
            pieces = self.waiting.setdefault(window, [])
            pieces.append((doc_id, whole, ids[whole:].copy(), len(ids)))
            if level + len(ids) - whole == self.window:
                self._emit(window, self.waiting.pop(window))

    def finish(self) -> None:
        """Windows still open are joined end to end and cut anew; what is left over fills sequences of a power of two."""
        left = [piece for pieces in self.waiting.values() for piece in pieces]
        rest = sum(len(piece[2]) for piece in left)
        self.waiting = {}
        while rest:
            room = min(self.window, 1 << (rest.bit_length() - 1))
            rest -= room
            taken = []
            while room:
                doc_id, start, ids, tokens = left.pop(0)
                taken.append((doc_id, start, ids[:room], tokens))
                if len(ids) > room:
                    left.insert(0, (doc_id, start + room, ids[room:], tokens))
                room -= len(taken[-1][2])
            self._emit(self._new(), taken)

    def take(self) -> pa.RecordBatch:
        columns = list(zip(*self.rows, strict=True)) or [()] * len(PIECES)
        self.rows = []
        return pa.record_batch([pa.array(c, pa.int64()) for c in columns], PIECES)


PIECES = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]


def pack(docs: DataFrame, vocabulary: str, window: int = WINDOW) -> DataFrame:
    """Pack the tokens of all documents into sequences of at most ``window`` tokens.

    Each document is its token ids and an end mark.  Every partition packs its
    documents as they stream by, so no data is shuffled; it keeps only its
    partly filled windows in memory.  Windows that are open at its end are
    joined and cut, so no sequence needs padding: each is full or has a power
    of two of tokens.  A partition that runs again gives the same sequences.

    ``vocabulary`` is a tokenizer file that the workers can read.  A NULL or
    empty text is an end mark alone; rows without an id or with repeated ids
    are packed one by one.  Other columns are ignored.

    Returns one row per piece: doc_id, start, length, ids_crc32, doc_tokens,
    sequence_id and offset.
    """
    tokens: list[WordTokens] = []

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = Packer(TaskContext.get().partitionId() << 40, window)
        if not tokens:
            tokens.append(_tokens(vocabulary))
        for batch in batches:
            for part in portions(batch, size=4 << 20):
                ids, bounds = tokens[0].encode(part.column("text"))
                for i, doc_id in enumerate(part.column("doc_id").to_pylist()):
                    packer.add(doc_id, np.append(ids[bounds[i] : bounds[i + 1]], np.uint16(END_OF_TEXT)))
                yield packer.take()
        packer.finish()
        yield packer.take()

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(work, ", ".join(f"{name} long" for name in PIECES))


_loaded: dict[str, WordTokens] = {}


def _tokens(path: str) -> WordTokens:
    """One tokenizer per worker process, so that later tasks know the words of earlier ones."""
    if path not in _loaded:
        _loaded[path] = WordTokens(path)
    return _loaded[path]


def packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """All ``documents`` packed, with the vocabulary from the folder TOKENIZER_DIR names."""
    return pack(read(spark, base_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
