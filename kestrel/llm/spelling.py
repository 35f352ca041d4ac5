"""Grouping spelling variants of the words of a corpus.

Two words are near if one inserted, deleted or replaced letter turns one into
the other.  As multisets of letters such words differ in at most two places, so
near words are found by an exact similarity join on those multisets: the places
are dealt to a few parts, and whichever two parts hold the differences, all
other parts agree.  Every word therefore has one signature for each two parts
left out, near words share at least one of them, and an equi-join on the
signatures finds all candidates.  The words themselves are compared last.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kestrel.llm.tables import written

LETTERS = "[A-Za-zÀ-ÿ]+"
PARTS = 4
"""Parts of the places of a multiset; each two of them left out give a signature."""
LARGE = 200
"""Words of one signature beyond which only those that begin or end alike are compared."""


def lower_ascii(word: Column) -> Column:
    """``word`` with only A-Z lower-cased."""
    ascii_only = F.octet_length(word) == F.char_length(word)
    return F.when(ascii_only, F.lower(word)).otherwise(F.translate(word, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"))


def text_words(docs: DataFrame) -> DataFrame:
    """Every run of Latin letters of every whole text, as doc_id, word; A-Z are lower-cased and a NULL text has none."""
    runs = docs.select("doc_id", F.explode(F.regexp_extract_all("text", F.lit(LETTERS), F.lit(0))).alias("run"))
    return runs.select("doc_id", lower_ascii(F.col("run")).alias("word"))


def with_signatures(words: DataFrame) -> DataFrame:
    """``words`` once per signature; ``bits`` has a bit for each place of the multiset, hashed to 64.

    The places of a word are its letters, with a number for repeated ones.
    """
    none = F.lit(0).cast("long")
    join = lambda total, place: total.bitwiseXOR(place)
    place_bit = lambda place: F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(F.shiftright(place, 8), F.lit(64)).cast("int"))
    rows = words.withColumn("letters", F.array_sort(F.split("word", "")))
    rows = rows.withColumn("places", F.transform("letters", lambda letter, i: F.xxhash64(letter, i - F.array_position("letters", letter))))
    part = lambda i: F.aggregate(F.filter("places", lambda place: F.pmod(place, F.lit(PARTS)) == i), none, join)
    bits = F.aggregate(F.transform("places", place_bit), none, join)
    rows = rows.select(*words.columns, bits.alias("bits"), F.array(*map(part, range(PARTS))).alias("parts"))
    signatures = [F.xxhash64(F.lit(PARTS * a + b), *(F.col("parts")[i] for i in range(PARTS) if i not in (a, b))) for a, b in combinations(range(PARTS), 2)]
    return rows.select(*words.columns, "bits", F.explode(F.array(*signatures)).alias("signature"))


def _halves(word: Column) -> Column:
    """Keys of which near words share one: the shorter word's first half, or the rest of it, is at the same end of both."""
    length = F.char_length(word)
    keys = []
    for shorter in (length, length - 1):
        half = F.floor(shorter / 2).cast("int")
        keys += [F.struct(shorter.alias("length"), F.lit(True).alias("first"), F.substring(word, F.lit(1), half).alias("letters"))]
        keys += [F.struct(shorter.alias("length"), F.lit(False).alias("first"), F.substring(word, length - (shorter - half) + 1, shorter - half).alias("letters"))]
    return F.array(*keys)


def near_words(words: DataFrame) -> DataFrame:
    """All pairs of near words among the distinct ``word`` of a table, in both orders, as word, near.

    A signature with many words, as short words of the same few letters have,
    is split by the words' halves: one edit leaves one half of a word whole.
    """
    signed = with_signatures(words.select("word"))
    signed = written(signed.withColumn("sharing", F.count("*").over(Window.partitionBy("signature"))).filter("sharing > 1"), "spelling")
    few, many = signed.filter(F.col("sharing") <= LARGE), signed.filter(F.col("sharing") > LARGE)
    many = many.withColumn("half", F.explode(_halves(F.col("word"))))
    pairs = []
    for rows, keys in ((few, ["signature"]), (many, ["signature", "half"])):
        left = rows.select(*keys, "word", "bits")
        right = rows.select(*keys, F.col("word").alias("near"), F.col("bits").alias("near_bits"))
        alike = F.bit_count(F.col("bits").bitwiseXOR(F.col("near_bits"))) <= 2
        pairs.append(left.join(right, keys).filter(alike & (F.col("word") < F.col("near")) & (F.levenshtein("word", "near", 1) == 1)).select("word", "near"))
    once = written(pairs[0].unionByName(pairs[1]).distinct(), "spelling")
    return once.unionByName(once.select(F.col("near").alias("word"), F.col("word").alias("near")))


def _roots(forms: DataFrame) -> DataFrame:
    """The end of each word's chain of forms, as word, root; the steps double until every chain has ended."""
    roots = forms.select("word", F.col("form").alias("root"))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = written(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "spelling")
        roots = moved.select("word", "root")
        if moved.filter("moved").isEmpty():
            return roots


def group_spellings(occurrences: DataFrame, shortest: int = 6, least: int = 5, ratio: int = 5) -> DataFrame:
    """Find for each word of a corpus the much more frequent word that it is probably a misspelling of.

    ``occurrences`` has a row for each occurrence of a ``word``, as from
    ``text_words``; NULL words and other columns are ignored.  Words with fewer
    than ``shortest`` letters or ``least`` occurrences are left out.  A word's
    form is its most frequent near word, the smallest of equally frequent ones,
    if it occurs at least ``ratio`` times as often; ``ratio`` must be 2 or more.
    An empty table gives an empty result.

    Returns word, form, root (the last of the forms of forms, or the word
    itself), n, n_near (how many near words there are) and form_n.
    """
    if ratio < 2:
        raise ValueError("ratio must be at least 2")
    counted = occurrences.filter(F.char_length("word") >= shortest).groupBy("word").agg(F.count("*").alias("n"))
    words = written(counted.filter(F.col("n") >= least), "spelling")
    sizes = words.select(F.col("word").alias("near"), F.col("n").alias("near_n"))
    best = F.min(F.struct(-F.col("near_n"), "near"))
    nearest = near_words(words).join(sizes, "near").groupBy("word").agg(F.count("*").alias("n_near"), best["near"].alias("near"), F.max("near_n").alias("near_n"))
    chosen = F.col("near_n") >= ratio * F.col("n")
    found = words.join(nearest, "word", "left").select(
        "word", F.when(chosen, F.col("near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(chosen, F.col("near_n")).alias("form_n")
    )
    found = written(found, "spelling")
    roots = _roots(found.filter("form IS NOT NULL"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
