"""Removal of lines that repeat across documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.llm.tables import read, written

WHITE_SPACE = " \t\n\x0b\x0c\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
COMMON_SHARE = 0.001
"""Lines that make up this share of all lines or more are counted apart; there are at most 1000."""


def line_key(line: Column) -> Column:
    """The line without white space at its ends, with A-Z lower-cased."""
    key = F.btrim(line, F.lit(WHITE_SPACE))
    plain = F.octet_length(key) == F.char_length(key)
    return F.when(plain, F.lower(key)).otherwise(F.translate(key, UPPER, LOWER))


def _identified(docs: DataFrame) -> DataFrame:
    text = F.coalesce(F.col("text"), F.lit(""))
    return docs.select("doc_id", text.alias("text"), F.xxhash64(text).alias("version"))


def repeated_line_bitmaps(docs: DataFrame, min_length: int = 10) -> DataFrame:
    """Bitmaps of the lines that each document loses to documents with smaller ids.

    A line whose key has ``min_length`` code points or more and occurs in at
    least two documents stays only in the one with the smallest id, there with
    all its repeats.  Hashes of the lines are range-partitioned and sorted by
    document and position; each document's lines are compared with the first
    document of their run as it streams by.  Very common lines, of which there
    are few by their share, would make one endless run: their first documents
    come from a map-side aggregate instead.

    Returns doc_id, version (hash of the text; ids can repeat), n_dropped and
    dropped: a map from block number to a 64-bit mask of the dropped lines in
    that block of 64.  Blocks and documents that lose nothing have no entry.
    Rows without an id count as one document that comes last.
    """
    lines = (
        _identified(docs)
        .select("doc_id", "version", F.posexplode(F.split("text", "\n")).alias("line", "text"))
        .withColumn("key", line_key(F.col("text")))
        .filter(F.char_length("key") >= min_length)
        .select("doc_id", "version", "line", F.xxhash64("key").alias("hash"), F.xxhash64(F.lit(1), "key").alias("check"))
    )
    lines = written(lines, "line_dedup")
    common = lines.stat.freqItems(["hash"], COMMON_SHARE).first()[0] or []
    is_common = F.col("hash").isin(common) if common else F.lit(False)

    later = F.col("first").isNotNull() & (F.col("doc_id").isNull() | (F.col("doc_id") > F.col("first")))
    runs = Window.partitionBy("hash", "check").orderBy(F.col("doc_id").asc_nulls_last(), "line")
    streamed = (
        lines.filter(~is_common)
        .repartitionByRange(F.col("hash"))
        .withColumn("first", F.first("doc_id").over(runs))
        .filter(later)
    )
    firsts = lines.filter(is_common).groupBy("hash", "check").agg(F.min("doc_id").alias("first"))
    counted = lines.filter(is_common).join(F.broadcast(firsts), ["hash", "check"]).filter(later)
    blocks = (
        streamed.unionByName(counted)
        .groupBy("doc_id", "version", F.shiftright("line", 6).alias("block"))
        .agg(F.bit_or(F.expr("shiftleft(1L, line & 63)")).alias("mask"))
    )
    return blocks.groupBy("doc_id", "version").agg(
        F.sum(F.bit_count("mask")).alias("n_dropped"),
        F.map_from_entries(F.collect_list(F.struct("block", "mask"))).alias("dropped"),
    )


def without_lines(lines: Column, dropped: Column) -> Column:
    """The lines whose bit is not set in the bitmap."""
    def stays(line: Column, i: Column) -> Column:
        mask = F.coalesce(F.try_element_at(dropped, F.shiftright(i, 6)), F.lit(0).cast("long"))
        return F.getbit(mask, i.bitwiseAND(F.lit(63))) == 0

    return F.when(dropped.isNull(), lines).otherwise(F.filter(lines, stays))


def deduplicate_lines(docs: DataFrame, min_length: int = 10) -> DataFrame:
    """Every row of ``docs`` with its text after the repeated lines are gone.

    Returns doc_id, text, n_lines (before), n_dropped.  A NULL or empty text is
    one empty line; other columns are ignored.
    """
    bitmaps = repeated_line_bitmaps(docs, min_length).withColumnsRenamed({"doc_id": "bitmap_id", "version": "bitmap_version"})
    rows = _identified(docs)
    lines = F.split("text", "\n")
    same = (F.col("version") == F.col("bitmap_version")) & F.col("doc_id").eqNullSafe(F.col("bitmap_id"))
    return rows.join(bitmaps, same, "left").select(
        "doc_id",
        F.array_join(without_lines(lines, F.col("dropped")), "\n").alias("text"),
        F.size(lines).cast("long").alias("n_lines"),
        F.coalesce("n_dropped", F.lit(0)).cast("long").alias("n_dropped"),
    )


def repeated_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many lines each document loses, and the digest of what it keeps."""
    return deduplicate_lines(read(spark, base_dir, "documents")).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )
