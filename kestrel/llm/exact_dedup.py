"""Exact deduplication of texts by content hash, confirmed byte by byte."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.tables import keep_ids, read, written


def without_white_space(text: Column) -> Column:
    """Delete space and ``\\x09-\\x0D``; NULL becomes empty."""
    out = F.coalesce(text, F.lit(""))
    for char in " \t\n\x0b\x0c\r":
        out = F.replace(out, F.lit(char), F.lit(""))
    return out


def exact_groups(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per input row: the row that stays of its group of equal texts.

    Texts are equal when they are identical after white space is deleted.
    Rows are grouped by 128 bits of their content hash with map-side
    aggregation, so a group of any size crosses the network as one row per
    task.  The smallest and the largest text of each group show whether all
    its bytes agree; a group where they differ is split by its texts.

    Of each group the row with the longest original text stays, then the one
    with the smallest id.  A NULL text is empty, and empty texts form a group.
    Rows that share an id are one document and stay or go together; a NULL id
    comes after all others.  Other columns are ignored; an empty table gives
    an empty result.

    Returns doc_id, keep_id, group_size, kept, text_sha256.
    """
    rows = docs.select(
        F.col(id_column).alias("doc_id"),
        F.char_length(F.coalesce(F.col(text_column), F.lit(""))).alias("length"),
        without_white_space(F.col(text_column)).alias("content"),
    ).withColumn("text_sha256", F.sha2("content", 256))
    rows = rows.withColumn("key", F.unhex(F.substring("text_sha256", 1, 32)))

    best = F.min(F.struct(-F.col("length"), F.col("doc_id").isNull(), F.col("doc_id"))).getField("doc_id")
    groups = written(
        rows.groupBy("key")
        .agg(
            best.alias("keep_id"),
            F.count("*").alias("group_size"),
            F.min("content").alias("low"),
            F.max("content").alias("high"),
        )
        .select("key", "keep_id", "group_size", (F.col("low") == F.col("high")).alias("same")),
        "exact_dedup",
    )
    result = ("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")
    equal = rows.drop("content").join(groups.filter("same"), "key").select(*result)
    collided = groups.filter("not same").select("key")
    if collided.isEmpty():
        return equal
    mixed = rows.join(collided, "key", "left_semi")
    texts = mixed.groupBy("key", "content").agg(best.alias("keep_id"), F.count("*").alias("group_size"))
    return equal.unionByName(mixed.join(texts, ["key", "content"]).select(*result))


def drop_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each group of equal texts, in all its columns.

    A row that is repeated with the same id and text stays once.
    """
    kept = keep_ids(docs, exact_groups(docs).filter("kept"))
    repeated = written(docs.groupBy("doc_id").agg(F.count("*").alias("rows")).filter("rows > 1"), "exact_dedup")
    if repeated.isEmpty():
        return kept
    again = keep_ids(kept, repeated).dropDuplicates(["doc_id", "text"])
    others = repeated.select(F.col("doc_id").alias("repeated_id"))
    once = kept.join(others, kept["doc_id"].eqNullSafe(others["repeated_id"]), "left_anti")
    return once.unionByName(again)


def exact_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which of the equal texts in ``documents`` stays, for every document."""
    return exact_groups(read(spark, base_dir, "documents"))
