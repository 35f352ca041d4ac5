"""From raw documents to packed training sequences.

Each stage works on what the one before it kept, written as Parquet and read
again, so a stage that fails starts from its own input.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from kestrel.llm.decontamination import drop_contaminated
from kestrel.llm.exact_dedup import drop_copies
from kestrel.llm.near_dedup import Similarity, drop_near_copies
from kestrel.llm.packing import VOCABULARY, pack
from kestrel.llm.tables import read, written
from kestrel.llm.toxicity import drop_toxic, train_toxicity

NEAR = Similarity(shingle_words=5, percent=80, rows=5, bands=24)


def toxicity(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that a classifier trained on ``labels`` finds toxic."""
    model = train_toxicity(read(spark, base_dir, "documents"), read(spark, base_dir, "labels"))
    return drop_toxic(docs, model)


def exact_dedup(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one of the documents whose texts are equal but for white space."""
    return drop_copies(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return drop_near_copies(docs, NEAR)


def decontamination(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that contain an item of ``benchmark``."""
    return drop_contaminated(docs, read(spark, base_dir, "benchmark"))


def packing(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Tokenise what is left and pack it into sequences."""
    return pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))


STAGES = [
    ("toxicity", toxicity),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` below ``base_dir``; returns the packed pieces."""
    docs = read(spark, base_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, base_dir), f"corpus/{name}")
    return docs
