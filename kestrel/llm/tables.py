"""Reading corpus tables and keeping intermediate ones in the shared folder."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.words import portions
from kestrel.session import run_dir, table_path


def read(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, name))


def written(df: DataFrame, job: str) -> DataFrame:
    """``df`` written to a new shared folder and read back: computed once, lineage cut, safe if executors go."""
    path = run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def keep_rows(docs: DataFrame, decide: Callable[[pa.Array], np.ndarray]) -> DataFrame:
    """The rows, with all their columns, for whose texts ``decide`` says True."""
    if docs.schema["text"].dataType.typeName() != "string":
        raise TypeError("text must be a string column")

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in portions(batch, size=1 << 20):
                yield part.filter(pa.array(decide(part.column("text"))))

    return docs.mapInArrow(work, docs.schema)


def keep_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows whose doc_id is in ``ids``; NULL matches NULL."""
    wanted = ids.select(F.col("doc_id").alias("wanted_id")).distinct()
    return docs.join(wanted, docs["doc_id"].eqNullSafe(wanted["wanted_id"]), "left_semi")
