"""Table sinks: write a result as Parquet and continue from what was written.

Continuing from the written table cuts the lineage, so a lost executor
recomputes from the table instead of from the raw input.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def write_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = (), mode: str = "overwrite"
) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and return the table read back
    with the same schema and column order."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)
