"""Keyed merge of the ad delivery feed: the latest restatement wins.

The table is kept by month of report.  A micro-batch reads the current rows of
the months it touches, merges its own into them and writes those months anew
under its batch id; for each month the newest batch counts.  The result does
not depend on the order of arrival or on batching, and a batch that is
replayed writes the same rows in the same place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kestrel.operators.dedup import latest_per_key
from kestrel.sources.tables import SCHEMAS

KEYS = ["ad_id", "report_date"]
VERSION = "loaded_at"
_SCHEMA = f"{SCHEMAS['ad_spend']}, month date, batch_id long"


def _snapshot(spark: SparkSession, root: str, before: int | None = None) -> DataFrame:
    """The rows of each month from the newest batch, or from the newest before a given one."""
    table = spark.read.schema(_SCHEMA).parquet(root)
    if before is not None:
        table = table.where(F.col("batch_id") < before)
    newest = table.groupBy("month").agg(F.max("batch_id").alias("newest"))
    newest = newest.withColumnRenamed("month", "newest_month")
    return table.join(newest, F.col("month").eqNullSafe(F.col("newest_month")) & (F.col("batch_id") == F.col("newest"))).select(*table.columns)


def merge_batch(batch: DataFrame, root: str, batch_id: int) -> None:
    """Merge one batch of feed rows into the keyed table at ``root``."""
    spark = batch.sparkSession
    rows = batch.withColumn("month", F.trunc("report_date", "month"))
    months = [row[0] for row in rows.select("month").distinct().collect()]
    touched = F.col("month").isin([month for month in months if month is not None])
    if None in months:
        touched = touched | F.col("month").isNull()
    current = _snapshot(spark, root, before=batch_id).where(touched).drop("batch_id")
    (
        latest_per_key(current.unionByName(rows), KEYS, VERSION)
        .hint("rebalance", "month")
        .withColumn("batch_id", F.lit(batch_id).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("month", "batch_id")
        .parquet(root)
    )


def start_ad_spend_merge(
    spark: SparkSession, source_dir: str, root: str, checkpoint_dir: str, files_per_batch: int = 1, available_now: bool = True
) -> StreamingQuery:
    spark.createDataFrame([], _SCHEMA).write.mode("append").partitionBy("month", "batch_id").parquet(root)
    stream = spark.readStream.schema(SCHEMAS["ad_spend"]).option("maxFilesPerTrigger", files_per_batch).parquet(source_dir)
    w = stream.writeStream.foreachBatch(lambda b, i: merge_batch(b, root, i)).option("checkpointLocation", checkpoint_dir)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="30 seconds")
    return w.start()


def current_table(spark: SparkSession, root: str) -> DataFrame:
    """One row per (ad_id, report_date) carrying the greatest loaded_at."""
    return _snapshot(spark, root).select("ad_id", "report_date", "campaign", "impressions", "clicks", "cost", "loaded_at")
