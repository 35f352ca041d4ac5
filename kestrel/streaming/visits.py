"""Streaming ingestion of the ad visit log.

Every micro-batch adds to a visit table only those visits that the table does
not have yet.  Repeated deliveries of a visit are copies, so they share its
view date, and only the dates that a batch touches are looked up.  A visit is
therefore never dropped for arriving late, and the query keeps no state that
grows with the stream.

Each batch writes its own partitions, named by the batch id, so a batch that
is replayed after a failure replaces what it wrote before.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kestrel.functions.columns import utc_date, utc_hour_start
from kestrel.operators.dedup import one_per_key
from kestrel.sources.tables import SCHEMAS

LATE_AFTER_SECONDS = 24 * 3600
"""Views that arrive later than this after they happened do not count in the hourly numbers."""
_TABLE_SCHEMA = f"{SCHEMAS['ad_visits']}, view_date date, batch_id long"
_STATS_SCHEMA = "ad_id bigint, window_start timestamp, views bigint, clicks bigint, late_views bigint, batch_id long"


def read_visit_stream(spark: SparkSession, source_dir: str, files_per_batch: int = 1) -> DataFrame:
    return (
        spark.readStream.schema(SCHEMAS["ad_visits"])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(source_dir)
    )


def _write_batch(df: DataFrame, batch_id: int, path: str, *partitions: str) -> None:
    """Replace the partitions of this batch; those of other batches stay."""
    if partitions:
        df = df.hint("rebalance", *partitions)  # few files for each, and several for a large one
    (
        df.withColumn("batch_id", F.lit(batch_id).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partitions, "batch_id")
        .parquet(path)
    )


def _create(spark: SparkSession, schema: str, path: str, *partitions: str) -> None:
    """Make an empty table unless there is one."""
    spark.createDataFrame([], schema).write.mode("append").partitionBy(*partitions, "batch_id").parquet(path)


def add_new_visits(batch: DataFrame, batch_id: int, table_dir: str) -> DataFrame:
    """Write the visits of a batch that the table lacks; returns them."""
    spark = batch.sparkSession
    visits = one_per_key(batch, ["visit_id"]).withColumn("view_date", utc_date("ts"))
    dates = [row[0] for row in visits.select("view_date").distinct().collect()]
    table = spark.read.schema(_TABLE_SCHEMA).parquet(table_dir)
    known = table.where(F.col("view_date").isin(dates) & (F.col("batch_id") != batch_id)).select("visit_id")
    _write_batch(visits.join(known, "visit_id", "left_anti"), batch_id, table_dir, "view_date")
    table = spark.read.schema(_TABLE_SCHEMA).parquet(table_dir)
    return table.where(F.col("view_date").isin(dates) & (F.col("batch_id") == batch_id))


def start_visit_dedup(
    spark: SparkSession, source_dir: str, table_dir: str, checkpoint_dir: str, files_per_batch: int = 1, available_now: bool = True
) -> StreamingQuery:
    """Deduplicate visits by ``visit_id`` into a table partitioned by view date."""
    _create(spark, _TABLE_SCHEMA, table_dir, "view_date")
    writer = (
        read_visit_stream(spark, source_dir, files_per_batch)
        .writeStream.foreachBatch(lambda batch, batch_id: add_new_visits(batch, batch_id, table_dir) and None)
        .option("checkpointLocation", checkpoint_dir)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_visit_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The deduplicated visit table."""
    return spark.read.schema(_TABLE_SCHEMA).parquet(table_dir).drop("view_date", "batch_id")


def _is_late() -> Column:
    return (F.unix_micros("ingest_ts") - F.unix_micros("ts")) > F.lit(LATE_AFTER_SECONDS * 1_000_000)


def start_hourly_stats(
    spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str, files_per_batch: int = 1, available_now: bool = True
) -> StreamingQuery:
    """Count views and clicks per ad and UTC hour of the view, and late views apart.

    Each batch counts the visits that are new to the table it keeps, so every
    visit counts once, in whatever batch it arrives."""
    table_dir, stats_dir = f"{out_dir}/visits", f"{out_dir}/stats"
    _create(spark, _TABLE_SCHEMA, table_dir, "view_date")
    _create(spark, _STATS_SCHEMA, stats_dir)

    def count_new(batch: DataFrame, batch_id: int) -> None:
        late = F.coalesce(_is_late(), F.lit(False))
        counts = (
            add_new_visits(batch, batch_id, table_dir)
            .groupBy("ad_id", utc_hour_start("ts").alias("window_start"))
            .agg(
                F.count_if(~late).alias("views"),
                F.count_if(~late & (F.col("clicked") == 1)).alias("clicks"),
                F.count_if(late).alias("late_views"),
            )
        )
        _write_batch(counts, batch_id, stats_dir)

    writer = read_visit_stream(spark, source_dir, files_per_batch).writeStream.foreachBatch(count_new).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def _totals(spark: SparkSession, out_dir: str) -> DataFrame:
    counts = spark.read.schema(_STATS_SCHEMA).parquet(f"{out_dir}/stats")
    return counts.groupBy("ad_id", "window_start").agg(*(F.sum(c).alias(c) for c in ("views", "clicks", "late_views")))


def read_hourly_stats(spark: SparkSession, out_dir: str) -> DataFrame:
    """Views and clicks of each ad and hour over all batches so far, without late views."""
    return _totals(spark, out_dir).where("views > 0").drop("late_views")


def read_late_views(spark: SparkSession, out_dir: str) -> DataFrame:
    """How many views of each ad and hour came too late to count."""
    return _totals(spark, out_dir).where("late_views > 0").select("ad_id", "window_start", "late_views")
