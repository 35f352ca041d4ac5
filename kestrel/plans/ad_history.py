"""The track record of ads as it was known at the time of each visit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.operators.asof import as_of_join
from kestrel.operators.dedup import unique_visits
from kestrel.session import run_dir
from kestrel.sources.sinks import write_table
from kestrel.sources.tables import read_table

VISIT_AD_HISTORY_SQL = """
WITH visits AS (SELECT DISTINCT visit_id, ad_id, ts, clicked FROM ad_visits),
known AS (
    SELECT visit_id, report_date, arg_max(s.impressions, loaded_at) AS impressions, arg_max(s.clicks, loaded_at) AS clicks,
           arg_max(coalesce(s.cost, 0), loaded_at) AS cost
    FROM visits v JOIN ad_spend s ON s.ad_id = v.ad_id AND s.loaded_at <= v.ts
    GROUP BY visit_id, report_date
),
totals AS (
    SELECT visit_id, count(*) AS known_days, sum(impressions) AS impressions, sum(clicks) AS clicks, sum(cost) AS cost
    FROM known GROUP BY visit_id
)
SELECT v.visit_id, v.clicked, coalesce(known_days, 0)::BIGINT AS known_days, coalesce(impressions, 0)::BIGINT AS impressions,
       coalesce(t.clicks, 0)::BIGINT AS clicks, coalesce(cost, 0)::BIGINT AS cost, t.clicks / nullif(impressions, 0)::DOUBLE AS ctr
FROM visits v LEFT JOIN totals t USING (visit_id)
"""
NUMBERS = ["impressions", "clicks", "cost"]


def track_records(reports: DataFrame) -> DataFrame:
    """Totals of each ad over its report dates from every ``loaded_at`` on, where a restatement replaces what was known of its date."""
    once = reports.select("ad_id", "report_date", "loaded_at", *(F.coalesce(F.col(c).cast("long"), F.lit(0)).alias(c) for c in NUMBERS))
    once = once.dropDuplicates(["ad_id", "report_date", "loaded_at"])
    before = Window.partitionBy("ad_id", "report_date").orderBy("loaded_at")
    changes = once.select(
        "ad_id",
        "loaded_at",
        (F.row_number().over(before) == 1).cast("long").alias("known_days"),
        *((F.col(c) - F.lag(c, 1, 0).over(before)).alias(c) for c in NUMBERS),
    )
    columns = ["known_days", *NUMBERS]
    changes = changes.groupBy("ad_id", "loaded_at").agg(*(F.sum(c).alias(c) for c in columns))
    so_far = Window.partitionBy("ad_id").orderBy("loaded_at").rowsBetween(Window.unboundedPreceding, 0)
    return changes.select("ad_id", "loaded_at", *(F.sum(c).over(so_far).alias(c) for c in columns))


def with_track_record(visits: DataFrame, reports: DataFrame) -> DataFrame:
    """Each visit with the totals of its ad that had been reported by then; 0 if nothing had."""
    joined = as_of_join(visits.select("visit_id", "clicked", "ad_id", "ts"), track_records(reports).withColumnRenamed("clicks", "ad_clicks"), "ts", "loaded_at", ["ad_id"])
    totals = {name: F.coalesce(F.col(source), F.lit(0).cast("long")) for name, source in (("known_days", "known_days"), ("impressions", "impressions"), ("clicks", "ad_clicks"), ("cost", "cost"))}
    return joined.select("visit_id", "clicked", *(total.alias(name) for name, total in totals.items())).withColumn("ctr", F.try_divide(F.col("clicks").cast("double"), F.col("impressions").cast("double")))


def visit_ad_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per visit with its ad's record up to that moment, written as a table for training jobs."""
    visits = unique_visits(read_table(spark, base_dir, "ad_visits"))
    history = with_track_record(visits, read_table(spark, base_dir, "ad_spend"))
    return write_table(history, f"{run_dir(spark, 'visit_ad_history')}/visits")
