"""Click-log analytics: hourly click profile, feature means by outcome and
word statistics of ad headlines."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.functions.columns import safe_divide, utc_hour
from kestrel.functions.text import is_palindrome, reversed_words, vowel_count, words


def click_hour_profile(visits: DataFrame) -> DataFrame:
    """Views, clicks and click rate per UTC hour; the hour with most clicks
    (ties: lowest hour) is the peak."""
    per = visits.groupBy(utc_hour("ts").alias("hour")).agg(
        F.count(F.lit(1)).alias("views"), F.count_if(F.col("clicked") == 1).alias("clicks")
    )
    peak = per.agg(F.min_by("hour", F.struct(-F.col("clicks"), F.col("hour")))).scalar()
    return per.select(
        "hour",
        F.col("views").cast("long").alias("views"),
        F.col("clicks").cast("long").alias("clicks"),
        safe_divide("clicks", "views").alias("click_rate"),
        (F.col("hour") == peak).alias("is_peak"),
    )


def feature_means_by_outcome(
    visits: DataFrame, features: Sequence[str], outcome: str = "clicked"
) -> DataFrame:
    """Row count and mean of each feature per outcome value."""
    return visits.groupBy(outcome).agg(
        F.count(F.lit(1)).alias("n"), *[F.avg(f).alias(f"mean_{f}") for f in features]
    )


def word_frequency(df: DataFrame, text: str) -> DataFrame:
    """Occurrences and length of each case-sensitive word over all rows."""
    return (
        df.select(F.explode(words(F.col(text))).alias("word"))
        .groupBy("word")
        .agg(F.count(F.lit(1)).alias("n"))
        .select("word", "n", F.length("word").cast("int").alias("length"))
    )


def text_features(df: DataFrame, text: str) -> DataFrame:
    """Vowel count, reversed word order and palindrome flag per distinct text."""
    distinct = df.select(text).where(F.col(text).isNotNull()).distinct()
    t = F.col(text)
    return distinct.select(
        text,
        vowel_count(t).alias("vowels"),
        reversed_words(t).alias("reversed_words"),
        is_palindrome(t).alias("is_palindrome"),
    )
