"""Insurance claims jobs: copies, global aggregates, loss bands and
interquartile fences."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.functions.columns import bucketize as band_col
from kestrel.operators import clean as K
from kestrel.operators import profile as Pr
from kestrel.sources.tables import read_table


def _claims(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "claims")


def duplicate_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows that repeat exactly, with the number of surplus copies."""
    return Pr.duplicate_profile(_claims(spark, base_dir))


DUPLICATE_PROFILE_SQL = """
SELECT casenum, attorney, clmsex, clminsur, seatbelt, clmage, loss, count(*) - 1 AS copies
FROM claims GROUP BY ALL HAVING count(*) > 1
"""


def aggregate_expression(spark: SparkSession, base_dir: str) -> DataFrame:
    """Largest loss, mean loss and their gap in one aggregate."""
    return _claims(spark, base_dir).agg(
        F.max("loss").alias("max_loss"),
        F.avg("loss").alias("avg_loss"),
        (F.max("loss") - F.avg("loss")).alias("gap"),
    )


AGGREGATE_EXPRESSION_SQL = """
SELECT max(loss) AS max_loss, avg(loss) AS avg_loss, max(loss) - avg(loss) AS gap FROM claims
"""


def bucketize(spark: SparkSession, base_dir: str, low: float = 5.0, high: float = 10.0) -> DataFrame:
    """Rows per loss band: low up to ``low``, medium below ``high``, else high."""
    band = band_col("loss", [low, high], ["low", "medium", "high"], right_closed=[True, False])
    return (
        _claims(spark, base_dir)
        .groupBy(band.alias("band"))
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("band").isNotNull())
    )


BUCKETIZE_SQL = """
SELECT CASE WHEN loss <= 5 THEN 'low' WHEN loss < 10 THEN 'medium' ELSE 'high' END AS band, count(*) AS n
FROM claims WHERE loss IS NOT NULL GROUP BY 1
"""


def iqr_outliers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Claims whose loss lies strictly outside the interquartile fences."""
    c = _claims(spark, base_dir)
    return K.iqr_outliers(c, "loss", ["casenum", "loss"])


IQR_OUTLIERS_SQL = """
WITH q AS (SELECT quantile_cont(loss, 0.25) q1, quantile_cont(loss, 0.75) q3 FROM claims),
f AS (SELECT q1 - 1.5 * (q3 - q1) lo, q3 + 1.5 * (q3 - q1) hi FROM q)
SELECT casenum, loss, CASE WHEN loss < lo THEN 'low' ELSE 'high' END AS side
FROM claims, f WHERE loss < lo OR loss > hi
"""


def iqr_cap(spark: SparkSession, base_dir: str) -> DataFrame:
    """Claim age and loss clamped to their interquartile fences."""
    c = _claims(spark, base_dir)
    fences = K.fences_dict(K.iqr_fences(c, ["clmage", "loss"]))
    return K.cap(c, fences)


IQR_CAP_SQL = """
WITH q AS (SELECT quantile_cont(clmage, 0.25) a1, quantile_cont(clmage, 0.75) a3,
                  quantile_cont(loss, 0.25) l1, quantile_cont(loss, 0.75) l3 FROM claims),
f AS (SELECT a1 - 1.5 * (a3 - a1) alo, a3 + 1.5 * (a3 - a1) ahi, l1 - 1.5 * (l3 - l1) llo,
             l3 + 1.5 * (l3 - l1) lhi FROM q)
SELECT casenum, attorney, clmsex, clminsur, seatbelt,
  CASE WHEN clmage IS NOT NULL THEN least(greatest(clmage::DOUBLE, alo), ahi) END AS clmage,
  CASE WHEN loss IS NOT NULL THEN least(greatest(loss, llo), lhi) END AS loss
FROM claims, f
"""
