"""House sales profiling jobs: descriptive statistics, correlations and the
price histogram."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kestrel.operators import profile as Pr
from kestrel.sources.tables import read_table

FEATURES = ["living_area", "bathrooms", "bedrooms", "lot_size", "age", "fireplace"]
NUMERIC = ["price", *FEATURES]


def _houses(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "house_sales")


def describe_numeric(spark: SparkSession, base_dir: str) -> DataFrame:
    """count, mean, median, mode, extremes, range, sample spread and quartiles."""
    return Pr.describe_numeric(_houses(spark, base_dir), NUMERIC)


def _describe_sql() -> str:
    parts = []
    for c in NUMERIC:
        parts.append(
            f"""SELECT '{c}' AS column_name, count({c}) AS count, avg({c}) AS mean,
  quantile_cont({c}, 0.5) AS median,
  (SELECT {c} FROM house_sales WHERE {c} IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)::DOUBLE AS mode,
  min({c})::DOUBLE AS min, max({c})::DOUBLE AS max, (max({c}) - min({c}))::DOUBLE AS range,
  var_samp({c}) AS variance, stddev_samp({c}) AS std,
  quantile_cont({c}, 0.25) AS q1, quantile_cont({c}, 0.75) AS q3 FROM house_sales"""
        )
    return "\nUNION ALL\n".join(parts)


DESCRIBE_NUMERIC_SQL = _describe_sql()


def correlation_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pearson r for every ordered pair of numeric columns, long form."""
    return Pr.correlation_long(_houses(spark, base_dir), NUMERIC)


def _corr_sql() -> str:
    parts = []
    for x in NUMERIC:
        for y in NUMERIC:
            r = f"corr({x}, {y})" if x != y else f"CASE WHEN corr({x}, {y}) IS NOT NULL THEN 1.0 END"
            parts.append(f"SELECT '{x}' AS x, '{y}' AS y, {r} AS r FROM house_sales")
    return "\nUNION ALL\n".join(parts)


CORRELATION_MATRIX_SQL = _corr_sql()


def histogram(spark: SparkSession, base_dir: str, bins: int = 10) -> DataFrame:
    """Equal-width histogram of prices with ``bins`` bins."""
    return Pr.histogram(_houses(spark, base_dir), "price", bins)


HISTOGRAM_SQL = """
WITH r AS (SELECT min(price)::DOUBLE lo, max(price)::DOUBLE hi FROM house_sales),
w AS (SELECT lo, (hi - lo) / 10.0 AS w FROM r),
b AS (
  SELECT CASE WHEN w = 0 THEN 1 ELSE least(floor((price - lo) / w)::INT + 1, 10) END AS bin, count(*) AS n
  FROM house_sales, w WHERE price IS NOT NULL GROUP BY 1
),
g AS (SELECT range::INT AS bin FROM range(1, 11))
SELECT g.bin, lo + (g.bin - 1) * w AS lo, lo + g.bin * w AS hi, coalesce(n, 0)::BIGINT AS n
FROM g CROSS JOIN w LEFT JOIN b ON g.bin = b.bin
"""
