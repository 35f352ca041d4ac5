"""Retail jobs over shop invoice lines: monthly totals, best sellers, cleaning
and the customer and country reports built on the cleaned lines, sketches for
very large tables, CSV export and table profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.operators import clean as K
from kestrel.operators import profile as Pr
from kestrel.operators import retail as R
from kestrel.session import run_dir
from kestrel.sources.csv import read_csv, write_csv
from kestrel.sources.sinks import write_table
from kestrel.sources.tables import read_table, schema_of


def _lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "invoice_lines")


def _clean(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.clean_lines(_lines(spark, base_dir))


CLEAN_LINES_CTE = """
clean AS (
  SELECT DISTINCT * FROM invoice_lines
  WHERE invoice_no IS NOT NULL AND stock_code IS NOT NULL AND description IS NOT NULL
    AND quantity IS NOT NULL AND invoice_ts IS NOT NULL AND unit_price IS NOT NULL
    AND customer_id IS NOT NULL AND country IS NOT NULL
)"""


def group_aggregate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly totals per country: lines, invoices, quantity, revenue, mean
    price and the largest line value."""
    return R.monthly_country_totals(_lines(spark, base_dir))


GROUP_AGGREGATE_SQL = """
SELECT country, date_trunc('month', timezone('UTC', invoice_ts))::DATE AS month, count(*) AS lines,
  count(DISTINCT invoice_no) AS invoices, sum(quantity)::BIGINT AS quantity,
  sum(quantity * unit_price) AS revenue, avg(unit_price) AS mean_price,
  max(quantity * unit_price) AS max_line
FROM invoice_lines GROUP BY ALL
"""


def top_k_per_group(spark: SparkSession, base_dir: str) -> DataFrame:
    """The three best-selling stock codes by quantity in each country."""
    return R.top_k_per_group(_lines(spark, base_dir), "country", "stock_code", "quantity", 3)


TOP_K_PER_GROUP_SQL = """
SELECT country, rank::INT AS rank, stock_code, quantity FROM (
  SELECT country, stock_code, sum(quantity)::BIGINT AS quantity,
    row_number() OVER (PARTITION BY country ORDER BY sum(quantity) DESC, stock_code) AS rank
  FROM invoice_lines GROUP BY country, stock_code
) WHERE rank <= 3
"""


def customer_product_map(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per customer: stock code -> total quantity, and the top three codes."""
    return R.customer_product_map(_lines(spark, base_dir))


def retail_cleaning(spark: SparkSession, base_dir: str) -> DataFrame:
    """Drop lines with any NULL, then exact duplicates; write NULL counts
    before cleaning, the removed-row counts and the cleaned lines as tables,
    and return the cleaned lines."""
    out = run_dir(spark, "retail_cleaning")
    lines = _lines(spark, base_dir)
    write_table(Pr.null_profile(lines).coalesce(1), f"{out}/nulls_before")
    no_nulls = K.drop_nulls(lines)
    cleaned = write_table(K.dedupe(no_nulls), f"{out}/clean_lines")
    complete = F.lit(True)
    for c in lines.columns:
        complete = complete & F.col(c).isNotNull()
    counts = lines.agg(
        F.count(F.lit(1)).alias("raw"), F.count_if(complete).alias("without_nulls")
    ).select("raw", "without_nulls", cleaned.agg(F.count(F.lit(1))).scalar().alias("clean"))
    counts.select(
        (F.col("raw") - F.col("without_nulls")).alias("removed_for_nulls"),
        (F.col("without_nulls") - F.col("clean")).alias("removed_as_duplicates"),
        F.col("clean").alias("remaining"),
    ).coalesce(1).write.mode("overwrite").parquet(f"{out}/removed")
    return cleaned


RETAIL_CLEANING_SQL = f"""
WITH {CLEAN_LINES_CTE}
SELECT * FROM clean
"""


def country_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Summed unit price per country over cleaned lines, top and bottom flagged."""
    return R.country_sales(_clean(spark, base_dir))


COUNTRY_SALES_SQL = f"""
WITH {CLEAN_LINES_CTE},
s AS (SELECT country, sum(unit_price) AS sales FROM clean GROUP BY country),
p AS (SELECT arg_min(country, (-sales, country)) AS top, arg_min(country, (sales, country)) AS bottom FROM s)
SELECT country, sales, country = top AS is_top, country = bottom AS is_bottom FROM s, p
"""


def top_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fifteen largest spenders overall and per customer and country."""
    return R.top_customers(_clean(spark, base_dir), 15)


TOP_CUSTOMERS_SQL = f"""
WITH {CLEAN_LINES_CTE},
a AS (
  SELECT 'customer' AS level, customer_id, NULL::VARCHAR AS country, sum(unit_price) AS spend
  FROM clean GROUP BY customer_id
  UNION ALL
  SELECT 'customer_country', customer_id, country, sum(unit_price) FROM clean GROUP BY customer_id, country
)
SELECT level, rank::INT AS rank, customer_id, country, spend FROM (
  SELECT *, row_number() OVER (PARTITION BY level ORDER BY spend DESC, customer_id, country) AS rank
  FROM a
) WHERE rank <= 15
"""


def country_leaders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per country the top customer by spend and by number of lines."""
    return R.country_leaders(_clean(spark, base_dir))


COUNTRY_LEADERS_SQL = f"""
WITH {CLEAN_LINES_CTE},
p AS (
  SELECT country, customer_id, sum(unit_price) AS spend, count(*) AS lines
  FROM clean GROUP BY country, customer_id
)
SELECT country,
  arg_min(customer_id, (-spend, customer_id)) AS spend_leader,
  arg_min(spend, (-spend, customer_id)) AS leader_spend,
  arg_min(customer_id, (-lines, customer_id)) AS lines_leader,
  arg_min(lines, (-lines, customer_id)) AS leader_lines
FROM p GROUP BY country
"""


def approx_price_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sketch quartiles and 90th percentile of unit price per country."""
    return R.approx_price_quantiles(_lines(spark, base_dir))


def approx_distinct_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    """HyperLogLog distinct customers per country and month."""
    return R.approx_distinct_customers(_lines(spark, base_dir))


def csv_roundtrip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Export invoice lines as CSV with a header and read them back with the
    declared schema."""
    path = f"{run_dir(spark, 'csv_roundtrip')}/invoice_lines_csv"
    write_csv(_lines(spark, base_dir), path)
    return read_csv(spark, path, schema_of("invoice_lines"))


CSV_ROUNDTRIP_SQL = "SELECT * FROM invoice_lines"


def coerce_numeric(spark: SparkSession, base_dir: str) -> DataFrame:
    """Invoice numbers as whole numbers; text that is not digits gives NULL."""
    inv = _lines(spark, base_dir).select("invoice_no").distinct()
    num = K.to_whole_number("invoice_no")
    return inv.select("invoice_no", num.alias("invoice_num"), num.isNull().alias("failed"))


COERCE_NUMERIC_SQL = """
SELECT invoice_no, CASE WHEN regexp_full_match(invoice_no, '[0-9]+') THEN TRY_CAST(invoice_no AS BIGINT) END
  AS invoice_num,
  (CASE WHEN regexp_full_match(invoice_no, '[0-9]+') THEN TRY_CAST(invoice_no AS BIGINT) END) IS NULL AS failed
FROM (SELECT DISTINCT invoice_no FROM invoice_lines)
"""


def null_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missing values per column of the invoice lines, and rows missing any."""
    return Pr.null_profile(_lines(spark, base_dir))


NULL_PROFILE_SQL = """
WITH t AS (SELECT count(*) AS n FROM invoice_lines),
c AS (
  SELECT 'invoice_no' AS column_name, count(*) FILTER (WHERE invoice_no IS NULL) AS nulls FROM invoice_lines
  UNION ALL SELECT 'stock_code', count(*) FILTER (WHERE stock_code IS NULL) FROM invoice_lines
  UNION ALL SELECT 'description', count(*) FILTER (WHERE description IS NULL) FROM invoice_lines
  UNION ALL SELECT 'quantity', count(*) FILTER (WHERE quantity IS NULL) FROM invoice_lines
  UNION ALL SELECT 'invoice_ts', count(*) FILTER (WHERE invoice_ts IS NULL) FROM invoice_lines
  UNION ALL SELECT 'unit_price', count(*) FILTER (WHERE unit_price IS NULL) FROM invoice_lines
  UNION ALL SELECT 'customer_id', count(*) FILTER (WHERE customer_id IS NULL) FROM invoice_lines
  UNION ALL SELECT 'country', count(*) FILTER (WHERE country IS NULL) FROM invoice_lines
  UNION ALL SELECT '*any*', count(*) FILTER (WHERE invoice_no IS NULL OR stock_code IS NULL
    OR description IS NULL OR quantity IS NULL OR invoice_ts IS NULL OR unit_price IS NULL
    OR customer_id IS NULL OR country IS NULL) FROM invoice_lines
)
SELECT column_name, nulls, nulls / n AS share FROM c, t
"""


def schema_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Column positions, declared types and non-NULL counts of invoice lines."""
    return Pr.schema_profile(_lines(spark, base_dir))


SCHEMA_PROFILE_SQL = """
WITH t AS (SELECT count(*) AS n, count(invoice_no) a, count(stock_code) b, count(description) c,
  count(quantity) d, count(invoice_ts) e, count(unit_price) f, count(customer_id) g, count(country) h
  FROM invoice_lines)
SELECT * FROM (
  SELECT 1 AS position, 'invoice_no' AS column_name, 'string' AS data_type, a AS non_null, n AS rows FROM t
  UNION ALL SELECT 2, 'stock_code', 'string', b, n FROM t
  UNION ALL SELECT 3, 'description', 'string', c, n FROM t
  UNION ALL SELECT 4, 'quantity', 'int', d, n FROM t
  UNION ALL SELECT 5, 'invoice_ts', 'timestamp', e, n FROM t
  UNION ALL SELECT 6, 'unit_price', 'double', f, n FROM t
  UNION ALL SELECT 7, 'customer_id', 'bigint', g, n FROM t
  UNION ALL SELECT 8, 'country', 'string', h, n FROM t
)
"""
