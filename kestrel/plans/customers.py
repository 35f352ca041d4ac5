"""What customers buy, and which customers come back: product names, products
bought together, customer segments and retention by cohort."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.functions.columns import utc_month
from kestrel.functions.text import strip_whitespace
from kestrel.operators.ordered import competition_rank
from kestrel.operators.retail import clean_lines
from kestrel.plans.retail import CLEAN_LINES_CTE
from kestrel.session import run_dir
from kestrel.sources.sinks import write_table
from kestrel.sources.store import load_version, save_version
from kestrel.sources.tables import read_table

DAY_MICROS = 86_400_000_000


def product_catalogue(spark: SparkSession, base_dir: str) -> DataFrame:
    """One name per stock code: its most frequent description, with counts of
    lines, missing descriptions and different descriptions.  Also writes the
    invoice lines with missing descriptions filled from the catalogue."""
    lines = read_table(spark, base_dir, "invoice_lines")
    text = strip_whitespace(F.col("description"))
    known = F.when(~text.isin("", "?"), text)
    counts = lines.groupBy("stock_code", known.alias("text")).agg(F.count(F.lit(1)).alias("n"))
    catalogue = counts.groupBy("stock_code").agg(
        F.min_by("text", F.when(F.col("text").isNotNull(), F.struct(-F.col("n"), F.col("text")))).alias("name"),
        F.sum("n").alias("lines"),
        F.coalesce(F.sum(F.when(F.col("text").isNull(), F.col("n"))), F.lit(0).cast("long")).alias("missing"),
        F.count("text").alias("names"),
    )
    out = run_dir(spark, "product_catalogue")
    catalogue = write_table(catalogue, f"{out}/catalogue")
    names = catalogue.where("missing > 0").select("stock_code", "name")
    filled = lines.join(names, "stock_code", "left").withColumn("description", F.coalesce(known, "name")).select(*lines.columns)
    filled.write.parquet(f"{out}/filled_lines")
    return catalogue


PRODUCT_CATALOGUE_SQL = r"""
WITH t AS (
  SELECT stock_code, regexp_replace(description, '^[\s\x{0B}\x{1C}-\x{1F}\x{85}\p{Z}\x{FEFF}]+|[\s\x{0B}\x{1C}-\x{1F}\x{85}\p{Z}\x{FEFF}]+$', '', 'g') AS d
  FROM invoice_lines
),
c AS (SELECT stock_code, CASE WHEN d NOT IN ('', '?') THEN d END AS d, count(*) AS n FROM t GROUP BY ALL)
SELECT stock_code, first(d ORDER BY d IS NULL, n DESC, d) AS name, sum(n)::BIGINT AS lines,
  coalesce(sum(n) FILTER (WHERE d IS NULL), 0)::BIGINT AS missing, count(d) AS names
FROM c GROUP BY stock_code
"""


def basket_pairs(spark: SparkSession, base_dir: str, percent: int = 1) -> DataFrame:
    """Products found together in at least ``percent`` of all baskets, with
    support, confidence both ways and lift.

    A pair can only be that frequent if both products are, and there are at
    most 100 / percent times as many such products as an average basket holds.
    All others leave the baskets before pairs are formed.
    """
    bought = read_table(spark, base_dir, "invoice_lines").where("quantity > 0")
    baskets = bought.groupBy("invoice_no").agg(F.array_sort(F.collect_set("stock_code")).alias("codes"))
    baskets = write_table(baskets, f"{run_dir(spark, 'basket_pairs')}/baskets")
    total = baskets.agg(F.count(F.lit(1)).alias("n"))
    products = baskets.select(F.explode("codes").alias("code")).groupBy("code").agg(F.count(F.lit(1)).alias("with_code"))
    frequent = products.crossJoin(F.broadcast(total)).where(F.col("with_code") * 100 >= F.col("n") * percent)
    wanted = frequent.agg(F.collect_list("code").alias("wanted"))
    slim = baskets.crossJoin(F.broadcast(wanted)).select(F.array_intersect("codes", "wanted").alias("codes"))
    firsts = slim.select("codes", F.posexplode("codes").alias("place", "code_a"))
    pairs = firsts.select("code_a", F.explode(F.slice("codes", F.col("place") + 2, F.size("codes"))).alias("code_b"))
    counts = pairs.groupBy("code_a", "code_b").agg(F.count(F.lit(1)).alias("baskets"))
    a = frequent.select(F.col("code").alias("code_a"), F.col("with_code").alias("with_a"), "n")
    b = frequent.select(F.col("code").alias("code_b"), F.col("with_code").alias("with_b"))
    both = counts.join(a, "code_a").join(b, "code_b").where(F.col("baskets") * 100 >= F.col("n") * percent)
    support = F.col("baskets") / F.col("n")
    return both.select(
        "code_a",
        "code_b",
        "baskets",
        support.alias("support"),
        (F.col("baskets") / F.col("with_a")).alias("confidence_ab"),
        (F.col("baskets") / F.col("with_b")).alias("confidence_ba"),
        (support / (F.col("with_a") / F.col("n") * (F.col("with_b") / F.col("n")))).alias("lift"),
    )


BASKET_PAIRS_SQL = """
WITH i AS (SELECT DISTINCT invoice_no, stock_code FROM invoice_lines WHERE quantity > 0),
n AS (SELECT count(DISTINCT invoice_no) AS n FROM i),
s AS (SELECT stock_code, count(*) AS c FROM i GROUP BY stock_code),
p AS (SELECT a.stock_code AS code_a, b.stock_code AS code_b, count(*) AS baskets
      FROM i a JOIN i b ON a.invoice_no = b.invoice_no AND a.stock_code < b.stock_code GROUP BY ALL)
SELECT code_a, code_b, baskets, baskets / n AS support, baskets / sa.c AS confidence_ab, baskets / sb.c AS confidence_ba,
  (baskets / n) / ((sa.c / n) * (sb.c / n)) AS lift
FROM p, n JOIN s sa ON sa.stock_code = code_a JOIN s sb ON sb.stock_code = code_b WHERE 100 * baskets >= n
"""


def customer_segmentation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers scored from 1 to 5 by how recently, how often and for how
    much they buy; saved as the next version of ``customer_segments``."""
    lines = clean_lines(read_table(spark, base_dir, "invoice_lines"))
    purchase = F.col("quantity") > 0
    customers = lines.groupBy("customer_id").agg(
        F.max(F.when(purchase, F.unix_micros("invoice_ts"))).alias("last"),
        F.count_distinct(F.when(purchase, F.col("invoice_no"))).alias("frequency"),
        F.round(F.sum(F.col("quantity") * F.col("unit_price")), 2).alias("revenue"),
    )
    customers = write_table(customers.where("last IS NOT NULL"), f"{run_dir(spark, 'customer_segmentation')}/customers")
    whole = customers.agg(F.max("last").alias("latest"), F.count(F.lit(1)).alias("n"))
    scored = customers.crossJoin(F.broadcast(whole)).withColumn("recency_days", F.floor((F.col("latest") - F.col("last")) / DAY_MICROS).cast("int"))
    worst_first = {"r": F.desc("recency_days"), "f": F.asc("frequency"), "m": F.asc("revenue")}
    for (name, order), column in zip(worst_first.items(), ("recency_days", "frequency", "revenue")):
        scored = competition_rank(scored, [order], [column], name=name)
        worse = F.col(name).cast("long") - 1
        scored = scored.withColumn(f"{name}_score", (1 + F.floor(5 * worse / F.col("n"))).cast("int"))
    scores = ["r_score", "f_score", "m_score"]
    save_version(scored.select("customer_id", "recency_days", "frequency", "revenue", *scores, F.concat(*scores).alias("segment")), "customer_segments")
    return load_version(spark, "customer_segments")


CUSTOMER_SEGMENTATION_SQL = f"""
WITH {CLEAN_LINES_CTE},
c AS (
  SELECT customer_id, max(invoice_ts) FILTER (WHERE quantity > 0) AS last,
    count(DISTINCT invoice_no) FILTER (WHERE quantity > 0) AS frequency, round(sum(quantity * unit_price), 2) AS revenue
  FROM clean GROUP BY customer_id
),
d AS (
  SELECT *, floor((epoch_us(max(last) OVER ()) - epoch_us(last)) / 86400000000)::INT AS recency_days, count(*) OVER () AS n
  FROM c WHERE last IS NOT NULL
),
s AS (
  SELECT *, (1 + floor(5 * (rank() OVER (ORDER BY recency_days DESC) - 1) / n))::INT AS r_score,
    (1 + floor(5 * (rank() OVER (ORDER BY frequency) - 1) / n))::INT AS f_score,
    (1 + floor(5 * (rank() OVER (ORDER BY revenue) - 1) / n))::INT AS m_score
  FROM d
)
SELECT customer_id, recency_days, frequency, revenue, r_score, f_score, m_score, concat(r_score, f_score, m_score) AS segment FROM s
"""


def customer_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per month of first purchase and month since: customers who bought
    again and for how much, months without purchases included."""
    lines = clean_lines(read_table(spark, base_dir, "invoice_lines")).where("quantity > 0")
    monthly = lines.groupBy("customer_id", utc_month("invoice_ts").alias("month")).agg(F.sum(F.col("quantity") * F.col("unit_price")).alias("revenue"))
    monthly = write_table(monthly, f"{run_dir(spark, 'customer_retention')}/monthly")
    firsts = monthly.groupBy("customer_id").agg(F.min("month").alias("cohort"))

    def months(start: str, end: str) -> F.Column:
        return F.months_between(end, start).cast("int")

    bought = monthly.join(firsts, "customer_id").groupBy("cohort", months("cohort", "month").alias("months_later"))
    bought = bought.agg(F.count(F.lit(1)).alias("active"), F.sum("revenue").alias("revenue"))
    latest = F.broadcast(monthly.agg(F.max("month").alias("latest")))
    grid = firsts.groupBy("cohort").agg(F.count(F.lit(1)).alias("customers")).crossJoin(latest)
    grid = grid.select("cohort", F.explode(F.sequence(F.lit(0), months("cohort", "latest"))).alias("months_later"), "customers")
    active = F.coalesce("active", F.lit(0).cast("long"))
    return grid.join(bought, ["cohort", "months_later"], "left").select(
        "cohort", "months_later", "customers", active.alias("active"), (active / F.col("customers")).alias("retention"), F.coalesce("revenue", F.lit(0.0)).alias("revenue")
    )


CUSTOMER_RETENTION_SQL = f"""
WITH {CLEAN_LINES_CTE},
m AS (
  SELECT customer_id, date_trunc('month', timezone('UTC', invoice_ts))::DATE AS month, sum(quantity * unit_price) AS revenue
  FROM clean WHERE quantity > 0 GROUP BY ALL
),
f AS (SELECT *, min(month) OVER (PARTITION BY customer_id) AS cohort FROM m),
g AS (
  SELECT cohort, customers, unnest(range(date_diff('month', cohort, latest) + 1))::INT AS months_later
  FROM (SELECT cohort, count(DISTINCT customer_id) AS customers FROM f GROUP BY cohort), (SELECT max(month) AS latest FROM m)
)
SELECT g.cohort, months_later, customers, count(customer_id) AS active, count(customer_id) / customers AS retention,
  coalesce(sum(revenue), 0) AS revenue
FROM g LEFT JOIN f ON f.cohort = g.cohort AND date_diff('month', f.cohort, month) = months_later GROUP BY g.cohort, months_later, customers
"""
