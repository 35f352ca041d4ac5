"""Retail invoice analytics: monthly totals, best sellers, customer leaders.

Hot keys are expected (one wholesale customer, one dominant country), so every
operator aggregates before it ranks: sums per (country, customer) or
(country, stock_code) combine map-side, and top-k uses ``row_number`` under a
limit, which Spark plans as a per-task group limit ahead of the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kestrel.functions.columns import utc_month


def month_of(ts: str) -> F.Column:
    return utc_month(ts)


def monthly_country_totals(lines: DataFrame) -> DataFrame:
    """Per (country, month): lines, distinct invoices, quantity, revenue,
    mean unit price and the largest line value."""
    value = F.col("quantity") * F.col("unit_price")
    return lines.groupBy("country", month_of("invoice_ts").alias("month")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("invoice_no").alias("invoices"),
        F.sum("quantity").cast("long").alias("quantity"),
        F.sum(value).alias("revenue"),
        F.avg("unit_price").alias("mean_price"),
        F.max(value).alias("max_line"),
    )


def top_k_per_group(
    df: DataFrame, group: str, item: str, measure: str, k: int = 3
) -> DataFrame:
    """The ``k`` items with the largest summed ``measure`` in each group,
    ties to the smaller item."""
    sums = df.groupBy(group, item).agg(F.sum(measure).cast("long").alias(measure))
    w = Window.partitionBy(group).orderBy(F.col(measure).desc(), F.col(item).asc())
    return (
        sums.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select(group, F.col("rank").cast("int").alias("rank"), item, measure)
    )


def customer_product_map(lines: DataFrame, k: int = 3) -> DataFrame:
    """Per customer a map stock_code -> summed quantity and the top ``k`` codes.

    The map is built from per-(customer, code) sums, so its size is bounded by
    the product catalogue, not by the customer's line count.
    """
    sums = (
        lines.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id", "stock_code")
        .agg(F.sum("quantity").cast("long").alias("q"))
    )
    per = sums.groupBy("customer_id").agg(
        F.collect_list(F.struct(F.col("stock_code").alias("k"), F.col("q").alias("v"))).alias("e")
    )
    ranked = F.array_sort(
        F.transform("e", lambda x: F.struct((-x["v"]).alias("nq"), x["k"].alias("k")))
    )
    return per.select(
        "customer_id",
        F.map_from_entries("e").alias("quantities"),
        F.transform(F.slice(ranked, 1, k), lambda x: x["k"]).alias("top3"),
    )


def clean_lines(lines: DataFrame) -> DataFrame:
    """Drop lines with any missing value, then keep each exact row once."""
    return lines.na.drop(how="any").dropDuplicates()


def country_sales(clean: DataFrame, amount: F.Column | None = None) -> DataFrame:
    """Sales per country (default: summed unit price, as the study defines it)
    with the top and bottom country flagged (ties: alphabetical first)."""
    amount = F.col("unit_price") if amount is None else amount
    per = clean.groupBy("country").agg(F.sum(amount).alias("sales"))
    picks = per.agg(
        F.min_by("country", F.struct(-F.col("sales"), F.col("country"))).alias("top"),
        F.min_by("country", F.struct(F.col("sales"), F.col("country"))).alias("bottom"),
    )
    return per.select(
        "country",
        "sales",
        (F.col("country") == picks.select("top").scalar()).alias("is_top"),
        (F.col("country") == picks.select("bottom").scalar()).alias("is_bottom"),
    )


def top_customers(clean: DataFrame, k: int = 15) -> DataFrame:
    """The ``k`` largest spenders overall and per (customer, country)."""
    spend = F.sum("unit_price").alias("spend")
    by_cust = clean.groupBy("customer_id").agg(spend).select(
        F.lit("customer").alias("level"), "customer_id", F.lit(None).cast("string").alias("country"), "spend"
    )
    by_pair = clean.groupBy("customer_id", "country").agg(spend).select(
        F.lit("customer_country").alias("level"), "customer_id", "country", "spend"
    )
    w = Window.partitionBy("level").orderBy(
        F.col("spend").desc(), F.col("customer_id").asc(), F.col("country").asc()
    )
    both = by_cust.unionByName(by_pair)
    return (
        both.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("level", F.col("rank").cast("int").alias("rank"), "customer_id", "country", "spend")
    )


def country_leaders(clean: DataFrame) -> DataFrame:
    """Per country the customer with the largest summed unit price and the
    customer with the most lines (ties: smaller customer_id)."""
    per = clean.groupBy("country", "customer_id").agg(
        F.sum("unit_price").alias("spend"), F.count(F.lit(1)).alias("lines")
    )
    lead = per.groupBy("country").agg(
        F.min_by(F.struct("customer_id", "spend"), F.struct(-F.col("spend"), F.col("customer_id"))).alias("s"),
        F.min_by(F.struct("customer_id", "lines"), F.struct(-F.col("lines"), F.col("customer_id"))).alias("l"),
    )
    return lead.select(
        "country",
        F.col("s.customer_id").alias("spend_leader"),
        F.col("s.spend").alias("leader_spend"),
        F.col("l.customer_id").alias("lines_leader"),
        F.col("l.lines").alias("leader_lines"),
    )


def approx_price_quantiles(lines: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate q25, q50, q75, q90 of unit price per country with a
    mergeable sketch (rank error about n/accuracy); n is exact."""
    q = F.percentile_approx("unit_price", [0.25, 0.5, 0.75, 0.9], accuracy)
    return lines.groupBy("country").agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "country",
        "n",
        F.col("q")[0].alias("q25"),
        F.col("q")[1].alias("q50"),
        F.col("q")[2].alias("q75"),
        F.col("q")[3].alias("q90"),
    )


def approx_distinct_customers(lines: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact line count and HyperLogLog++ distinct customers per (country, month)."""
    return (
        lines.where(F.col("customer_id").isNotNull())
        .groupBy("country", month_of("invoice_ts").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.approx_count_distinct("customer_id", rsd).alias("customers"),
        )
    )
