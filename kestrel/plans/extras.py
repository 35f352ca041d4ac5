"""Smaller jobs over the raw tables: multi-key sorts, top-k, projections and
filters, join-then-aggregate, scalar comparisons, map building and map
operations, hour of day, typed create-and-append, a model artifact round
trip, budget actions, PSI and request validation reasons."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.functions.columns import utc_date, utc_hour
from kestrel.operators import campaigns as C
from kestrel.operators import drift as D
from kestrel.operators import linear as L
from kestrel.operators import scoring as S
from kestrel.operators.dedup import current_ad_spend, unique_visits
from kestrel.plans.campaigns import CURRENT_AD_SPEND_CTE
from kestrel.plans.features import VISIT_FEATURES, is_training_period
from kestrel.plans.regression import FEATURES as HOUSE_FEATURES
from kestrel.session import run_dir
from kestrel.sources.tables import read_table, schema_of


def _current(spark: SparkSession, base_dir: str) -> DataFrame:
    return current_ad_spend(read_table(spark, base_dir, "ad_spend"))


def sort_multi(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ad-days ordered by campaign, then CTR (highest first, undefined last),
    then CPC (cheapest first), then ad and day; a global range-partitioned sort."""
    r = C.row_ratios(_current(spark, base_dir))
    return r.select("campaign", "ad_id", "report_date", "ctr", "cpc").orderBy(
        F.col("campaign").asc(), F.col("ctr").desc_nulls_last(), F.col("cpc").asc_nulls_last(),
        F.col("ad_id").asc(), F.col("report_date").asc(),
    )


SORT_MULTI_SQL = f"""
WITH {CURRENT_AD_SPEND_CTE}
SELECT campaign, ad_id, report_date, CASE WHEN impressions <> 0 THEN clicks / impressions END::DOUBLE AS ctr,
  CASE WHEN clicks <> 0 THEN cost / clicks END::DOUBLE AS cpc
FROM cur
"""


def top_k(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """The ten ad-days with the most clicks (ties: smaller ad, earlier day),
    planned as a per-task top-k followed by a merge."""
    return (
        _current(spark, base_dir)
        .select("ad_id", "report_date", "campaign", "clicks")
        .orderBy(F.col("clicks").desc(), F.col("ad_id").asc(), F.col("report_date").asc())
        .limit(k)
    )


TOP_K_SQL = f"""
WITH {CURRENT_AD_SPEND_CTE}
SELECT ad_id, report_date, campaign, clicks FROM cur ORDER BY clicks DESC, ad_id, report_date LIMIT 10
"""


def project_rename(spark: SparkSession, base_dir: str) -> DataFrame:
    """Select, rename, drop and rescale columns: prices in thousands, area in
    square metres, only the numeric columns kept."""
    h = read_table(spark, base_dir, "house_sales")
    numeric = [f.name for f in h.schema.fields if f.dataType.typeName() in ("integer", "long", "double")]
    out = h.select(*numeric).drop("fireplace").withColumnsRenamed({"living_area": "living_area_sqft"})
    return out.withColumns(
        {
            "price_k": F.col("price") / 1000.0,
            "living_area_m2": F.col("living_area_sqft") * 0.09290304,
        }
    ).drop("price")


PROJECT_RENAME_SQL = """
SELECT sale_id, living_area AS living_area_sqft, bathrooms, bedrooms, lot_size, age,
  price / 1000.0 AS price_k, living_area * 0.09290304 AS living_area_m2
FROM house_sales
"""


def filter_rows(spark: SparkSession, base_dir: str, campaigns=("Flash_Deal", "Brand_Reach")) -> DataFrame:
    """Ad-days of the listed campaigns with at least one click and more than
    100 impressions, or with a refund (negative cost)."""
    cur = _current(spark, base_dir)
    cond = (F.col("campaign").isin(list(campaigns)) & (F.col("clicks") > 0) & (F.col("impressions") > 100)) | (
        F.col("cost") < 0
    )
    return cur.where(cond).select("ad_id", "report_date", "campaign", "impressions", "clicks", "cost")


FILTER_ROWS_SQL = f"""
WITH {CURRENT_AD_SPEND_CTE}
SELECT ad_id, report_date, campaign, impressions, clicks, cost FROM cur
WHERE (campaign IN ('Flash_Deal', 'Brand_Reach') AND clicks > 0 AND impressions > 100) OR cost < 0
"""


def join_aggregate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean salary per (department name, city) after joining staff to the
    department table; staff with unknown departments are left out."""
    s = read_table(spark, base_dir, "staff")
    d = read_table(spark, base_dir, "departments")
    return s.join(d, on="dept_id").groupBy("dept_name", "city").agg(
        F.count(F.lit(1)).alias("staff"), F.avg("salary").alias("avg_salary")
    )


JOIN_AGGREGATE_SQL = """
SELECT d.dept_name, s.city, count(*) AS staff, avg(s.salary) AS avg_salary
FROM staff s JOIN departments d ON s.dept_id = d.dept_id GROUP BY 1, 2
"""


def join_cross_scalar(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each campaign's pooled CTR next to the mean of campaign CTRs (a
    one-row aggregate used as a scalar subquery) and the difference."""
    camp = C.campaign_totals(_current(spark, base_dir))
    avg = camp.agg(F.avg("ctr")).scalar()
    return camp.select("campaign", "ctr", avg.alias("avg_ctr"), (F.col("ctr") - avg).alias("diff"))


JOIN_CROSS_SCALAR_SQL = f"""
WITH {CURRENT_AD_SPEND_CTE},
c AS (SELECT campaign, CASE WHEN sum(impressions) <> 0 THEN sum(clicks) / sum(impressions) END::DOUBLE AS ctr
      FROM cur GROUP BY campaign)
SELECT campaign, ctr, (SELECT avg(ctr) FROM c) AS avg_ctr, ctr - (SELECT avg(ctr) FROM c) AS diff FROM c
"""


def map_build(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per model artifact, a map built from two lists (mu as keys, sigma as
    values): truncated to the shorter list, a repeated key keeps its last value."""
    a = read_table(spark, base_dir, "model_artifacts")
    n = F.least(F.size("mu"), F.size("sigma"))
    pairs = F.transform(F.sequence(F.lit(1), n), lambda i: F.struct(F.element_at("mu", i).alias("k"), F.element_at("sigma", i).alias("v"), i.alias("i")))
    # keep the last position of each key, then build the map
    last = F.filter(pairs, lambda p: ~F.exists(pairs, lambda q: (q["k"] == p["k"]) & (q["i"] > p["i"])))
    return a.select(
        "kind",
        "model_version",
        F.when(n > 0, F.map_from_entries(F.transform(last, lambda p: F.struct(p["k"], p["v"])))).otherwise(
            F.create_map().cast("map<double,double>")
        ).alias("mu_to_sigma"),
    )


def map_ops(spark: SparkSession, base_dir: str, top_n: int = 5) -> DataFrame:
    """Per country, stock-code quantity maps of the two half-years merged by
    summing shared keys, the entries above 100 units kept, and the top five
    entries by quantity (ties: smaller code)."""
    lines = read_table(spark, base_dir, "invoice_lines")
    half = F.when(F.month(utc_date("invoice_ts")) <= 6, F.lit(1)).otherwise(F.lit(2))
    sums = lines.groupBy("country", half.alias("h"), "stock_code").agg(F.sum("quantity").cast("long").alias("q"))
    maps = sums.groupBy("country").agg(
        F.map_from_entries(F.collect_list(F.when(F.col("h") == 1, F.struct("stock_code", "q")))).alias("m1"),
        F.map_from_entries(F.collect_list(F.when(F.col("h") == 2, F.struct("stock_code", "q")))).alias("m2"),
    )
    merged = F.map_zip_with("m1", "m2", lambda k, a, b: F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0)))
    out = maps.select("country", merged.alias("merged"))
    big = F.map_filter("merged", lambda k, v: v > 100)
    ranked = F.array_sort(F.transform(F.map_entries("merged"), lambda e: F.struct((-e["value"]).alias("nq"), e["key"].alias("k"))))
    return out.select(
        "country",
        F.size("merged").alias("n_codes"),
        big.alias("over_100"),
        F.transform(F.slice(ranked, 1, top_n), lambda x: x["k"]).alias("top_codes"),
    )


def hour_of_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """UTC hour of each visit's view time."""
    v = read_table(spark, base_dir, "ad_visits")
    return v.select("visit_id", "ts", utc_hour("ts").alias("hour"))


HOUR_OF_DAY_SQL = "SELECT visit_id, ts, hour(timezone('UTC', ts))::INT AS hour FROM ad_visits"


def table_create_append(spark: SparkSession, base_dir: str, batches: int = 4) -> DataFrame:
    """Create an empty typed staff table, append the staff rows in several
    multi-row inserts, and read the table back."""
    path = f"{run_dir(spark, 'staff_table')}/staff"
    schema = schema_of("staff")
    spark.createDataFrame([], schema).write.mode("overwrite").parquet(path)
    staff = read_table(spark, base_dir, "staff")
    part = F.pmod(F.xxhash64("emp_id"), F.lit(batches))
    for b in range(batches):
        staff.where(part == b).write.mode("append").parquet(path)
    return spark.read.schema(schema).parquet(path)


TABLE_CREATE_APPEND_SQL = "SELECT * FROM staff"


def artifact_roundtrip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fit least squares on the houses, save the model as a typed JSON
    artifact, reload it and predict every row with both; a reload gives the
    same predictions."""
    h = read_table(spark, base_dir, "house_sales").dropDuplicates()
    fit = L.fit_ols(h, HOUSE_FEATURES, "price")
    path = f"{run_dir(spark, 'ols_artifact')}/model"
    payload = {"type": "ols", "features": fit.features, "coef": [float(c) for c in fit.coef], "intercept": fit.intercept}
    spark.createDataFrame([(json.dumps(payload),)], "artifact string").coalesce(1).write.mode("overwrite").json(path)
    loaded = json.loads(spark.read.schema("artifact string").json(path).first()["artifact"])
    if loaded.get("type") != "ols":
        raise ValueError(f"unknown artifact type {loaded.get('type')!r}")
    again = L.LinearFit(loaded["features"], loaded["coef"], loaded["intercept"])
    return h.select(
        "sale_id", fit.predict().alias("prediction"), again.predict().alias("reloaded"),
    ).withColumn("same", F.col("prediction") == F.col("reloaded"))


def budget_actions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per campaign the efficiency-based action (scale the most efficient,
    pause the least) next to the CTR band (scale above 5%, pause below 1%)."""
    cur = _current(spark, base_dir)
    summary = C.campaign_summary(cur).select("campaign", "ctr", "efficiency", "spend_share", "action")
    bands = C.budget_bands(cur).select("campaign", "band")
    return summary.join(bands, on="campaign")


def psi_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Population stability index of each visit feature, production against
    the training period."""
    v = unique_visits(read_table(spark, base_dir, "ad_visits"))
    return D.psi(v.where(is_training_period()), v.where(~is_training_period()), VISIT_FEATURES)


def request_validation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reject reason (NULL when valid) of every request under its endpoint's
    validation profile, and the number of rejects per reason."""
    arts = read_table(spark, base_dir, "model_artifacts")
    reqs = read_table(spark, base_dir, "score_requests")
    lg = S.score_logistic_requests(
        reqs.where(F.col("endpoint") == "logistic"),
        S.load_model(arts, "logistic", "1.1", require_valid=False),
        read_table(spark, base_dir, "threshold_policies"),
    ).select("request_id", "received_ts", F.lit("logistic").alias("endpoint"), "reason")
    ln = S.score_linear_requests(
        reqs.where(F.col("endpoint") == "linear"), S.load_model(arts, "linear", "1.0")
    ).select("request_id", "received_ts", F.lit("linear").alias("endpoint"), "reason")
    return lg.unionByName(ln)

