import math

import pytest
from pyspark.sql import functions as F

from kestrel.plans import retail as P
from tests.oracle import assert_same, duck

CASES = [
    (P.group_aggregate, P.GROUP_AGGREGATE_SQL, ["country", "month"]),
    (P.top_k_per_group, P.TOP_K_PER_GROUP_SQL, ["country", "rank"]),
    (P.retail_cleaning, P.RETAIL_CLEANING_SQL, None),
    (P.country_sales, P.COUNTRY_SALES_SQL, ["country"]),
    (P.top_customers, P.TOP_CUSTOMERS_SQL, ["level", "rank"]),
    (P.country_leaders, P.COUNTRY_LEADERS_SQL, ["country"]),
    (P.csv_roundtrip, P.CSV_ROUNDTRIP_SQL, None),
    (P.coerce_numeric, P.COERCE_NUMERIC_SQL, ["invoice_no"]),
    (P.null_profile, P.NULL_PROFILE_SQL, ["column_name"]),
    (P.schema_profile, P.SCHEMA_PROFILE_SQL, ["column_name"]),
]


@pytest.mark.parametrize("job,sql,keys", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, job, sql, keys):
    base = request.getfixturevalue(which)
    assert_same(job(spark, base), duck(base, sql), keys)


def test_customer_product_map_against_brute_force(spark, sf001):
    got = {r.customer_id: r for r in P.customer_product_map(spark, sf001).collect()}
    exp = duck(
        sf001,
        """SELECT customer_id, stock_code, sum(quantity) AS q FROM invoice_lines
           WHERE customer_id IS NOT NULL GROUP BY ALL""",
    )
    assert len(got) == exp["customer_id"].nunique()
    for cid, grp in exp.groupby("customer_id"):
        row = got[cid]
        assert dict(row.quantities) == dict(zip(grp.stock_code, grp.q.astype(int)))
        ranked = sorted(zip(grp.q, grp.stock_code), key=lambda t: (-t[0], t[1]))[:3]
        assert row.top3 == [c for _, c in ranked]


def test_price_quantiles_within_rank_error(spark, sf001):
    got = P.approx_price_quantiles(spark, sf001).collect()
    exp = duck(sf001, "SELECT country, list(unit_price ORDER BY unit_price) AS v FROM invoice_lines GROUP BY 1")
    prices = dict(zip(exp.country, exp.v))
    for r in got:
        v = list(prices[r.country])
        n = len(v)
        assert r.n == n
        for q, val in [(0.25, r.q25), (0.5, r.q50), (0.75, r.q75), (0.9, r.q90)]:
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(v) if x == val]
            assert ranks, "reported value must be an actual price"
            assert min(abs(k - target) for k in ranks) <= 0.01 * n + 1


def test_distinct_customers_within_five_percent(spark, sf001):
    got = {(r.country, r.month): r for r in P.approx_distinct_customers(spark, sf001).collect()}
    exp = duck(
        sf001,
        """SELECT country, date_trunc('month', invoice_ts)::DATE AS month, count(*) AS lines,
           count(DISTINCT customer_id) AS c FROM invoice_lines WHERE customer_id IS NOT NULL GROUP BY ALL""",
    )
    assert len(got) == len(exp)
    for rec in exp.itertuples():
        r = got[(rec.country, rec.month.date())]
        assert r.lines == rec.lines
        assert abs(r.customers - rec.c) <= max(1, 0.05 * rec.c)


def test_coerce_ignore_keeps_text_when_any_fails(spark):
    from kestrel.operators.clean import coerce_numeric

    df = spark.createDataFrame([("123",), ("C9",), (None,)], "v string")
    assert coerce_numeric(df, "v", "ignore").schema["v"].dataType.simpleString() == "string"
    ok = spark.createDataFrame([("123",), ("7",)], "v string")
    assert coerce_numeric(ok, "v", "ignore").schema["v"].dataType.simpleString() == "bigint"
    assert [r.v for r in coerce_numeric(df, "v").orderBy(F.col("v").asc_nulls_last()).collect()] == [123, None, None]
