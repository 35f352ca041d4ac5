import pytest
from pyspark.sql import functions as F

from kestrel.operators import campaigns as C
from kestrel.operators.dedup import current_ad_spend
from kestrel.plans import campaigns as P
from tests.oracle import assert_same, duck

CASES = [
    (P.campaign_report, P.CAMPAIGN_SUMMARY_SQL, ["campaign"]),
    (P.ad_row_kpis, P.AD_ROW_KPIS_SQL, ["ad_id", "report_date"]),
    (P.campaign_mean_ratios, P.CAMPAIGN_MEAN_RATIOS_SQL, ["metric", "campaign"]),
    (P.campaign_vs_benchmark, P.CAMPAIGN_VS_BENCHMARK_SQL, ["campaign"]),
    (P.campaign_ranking, P.CAMPAIGN_RANKING_SQL, ["campaign"]),
    (P.wasted_spend, P.WASTED_SPEND_SQL, None),
    (P.budget_bands, P.BUDGET_BANDS_SQL, ["campaign"]),
    (P.campaign_vs_overall, P.CAMPAIGN_VS_OVERALL_SQL, ["campaign"]),
    (P.ad_competition_rank, P.AD_COMPETITION_RANK_SQL, ["ad_id"]),
    (P.campaign_visit_attribution, P.CAMPAIGN_VISIT_ATTRIBUTION_SQL, ["campaign"]),
]


@pytest.mark.parametrize("job,sql,keys", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, job, sql, keys):
    base = request.getfixturevalue(which)
    assert_same(job(spark, base), duck(base, sql), keys)


def _feed(spark, rows):
    schema = (
        "ad_id bigint, campaign string, report_date date, impressions int, clicks int, "
        "cost int, loaded_at timestamp"
    )
    return spark.createDataFrame(rows, schema)


def test_restatement_wins_and_zero_denominators(spark):
    import datetime as dt

    d = dt.date(2026, 1, 1)
    t1, t2 = dt.datetime(2026, 1, 2), dt.datetime(2026, 1, 5)
    feed = _feed(
        spark,
        [
            (1, "A", d, 100, 10, 50, t1),
            (1, "A", d, 100, 20, 40, t2),  # restatement
            (1, "A", d, 100, 20, 40, t2),  # exact re-delivery
            (2, "B", d, 0, 0, None, t1),  # zero impressions, NULL cost
        ],
    )
    cur = current_ad_spend(feed)
    assert cur.count() == 2
    s = {r.campaign: r for r in C.campaign_summary(cur).collect()}
    assert s["A"].clicks == 20 and s["A"].cost == 40
    assert s["B"].ctr is None and s["B"].cpc is None and s["B"].cost is None
    assert s["A"].action == "scale" and s["B"].action == "keep"
    k = {r.ad_id: r for r in C.ad_row_kpis(cur).collect()}
    assert k[2].ctr is None and k[2].cpm is None


def test_competition_rank_shares_exact_ties(spark):
    import datetime as dt

    d = dt.date(2026, 1, 1)
    t = dt.datetime(2026, 1, 2)
    rows = [
        (1, "A", d, 100, 10, 10, t),
        (2, "A", d, 100, 10, 10, t),
        (3, "A", d, 100, 10, 20, t),
        (4, "A", d, 100, 20, 20, t),
        (5, "A", d, 100, 0, 20, t),  # cpc undefined: left out
    ]
    ranked = {r.ad_id: r.rnk for r in C.ad_competition_rank(_feed(spark, rows)).collect()}
    assert ranked == {4: 1, 1: 2, 2: 2, 3: 4}


def test_rank_survives_repartitioning(spark, sf001):
    a = P.ad_competition_rank(spark, sf001).orderBy("ad_id").collect()
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = P.ad_competition_rank(spark, sf001).orderBy("ad_id").collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert a == b
    assert F is not None
