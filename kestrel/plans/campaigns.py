"""Campaign reporting jobs over the daily ad delivery feed (``ad_spend``).

Each job takes ``(spark, base_dir)`` where ``base_dir`` holds the raw tables,
and returns its result as a DataFrame.  The ``*_SQL`` constants state the same
results in plain SQL over the raw tables; the test suite runs them in DuckDB
as an independent check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kestrel.operators import campaigns as C
from kestrel.operators.dedup import current_ad_spend, unique_visits
from kestrel.session import run_dir
from kestrel.sources.csv import write_csv
from kestrel.sources.sinks import write_table
from kestrel.sources.tables import read_table

CURRENT_AD_SPEND_CTE = """
cur AS (
  SELECT * FROM ad_spend
  QUALIFY row_number() OVER (PARTITION BY ad_id, report_date ORDER BY loaded_at DESC) = 1
)"""


def _current(spark: SparkSession, base_dir: str) -> DataFrame:
    return current_ad_spend(read_table(spark, base_dir, "ad_spend"))


def campaign_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily delivery reports to one summary row per campaign with the
    campaign to scale and to pause.  Writes the summary as a Parquet table
    and exports it as CSV with a header beside it."""
    summary = C.campaign_summary(_current(spark, base_dir))
    out = run_dir(spark, "campaign_report")
    table = write_table(summary.coalesce(1), f"{out}/summary")
    write_csv(table, f"{out}/summary_csv")
    return table


CAMPAIGN_SUMMARY_SQL = f"""
WITH {CURRENT_AD_SPEND_CTE},
t AS (
  SELECT campaign, sum(impressions)::BIGINT AS impressions, sum(clicks)::BIGINT AS clicks,
         sum(cost)::BIGINT AS cost
  FROM cur GROUP BY campaign
),
r AS (
  SELECT *, CASE WHEN impressions <> 0 THEN clicks / impressions END::DOUBLE AS ctr,
         CASE WHEN clicks <> 0 THEN cost / clicks END::DOUBLE AS cpc
  FROM t
),
s AS (
  SELECT *, 100.0 * cost / NULLIF(sum(cost) OVER (), 0) AS spend_share,
         CASE WHEN cpc <> 0 THEN ctr / cpc END AS efficiency
  FROM r
),
pick AS (
  SELECT
    (SELECT campaign FROM s WHERE efficiency IS NOT NULL
     ORDER BY efficiency DESC, spend_share DESC NULLS LAST, campaign LIMIT 1) AS scale,
    (SELECT campaign FROM s WHERE efficiency IS NOT NULL
     ORDER BY efficiency ASC, spend_share DESC NULLS LAST, campaign LIMIT 1) AS pause
)
SELECT campaign, impressions, clicks, cost, ctr, cpc, spend_share, efficiency,
       CASE WHEN campaign = scale THEN 'scale' WHEN campaign = pause THEN 'pause'
            ELSE 'keep' END AS action
FROM s, pick
"""


def ad_row_kpis(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per ad and day ctr, cpc and cpm, rounded half-to-even as reported."""
    return C.ad_row_kpis(_current(spark, base_dir))


AD_ROW_KPIS_SQL = f"""
WITH {CURRENT_AD_SPEND_CTE}
SELECT ad_id, report_date, campaign,
  round_even(CASE WHEN impressions <> 0 THEN clicks / impressions END::DOUBLE, 4) AS ctr,
  round_even(CASE WHEN clicks <> 0 THEN cost / clicks END::DOUBLE, 2) AS cpc,
  round_even(CASE WHEN impressions <> 0 THEN 1000.0 * cost / impressions END::DOUBLE, 2) AS cpm
FROM cur
"""


def campaign_mean_ratios(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean row-level ctr and cpc per campaign with best and worst flags."""
    return C.campaign_mean_ratios(_current(spark, base_dir))


CAMPAIGN_MEAN_RATIOS_SQL = f"""
WITH {CURRENT_AD_SPEND_CTE},
m AS (
  SELECT campaign,
    avg(CASE WHEN impressions <> 0 THEN clicks / impressions END) AS ctr,
    avg(CASE WHEN clicks <> 0 THEN cost / clicks END) AS cpc
  FROM cur GROUP BY campaign
),
l AS (
  SELECT 'ctr' AS metric, campaign, ctr AS value, ctr AS good FROM m
  UNION ALL
  SELECT 'cpc', campaign, cpc, -cpc FROM m
),
b AS (
  SELECT metric,
    arg_min(campaign, (-good, campaign)) FILTER (WHERE good IS NOT NULL) AS best,
    arg_min(campaign, (good, campaign)) FILTER (WHERE good IS NOT NULL) AS worst
  FROM l GROUP BY metric
)
SELECT l.metric, l.campaign, l.value,
  coalesce(l.campaign = b.best, false) AS is_best,
  coalesce(l.campaign = b.worst, false) AS is_worst
FROM l JOIN b USING (metric)
"""


def campaign_vs_benchmark(spark: SparkSession, base_dir: str) -> DataFrame:
    """Campaign pooled ctr and cpc against overall pooled and mean values."""
    return C.campaign_vs_benchmark(_current(spark, base_dir))


CAMPAIGN_VS_BENCHMARK_SQL = f"""
WITH {CURRENT_AD_SPEND_CTE},
c AS (
  SELECT campaign,
    CASE WHEN sum(impressions) <> 0 THEN sum(clicks) / sum(impressions) END::DOUBLE AS ctr,
    CASE WHEN sum(clicks) <> 0 THEN sum(cost) / sum(clicks) END::DOUBLE AS cpc
  FROM cur GROUP BY campaign
),
p AS (
  SELECT CASE WHEN sum(impressions) <> 0 THEN sum(clicks) / sum(impressions) END::DOUBLE AS pooled_ctr,
         CASE WHEN sum(clicks) <> 0 THEN sum(cost) / sum(clicks) END::DOUBLE AS pooled_cpc
  FROM cur
),
mm AS (SELECT avg(ctr) AS mean_ctr FROM c)
SELECT campaign, ctr, cpc, pooled_ctr, pooled_cpc, mean_ctr,
  ctr > pooled_ctr AS ctr_above_pooled, cpc < pooled_cpc AS cpc_below_pooled,
  ctr > mean_ctr AS ctr_above_mean
FROM c, p, mm
"""


def campaign_ranking(spark: SparkSession, base_dir: str) -> DataFrame:
    """Campaign ranks by ctr, cpc, clicks, efficiency and ctr-then-cpc."""
    return C.campaign_ranking(_current(spark, base_dir))


CAMPAIGN_RANKING_SQL = f"""
WITH {CURRENT_AD_SPEND_CTE},
c AS (
  SELECT campaign, sum(clicks) AS clicks,
    CASE WHEN sum(impressions) <> 0 THEN sum(clicks) / sum(impressions) END::DOUBLE AS ctr,
    CASE WHEN sum(clicks) <> 0 THEN sum(cost) / sum(clicks) END::DOUBLE AS cpc
  FROM cur GROUP BY campaign
),
e AS (SELECT *, CASE WHEN cpc <> 0 THEN ctr / cpc END AS eff FROM c)
SELECT a.campaign,
  CASE WHEN a.ctr IS NOT NULL THEN 1 + (SELECT count(*) FROM e b WHERE b.ctr > a.ctr) END::INT AS rank_ctr,
  CASE WHEN a.cpc IS NOT NULL THEN 1 + (SELECT count(*) FROM e b WHERE b.cpc < a.cpc) END::INT AS rank_cpc,
  CASE WHEN a.clicks IS NOT NULL THEN 1 + (SELECT count(*) FROM e b WHERE b.clicks > a.clicks) END::INT AS rank_clicks,
  CASE WHEN a.eff IS NOT NULL THEN 1 + (SELECT count(*) FROM e b WHERE b.eff > a.eff) END::INT AS rank_efficiency,
  CASE WHEN a.ctr IS NOT NULL AND a.cpc IS NOT NULL THEN 1 + (SELECT count(*) FROM e b
    WHERE b.cpc IS NOT NULL AND (b.ctr > a.ctr OR (b.ctr = a.ctr AND b.cpc < a.cpc))) END::INT
    AS rank_combined
FROM e a
"""


def wasted_spend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Relative and absolute wasted-spend flags."""
    return C.wasted_spend(_current(spark, base_dir))


WASTED_SPEND_SQL = f"""
WITH {CURRENT_AD_SPEND_CTE},
c AS (
  SELECT campaign, sum(cost)::BIGINT AS cost,
    CASE WHEN sum(impressions) <> 0 THEN sum(clicks) / sum(impressions) END::DOUBLE AS ctr,
    CASE WHEN sum(clicks) <> 0 THEN sum(cost) / sum(clicks) END::DOUBLE AS cpc
  FROM cur GROUP BY campaign
),
p AS (
  SELECT CASE WHEN sum(impressions) <> 0 THEN sum(clicks) / sum(impressions) END::DOUBLE AS ctr,
         CASE WHEN sum(clicks) <> 0 THEN sum(cost) / sum(clicks) END::DOUBLE AS cpc
  FROM cur
)
SELECT 'relative' AS rule, c.campaign, NULL::BIGINT AS ad_id, NULL::DATE AS report_date, c.cost
FROM c, p WHERE c.ctr < p.ctr AND c.cpc > p.cpc
UNION ALL
SELECT 'absolute', campaign, ad_id, report_date, cost::BIGINT
FROM cur
WHERE (CASE WHEN impressions = 0 THEN 0 ELSE clicks / impressions END) < 0.01
   OR coalesce((CASE WHEN clicks = 0 THEN 0 ELSE cost / clicks END) > 10, false)
"""


def budget_bands(spark: SparkSession, base_dir: str) -> DataFrame:
    """Band campaigns by pooled ctr into scale, pause or review."""
    return C.budget_bands(_current(spark, base_dir))


BUDGET_BANDS_SQL = f"""
WITH {CURRENT_AD_SPEND_CTE},
c AS (
  SELECT campaign,
    CASE WHEN sum(impressions) <> 0 THEN sum(clicks) / sum(impressions) END::DOUBLE AS ctr
  FROM cur GROUP BY campaign
)
SELECT campaign, ctr,
  CASE WHEN ctr IS NULL THEN NULL WHEN ctr > 0.05 THEN 'scale' WHEN ctr < 0.01 THEN 'pause'
       ELSE 'review' END AS band
FROM c
"""


def campaign_vs_overall(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean cost per ad-day per campaign against the mean over campaigns."""
    return C.campaign_vs_overall(_current(spark, base_dir))


CAMPAIGN_VS_OVERALL_SQL = f"""
WITH {CURRENT_AD_SPEND_CTE},
c AS (SELECT campaign, avg(cost) AS avg_cost FROM cur GROUP BY campaign),
o AS (SELECT avg(avg_cost) AS overall_avg FROM c)
SELECT campaign, avg_cost, overall_avg, avg_cost - overall_avg AS gap FROM c, o
"""


def ad_competition_rank(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ads ranked by ctr, cheaper clicks first on ties, sharing exact ties."""
    return C.ad_competition_rank(_current(spark, base_dir))


AD_COMPETITION_RANK_SQL = f"""
WITH {CURRENT_AD_SPEND_CTE},
a AS (
  SELECT ad_id,
    CASE WHEN sum(impressions) <> 0 THEN sum(clicks) / sum(impressions) END::DOUBLE AS ctr,
    CASE WHEN sum(clicks) <> 0 THEN sum(cost) / sum(clicks) END::DOUBLE AS cpc
  FROM cur GROUP BY ad_id
)
SELECT ad_id, ctr, cpc, (rank() OVER (ORDER BY ctr DESC, cpc ASC))::INT AS rnk
FROM a WHERE ctr IS NOT NULL AND cpc IS NOT NULL
"""


def campaign_visit_attribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Logged visits and clicks against reported impressions and clicks."""
    visits = unique_visits(read_table(spark, base_dir, "ad_visits"))
    return C.visit_attribution(visits, _current(spark, base_dir))


CAMPAIGN_VISIT_ATTRIBUTION_SQL = f"""
WITH {CURRENT_AD_SPEND_CTE},
v AS (SELECT DISTINCT ON (visit_id) * FROM ad_visits),
ac AS (SELECT ad_id, any_value(campaign) AS campaign FROM cur GROUP BY ad_id),
l AS (
  SELECT ac.campaign, count(*) AS logged_views, count(*) FILTER (WHERE clicked = 1) AS logged_clicks
  FROM v LEFT JOIN ac USING (ad_id) GROUP BY ac.campaign
),
r AS (
  SELECT campaign, sum(impressions)::BIGINT AS reported_impressions,
         sum(clicks)::BIGINT AS reported_clicks
  FROM cur GROUP BY campaign
)
SELECT coalesce(l.campaign, r.campaign) AS campaign,
  coalesce(logged_views, 0)::BIGINT AS logged_views, coalesce(logged_clicks, 0)::BIGINT AS logged_clicks,
  reported_impressions, reported_clicks,
  CASE WHEN logged_views <> 0 THEN logged_clicks / logged_views END::DOUBLE AS logged_ctr,
  CASE WHEN reported_impressions <> 0 THEN reported_clicks / reported_impressions END::DOUBLE
    AS reported_ctr
FROM l FULL JOIN r ON l.campaign IS NOT DISTINCT FROM r.campaign
"""


def campaign_daily_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each campaign's delivery on every calendar day, with click-through rate
    and cost per click over seven days and the change against a week before."""
    return C.daily_trend(_current(spark, base_dir))


CAMPAIGN_DAILY_TREND_SQL = f"""
WITH {CURRENT_AD_SPEND_CTE},
g AS (
  SELECT campaign, unnest(generate_series((SELECT min(report_date) FROM cur), (SELECT max(report_date) FROM cur), INTERVAL 1 DAY))::DATE AS day
  FROM (SELECT DISTINCT campaign FROM cur)
),
d AS (
  SELECT g.campaign, day, coalesce(sum(impressions), 0)::BIGINT AS impressions, coalesce(sum(clicks), 0)::BIGINT AS clicks,
    coalesce(sum(cost), 0)::BIGINT AS cost
  FROM g LEFT JOIN cur ON cur.campaign = g.campaign AND report_date = day GROUP BY ALL
),
r AS (
  SELECT *, sum(clicks) OVER w / nullif(sum(impressions) OVER w, 0) AS ctr_7d, sum(cost) OVER w / nullif(sum(clicks) OVER w, 0) AS cpc_7d
  FROM d WINDOW w AS (PARTITION BY campaign ORDER BY day ROWS 6 PRECEDING)
)
SELECT *, ctr_7d / nullif(lag(ctr_7d, 7) OVER (PARTITION BY campaign ORDER BY day), 0) AS ctr_vs_week_ago FROM r
"""
