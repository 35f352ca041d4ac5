"""Ad delivery KPIs: per-row ratios, campaign summaries, rankings and actions.

All campaign-level operators start from the *current* delivery report (the
latest restatement per ad and day, see :mod:`kestrel.operators.dedup`).  Sums
are hash aggregates with map-side combine, so a campaign holding most rows is
pre-aggregated inside each task before the shuffle.  The campaign summary has
one row per campaign (a dimension-sized table), so ordering it is cheap;
ad-level ranking uses the distributed ranker in :mod:`kestrel.operators.ordered`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kestrel.functions.columns import round_half_even, safe_divide
from kestrel.operators.ordered import competition_rank


def row_ratios(current: DataFrame) -> DataFrame:
    """Unrounded row-level ctr = clicks/impressions, cpc = cost/clicks and
    cpm = 1000 cost/impressions; NULL on a zero denominator or NULL input."""
    return current.select(
        "*",
        safe_divide("clicks", "impressions").alias("ctr"),
        safe_divide("cost", "clicks").alias("cpc"),
        safe_divide(F.lit(1000.0) * F.col("cost"), "impressions").alias("cpm"),
    )


def ad_row_kpis(current: DataFrame) -> DataFrame:
    """Per ad and day KPIs rounded half-to-even as reported (ctr 4 dp,
    cpc and cpm 2 dp)."""
    r = row_ratios(current)
    return r.select(
        "ad_id",
        "report_date",
        "campaign",
        round_half_even("ctr", 4).alias("ctr"),
        round_half_even("cpc", 2).alias("cpc"),
        round_half_even("cpm", 2).alias("cpm"),
    )


def campaign_totals(current: DataFrame, by: str = "campaign") -> DataFrame:
    """Summed counters and pooled ratios per campaign."""
    sums = current.groupBy(by).agg(
        F.sum("impressions").cast("long").alias("impressions"),
        F.sum("clicks").cast("long").alias("clicks"),
        F.sum("cost").cast("long").alias("cost"),
    )
    return sums.select(
        "*",
        safe_divide("clicks", "impressions").alias("ctr"),
        safe_divide("cost", "clicks").alias("cpc"),
    )


def campaign_summary(current: DataFrame) -> DataFrame:
    """One row per campaign: counters, pooled ctr and cpc, spend share (%),
    efficiency = ctr/cpc, and the budget action.

    ``action`` is 'scale' for the most efficient campaign and 'pause' for the
    least (ties to the larger spend share, then the campaign name); campaigns
    without an efficiency are never chosen; one campaign first both ways is
    'scale'; all others 'keep'.
    """
    totals = campaign_totals(current)
    total_cost = totals.agg(F.sum("cost").alias("t"))
    summary = totals.select(
        "*",
        (F.lit(100.0) * safe_divide("cost", total_cost.scalar())).alias("spend_share"),
        safe_divide("ctr", "cpc").alias("efficiency"),
    )
    share_desc = F.coalesce(-F.col("spend_share"), F.lit(float("inf")))
    has_eff = F.col("efficiency").isNotNull()
    picks = summary.agg(
        F.min_by(
            "campaign", F.when(has_eff, F.struct(-F.col("efficiency"), share_desc, F.col("campaign")))
        ).alias("scale"),
        F.min_by(
            "campaign", F.when(has_eff, F.struct(F.col("efficiency"), share_desc, F.col("campaign")))
        ).alias("pause"),
    )
    scale = picks.select("scale").scalar()
    pause = picks.select("pause").scalar()
    action = (
        F.when(F.col("campaign") == scale, "scale")
        .when(F.col("campaign") == pause, "pause")
        .otherwise("keep")
    )
    return summary.select(
        "campaign",
        "impressions",
        "clicks",
        "cost",
        "ctr",
        "cpc",
        "spend_share",
        "efficiency",
        action.alias("action"),
    )


def campaign_mean_ratios(current: DataFrame) -> DataFrame:
    """Mean of row-level ctr and cpc per campaign in long form, with the best
    and worst campaign per metric (ties to the alphabetically first)."""
    r = row_ratios(current)
    means = r.groupBy("campaign").agg(
        F.avg("ctr").alias("ctr"), F.avg("cpc").alias("cpc")
    )
    long = means.select(
        "campaign",
        F.explode(
            F.array(
                F.struct(F.lit("ctr").alias("metric"), F.col("ctr").alias("value")),
                F.struct(F.lit("cpc").alias("metric"), F.col("cpc").alias("value")),
            )
        ).alias("m"),
    ).select(F.col("m.metric").alias("metric"), "campaign", F.col("m.value").alias("value"))
    # higher is better for ctr, lower for cpc
    signed = F.when(F.col("metric") == "ctr", F.col("value")).otherwise(-F.col("value"))
    w = Window.partitionBy("metric")
    best = F.min_by("campaign", F.when(signed.isNotNull(), F.struct(-signed, F.col("campaign")))).over(w)
    worst = F.min_by("campaign", F.when(signed.isNotNull(), F.struct(signed, F.col("campaign")))).over(w)
    return long.select(
        "metric",
        "campaign",
        "value",
        (F.col("campaign") == best).alias("is_best"),
        (F.col("campaign") == worst).alias("is_worst"),
    ).select(
        "metric",
        "campaign",
        "value",
        F.coalesce("is_best", F.lit(False)).alias("is_best"),
        F.coalesce("is_worst", F.lit(False)).alias("is_worst"),
    )


def campaign_vs_benchmark(current: DataFrame) -> DataFrame:
    """Campaign pooled ctr/cpc against the pooled overall ratios and the
    plain mean of campaign ratios."""
    camp = campaign_totals(current)
    pooled = current.agg(
        safe_divide(F.sum("clicks"), F.sum("impressions")).alias("pooled_ctr"),
        safe_divide(F.sum("cost"), F.sum("clicks")).alias("pooled_cpc"),
    )
    mean_ctr = camp.agg(F.avg("ctr")).scalar()
    pooled_ctr = pooled.select("pooled_ctr").scalar()
    pooled_cpc = pooled.select("pooled_cpc").scalar()
    out = camp.select(
        "campaign",
        "ctr",
        "cpc",
        pooled_ctr.alias("pooled_ctr"),
        pooled_cpc.alias("pooled_cpc"),
        mean_ctr.alias("mean_ctr"),
    )
    return out.select(
        "*",
        (F.col("ctr") > F.col("pooled_ctr")).alias("ctr_above_pooled"),
        (F.col("cpc") < F.col("pooled_cpc")).alias("cpc_below_pooled"),
        (F.col("ctr") > F.col("mean_ctr")).alias("ctr_above_mean"),
    )


def _rank_over_campaigns(metric: str, ascending: bool) -> F.Column:
    # 1 + campaigns strictly better; NULL metrics are neither ranked nor counted.
    m = F.col(metric)
    order = m.asc() if ascending else m.desc()
    w = Window.partitionBy(m.isNull()).orderBy(order)
    return F.when(m.isNotNull(), F.rank().over(w))


def campaign_ranking(current: DataFrame) -> DataFrame:
    """Ranks of campaigns by ctr, cpc, clicks, efficiency and (ctr desc, cpc asc)."""
    t = campaign_totals(current).select(
        "*", safe_divide("ctr", "cpc").alias("efficiency")
    )
    both = F.col("ctr").isNotNull() & F.col("cpc").isNotNull()
    combined_w = Window.partitionBy(both).orderBy(F.col("ctr").desc(), F.col("cpc").asc())
    return t.select(
        "campaign",
        _rank_over_campaigns("ctr", False).cast("int").alias("rank_ctr"),
        _rank_over_campaigns("cpc", True).cast("int").alias("rank_cpc"),
        _rank_over_campaigns("clicks", False).cast("int").alias("rank_clicks"),
        _rank_over_campaigns("efficiency", False).cast("int").alias("rank_efficiency"),
        F.when(both, F.rank().over(combined_w)).cast("int").alias("rank_combined"),
    )


def wasted_spend(current: DataFrame, ctr_floor: float = 0.01, cpc_cap: float = 10.0) -> DataFrame:
    """Two rules.  'relative': campaigns whose pooled ctr is below and pooled
    cpc above the overall pooled values.  'absolute': ad-days with ctr below
    ``ctr_floor`` or cpc above ``cpc_cap`` (a zero denominator counts as 0)."""
    camp = campaign_totals(current)
    pooled = current.agg(
        safe_divide(F.sum("clicks"), F.sum("impressions")).alias("ctr"),
        safe_divide(F.sum("cost"), F.sum("clicks")).alias("cpc"),
    )
    relative = camp.where(
        (F.col("ctr") < pooled.select("ctr").scalar()) & (F.col("cpc") > pooled.select("cpc").scalar())
    ).select(
        F.lit("relative").alias("rule"),
        "campaign",
        F.lit(None).cast("long").alias("ad_id"),
        F.lit(None).cast("date").alias("report_date"),
        F.col("cost").cast("long").alias("cost"),
    )
    ctr0 = safe_divide("clicks", "impressions", on_zero=0.0)
    cpc0 = safe_divide("cost", "clicks", on_zero=0.0)
    cpc0 = F.when(F.col("cost").isNull(), F.lit(None).cast("double")).otherwise(cpc0)
    absolute = current.where((ctr0 < ctr_floor) | F.coalesce(cpc0 > cpc_cap, F.lit(False))).select(
        F.lit("absolute").alias("rule"),
        "campaign",
        "ad_id",
        "report_date",
        F.col("cost").cast("long").alias("cost"),
    )
    return relative.unionByName(absolute)


def budget_bands(current: DataFrame, scale_above: float = 0.05, pause_below: float = 0.01) -> DataFrame:
    """Band each campaign by pooled ctr: scale, pause or review."""
    t = campaign_totals(current)
    band = (
        F.when(F.col("ctr").isNull(), F.lit(None).cast("string"))
        .when(F.col("ctr") > scale_above, "scale")
        .when(F.col("ctr") < pause_below, "pause")
        .otherwise("review")
    )
    return t.select("campaign", "ctr", band.alias("band"))


def campaign_vs_overall(current: DataFrame) -> DataFrame:
    """Mean cost per ad-day per campaign against the plain mean of the
    campaign means, and the gap."""
    per = current.groupBy("campaign").agg(F.avg("cost").alias("avg_cost"))
    overall = per.agg(F.avg("avg_cost")).scalar()
    return per.select(
        "campaign",
        "avg_cost",
        overall.alias("overall_avg"),
        (F.col("avg_cost") - overall).alias("gap"),
    )


def ad_totals(current: DataFrame) -> DataFrame:
    """Per ad: summed counters and pooled ctr and cpc."""
    return campaign_totals(current, by="ad_id")


def ad_competition_rank(current: DataFrame) -> DataFrame:
    """Rank ads by ctr (higher first), then cpc (lower first); exact ties share
    a rank.  Ads without a ctr or cpc are left out."""
    ads = ad_totals(current).where(F.col("ctr").isNotNull() & F.col("cpc").isNotNull())
    ranked = competition_rank(
        ads, [F.col("ctr").desc(), F.col("cpc").asc()], ["ctr", "cpc"], name="rnk"
    )
    return ranked.select("ad_id", "ctr", "cpc", "rnk")


def visit_attribution(visits: DataFrame, current: DataFrame) -> DataFrame:
    """Logged visits and clicks against reported impressions and clicks per
    campaign.  Visits of ads missing from the reports form campaign NULL."""
    ad_campaign = current.select("ad_id", "campaign").dropDuplicates(["ad_id"])
    logged = (
        visits.select("ad_id", "clicked")
        .groupBy("ad_id")
        .agg(
            F.count(F.lit(1)).alias("views"),
            F.count_if(F.col("clicked") == 1).alias("clicks"),
        )
        .join(ad_campaign, on="ad_id", how="left")
        .groupBy("campaign")
        .agg(
            F.sum("views").alias("logged_views"),
            F.sum("clicks").alias("logged_clicks"),
        )
    )
    reported = current.groupBy(F.col("campaign").alias("r_campaign")).agg(
        F.sum("impressions").cast("long").alias("reported_impressions"),
        F.sum("clicks").cast("long").alias("reported_clicks"),
    )
    joined = logged.join(
        reported, on=F.col("campaign").eqNullSafe(F.col("r_campaign")), how="full"
    )
    return joined.select(
        F.coalesce(F.col("campaign"), F.col("r_campaign")).alias("campaign"),
        F.coalesce("logged_views", F.lit(0)).cast("long").alias("logged_views"),
        F.coalesce("logged_clicks", F.lit(0)).cast("long").alias("logged_clicks"),
        "reported_impressions",
        "reported_clicks",
        safe_divide(F.coalesce("logged_clicks", F.lit(0)), "logged_views").alias("logged_ctr"),
        safe_divide("reported_clicks", "reported_impressions").alias("reported_ctr"),
    )


def daily_trend(spend: DataFrame) -> DataFrame:
    """One row per campaign and day between the first and last report of all
    campaigns.  Days are summed first, so a window holds only a campaign's days."""
    measures = ["impressions", "clicks", "cost"]
    daily = spend.groupBy("campaign", F.col("report_date").alias("day")).agg(*[F.sum(c).alias(c) for c in measures])
    span = spend.agg(F.min("report_date").alias("first"), F.max("report_date").alias("last"))
    days = spend.select("campaign").distinct().crossJoin(F.broadcast(span)).select("campaign", F.explode(F.sequence("first", "last")).alias("day"))
    whole = days.join(daily, ["campaign", "day"], "left").fillna(0, measures)
    by_day = Window.partitionBy("campaign").orderBy("day")
    week = {c: F.sum(c).over(by_day.rowsBetween(-6, 0)) for c in measures}
    rates = whole.withColumns({"ctr_7d": safe_divide(week["clicks"], week["impressions"]), "cpc_7d": safe_divide(week["cost"], week["clicks"])})
    return rates.withColumn("ctr_vs_week_ago", safe_divide(F.col("ctr_7d"), F.lag("ctr_7d", 7).over(by_day)))
