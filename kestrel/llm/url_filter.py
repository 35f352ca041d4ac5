"""URL filtering by rules, and by trust and distrust that spread along links between hosts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.line_dedup import LOWER, UPPER
from kestrel.llm.tables import read, written

RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
"""Host and path of each rule, and its verdict."""
DAMPING = 0.85
TOLERANCE = 1e-9
"""Share of the seeds' weight that may still be moving when the spread ends."""
CUT_EVERY = 5
"""Links followed between two looks at what still moves."""


def host_of(url: Column) -> Column:
    """The host in lower case: from ``://`` to the next ``/``, ``?``, ``#`` or the end; else empty."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, UPPER, LOWER)


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule that covers the host or a parent domain of it and begins the path; else NULL."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        domain, _, start = rule.partition("/")
        fits = ((host == domain) | host.endswith(f".{domain}")) & path.startswith(f"/{start}")
        found = F.when(fits, rule).otherwise(found)
    return found


def host_links(pages: DataFrame) -> DataFrame:
    """Links between different hosts: source, target, and the share of the source's links."""
    link = r"""(?i)<a\s[^>]*?href\s*=\s*["']?\s*(?:https?:)?//([^/?#"'\s>]+)"""
    found = pages.select(F.col("host").alias("source"), F.explode(F.regexp_extract_all("html", F.lit(link), F.lit(1))).alias("target"))
    counts = found.withColumn("target", F.translate("target", UPPER, LOWER)).groupBy("source", "target").agg(F.count("*").alias("links"))
    counts = counts.filter("source <> '' AND source <> target")
    totals = counts.groupBy("source").agg(F.sum("links").alias("total"))
    return counts.join(totals, "source").select("source", "target", (F.col("links") / F.col("total")).alias("share"))


def spread(seeds: DataFrame, links: DataFrame) -> DataFrame:
    """Personalised PageRank from ``seeds`` (host, weight) along ``links``, as a sum over paths.

    Paths are followed until they reach no new host and next to no weight is
    left to move, so every host that a seed leads to has some weight.
    """
    moving, total = seeds, seeds
    reached, start = 0, seeds.agg(F.sum("weight")).first()[0] or 0.0
    while True:
        for _ in range(CUT_EVERY):
            moving = (
                moving.withColumnRenamed("host", "source")
                .join(links, "source")
                .groupBy(F.col("target").alias("host"))
                .agg(F.sum(F.col("weight") * F.col("share") * DAMPING).alias("weight"))
            )
            total = total.unionByName(moving)
        moving = written(moving, "url_filter")
        total = written(total.groupBy("host").agg(F.sum("weight").alias("weight")), "url_filter")
        before, reached = reached, total.count()
        left = moving.agg(F.sum("weight")).first()[0] or 0.0
        if reached == before and left <= TOLERANCE * start or not left:
            return total.select("host", (F.col("weight") * (1 - DAMPING)).alias("weight"))


def judge_urls(pages: DataFrame, rules: dict[str, str], margin: float = 1.0) -> DataFrame:
    """A verdict for every page: that of its longest matching rule, else that of its host.

    Hosts most of whose pages the rules allow are trusted seeds, and those most
    of whose pages they block are blocked seeds.  Trust flows from trusted
    hosts to those they link to; distrust flows backwards, to hosts that link
    to blocked ones.  A host is blocked when its distrust exceeds ``margin``
    times its trust, so one that neither reaches is allowed.

    Every row gets a verdict.  A NULL url, or one without ``://``, has an empty
    host and path and is allowed.  Other columns are ignored.

    Returns page_id, host, path, rule, verdict, trust and distrust.
    """
    rows = pages.select("page_id", "html", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    rule = matching_rule(F.col("host"), F.col("path"), rules)
    verdict = reduce(lambda rest, r: F.when(F.col("rule") == r[0], r[1]).otherwise(rest), rules.items(), F.lit(None).cast("string"))
    rows = rows.withColumn("rule", rule).withColumn("by_rule", verdict)
    links = written(host_links(rows), "url_filter")
    shares = rows.filter("host <> ''").groupBy("host").agg(
        F.avg((F.coalesce("by_rule", F.lit("")) == "allow").cast("double")).alias("allowed"),
        F.avg((F.coalesce("by_rule", F.lit("")) == "block").cast("double")).alias("blocked"),
    )
    shares = written(shares, "url_filter")
    backwards = links.groupBy("target").agg(F.count("*").alias("n")).join(links, "target")
    backwards = backwards.select(F.col("target").alias("source"), F.col("source").alias("target"), (1 / F.col("n")).alias("share"))
    seeds = {name: shares.filter(F.col(name) > 0.5).select("host", F.lit(1.0).alias("weight")) for name in ("allowed", "blocked")}
    trust, distrust = seeds["allowed"], seeds["blocked"]
    if not links.isEmpty():
        trust, distrust = spread(trust, links), spread(distrust, written(backwards, "url_filter"))
    hosts = (
        trust.withColumnRenamed("weight", "trust")
        .join(distrust.withColumnRenamed("weight", "distrust"), "host", "full")
        .fillna(0.0, ["trust", "distrust"])
    )
    by_host = F.when(F.col("distrust") > margin * F.col("trust"), "block").otherwise("allow")
    return (
        rows.drop("html")
        .join(hosts, "host", "left")
        .fillna(0.0, ["trust", "distrust"])
        .select("page_id", "host", "path", "rule", F.coalesce("by_rule", by_host).alias("verdict"), "trust", "distrust")
    )


def page_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which ``pages`` may be used, by their urls."""
    return judge_urls(read(spark, base_dir, "pages"), RULES)
