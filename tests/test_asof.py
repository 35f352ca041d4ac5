"""As-of joins against a plain search, and the jobs that use them."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from kestrel.operators.asof import as_of_join
from kestrel.operators.scoring import with_policy
from kestrel.plans import ad_history as P
from tests.oracle import assert_same, duck

START = dt.datetime(2026, 1, 1)


@pytest.mark.parametrize("slice_seconds", [60, 86_400])
def test_equals_a_plain_search_with_ties_gaps_and_many_rules(spark, slice_seconds):
    chooser = random.Random(slice_seconds)
    moment = lambda days: START + dt.timedelta(hours=chooser.randint(0, 24 * days))
    rules = [(moment(40) if i % 9 else moment(400), chooser.choice("ab"), i) for i in range(800)] + [(None, "a", 1), (START, None, 2)]
    rows = [(i, moment(420) - dt.timedelta(days=5), chooser.choice("abc")) for i in range(500)] + [(900, None, "a"), (901, START, None)]
    left = spark.createDataFrame(rows, "i int, at timestamp, name string")
    right = spark.createDataFrame(rules, "since timestamp, name string, rule int")
    found = {row.i: (row.since, row.rule) for row in as_of_join(left, right, "at", "since", ["name"], slice_seconds).collect()}
    assert len(found) == len(rows)
    for i, at, name in rows:
        known = [(since, rule) for since, own, rule in rules if None not in (since, at, name) and own == name and since <= at]
        assert found[i] == max(known, default=(None, None))


def test_policies_are_found_without_comparing_all_of_them(spark):
    policies = spark.createDataFrame([("1", 0.5, START), ("3", 0.7, START), ("2", 0.6, START), ("4", 0.8, START + dt.timedelta(days=9))], "policy_version string, threshold double, effective_ts timestamp")
    requests = spark.range(12).select("id", F.timestamp_add("day", F.col("id").cast("int") - 1, F.lit(START)).alias("at"))
    joined = with_policy(requests, policies, "at")
    assert "NestedLoop" not in joined._jdf.queryExecution().executedPlan().toString()
    found = {row.id: (row.policy_version, row.threshold) for row in joined.collect()}
    assert found == {i: (None, None) if i < 1 else ("3", 0.7) if i < 10 else ("4", 0.8) for i in range(12)}


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_visit_ad_history_equals_sql(spark, request, which):
    base = request.getfixturevalue(which)
    assert_same(P.visit_ad_history(spark, base), duck(base, P.VISIT_AD_HISTORY_SQL), ["visit_id"])


def test_later_reports_never_change_a_visit(spark):
    at = lambda hours: START + dt.timedelta(hours=hours)
    visits = spark.createDataFrame([(1, 1, 7, at(30)), (2, 0, 7, at(60)), (3, 0, 8, at(60))], "visit_id long, clicked int, ad_id long, ts timestamp")
    reports = [(7, START.date(), 100, 4, None, at(24)), (7, START.date(), 100, 4, None, at(24)), (7, START.date(), 80, 2, 5, at(48)), (7, at(48).date(), 10, 1, 3, at(61))]
    table = spark.createDataFrame(reports, "ad_id long, report_date date, impressions int, clicks int, cost int, loaded_at timestamp")
    found = {tuple(row) for row in P.with_track_record(visits, table).collect()}
    assert found == {(1, 1, 1, 100, 4, 0, 0.04), (2, 0, 1, 80, 2, 5, 0.025), (3, 0, 0, 0, 0, 0, None)}
