"""Stream jobs on files that arrive late, out of order and again."""

import datetime as dt

import pytest

from kestrel.session import run_dir
from kestrel.sources.tables import SCHEMAS
from kestrel.streaming import upsert, visits

DAY = dt.datetime(2026, 3, 1, 10, tzinfo=dt.timezone.utc)


def _visit(number, view, arrival, clicked=0):
    return (number, number % 3, DAY + dt.timedelta(hours=view), DAY + dt.timedelta(hours=arrival), 1.0, 30, 1.0, 1.0, "t", "c", 1, "x", clicked)


@pytest.fixture
def landing(spark):
    return f"{run_dir(spark, 'test_stream')}/landing"


def test_late_files_lose_no_visit_and_count_once(spark, landing):
    files = [
        [_visit(1, 0, 0), _visit(2, 50, 50, 1)],
        [_visit(3, 300, 300), _visit(2, 50, 50, 1)],
        [_visit(4, 1, 1, 1), _visit(1, 0, 0), _visit(5, 0, 40)],
    ]
    for rows in files:
        spark.createDataFrame(rows, SCHEMAS["ad_visits"]).coalesce(1).write.mode("append").parquet(landing)
        visits.start_visit_dedup(spark, landing, f"{landing}-table", f"{landing}-state").awaitTermination()
        visits.start_hourly_stats(spark, landing, f"{landing}-out", f"{landing}-stats").awaitTermination()
    assert sorted(r["visit_id"] for r in visits.read_visit_table(spark, f"{landing}-table").collect()) == [1, 2, 3, 4, 5]
    stats = visits.read_hourly_stats(spark, f"{landing}-out").collect()
    assert (sum(r["views"] for r in stats), sum(r["clicks"] for r in stats)) == (4, 2)
    assert [r["late_views"] for r in visits.read_late_views(spark, f"{landing}-out").collect()] == [1]


def test_merge_is_the_same_in_any_order_and_after_a_replay(spark, landing):
    def row(ad, day, loaded, clicks):
        return (ad, "c", day, 10, clicks, 1, DAY + dt.timedelta(hours=loaded))

    first, second = dt.date(2026, 3, 1), dt.date(2026, 3, 2)
    batches = [[row(1, first, 5, 50), row(2, second, 1, 1)], [row(1, first, 3, 30), row(3, None, 1, 9)], [row(2, second, 2, 2)]]
    results = []
    for name, order in (("a", (0, 1, 2)), ("b", (2, 1, 0))):
        root = f"{landing}-{name}"
        spark.createDataFrame([], upsert._SCHEMA).write.partitionBy("month", "batch_id").parquet(root)
        for batch_id, i in enumerate(order):
            for _ in range(2):
                upsert.merge_batch(spark.createDataFrame(batches[i], SCHEMAS["ad_spend"]), root, batch_id)
        results.append(sorted((r["ad_id"], r["clicks"]) for r in upsert.current_table(spark, root).collect()))
    assert results == [[(1, 50), (2, 2), (3, 9)]] * 2
