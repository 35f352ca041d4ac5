"""Customer, product and daily campaign reports against SQL on the same tables."""

import pytest

from kestrel.plans import campaigns, customers
from tests.oracle import assert_same, duck

REPORTS = [
    (customers.product_catalogue, customers.PRODUCT_CATALOGUE_SQL),
    (customers.basket_pairs, customers.BASKET_PAIRS_SQL),
    (customers.customer_segmentation, customers.CUSTOMER_SEGMENTATION_SQL),
    (customers.customer_retention, customers.CUSTOMER_RETENTION_SQL),
    (campaigns.campaign_daily_trend, campaigns.CAMPAIGN_DAILY_TREND_SQL),
]


@pytest.mark.parametrize("which", ["sf001", "odd"])
@pytest.mark.parametrize("report, sql", REPORTS, ids=[report.__name__ for report, _ in REPORTS])
def test_report_matches_sql(spark, request, which, report, sql):
    base = request.getfixturevalue(which)
    got = report(spark, base)
    expected = duck(base, sql)
    assert len(expected)
    assert_same(got, expected, keys=got.columns[:2])
