"""Significance test of the billing experiment against a direct computation."""

from __future__ import annotations

import math

from shoplens import jobs

from .conftest import duck, same_value

ARM_COUNTS = """
WITH pv AS (SELECT DISTINCT * FROM web_pageviews), o AS (SELECT DISTINCT * FROM shop_orders),
arms AS (SELECT DISTINCT website_session_id, pageview_url FROM pv
         WHERE pageview_url IN ('/billing', '/billing-2')
           AND created_at >= TIMESTAMP '2021-09-10' AND created_at < TIMESTAMP '2021-11-10')
SELECT pageview_url, count(*),
       count(*) FILTER (WHERE website_session_id IN (SELECT website_session_id FROM o))
FROM arms GROUP BY 1
"""


def test_billing_significance_matches_two_proportion_test(spark, sf001):
    got = jobs.billing_test_significance(spark, sf001).collect()[0]
    counts = {page: (n, c) for page, n, c in duck(sf001).execute(ARM_COUNTS).fetchall()}
    n1, c1 = counts["/billing"]
    n2, c2 = counts["/billing-2"]
    p1, p2, pooled = c1 / n1, c2 / n2, (c1 + c2) / (n1 + n2)
    z = (p2 - p1) / math.sqrt(pooled * (1 - pooled) * (1 / n1 + 1 / n2))
    expected = (n1, c1, n2, c2, p1, p2, p2 - p1, z, math.erfc(abs(z) / math.sqrt(2)))
    assert all(same_value(a, b) for a, b in zip(tuple(got), expected)), (tuple(got), expected)
