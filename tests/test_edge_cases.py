"""A tiny hand-made shop that pins the semantic choices of the analyses.

All rows are made up for these tests. Six sessions in January and February
2024 (7 January is a Sunday); pageviews one minute apart with ids in click
order; three orders.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shoplens.functions import columns as C
from shoplens.plans import behaviour, bounce, experiments, funnels, model, views
from shoplens.sources.tables import ORDER_ITEMS, ORDERS, PAGEVIEWS, REFUNDS, SCHEMAS, SESSIONS

D = dt.datetime

SESSION_ROWS = [
    # id, start, user, repeat, source, campaign, referrer, pages
    (1, D(2024, 1, 1, 10, 0), 1, 0, "gsearch", "nonbrand", "https://search.example/q",
     ["/home", "/products", "/product-a", "/cart", "/shipping", "/billing", "/thanks"]),
    (2, D(2024, 1, 1, 11, 0), 2, 0, "gsearch", "nonbrand", "a.example", ["/lander-1"]),
    (3, D(2024, 1, 6, 23, 59), 3, 0, "gsearch", "nonbrand", None, ["/lander-1", "/home", "/billing-2", "/billing-2"]),
    (4, D(2024, 1, 7, 22, 0), 1, 1, None, None, "https://www.gsearch.com", ["/home"]),
    (5, D(2024, 1, 8, 0, 0), 4, 0, "socialbook", "pilot", None, []),
    (6, D(2024, 2, 1, 10, 0), 1, 1, "bsearch", "brand", None, ["/home", "/products", "/products", "/product-b"]),
]
ORDER_ROWS = [
    (1, D(2024, 1, 1, 10, 6), 1, 1, 1, 2, "80.00", "30.00"),
    (2, D(2024, 1, 7, 0, 3), 3, 3, 1, 1, "50.00", "20.00"),
    (3, D(2024, 2, 1, 10, 6), 6, 1, 2, 1, "30.00", "10.00"),
]


@pytest.fixture(scope="module")
def shop(spark):
    from decimal import Decimal
    sessions, pageviews, next_id = [], [], 1
    for sid, start, user, rep, src, camp, ref, pages in SESSION_ROWS:
        sessions.append((sid, start, user, rep, src, camp, None, "desktop", ref))
        for i, url in enumerate(pages):
            pageviews.append((next_id, start + dt.timedelta(minutes=i), sid, url))
            next_id += 1
    orders = [(o, t, s, u, p, n, Decimal(pr), Decimal(c)) for o, t, s, u, p, n, pr, c in ORDER_ROWS]
    items = [(11, D(2024, 1, 1, 10, 6), 1, 1, 1, Decimal("50.00"), Decimal("20.00")),
             (12, D(2024, 1, 1, 10, 6), 1, 2, 0, Decimal("30.00"), Decimal("10.00")),
             (21, D(2024, 1, 7, 0, 3), 2, 1, 1, Decimal("50.00"), Decimal("20.00")),
             (31, D(2024, 2, 1, 10, 6), 3, 2, 1, Decimal("30.00"), Decimal("10.00"))]
    refunds = [(1, D(2024, 1, 10, 9, 0), 12, 1, Decimal("30.00"))]
    return {
        "s": spark.createDataFrame(sessions, SCHEMAS[SESSIONS]),
        "pv": spark.createDataFrame(pageviews, SCHEMAS[PAGEVIEWS]),
        "o": spark.createDataFrame(orders, SCHEMAS[ORDERS]),
        "oi": spark.createDataFrame(items, SCHEMAS[ORDER_ITEMS]),
        "rf": spark.createDataFrame(refunds, SCHEMAS[REFUNDS]),
    }


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_dimension_keeps_sessions_with_pageviews(shop):
    dim = {r["session_id"]: r for r in model.dim_session_activity(shop["s"], shop["pv"]).collect()}
    assert sorted(dim) == [1, 2, 3, 4, 6]
    assert [s for s, r in dim.items() if r["is_bounced"] == 1] == [2, 4]
    assert dim[1]["referrer_domain"] == "search.example/q" and dim[2]["referrer_domain"] == "example"
    assert dim[3]["landing_page"] == "/lander-1"


def test_channel_rules_and_referrer_variant(shop):
    shop_rules = dict(rows(model.channel_group(shop["s"], shop["pv"])))
    by_referrer = dict(rows(model.channel_group_by_referrer(shop["s"], shop["pv"])))
    assert shop_rules[4] == "direct_type_in" and by_referrer[4] == "organic"
    assert shop_rules[1] == "paid_nonbrand" and shop_rules[6] == "paid_brand"


def test_daily_report_loses_order_after_midnight(shop):
    dim = model.session_dimension(shop["s"], shop["pv"])
    daily = views.daily_channel_summary(dim, model.fact_orders(shop["o"]), end="2024-03-01")
    assert daily.count() == 4
    assert daily.agg(F.sum("total_revenue_usd")).collect()[0][0] == 110.0
    by_session = views.daily_channel_summary(dim, model.fact_orders(shop["o"]), end="2024-03-01",
                                             attribute_to="session")
    assert by_session.agg(F.sum("total_revenue_usd")).collect()[0][0] == 160.0


def test_loyalty_and_cohorts(shop):
    dim = model.session_dimension(shop["s"], shop["pv"])
    loyalty = {r["order_id"]: r for r in views.customer_loyalty(model.fact_orders(shop["o"]), dim).collect()}
    assert loyalty[3]["order_number"] == 2 and loyalty[3]["days_since_last_purchase"] == 31.0
    assert loyalty[1]["days_since_last_purchase"] == 0.0 and loyalty[2]["buyer_type"] == "First-Time Buyer"
    cohorts = {r["order_id"]: r["cohort_index"] for r in views.customer_cohorts(model.fact_orders(shop["o"])).collect()}
    assert cohorts == {1: 0, 2: 0, 3: 1}


def test_views_repeat_per_order(shop):
    landing = views.session_landing_pages(shop["s"], shop["pv"], model.fact_orders(shop["o"]))
    assert landing.count() == 6
    assert landing.filter(F.col("landing_page").isNull()).select("website_session_id").collect()[0][0] == 5
    assert views.billing_exposures(shop["s"], shop["pv"], shop["o"]).count() == 3


def test_bounce_over_all_time_against_truncated(shop):
    assert rows(bounce.bounce_rate(shop["pv"], end="2024-01-07")) == [(3, 1, 0.3333)]
    assert rows(bounce.bounce_rate_truncated(shop["pv"], end="2024-01-07")) == [(3, 2, 0.6667)]


def test_bounce_rate_truncated_on_empty_input(shop):
    assert rows(bounce.bounce_rate_truncated(shop["pv"], end="2000-01-01")) == [(0, None, None)]
    assert rows(bounce.bounce_rate(shop["pv"], end="2000-01-01")) == [(0, 0, None)]


def test_every_view_of_a_landing_page_counts(shop):
    every = dict((r[0], r[1:]) for r in rows(bounce.bounce_by_landing_page(shop["s"], shop["pv"], end="2025-01-01",
                                                                           after_id=0)))
    assert every == {"/home": (2, 0, 0.0), "/lander-1": (2, 1, 0.5)}
    first = dict((r[0], r[1]) for r in rows(bounce.bounce_by_landing_page(shop["s"], shop["pv"], end="2025-01-01",
                                                                          after_id=0, first_only=True)))
    assert first == {"/home": 1, "/lander-1": 2}


def test_weeks_end_on_sunday(shop):
    got = rows(bounce.bounce_weekly(shop["s"], shop["pv"], start="2024-01-01", end="2024-02-01"))
    assert got == [(dt.date(2024, 1, 7), 0.25, 2, 2)]


def test_funnel_denominators_include_sessions_without_views(shop):
    steps = ["/products", "/product-a", "/cart", "/shipping", "/billing", "/thanks"]
    got = rows(funnels.funnel_summary(shop["s"], shop["pv"], steps, start="2024-01-01", end="2024-02-01"))[0]
    assert got[0] == 3 and got[1] == pytest.approx(1 / 3) and all(r == 1.0 for r in got[2:])
    rates = rows(funnels.funnel_step_rates(shop["s"], shop["pv"], steps, start="2024-01-01", end="2024-02-01"))[0]
    assert list(rates) == list(got[1:])


def test_next_page_in_views_and_in_sessions(shop):
    clicks = {r[0]: r for r in rows(funnels.next_page_clicks(
        shop["pv"], targets=["/product-a", "/product-b"], start="2024-01-01", split="2024-01-15", end="2024-03-01"))}
    assert clicks["post_product"][1:4] == (2, 1, 50.0)
    sessions = {r[0]: r for r in rows(funnels.next_page_sessions(
        shop["pv"], targets=["/product-a", "/product-b"], split="2024-01-15", end="2024-03-01"))}
    assert sessions["post_production"][1:4] == (1, 1, 1.0)


def test_landing_lift_can_be_negative(shop):
    got = rows(experiments.conversion_lift(shop["s"], shop["pv"], shop["o"], end="2024-01-08", after_id=0,
                                           projection=("2024-01-01", "2024-01-08")))
    assert got == [(pytest.approx(-1.5),)]


def test_billing_lift_fan_out_flips_sign(shop):
    ranges = {"test": ("2024-01-01", "2024-01-08"), "projection": ("2024-01-01", "2024-01-08")}
    assert rows(experiments.revenue_lift(shop["pv"], shop["o"], **ranges)) == [(40.0,)]
    assert rows(experiments.revenue_lift(shop["pv"], shop["o"], per_session=True, **ranges)) == [(-60.0,)]


def test_cross_sell_keeps_orders_without_add_ons(shop):
    got = {r[0]: r[1:6] for r in rows(behaviour.cross_sell_matrix(shop["o"], shop["oi"], start="2024-01-01"))}
    assert got == {1: (2, 0, 1, 0, 0), 2: (1, 0, 0, 0, 0)}


def test_repeat_visits_and_return_times(shop):
    assert sorted(rows(behaviour.repeat_session_histogram(shop["s"], "2024-01-01", "2024-01-08"))) == [(0, 2), (1, 1)]
    back = rows(behaviour.days_to_return(shop["s"], "2024-01-01", "2024-01-08"))[0]
    assert back == (1, 6.5, 6.5, 6.5)
    second = rows(behaviour.days_to_second_session(shop["s"], "2024-01-01", "2024-01-08"))[0]
    assert second == (6.5, 6.5, 6.5, 1)


def test_half_up_rounding_of_ties(spark):
    df = spark.createDataFrame([(1, 8), (57, 200), (5, 0)], "n long, d long")
    got = [r[0] for r in df.select(C.rounded_ratio(F.col("n"), F.col("d"), 2)).collect()]
    assert got == [0.13, 0.29, None]


def test_upsert_replaces_whole_rows_by_key(spark):
    from shoplens.sinks.versioned import upsert
    current = spark.createDataFrame([(1, "a"), (2, "b")], "k long, v string")
    updates = spark.createDataFrame([(2, "B"), (3, "C")], "k long, v string")
    once = upsert(current, updates, ["k"])
    assert sorted(rows(once)) == [(1, "a"), (2, "B"), (3, "C")]
    assert sorted(rows(upsert(once, updates, ["k"]))) == sorted(rows(once))


def test_funnel_by_device_cleans_tags_and_urls(spark):
    # Made-up sessions: URL and device spellings vary; session 3 has no pageviews.
    pages = {
        1: ("desktop", ["/products", "/the-velvet-fox", "/cart/", " /SHIPPING ", "/billing-2", "/thank-you-for-your-order"]),
        2: (" Mobile", ["/products/", "/products"]),
        3: ("mobile", []),
        4: (None, ["/the-cocoa-koala", "/cart", "/cart"]),
        5: ("", ["/home"]),
        6: ("desktop", ["/the-woolly-otter"]),
    }
    start = D(2024, 3, 1)
    sessions = [(sid, start, sid, 0, None, None, None, dev, None) for sid, (dev, _) in pages.items()]
    views = [(sid * 10 + i, start, sid, url) for sid, (_, urls) in pages.items() for i, url in enumerate(urls)]
    s = spark.createDataFrame(sessions, SCHEMAS[SESSIONS])
    pv = spark.createDataFrame(views, SCHEMAS[PAGEVIEWS])
    got = {r[0]: tuple(r[1:]) for r in funnels.funnel_by_device(s, pv).collect()}
    assert got == {
        # sessions, six step counts, six step-to-step rates; a step can be reached without the previous one
        "desktop": (2, 1, 2, 1, 1, 1, 1, 0.5, 2.0, 0.5, 1.0, 1.0, 1.0),
        "mobile": (2, 1, 0, 0, 0, 0, 0, 0.5, 0.0, None, None, None, None),
        None: (2, 0, 1, 1, 0, 0, 0, 0.0, None, 1.0, 0.0, None, None),
    }
