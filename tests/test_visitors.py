"""Funnels in true order and audience estimates against brute force."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from shoplens.functions import columns as C
from shoplens.plans import experiments, funnels
from shoplens.plans.audience import DailyAudiences
from shoplens.sources.tables import ORDERS, PAGEVIEWS, SCHEMAS, ShopTables

from .conftest import duck

NOON = dt.datetime(2022, 1, 1, 12)


def furthest(views: list[tuple], steps: list[str], minutes: int) -> int:
    """Tries every view of the first step and takes each next step as early as it can."""
    best = 0
    for i, (_, begun, url) in enumerate(views):
        if url == steps[0]:
            reached = 1
            for _, at, page in views[i + 1:]:
                if reached < len(steps) and page == steps[reached] and at <= begun + dt.timedelta(minutes=minutes):
                    reached += 1
            best = max(best, reached)
    return best


@pytest.mark.parametrize("hot_rows", [3, 10, 1_000_000])
def test_steps_in_order_do_not_depend_on_how_a_session_is_cut(spark, hot_rows):
    rng, steps = random.Random(21), ["/a", "/b", "/c", "/d"]
    sessions, rows = {}, []
    for key in range(120):
        for _ in range(rng.randint(1, 40)):
            view = (len(rows) * 2, NOON + dt.timedelta(minutes=rng.randint(0, 30) + len(rows) % 50), rng.choice([*steps, "/x"]))
            rows.append((view[0], view[1], key, view[2]))
            sessions.setdefault(key, []).append(view)
    pageviews = spark.createDataFrame(rows, SCHEMAS[PAGEVIEWS]).repartition(5)
    got = funnels.steps_reached(pageviews, [[s] for s in steps], 12, hot_rows).collect()
    expected = {key: furthest(views, steps, 12) for key, views in sessions.items() if any(v[2] != "/x" for v in views)}
    assert {r.website_session_id: r.reached for r in got} == expected
    assert set(expected.values()) == set(range(5))


def test_audiences_from_stored_days(spark, sf001, tmp_path):
    t, stored = ShopTables(spark, sf001), DailyAudiences(spark, str(tmp_path))
    early = lambda df: df.where(F.col("created_at") < C.ts("2022-05-17"))
    stored.add_days(t.sessions, early(t.pageviews), early(t.orders))
    before = stored.log.read().count()
    stored.add_days(t.sessions, t.pageviews, t.orders)
    assert stored.log.read_batch(0).count() == before and stored.log.read_batch(1).where("day < DATE'2022-05-17'").count() == 0
    exact = duck(sf001).execute("""
        WITH v AS (SELECT DISTINCT lower(regexp_replace(trim(split_part(pageview_url, '?', 1)), '/$', '')) AS page, s.user_id
                   FROM web_pageviews p JOIN web_sessions s USING (website_session_id)
                   WHERE p.created_at >= '2022-03-10' AND p.created_at < '2022-09-01')
        SELECT page, count(*), count(*) FILTER (user_id NOT IN (
            SELECT user_id FROM shop_orders WHERE created_at >= '2022-03-10' AND created_at < '2022-09-01')) FROM v GROUP BY 1
        """).fetchall()
    got = {r.page: r for r in stored.estimate(F.lit("all"), "2022-03-10", "2022-09-01").collect()}
    assert got.keys() == {page for page, *_ in exact}
    for page, visitors, without_order in exact:
        assert abs(got[page].visitors - visitors) <= 0.05 * visitors
        assert abs(got[page].visitors_without_order - without_order) <= 0.05 * visitors


def test_daily_reading_seldom_reports_an_effect_that_is_not_there(spark):
    """Made-up tests in which both pages convert alike, each read on all of its 60 days."""
    rng, alarms, start = random.Random(22), 0, dt.datetime(2022, 1, 1)
    for _ in range(4):
        views, orders = [], []
        for i in range(6000):
            at = start + dt.timedelta(minutes=rng.randrange(60 * 1440))
            views.append((i, at, i, rng.choice(["/billing", "/billing-2"])))
            if rng.random() < 0.5:
                orders.append((i, at, i, i, 1, 1, None, None))
        rows = experiments.billing_test_monitor(
            spark.createDataFrame(views, SCHEMAS[PAGEVIEWS]), spark.createDataFrame(orders, SCHEMAS[ORDERS]),
            start="2022-01-01", end="2022-03-02").orderBy("test_date").collect()
        values = [r.p_value for r in rows]
        assert len(rows) == 60 and values == sorted(values, reverse=True)
        alarms += values[-1] <= 0.05
    assert alarms <= 1
