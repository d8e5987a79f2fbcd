"""Automated visits among made-up ones, each close to a limit."""

from __future__ import annotations

import datetime as dt

import pytest

from shoplens.plans.automated import automated_visits
from shoplens.sources.tables import ORDERS, PAGEVIEWS, SCHEMAS

START = dt.datetime(2022, 1, 1)


@pytest.mark.parametrize("hot_rows", [3, 1_000_000])
def test_each_reason_and_what_speaks_for_a_person(spark, hot_rows):
    sessions, views, orders = [], [], []

    def visit(key: int, user: int, seconds: list[int], ordered: bool = False) -> None:
        sessions.append((key, user, START))
        views.extend((1000 * key + i, START + dt.timedelta(seconds=s), key, "/home") for i, s in enumerate(seconds))
        if ordered:
            orders.append((key, START, key, user, 1, 1, None, None))

    visit(1, 1, [0, 86400])
    visit(2, 2, [0, 86401])
    visit(3, 3, [0, 86401], ordered=True)
    visit(4, 4, [*range(29)])
    visit(5, 5, [*range(30)])
    visit(6, 6, [2 * i for i in range(30)])
    for i in range(10):
        visit(100 + i, 10, [] if i else [0])  # nine of ten visits without a pageview
        visit(200 + i, 20, [] if i > 1 else [0])  # eight of ten
        visit(300 + i, 30, [] if i else [0], ordered=not i)  # ordered once
    for i in range(9):
        visit(400 + i, 40, [])  # too few to tell
    found = automated_visits(
        spark.createDataFrame(sessions, "website_session_id long, user_id long, created_at timestamp_ntz"),
        spark.createDataFrame(views, SCHEMAS[PAGEVIEWS]), spark.createDataFrame(orders, SCHEMAS[ORDERS]), hot_rows=hot_rows)
    expected = {2: "endless_visit", 5: "rapid_views"} | {100 + i: "silent_visitor" for i in range(10)}
    assert {r.website_session_id: r.reason for r in found.collect()} == expected
