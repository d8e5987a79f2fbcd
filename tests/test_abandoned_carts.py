"""The list of abandoned carts, with orders that come before and after their pageviews. All rows are made up."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from shoplens.sources.tables import ORDERS, PAGEVIEWS, SCHEMAS
from shoplens.streaming.jobs import StreamSettings, abandoned_carts

NOON = dt.datetime(2022, 1, 1, 12)


def test_carts_leave_the_list_with_their_order(spark, tmp_path):
    settings = StreamSettings(f"{tmp_path}/pageviews", f"{tmp_path}/state", f"{tmp_path}/checkpoint")
    sessions = spark.createDataFrame([(1, 11), (2, 12), (3, 13)], "website_session_id long, user_id long")

    def arrive(views: list[tuple], ordered: list[int]) -> set[tuple]:
        rows = [(key, NOON + dt.timedelta(minutes=key), session, url) for key, session, url in views]
        spark.createDataFrame(rows, SCHEMAS[PAGEVIEWS]).write.mode("append").parquet(settings.source_dir)
        money = Decimal("1.00")
        spark.createDataFrame([(s, NOON, s, 1, 1, 1, money, money) for s in ordered], SCHEMAS[ORDERS]).write.mode(
            "append").parquet(f"{tmp_path}/orders")
        listed = abandoned_carts(spark, settings, f"{tmp_path}/orders", sessions).abandoned().collect()
        return {(r.website_session_id, r.user_id, (r.last_cart_at - NOON).seconds // 60, r.furthest_step) for r in listed}

    first = [(1, 1, "/cart"), (2, 1, "/billing-2"), (3, 2, "/cart"), (4, 2, "/Shipping"), (5, 9, "/cart"), (6, 3, "/home")]
    assert arrive(first, [4]) == {(1, 11, 1, "billing"), (2, 12, 3, "cart"), (9, None, 5, "cart")}
    # An order takes a cart off; session 4 ordered before its cart was seen; repeats change nothing.
    second = [(3, 2, "/cart"), (7, 4, "/cart"), (8, 2, "/shipping"), (9, 9, "/cart")]
    assert arrive(second, [1, 1, 4]) == {(2, 12, 3, "shipping"), (9, None, 9, "cart")}
    assert arrive([], []) == {(2, 12, 3, "shipping"), (9, None, 9, "cart")}
