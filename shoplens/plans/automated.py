"""Visits made by crawlers and monitoring tools instead of people.

They load pages nobody reads and so distort traffic, bounce rates and funnels.
Only what a person can't plausibly do counts as evidence, and an order always
speaks for a person.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.operators.sequence import DEFAULT_HOT_ROWS
from shoplens.operators.spread_join import join_values


def automated_visits(sessions: DataFrame, pageviews: DataFrame, orders: DataFrame, max_hours: int = 24,
                     fast_views: int = 30, seconds_per_view: int = 2, silent_visits: int = 10,
                     silent_percent: int = 90, hot_rows: int = DEFAULT_HOT_ROWS) -> DataFrame:
    """One row per automated visit, with the first reason that applies.

    - ``endless_visit``: pageviews lie more than ``max_hours`` apart;
    - ``rapid_views``: at least ``fast_views`` pageviews, less than ``seconds_per_view`` apart on average;
    - ``silent_visitor``: the visitor has at least ``silent_visits`` visits, ``silent_percent`` of them or more
      without a pageview, and never ordered. All visits of such a visitor count.

    Visits with an order are left out. Output: website_session_id, user_id,
    created_at, total_pageviews, duration_seconds (NULL without pageviews), reason.
    """
    viewed = pageviews.groupBy("website_session_id").agg(
        F.count("*").alias("views"),
        F.timestamp_diff("SECOND", F.min("created_at"), F.max("created_at")).alias("duration_seconds"))
    visits = (sessions.select("website_session_id", "user_id", "created_at").join(viewed, "website_session_id", "left")
              .withColumn("total_pageviews", F.coalesce("views", F.lit(0))).drop("views"))
    silent = (visits.groupBy("user_id").agg(F.count("*").alias("n"), F.count_if(F.col("total_pageviews") == 0).alias("silent"))
              .where((F.col("n") >= silent_visits) & (100 * F.col("silent") >= silent_percent * F.col("n")))
              .join(orders, "user_id", "left_anti").select("user_id", F.lit(True).alias("silent_visitor")))
    reason = (F.when(F.col("duration_seconds") > max_hours * 3600, "endless_visit")
              .when((F.col("total_pageviews") >= fast_views)
                    & (F.col("duration_seconds") < seconds_per_view * (F.col("total_pageviews") - 1)), "rapid_views")
              .when(F.col("silent_visitor"), "silent_visitor"))
    return (join_values(visits, silent, "user_id", hot_rows=hot_rows).withColumn("reason", reason)
            .where(F.col("reason").isNotNull()).join(orders, "website_session_id", "left_anti")
            .select("website_session_id", "user_id", "created_at", "total_pageviews", "duration_seconds", "reason"))
