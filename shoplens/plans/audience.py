"""How many different people saw a page, for any range of days, from stored daily summaries.

Counts of distinct people don't add up over days. Theta sketches do: each is a
small sample of hashed visitors, of fixed size at most, that can be united with others
and from which others can be taken off. One is stored per day and page, and one per
day for those who ordered, so questions on months or years read no raw rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.streaming.batch_log import BatchLog

SKETCH_BITS = 14  # 16,384 hashed visitors: a standard error of 0.8%
BUYERS = " "  # stands for the page of those who ordered; pages have no surrounding spaces
SUMMARY_SCHEMA = T.StructType([
    T.StructField("day", T.DateType()), T.StructField("page", T.StringType()), T.StructField("people", T.BinaryType())])


def plain_page(url: str = "pageview_url") -> Column:
    """The path of a URL without query, surrounding spaces, one trailing slash and capitals."""
    path = F.trim(F.substring_index(F.col(url), "?", 1))
    return F.lower(F.regexp_replace(path, "/$", ""))


class DailyAudiences:
    """Stored summaries of who saw each page and who ordered, per day."""

    def __init__(self, spark: SparkSession, root: str):
        self.log = BatchLog(spark, f"{root}/audiences", SUMMARY_SCHEMA)

    def add_days(self, sessions: DataFrame, pageviews: DataFrame, orders: DataFrame) -> None:
        """Summarise the days that aren't stored yet; the others stay as they are."""
        known = self.log.read().select("day").distinct()
        new = lambda rows: rows.withColumn("day", F.to_date("created_at")).join(known, "day", "left_anti")
        # Repeated views go first, so a crawler's session meets its visitor once per day and page.
        seen = new(pageviews).select("day", "website_session_id", plain_page().alias("page")).distinct().join(
            sessions.select("website_session_id", "user_id"), "website_session_id").select("day", "page", "user_id")
        bought = new(orders).select("day", F.lit(BUYERS).alias("page"), "user_id")
        people = seen.union(bought).groupBy("day", "page").agg(
            F.theta_sketch_agg("user_id", SKETCH_BITS).alias("people"))
        self.log.append(people, max((batch for batch, _ in self.log.committed()), default=-1) + 1)

    def estimate(self, period: Column, start: str | None = None, end: str | None = None) -> DataFrame:
        """(period, page, visitors, visitors_without_order) for days in [start, end), ``period`` being made of ``day``.

        Those without an order placed none in the same period and range.
        """
        days = self.log.read()
        for border, keep in ((start, lambda day, at: day >= at), (end, lambda day, at: day < at)):
            if border:
                days = days.where(keep(F.col("day"), F.lit(border).cast("date")))
        united = days.groupBy(period.alias("period"), "page").agg(F.theta_union_agg("people", SKETCH_BITS).alias("people"))
        buyers = united.where(F.col("page") == BUYERS).select("period", F.col("people").alias("buyers"))
        others = F.when(F.col("buyers").isNull(), F.col("people")).otherwise(F.theta_difference("people", "buyers"))
        return united.where(F.col("page") != BUYERS).join(buyers, "period", "left").select(
            "period", "page", F.theta_sketch_estimate("people").cast("double").alias("visitors"),
            F.theta_sketch_estimate(others).cast("double").alias("visitors_without_order"))
