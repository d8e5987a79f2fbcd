"""The star schema: session dimension with channels, order facts and a calendar."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions import columns as C
from shoplens.operators.sessions import session_summary

def dim_session_activity(sessions: DataFrame, pageviews: DataFrame, keep_referer: bool = False) -> DataFrame:
    """One row per session that has at least one pageview.

    Pageviews of unknown sessions drop out in the inner join. ``keep_referer``
    also carries the raw ``http_referer`` for rule variants that need it.
    """
    summary = session_summary(pageviews)
    s = sessions.select("website_session_id", "created_at", "is_repeat_session", "utm_source",
                        "utm_campaign", "device_type", "http_referer")
    joined = s.join(summary, "website_session_id", "inner")
    cols = [
        F.col("website_session_id").alias("session_id"),
        F.to_date("created_at").alias("session_date"),
        F.col("landing_page"),
        F.col("total_pageviews").cast("long").alias("total_pageviews"),
        F.when(F.col("total_pageviews") == 1, 1).otherwise(0).cast("int").alias("is_bounced"),
        F.col("utm_source").alias("traffic_source"),
        F.col("utm_campaign").alias("traffic_campaign"),
        F.col("device_type"),
        C.referrer_domain("http_referer").alias("referrer_domain"),
        F.col("is_repeat_session").cast("int").alias("is_returning"),
    ]
    if keep_referer:
        cols.append(F.col("http_referer"))
    return joined.select(*cols)


def with_channel_group(dim: DataFrame, rules=C.CHANNEL_RULES, referer: str = "http_referer") -> DataFrame:
    """Add ``channel_group`` to a dimension by an ordered rule list."""
    ref = F.col(referer) if referer in dim.columns else F.lit(None).cast("string")
    return dim.withColumn("channel_group", C.channel_group("traffic_source", "traffic_campaign", ref, rules))


def session_dimension(sessions: DataFrame, pageviews: DataFrame) -> DataFrame:
    """The modelled session dimension: ``dim_session_activity`` plus its channel."""
    return with_channel_group(dim_session_activity(sessions, pageviews))


def channel_group(sessions: DataFrame, pageviews: DataFrame) -> DataFrame:
    """session_id and channel_group of each modelled session, by the shop's rules."""
    return session_dimension(sessions, pageviews).select("session_id", "channel_group")


def channel_group_by_referrer(sessions: DataFrame, pageviews: DataFrame) -> DataFrame:
    """Variant rules: an untagged visit with a referrer is organic."""
    dim = dim_session_activity(sessions, pageviews, keep_referer=True)
    return with_channel_group(dim, C.REFERRER_CHANNEL_RULES).select("session_id", "channel_group")


def backfill_column(df: DataFrame, name: str, value) -> DataFrame:
    """Add column ``name`` if missing and fill it only where it is NULL or empty.

    Existing non-empty values are kept, so running it twice changes nothing.
    """
    if name not in df.columns:
        return df.withColumn(name, value)
    current = F.col(name)
    return df.withColumn(name, F.when(current.isNull() | (current == F.lit("")), value).otherwise(current))


def backfill_channel_group(dim: DataFrame, rules=C.CHANNEL_RULES) -> DataFrame:
    """Fill ``channel_group`` of an existing dimension where NULL or empty."""
    ref = F.col("http_referer") if "http_referer" in dim.columns else F.lit(None).cast("string")
    return backfill_column(dim, "channel_group",
                           C.channel_group("traffic_source", "traffic_campaign", ref, rules))


def fact_orders(orders: DataFrame) -> DataFrame:
    """Order fact: one row per order, item count renamed; unknown sessions stay."""
    return orders.select(
        "order_id", "website_session_id", "user_id", "price_usd", "cogs_usd",
        F.col("items_purchased").alias("total_items_purchased"), "primary_product_id", "created_at")


def fact_order_items(items: DataFrame) -> DataFrame:
    """Item fact: one row per order item, price and cost renamed."""
    return items.select(
        "order_item_id", "order_id", "product_id", "is_primary_item",
        F.col("price_usd").alias("item_revenue_usd"), F.col("cogs_usd").alias("item_cogs_usd"),
        "created_at")


def calendar_columns(date_col: str = "date_key") -> list:
    """Calendar attributes of a DATE column: long date, parts, weekday, weekend flag."""
    d = F.col(date_col)
    return [
        F.date_format(d, "MMMM dd, yyyy").alias("full_date"),
        F.year(d).alias("year"),
        F.quarter(d).alias("quarter"),
        F.month(d).alias("month"),
        F.date_format(d, "EEEE").alias("day_of_week"),
        F.when(F.dayofweek(d).isin(1, 7), 1).otherwise(0).alias("is_weekend"),
    ]


def dim_date(spark: SparkSession, start: str | dt.date = "2021-01-01",
             end: str | dt.date = "2024-12-31") -> DataFrame:
    """One row per day from ``start`` through ``end`` inclusive.

    The day series is generated on the executors with ``sequence``; a few
    thousand rows per decade, so it is safe to broadcast.
    """
    days = spark.range(1).select(
        F.explode(F.sequence(F.lit(str(start)).cast("date"), F.lit(str(end)).cast("date"))).alias("date_key"))
    return days.select("date_key", *calendar_columns("date_key"))


def calendar_for(sessions: DataFrame) -> DataFrame:
    """Calendar covering every day from the first to the last session date.

    The bounds are a one-row aggregate; the day series is generated from them
    on the executors, so the calendar follows the data without a driver round trip.
    """
    bounds = sessions.agg(F.to_date(F.min("created_at")).alias("_a"), F.to_date(F.max("created_at")).alias("_b"))
    days = bounds.select(F.explode(F.sequence("_a", "_b")).alias("date_key"))
    return days.select("date_key", *calendar_columns("date_key"))
