"""Reporting views over the star schema: the daily channel report and its siblings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions import columns as C
from shoplens.operators.sequence import DEFAULT_HOT_ROWS, sequence_within
from shoplens.operators.sessions import session_summary
from shoplens.operators.spread_join import join_values

BILLING_PAGES = ["/billing", "/billing-2"]


def _calendar(date_col: str) -> list:
    d = F.col(date_col)
    return [F.date_format(d, "EEEE").alias("day_of_week"),
            F.when(F.dayofweek(d).isin(1, 7), 1).otherwise(0).cast("int").alias("is_weekend")]


def daily_channel_summary(dim: DataFrame, fact: DataFrame, end="2023-12-01",
                          attribute_to: str = "order") -> DataFrame:
    """Sessions, bounces, orders, revenue and conversion per day and channel.

    ``dim`` is the session dimension with ``channel_group``; ``fact`` the order
    fact. Traffic counts modelled sessions dated before ``end``. With
    ``attribute_to="order"`` (the shop's long-standing report) sales are dated
    by the order's own time with no date filter, so an order after midnight
    lands on the next day and is lost if its channel had no session that day;
    conversion can exceed 100. ``attribute_to="session"`` credits each order
    to its session's date instead, so nothing is lost.

    One pass: orders are reduced to a short list of (day, orders, revenue) per
    session, joined one-to-one to the dimension; every session then emits its
    traffic row and its sales rows into a single aggregate by (day, channel).
    Keeping only the groups with traffic reproduces the report's left join.
    The dimension (and so the pageview table) is read once.
    """
    if attribute_to not in ("order", "session"):
        raise ValueError("attribute_to must be 'order' or 'session'")
    end_date = F.lit(str(end)).cast("date")
    per_day = (fact.groupBy("website_session_id", F.to_date("created_at").alias("d"))
               .agg(F.count("order_id").alias("n"), F.sum("price_usd").alias("r")))
    per_session = per_day.groupBy("website_session_id").agg(
        F.collect_list(F.struct("d", "n", "r")).alias("sales"))
    rows = (dim.select(F.col("session_id").alias("website_session_id"), "session_date", "channel_group",
                       "is_bounced")
            .join(per_session, "website_session_id", "left"))
    in_range = F.col("session_date") < end_date
    traffic = F.when(in_range, F.array(F.struct(
        F.col("session_date").alias("d"), F.lit(1).alias("s"), F.col("is_bounced").alias("b"),
        F.lit(0).cast("long").alias("n"), F.lit(None).cast(fact.schema["price_usd"].dataType).alias("r"))))
    sale_date = (lambda x: x["d"]) if attribute_to == "order" else (lambda x: F.col("session_date"))
    sales = F.transform(F.coalesce(F.col("sales"), F.array()), lambda x: F.struct(
        sale_date(x).alias("d"), F.lit(0).alias("s"), F.lit(0).alias("b"), x["n"].alias("n"), x["r"].alias("r")))
    if attribute_to == "session":
        sales = F.when(in_range, sales)
    events = F.concat(F.coalesce(traffic, F.array()), F.coalesce(sales, F.array()))
    per_group = (rows.select("channel_group", F.explode(events).alias("e"))
                 .groupBy(F.col("e.d").alias("report_date"), "channel_group")
                 .agg(F.sum("e.s").cast("long").alias("total_sessions"),
                      F.sum("e.b").cast("long").alias("total_bounced_sessions"),
                      F.sum("e.n").cast("long").alias("total_orders"), F.sum("e.r").alias("revenue"))
                 .filter(F.col("total_sessions") > 0))
    orders = F.coalesce(F.col("total_orders"), F.lit(0)).cast("long")
    revenue = F.coalesce(F.col("revenue"), F.lit(0)).cast("double")
    return per_group.select(
        "report_date", "channel_group", *_calendar("report_date"),
        F.col("total_sessions"), F.col("total_bounced_sessions"),
        (F.lit(100.0) * C.ratio(F.col("total_bounced_sessions"), F.col("total_sessions"))).alias("bounce_rate_percentage"),
        orders.alias("total_orders"),
        revenue.alias("total_revenue_usd"),
        (F.lit(100.0) * C.ratio(orders, F.col("total_sessions"))).alias("conversion_rate_percentage"),
    )


def customer_loyalty(fact: DataFrame, dim: DataFrame, hot_rows: int = DEFAULT_HOT_ROWS) -> DataFrame:
    """Each order numbered within its buyer by time (ties by order id).

    First orders are 'First-Time Buyer' with a 0.0 gap; later ones 'Repeat
    Buyer' with fractional days since the previous order. Orders of sessions
    outside the dimension get a NULL channel.
    """
    chan = dim.select(F.col("session_id").alias("website_session_id"), "channel_group")
    o = fact.select("order_id", "user_id", "created_at", "website_session_id") \
        .join(chan, "website_session_id", "left")
    seq = sequence_within(o, "user_id", ["created_at", "order_id"], carry=["created_at"], hot_rows=hot_rows)
    return seq.select(
        "order_id", "user_id", C.month_start("created_at").alias("order_month"), "channel_group",
        F.col("pos").cast("int").alias("order_number"),
        F.when(F.col("pos") == 1, F.lit("First-Time Buyer")).otherwise(F.lit("Repeat Buyer")).alias("buyer_type"),
        F.when(F.col("pos") == 1, F.lit(0.0))
         .otherwise(C.day_diff("prev_created_at", "created_at")).alias("days_since_last_purchase"),
    )


def customer_cohorts(fact: DataFrame, hot_rows: int = DEFAULT_HOT_ROWS) -> DataFrame:
    """Each order with its buyer's first-order month and calendar months since.

    The first order month per user is an aggregate joined back, rather than a
    window over the user, and a buyer with very many orders is dealt over several tasks.
    """
    first = fact.groupBy("user_id").agg(F.min("created_at").alias("first_at"))
    o = join_values(fact.select("order_id", "user_id", "created_at"), first, "user_id", "inner", hot_rows)
    cohort = C.month_start("first_at")
    month = C.month_start("created_at")
    index = (F.lit(12) * (F.year(month) - F.year(cohort)) + (F.month(month) - F.month(cohort))).cast("int")
    return o.select("order_id", "user_id", cohort.alias("cohort_month"), month.alias("order_month"),
                    index.alias("cohort_index"))


def session_landing_pages(sessions: DataFrame, pageviews: DataFrame, fact: DataFrame,
                          per_session: bool = False) -> DataFrame:
    """Every session with its first URL, visitor type and conversion flag.

    One row per (session, order) pair, as the shop's view repeats a session
    per order; ``per_session=True`` gives one row per session instead.
    """
    landing = session_summary(pageviews).select("website_session_id", "landing_page")
    s = sessions.select("website_session_id", "created_at", "utm_source", "utm_campaign", "is_repeat_session")
    out = s.join(landing, "website_session_id", "left")
    if per_session:
        ordered = fact.select("website_session_id").distinct().withColumn("_o", F.lit(1))
    else:
        ordered = fact.select("website_session_id").withColumn("_o", F.lit(1))
    out = out.join(ordered, "website_session_id", "left")
    return out.select("website_session_id", "created_at", "utm_source", "utm_campaign", "landing_page",
                      C.user_type().alias("user_type"),
                      F.coalesce(F.col("_o"), F.lit(0)).cast("int").alias("is_converted"))


def billing_rows(sessions: DataFrame, pageviews: DataFrame, pages: Sequence[str] = BILLING_PAGES) -> DataFrame:
    """Each view of a listed billing page whose session exists, with session facts."""
    pv = pageviews.filter(F.col("pageview_url").isin(*pages)) \
        .select("website_session_id", F.col("pageview_url").alias("billing_version_seen"))
    s = sessions.select("website_session_id", "created_at", "is_repeat_session")
    return pv.join(s, "website_session_id", "inner").select(
        "website_session_id", F.col("created_at").alias("session_date"), "billing_version_seen",
        C.user_type().alias("user_type"))


def billing_exposures(sessions: DataFrame, pageviews: DataFrame, orders: DataFrame,
                      pages: Sequence[str] = BILLING_PAGES) -> DataFrame:
    """One row per (billing view, order of its session); unordered views once with 0."""
    rows = billing_rows(sessions, pageviews, pages)
    o = orders.select("website_session_id").withColumn("_o", F.lit(1))
    return rows.join(o, "website_session_id", "left").select(
        "website_session_id", "session_date", "billing_version_seen", "user_type",
        F.coalesce(F.col("_o"), F.lit(0)).cast("int").alias("is_ordered"))
