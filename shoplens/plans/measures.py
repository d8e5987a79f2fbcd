"""Dashboard measures: headline KPIs, trends, buyers, cohorts, concentration, products."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions import columns as C
from shoplens.operators.ranking import global_rank
from shoplens.operators.spread_join import join_values
from shoplens.operators.sessions import session_summary
from shoplens.plans.views import BILLING_PAGES, billing_rows

MONEY_SUM = "decimal(22,2)"
MONEY_DIFF = "decimal(23,2)"


# ---- from the daily channel report ---------------------------------------------

def executive_kpis(daily: DataFrame) -> DataFrame:
    """Sessions, orders, revenue, average order value and conversion (ratios of sums)."""
    agg = daily.agg(F.sum("total_sessions").cast("long").alias("sessions"),
                    F.sum("total_orders").cast("long").alias("orders"),
                    F.sum("total_revenue_usd").alias("revenue_usd"))
    return agg.select("sessions", "orders", "revenue_usd",
                      C.ratio(F.col("revenue_usd"), F.col("orders")).alias("average_order_value"),
                      C.ratio(F.col("orders"), F.col("sessions")).alias("conversion_rate"))


def cumulative_revenue(daily: DataFrame) -> DataFrame:
    """Daily orders and revenue with the running revenue total.

    The running total is a window over the per-day table, whose size is
    bounded by the calendar (a few thousand rows per decade), not by traffic.
    """
    per_day = daily.groupBy("report_date").agg(F.sum("total_orders").cast("long").alias("daily_orders"),
                                               F.sum("total_revenue_usd").alias("daily_revenue_usd"))
    w = Window.orderBy("report_date").rowsBetween(Window.unboundedPreceding, 0)
    return per_day.withColumn("cumulative_revenue_usd", F.sum("daily_revenue_usd").over(w))


def channel_performance(daily: DataFrame) -> DataFrame:
    """Orders, share of all orders, revenue and conversion per channel."""
    per = daily.groupBy("channel_group").agg(F.sum("total_sessions").cast("long").alias("sessions"),
                                             F.sum("total_orders").cast("long").alias("orders"),
                                             F.sum("total_revenue_usd").alias("revenue_usd"))
    total = per.agg(F.sum("orders").alias("_all"))
    return per.crossJoin(F.broadcast(total)).select(
        "channel_group", "sessions", "orders", "revenue_usd",
        C.ratio(F.col("orders"), F.col("_all")).alias("order_share"),
        C.ratio(F.col("orders"), F.col("sessions")).alias("conversion_rate"))


# ---- buyers and cohorts ------------------------------------------------------------

def buyer_summary(orders: DataFrame) -> DataFrame:
    """Distinct buyers, one-time and repeat buyers and the repeat share."""
    per = orders.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"))
    agg = per.agg(F.count(F.lit(1)).alias("buyers"), F.count_if(F.col("n") == 1).alias("one_time_buyers"),
                  F.count_if(F.col("n") >= 2).alias("repeat_buyers"))
    return agg.withColumn("repeat_buyer_share", C.ratio(F.col("repeat_buyers"), F.col("buyers")))


def cohort_retention(cohorts: DataFrame) -> DataFrame:
    """Share of each first-order month cohort buying again n months later.

    ``cohorts`` is the per-order cohort view (user_id, cohort_month, cohort_index).
    """
    per = (cohorts.select("user_id", "cohort_month", "cohort_index").distinct()
           .groupBy("cohort_month", "cohort_index").agg(F.count(F.lit(1)).alias("buyers")))
    size = per.filter(F.col("cohort_index") == 0).select("cohort_month", F.col("buyers").alias("cohort_size"))
    return per.join(size, "cohort_month", "inner").select(
        "cohort_month", "cohort_index", "buyers", "cohort_size",
        C.ratio(F.col("buyers"), F.col("cohort_size")).alias("retention"))


def revenue_pareto(orders: DataFrame, top: float = 0.2) -> DataFrame:
    """Buyers ranked by revenue with cumulative revenue share and a top-share flag.

    Ties in revenue rank by user id. Ranking uses the range-partitioned
    ``global_rank`` operator; totals come from a one-row aggregate.
    """
    per = orders.groupBy("user_id").agg(F.sum("price_usd").cast(MONEY_SUM).alias("revenue_usd"))
    ranked = global_rank(per, [F.col("revenue_usd").desc(), F.col("user_id").asc()], sum_col="revenue_usd",
                         rank_name="revenue_rank", running_name="_cum")
    totals = per.agg(F.sum("revenue_usd").alias("_total"), F.count(F.lit(1)).alias("_buyers"))
    cutoff = F.ceil(F.lit(float(top)) * F.col("_buyers"))
    return ranked.crossJoin(F.broadcast(totals)).select(
        "user_id", "revenue_usd", "revenue_rank",
        C.ratio(F.col("_cum"), F.col("_total")).alias("cumulative_share"),
        (F.col("revenue_rank") <= cutoff).alias("is_top"))


def new_repeat_orders(orders: DataFrame) -> DataFrame:
    """Monthly orders from first-time against repeat buyers.

    First orders are counted by their month and taken from the month's total, so
    no order is joined to its buyer. Orders without a buyer are left out.
    """
    known = orders.filter(F.col("user_id").isNotNull())
    first = known.groupBy("user_id").agg(F.min("created_at").alias("created_at"))
    months = (known.select("created_at", F.lit(0).alias("first"), F.lit(1).alias("any"))
              .unionByName(first.select("created_at", F.lit(1).alias("first"), F.lit(0).alias("any")))
              .groupBy(C.month_start("created_at").alias("order_month"))
              .agg(F.sum("first").alias("first_time_orders"), F.sum("any").alias("total_orders")))
    return months.select("order_month", "first_time_orders",
                         (F.col("total_orders") - F.col("first_time_orders")).alias("repeat_orders"), "total_orders")


# ---- landing and billing dashboards --------------------------------------------------

def landing_page_conversion(sessions: DataFrame, pageviews: DataFrame, orders: DataFrame) -> DataFrame:
    """Sessions and conversion per landing page and visitor type, a session once."""
    landing = session_summary(pageviews).select("website_session_id", "landing_page")
    ordered = orders.select("website_session_id").distinct().withColumn("_o", F.lit(1))
    rows = (sessions.select("website_session_id", "is_repeat_session")
            .join(landing, "website_session_id", "left").join(ordered, "website_session_id", "left"))
    out = rows.groupBy("landing_page", C.user_type().alias("user_type")).agg(
        F.count(F.lit(1)).alias("sessions"), F.count("_o").alias("converted_sessions"))
    return out.withColumn("conversion_rate", C.ratio(F.col("converted_sessions"), F.col("sessions")))


def billing_conversion(sessions: DataFrame, pageviews: DataFrame, orders: DataFrame,
                       pages: Sequence[str] = BILLING_PAGES) -> DataFrame:
    """Conversion of (session, billing page) pairs per page and visitor type, with totals."""
    pairs = billing_rows(sessions, pageviews, pages).select(
        "website_session_id", "billing_version_seen", "user_type").distinct()
    ordered = orders.select("website_session_id").distinct().withColumn("_o", F.lit(1))
    rows = pairs.join(ordered, "website_session_id", "left")
    out = rows.rollup("billing_version_seen", "user_type").agg(
        F.count(F.lit(1)).alias("sessions"), F.count("_o").alias("ordered_sessions"))
    return out.select(F.coalesce("billing_version_seen", F.lit("All")).alias("billing_version_seen"),
                      F.coalesce("user_type", F.lit("All")).alias("user_type"), "sessions", "ordered_sessions",
                      C.ratio(F.col("ordered_sessions"), F.col("sessions")).alias("conversion_rate"))


def billing_session_volume(sessions: DataFrame, pageviews: DataFrame,
                           pages: Sequence[str] = BILLING_PAGES) -> DataFrame:
    """Monthly distinct sessions reaching a billing page, by visitor type."""
    rows = billing_rows(sessions, pageviews, pages).select(
        "website_session_id", C.month_start("session_date").alias("session_month"), "user_type").distinct()
    return rows.groupBy("session_month", "user_type").agg(F.count(F.lit(1)).alias("billing_sessions"))


def revenue_vs_baseline(sessions: DataFrame, pageviews: DataFrame, orders: DataFrame, control: str = "/billing",
                        variant: str = "/billing-2") -> DataFrame:
    """Monthly variant revenue against the control page's conversion, with a cumulative gap.

    Baseline = variant sessions x control conversion x variant order value.
    The monthly table is bounded by the calendar, so its running sum is cheap.
    """
    rows = billing_rows(sessions, pageviews, [control, variant])
    o = orders.select("website_session_id", "order_id", "price_usd")
    ctl = rows.filter(F.col("billing_version_seen") == F.lit(control)).select("website_session_id").distinct()
    ordered = o.select("website_session_id").distinct().withColumn("_o", F.lit(1))
    control_rate = ctl.join(ordered, "website_session_id", "left").agg(
        C.ratio(F.count("_o"), F.count(F.lit(1))).alias("_rate"))
    var = (rows.filter(F.col("billing_version_seen") == F.lit(variant))
           .select("website_session_id", C.month_start("session_date").alias("session_month")).distinct())
    var_orders = var.join(o, "website_session_id", "inner")
    aov = var_orders.agg(C.ratio(F.sum("price_usd"), F.count_distinct("order_id")).alias("_aov"))
    monthly_rev = var_orders.groupBy("session_month").agg(F.sum("price_usd").alias("_rev"))
    monthly = var.groupBy("session_month").agg(F.count(F.lit(1)).alias("variant_sessions"))
    m = (monthly.join(monthly_rev, "session_month", "left")
         .crossJoin(F.broadcast(control_rate)).crossJoin(F.broadcast(aov)))
    revenue = F.coalesce(F.col("_rev"), F.lit(0)).cast("double")
    baseline = F.col("variant_sessions") * F.col("_rate") * F.col("_aov")
    out = m.select("session_month", "variant_sessions", revenue.alias("variant_revenue_usd"),
                   baseline.alias("baseline_revenue_usd"), (revenue - baseline).alias("revenue_gap_usd"))
    w = Window.orderBy("session_month").rowsBetween(Window.unboundedPreceding, 0)
    return out.withColumn("cumulative_gap_usd", F.sum("revenue_gap_usd").over(w))


# ---- sales, traffic and products ---------------------------------------------------------

def sales_summary(orders: DataFrame, grain: str = "month") -> DataFrame:
    """Orders, revenue, cost, margin, order value and items per order per day, week or month."""
    if grain == "day":
        period = F.to_date("created_at")
    elif grain == "week":
        period = C.week_start_monday("created_at")
    elif grain == "month":
        period = C.month_start("created_at")
    else:
        raise ValueError("grain must be 'day', 'week' or 'month'")
    agg = orders.groupBy(period.alias("period_start")).agg(
        F.count(F.lit(1)).alias("orders"), F.sum("price_usd").cast(MONEY_SUM).alias("revenue_usd"),
        F.sum("cogs_usd").cast(MONEY_SUM).alias("cogs_usd"), F.sum("items_purchased").alias("_items"))
    return agg.select("period_start", "orders", "revenue_usd", "cogs_usd",
                      (F.col("revenue_usd") - F.col("cogs_usd")).cast(MONEY_DIFF).alias("margin_usd"),
                      C.ratio(F.col("revenue_usd"), F.col("orders")).alias("average_order_value"),
                      C.ratio(F.col("_items"), F.col("orders")).alias("items_per_order"))


def top_traffic_sources(sessions: DataFrame, pageviews: DataFrame, k: int = 10) -> DataFrame:
    """The k (source, campaign) pairs with most modelled sessions, with bounce rate.

    Ties break on source then campaign, ascending in binary order, NULL
    first. ``orderBy().limit(k)`` plans as a distributed top-k: each task
    keeps its best k and only those meet.
    """
    per = session_summary(pageviews).select("website_session_id", "total_pageviews")
    s = sessions.select("website_session_id", "utm_source", "utm_campaign").join(per, "website_session_id", "inner")
    grouped = s.groupBy("utm_source", "utm_campaign").agg(
        F.count(F.lit(1)).alias("sessions"), F.count_if(F.col("total_pageviews") == 1).alias("bounced_sessions"))
    order = [F.col("sessions").desc(), F.col("utm_source").asc_nulls_first(), F.col("utm_campaign").asc_nulls_first()]
    top = grouped.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return top.select(F.row_number().over(w).cast("int").alias("source_rank"), "utm_source", "utm_campaign",
                      "sessions", "bounced_sessions",
                      C.ratio(F.col("bounced_sessions"), F.col("sessions")).alias("bounce_rate"))


def _refunds_per_item(refunds: DataFrame) -> DataFrame:
    return refunds.groupBy("order_item_id").agg(F.sum("refund_amount_usd").alias("_refund"))


def product_profitability(products: DataFrame, items: DataFrame, refunds: DataFrame) -> DataFrame:
    """Units, revenue, margin, refunds and net revenue per catalogue product."""
    rows = items.select("order_item_id", "product_id", "price_usd", "cogs_usd") \
        .join(_refunds_per_item(refunds), "order_item_id", "left")
    per = rows.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("units"), F.sum("price_usd").alias("_rev"), F.sum("cogs_usd").alias("_cogs"),
        F.count("_refund").alias("refunded_items"), F.sum("_refund").alias("_refund"))
    zero = F.lit(0).cast(MONEY_SUM)
    out = products.select("product_id", "product_name").join(per, "product_id", "left")
    revenue = F.coalesce(F.col("_rev").cast(MONEY_SUM), zero)
    cogs = F.coalesce(F.col("_cogs").cast(MONEY_SUM), zero)
    refund = F.coalesce(F.col("_refund").cast(MONEY_SUM), zero)
    units = F.coalesce(F.col("units"), F.lit(0)).cast("long")
    return out.select(
        "product_id", "product_name", units.alias("units"), revenue.alias("revenue_usd"), cogs.alias("cogs_usd"),
        (revenue - cogs).cast(MONEY_DIFF).alias("margin_usd"),
        F.coalesce(F.col("refunded_items"), F.lit(0)).cast("long").alias("refunded_items"),
        refund.alias("refund_usd"), C.ratio(F.col("refunded_items"), units).alias("refund_rate"),
        (revenue - refund).cast(MONEY_DIFF).alias("net_revenue_usd"))


def user_lifetime_value(orders: DataFrame, refunds: DataFrame) -> DataFrame:
    """Per buyer: orders, first and last order, revenue, margin, refunds and net revenue."""
    per_order = refunds.groupBy("order_id").agg(F.sum("refund_amount_usd").alias("_refund"))
    rows = orders.select("order_id", "user_id", "created_at", "price_usd", "cogs_usd") \
        .join(per_order, "order_id", "left")
    agg = rows.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("orders"), F.min("created_at").alias("first_order_at"),
        F.max("created_at").alias("last_order_at"), F.sum("price_usd").cast(MONEY_SUM).alias("revenue_usd"),
        F.sum("cogs_usd").cast(MONEY_SUM).alias("_cogs"),
        F.coalesce(F.sum("_refund"), F.lit(0)).cast(MONEY_SUM).alias("refunds_usd"))
    return agg.select("user_id", "orders", "first_order_at", "last_order_at", "revenue_usd",
                      (F.col("revenue_usd") - F.col("_cogs")).cast(MONEY_DIFF).alias("margin_usd"),
                      "refunds_usd",
                      (F.col("revenue_usd") - F.col("refunds_usd")).cast(MONEY_DIFF).alias("net_revenue_usd"))


def refund_rate_by_month(items: DataFrame, refunds: DataFrame) -> DataFrame:
    """Refund rate per product and order month."""
    rows = items.select("order_item_id", "product_id", "created_at", "price_usd") \
        .join(_refunds_per_item(refunds), "order_item_id", "left")
    agg = rows.groupBy("product_id", C.month_start("created_at").alias("order_month")).agg(
        F.count(F.lit(1)).alias("items"), F.count("_refund").alias("refunded_items"),
        F.sum("price_usd").cast(MONEY_SUM).alias("item_revenue_usd"),
        F.coalesce(F.sum("_refund"), F.lit(0)).cast(MONEY_SUM).alias("refund_usd"))
    return agg.select("product_id", "order_month", "items", "refunded_items",
                      C.ratio(F.col("refunded_items"), F.col("items")).alias("refund_rate"),
                      "item_revenue_usd", "refund_usd")


# ---- channels, devices and time --------------------------------------------------------

def _sessions_with_orders(sessions: DataFrame, orders: DataFrame, *cols: str) -> DataFrame:
    """Sessions with their order count and revenue (0 and NULL without orders)."""
    per = orders.groupBy("website_session_id").agg(F.count(F.lit(1)).alias("_orders"),
                                                   F.sum("price_usd").alias("_rev"))
    return sessions.select("website_session_id", *cols).join(per, "website_session_id", "left")


def device_channel_conversion(sessions: DataFrame, orders: DataFrame) -> DataFrame:
    """Sessions, orders, conversion and revenue per session by device and channel."""
    s = sessions.withColumn("channel_group", C.channel_group())
    rows = _sessions_with_orders(s, orders, "device_type", "channel_group")
    agg = rows.groupBy("device_type", "channel_group").agg(
        F.count(F.lit(1)).alias("sessions"), F.coalesce(F.sum("_orders"), F.lit(0)).cast("long").alias("orders"),
        F.sum("_rev").alias("_rev"))
    return agg.select("device_type", "channel_group", "sessions", "orders",
                      C.ratio(F.col("orders"), F.col("sessions")).alias("conversion_rate"),
                      C.ratio(F.coalesce(F.col("_rev"), F.lit(0)), F.col("sessions")).alias("revenue_per_session"))


def weekly_channel_trend(sessions: DataFrame, orders: DataFrame) -> DataFrame:
    """Weekly sessions and orders per channel with the change against the week before."""
    s = sessions.withColumn("channel_group", C.channel_group()) \
        .withColumn("week_start", C.week_start_monday("created_at"))
    rows = _sessions_with_orders(s, orders, "week_start", "channel_group")
    agg = rows.groupBy("week_start", "channel_group").agg(
        F.count(F.lit(1)).alias("sessions"), F.coalesce(F.sum("_orders"), F.lit(0)).cast("long").alias("orders"))
    prev = agg.select(F.date_add("week_start", 7).alias("week_start"), "channel_group",
                      F.col("sessions").alias("_prev"))
    out = agg.join(prev, ["week_start", "channel_group"], "left")
    return out.select("week_start", "channel_group", "sessions", "orders",
                      C.ratio(F.col("orders"), F.col("sessions")).alias("conversion_rate"),
                      (C.ratio(F.col("sessions"), F.col("_prev")) - F.lit(1.0)).alias("sessions_change"))


def monthly_kpi_trend(sessions: DataFrame, orders: DataFrame) -> DataFrame:
    """Monthly sessions, orders, conversion, revenue per session and order value."""
    s = sessions.withColumn("month_start", C.month_start("created_at"))
    rows = _sessions_with_orders(s, orders, "month_start")
    agg = rows.groupBy("month_start").agg(
        F.count(F.lit(1)).alias("sessions"), F.coalesce(F.sum("_orders"), F.lit(0)).cast("long").alias("orders"),
        F.coalesce(F.sum("_rev"), F.lit(0)).cast(MONEY_SUM).alias("revenue_usd"))
    return agg.select("month_start", "sessions", "orders",
                      C.ratio(F.col("orders"), F.col("sessions")).alias("conversion_rate"), "revenue_usd",
                      C.ratio(F.col("revenue_usd"), F.col("sessions")).alias("revenue_per_session"),
                      C.ratio(F.col("revenue_usd"), F.col("orders")).alias("average_order_value"))


def referrer_host_traffic(sessions: DataFrame, orders: DataFrame) -> DataFrame:
    """Sessions, orders and conversion per parsed referring host (NULL host included)."""
    s = sessions.withColumn("referrer_host", C.referrer_host("http_referer"))
    rows = _sessions_with_orders(s, orders, "referrer_host")
    agg = rows.groupBy("referrer_host").agg(
        F.count(F.lit(1)).alias("sessions"), F.coalesce(F.sum("_orders"), F.lit(0)).cast("long").alias("orders"))
    return agg.withColumn("conversion_rate", C.ratio(F.col("orders"), F.col("sessions")))


def approx_daily_unique_visitors(sessions: DataFrame, lg_config_k: int = 16) -> DataFrame:
    """Exact sessions and sketch-estimated distinct visitors per day.

    Each day's visitors go into an HLL sketch (Apache DataSketches, built
    into Spark), merged from partial sketches, so the cost per day is fixed
    whatever the traffic and repeats never inflate it. Small days stay exact
    (the sketch keeps a list of hashes until it is large); with
    ``lg_config_k=16`` the relative standard error of large days is about
    0.4%. The sketches can also be stored and merged into weeks or months.
    """
    return sessions.groupBy(F.to_date("created_at").alias("session_date")).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", lg_config_k)).cast("double").alias("approx_visitors"))


def approx_session_duration_quantiles(pageviews: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile of session duration per month.

    Sessions need two pageviews; duration runs from the first to the last
    pageview time. Quantiles come from mergeable sketches, one per month.
    """
    per = pageviews.groupBy("website_session_id").agg(
        F.count(F.lit(1)).alias("n"), F.min("created_at").alias("first_at"), F.max("created_at").alias("last_at"))
    dur = per.filter(F.col("n") >= 2).select(
        C.month_start("first_at").alias("month_start"), C.seconds_between("first_at", "last_at").alias("d"))
    q = F.percentile_approx("d", [0.5, 0.9, 0.99], accuracy)
    agg = dur.groupBy("month_start").agg(F.count(F.lit(1)).alias("sessions"), q.alias("_q"))
    return agg.select("month_start", "sessions", *[F.col("_q")[i].cast("double").alias(n)
                                                   for i, n in enumerate(["p50_seconds", "p90_seconds",
                                                                          "p99_seconds"])])


def first_last_touch_attribution(sessions: DataFrame, orders: DataFrame, unknown: str = "unknown") -> DataFrame:
    """Orders and revenue credited to the first-visit channel and the ordering-visit channel.

    First touch is the buyer's earliest session (time, then id) if it began no
    later than the order; only that one session per user can qualify, so it is
    an aggregate per user, not a range join.
    """
    s = sessions.select("website_session_id", "user_id", "created_at", C.channel_group().alias("channel_group"))
    first = s.groupBy("user_id").agg(F.min(F.struct("created_at", "website_session_id", "channel_group")).alias("_f"))
    o = orders.select("order_id", "user_id", "website_session_id", "created_at", "price_usd")
    last = s.select("website_session_id", F.col("channel_group").alias("_last"))
    rows = join_values(o.join(last, "website_session_id", "left"), first, "user_id")
    first_ch = F.when(F.col("_f.created_at") <= F.col("created_at"), F.col("_f.channel_group")).otherwise(F.lit(unknown))
    last_ch = F.coalesce(F.col("_last"), F.lit(unknown))
    credit = rows.select("price_usd", F.explode(F.array(
        F.struct(first_ch.alias("channel_group"), F.lit(1).alias("is_first")),
        F.struct(last_ch.alias("channel_group"), F.lit(0).alias("is_first")))).alias("c"))
    agg = credit.groupBy(F.col("c.channel_group").alias("channel_group")).agg(
        F.count_if(F.col("c.is_first") == 1).alias("first_touch_orders"),
        F.coalesce(F.sum(F.when(F.col("c.is_first") == 1, F.col("price_usd"))), F.lit(0)).cast(MONEY_SUM)
        .alias("first_touch_revenue_usd"),
        F.count_if(F.col("c.is_first") == 0).alias("last_touch_orders"),
        F.coalesce(F.sum(F.when(F.col("c.is_first") == 0, F.col("price_usd"))), F.lit(0)).cast(MONEY_SUM)
        .alias("last_touch_revenue_usd"))
    return agg


def landing_page_trend(sessions: DataFrame, pageviews: DataFrame) -> DataFrame:
    """Weekly share of new-visitor sessions landing on each page, to follow test rollouts.

    Weeks start on Monday, by session start; a session's landing page is the
    URL of its lowest pageview id. Output: week_start, landing_page,
    sessions, share (of that week's new-visitor sessions with pageviews).
    """
    landing = session_summary(pageviews).select("website_session_id", "landing_page")
    new = sessions.filter(F.col("is_repeat_session") == 0).select(
        "website_session_id", C.week_start_monday("created_at").alias("week_start"))
    per = new.join(landing, "website_session_id", "inner").groupBy("week_start", "landing_page").agg(
        F.count(F.lit(1)).alias("sessions"))
    weekly = per.groupBy("week_start").agg(F.sum("sessions").alias("_week"))
    return per.join(weekly, "week_start", "inner").select(
        "week_start", "landing_page", "sessions", C.ratio(F.col("sessions"), F.col("_week")).alias("share"))


def product_launch_sales(products: DataFrame, orders: DataFrame) -> DataFrame:
    """Weekly orders and revenue per primary product, counted in weeks since its launch.

    Orders before the product's launch are left out.
    """
    cat = products.select("product_id", "product_name", F.col("created_at").alias("_launch"))
    rows = orders.select(F.col("primary_product_id").alias("product_id"), "created_at", "price_usd") \
        .join(cat, "product_id", "inner").filter(F.col("created_at") >= F.col("_launch"))
    week = C.week_start_monday("created_at")
    launch_week = C.week_start_monday("_launch")
    agg = rows.groupBy("product_id", "product_name", week.alias("week_start"),
                       (F.datediff(week, launch_week) / 7).cast("int").alias("weeks_since_launch")).agg(
        F.count(F.lit(1)).alias("orders"), F.sum("price_usd").cast(MONEY_SUM).alias("revenue_usd"))
    return agg


def channel_mix_by_landing_page(sessions: DataFrame, pageviews: DataFrame, orders: DataFrame) -> DataFrame:
    """Sessions and conversion per (channel, landing page), to see which traffic each lander received.

    Modelled sessions only (at least one pageview); a session converts if it
    has an order. Output: channel_group, landing_page, sessions,
    converted_sessions, conversion_rate, channel_share (of the landing
    page's sessions).
    """
    landing = session_summary(pageviews).select("website_session_id", "landing_page")
    ordered = orders.select("website_session_id").distinct().withColumn("_o", F.lit(1))
    rows = (sessions.select("website_session_id", C.channel_group().alias("channel_group"))
            .join(landing, "website_session_id", "inner").join(ordered, "website_session_id", "left"))
    per = rows.groupBy("channel_group", "landing_page").agg(
        F.count(F.lit(1)).alias("sessions"), F.count("_o").alias("converted_sessions"))
    page = per.groupBy("landing_page").agg(F.sum("sessions").alias("_page"))
    return per.join(page, "landing_page", "inner").select(
        "channel_group", "landing_page", "sessions", "converted_sessions",
        C.ratio(F.col("converted_sessions"), F.col("sessions")).alias("conversion_rate"),
        C.ratio(F.col("sessions"), F.col("_page")).alias("channel_share"))


def product_refund_spikes(items: DataFrame, refunds: DataFrame, trailing_weeks: int = 8,
                          factor: float = 2.0, min_refunds: int = 3) -> DataFrame:
    """Weekly refund rate per product against its trailing average, flagging spikes.

    Items are grouped by product and the Monday week of their order; the
    trailing rate pools the previous ``trailing_weeks`` weeks that had items
    (refunded items / items). A week is a spike when its rate exceeds
    ``factor`` times the trailing rate and it has at least ``min_refunds``
    refunded items. The window runs per product over weekly rows, so it is
    bounded by the calendar.
    """
    rows = items.select("order_item_id", "product_id", "created_at") \
        .join(_refunds_per_item(refunds), "order_item_id", "left")
    weekly = rows.groupBy("product_id", C.week_start_monday("created_at").alias("week_start")).agg(
        F.count(F.lit(1)).alias("items"), F.count("_refund").alias("refunded_items"))
    w = Window.partitionBy("product_id").orderBy("week_start").rowsBetween(-trailing_weeks, -1)
    out = (weekly.withColumn("_ti", F.sum("items").over(w)).withColumn("_tr", F.sum("refunded_items").over(w)))
    rate = C.ratio(F.col("refunded_items"), F.col("items"))
    trailing = C.ratio(F.col("_tr"), F.col("_ti"))
    spike = F.coalesce((rate > F.lit(factor) * trailing) & (F.col("refunded_items") >= min_refunds), F.lit(False))
    return out.select("product_id", "week_start", "items", "refunded_items", rate.alias("refund_rate"),
                      trailing.alias("trailing_refund_rate"), spike.alias("is_spike"))
