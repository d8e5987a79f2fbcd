"""Cross-sell, baskets, repeat visits, return times and weekly seasonality."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions import columns as C
from shoplens.operators.sequence import DEFAULT_HOT_ROWS, sequence_within

WEEKDAY_COLUMNS = ["sunday_sessions", "monday_sessions", "tuesday_sessions", "wednesday_sessions",
                   "thursday_sessions", "friday_sessions", "saturday_sessions"]


def cross_sell_matrix(orders: DataFrame, items: DataFrame, start="2023-03-01",
                      products: Sequence[int] = (1, 2, 3, 4)) -> DataFrame:
    """Per primary product: orders, and orders holding each product as an add-on.

    Add-on flags are reduced per order before the join, so each order meets
    the orders table once; orders without add-ons stay in the denominator.
    """
    o = orders.filter(F.col("created_at") >= C.ts(start)).select("order_id", "primary_product_id")
    addons = (items.filter(F.col("is_primary_item") == 0)
              .groupBy("order_id")
              .agg(*[F.max((F.col("product_id") == F.lit(p)).cast("int")).alias(f"_x{p}") for p in products]))
    rows = o.join(addons, "order_id", "left")
    out = rows.groupBy("primary_product_id").agg(
        F.count(F.lit(1)).alias("total_orders"),
        *[F.sum(F.coalesce(F.col(f"_x{p}"), F.lit(0))).cast("long").alias(f"orders_with_cross_sell_{p}")
          for p in products])
    first = products[0]
    return out.withColumn(f"orders_with_cross_sell_{first}_ratio",
                          C.ratio(F.col(f"orders_with_cross_sell_{first}"), F.col("total_orders")))


def repeat_session_histogram(sessions: DataFrame, start="2023-01-01", end="2023-11-04") -> DataFrame:
    """How many extra sessions users with a first visit in range make in range."""
    per = (sessions.filter(C.in_range("created_at", start, end))
           .groupBy("user_id").agg(F.count(F.lit(1)).alias("n"), F.min("is_repeat_session").alias("m")))
    return (per.filter(F.col("m") == 0)
            .groupBy((F.col("n") - 1).cast("long").alias("repeat_sessions"))
            .agg(F.count(F.lit(1)).alias("users")))


def _stat_or_null(c):
    return F.when(c != 0, c)


def days_to_return(sessions: DataFrame, start="2023-01-01", end="2023-11-04",
                   hot_rows: int = DEFAULT_HOT_ROWS) -> DataFrame:
    """Days from each first visit to the user's earliest later-id session in range.

    "Later" is by session id, as the shop's report defined it, so the gap can
    be negative when ids run against time. Groups are (user, first visit
    time); exact-zero statistics become NULL. The earliest time among higher
    ids is a running minimum in descending id order, from the skew-safe
    sequence operator, instead of a self join that grows quadratically per user.
    """
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    s = (sessions.filter(C.in_range("created_at", start, end))
         .select("user_id", "website_session_id", "created_at", "is_repeat_session",
                 (-F.col("website_session_id")).alias("_neg_id"),
                 (-F.timestamp_diff("MICROSECOND", epoch, F.col("created_at"))).alias("_neg_us")))
    seq = sequence_within(s, "user_id", ["_neg_id"], running_max=["_neg_us"], hot_rows=hot_rows)
    firsts = seq.filter(F.col("is_repeat_session") == 0).select(
        "user_id", "created_at", (-F.col("max_before__neg_us")).alias("_later_us"))
    grouped = firsts.groupBy("user_id", "created_at").agg(F.min("_later_us").alias("_later_us")) \
        .filter(F.col("_later_us").isNotNull())
    gap = ((F.col("_later_us") - F.timestamp_diff("MICROSECOND", epoch, F.col("created_at"))).cast("double")
           / F.lit(86400e6))
    agg = grouped.agg(F.count(F.lit(1)).alias("total_users_who_returned"), F.avg(gap).alias("a"),
                      F.min(gap).alias("mn"), F.max(gap).alias("mx"))
    return agg.select("total_users_who_returned", _stat_or_null(F.col("a")).alias("avg_days_to_return"),
                      _stat_or_null(F.col("mn")).alias("min_days_to_return"),
                      _stat_or_null(F.col("mx")).alias("max_days_to_return"))


def days_to_second_session(sessions: DataFrame, start="2023-01-01", end="2023-11-04",
                           hot_rows: int = DEFAULT_HOT_ROWS) -> DataFrame:
    """Days between a new visitor's first and second session in range (by time, then id)."""
    s = sessions.filter(C.in_range("created_at", start, end)) \
        .select("user_id", "website_session_id", "created_at", "is_repeat_session")
    seq = sequence_within(s, "user_id", ["created_at", "website_session_id"], carry=["created_at"],
                          hot_rows=hot_rows)
    firsts = seq.filter((F.col("pos") == 1) & (F.col("is_repeat_session") == 0)
                        & F.col("next_created_at").isNotNull())
    gap = C.day_diff("created_at", "next_created_at")
    return firsts.agg(F.avg(gap).alias("avg_days_to_return"), F.min(gap).alias("min_days_to_return"),
                      F.max(gap).alias("max_days_to_return"), F.count(F.lit(1)).alias("users_who_returned"))


def hour_weekday_heatmap(sessions: DataFrame, start="2021-09-15", end="2021-11-15") -> DataFrame:
    """Mean sessions per hour of day for each weekday, rounded half up to whole sessions.

    Dates without sessions in an hour are left out of that hour's mean.
    """
    per = (sessions.filter(C.in_range("created_at", start, end))
           .groupBy(F.to_date("created_at").alias("d"), F.hour("created_at").alias("h"))
           .agg(F.count(F.lit(1)).alias("n")))
    cells = per.groupBy("h", (F.dayofweek("d") - 1).alias("wd")).agg(
        F.sum("n").alias("total"), F.count(F.lit(1)).alias("days"))
    out = cells.groupBy("h").agg(*[
        F.max(F.when(F.col("wd") == i, C.rounded_ratio(F.col("total"), F.col("days"), 0))).alias(name)
        for i, name in enumerate(WEEKDAY_COLUMNS)])
    return out.select(F.lpad(F.col("h").cast("string"), 2, "0").alias("session_hour"), *WEEKDAY_COLUMNS)


def product_pair_affinity(items: DataFrame) -> DataFrame:
    """Support, confidence and lift for every ordered pair of products bought together.

    Each order becomes its sorted set of products; orders are then counted per
    distinct basket. Pairs are emitted from the distinct baskets (a table
    bounded by the catalogue, not by order volume), never per order.
    """
    baskets = items.groupBy("order_id").agg(F.array_sort(F.collect_set("product_id")).alias("basket"))
    kinds = baskets.groupBy("basket").agg(F.count(F.lit(1)).alias("orders"))
    total = kinds.agg(F.sum("orders").alias("n_orders"))
    singles = (kinds.select(F.explode("basket").alias("product"), "orders")
               .groupBy("product").agg(F.sum("orders").alias("with_product")))
    pairs = (kinds.select(F.explode("basket").alias("a"), "basket", "orders")
             .select("a", F.explode("basket").alias("b"), "orders")
             .filter(F.col("a") != F.col("b"))
             .groupBy("a", "b").agg(F.sum("orders").alias("orders_with_both")))
    sa = singles.select(F.col("product").alias("a"), F.col("with_product").alias("na"))
    sb = singles.select(F.col("product").alias("b"), F.col("with_product").alias("nb"))
    rows = pairs.join(sa, "a").join(sb, "b").crossJoin(F.broadcast(total))
    support = C.ratio(F.col("orders_with_both"), F.col("n_orders"))
    confidence = C.ratio(F.col("orders_with_both"), F.col("na"))
    return rows.select(
        F.col("a").alias("antecedent_product"), F.col("b").alias("consequent_product"),
        F.col("orders_with_both").cast("long").alias("orders_with_both"), support.alias("support"),
        confidence.alias("confidence"),
        F.try_divide(confidence, C.ratio(F.col("nb"), F.col("n_orders"))).alias("lift"))


def visitor_return_curve(sessions: DataFrame) -> DataFrame:
    """Per channel and day on which someone returned: who was still away and followed, who returned, the share away.

    The share is a Kaplan-Meier curve, so new visitors who may yet return count
    for as long as they have been followed, which is until the day of the
    latest session of all. Sessions are first reduced to one row per user and
    day, so an account with very many of them weighs no more than its days.
    """
    order = F.struct("created_at", "website_session_id")
    days = sessions.groupBy("user_id", F.to_date("created_at").alias("day")).agg(
        F.count("*").alias("n"), F.min_by(F.struct("is_repeat_session", C.channel_group().alias("channel")), order).alias("first"))
    users = days.groupBy("user_id").agg(F.array_sort(F.collect_list(F.struct("day", "n", "first"))).alias("days"))
    first, last = F.col("days")[0], sessions.agg(F.to_date(F.max("created_at")).alias("last"))
    again = F.when(first["n"] > 1, first["day"]).otherwise(F.get("days", F.lit(1))["day"])
    followed = users.where(first["first"]["is_repeat_session"] == 0).crossJoin(F.broadcast(last)).select(
        first["first"]["channel"].alias("channel_group"), F.datediff(F.coalesce(again, "last"), first["day"]).alias("day"),
        again.isNotNull().alias("back"))
    per_day = followed.groupBy("channel_group", "day").agg(F.count("*").alias("n"), F.count_if("back").alias("returned"))
    by_day = Window.partitionBy("channel_group").orderBy("day")  # one row per day and channel
    at_risk = per_day.withColumn("at_risk", F.sum("n").over(by_day.rowsBetween(0, Window.unboundedFollowing)))
    share = F.product(1 - F.col("returned") / F.col("at_risk")).over(by_day)
    return at_risk.withColumn("away_share", share).where("returned > 0").select(
        "channel_group", "day", "at_risk", "returned", "away_share")
