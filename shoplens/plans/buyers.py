"""Buyers and visitors: the customer dimension, loyalty scores and expected repeat orders."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions import columns as C
from shoplens.operators.ranking import global_rank
from shoplens.operators.sessions import session_summary

MONEY_SUM = "decimal(22,2)"
MEASURES = ["recency", "frequency", "monetary"]


def dim_customer(sessions: DataFrame, pageviews: DataFrame, orders: DataFrame) -> DataFrame:
    """One row per user with sessions or orders: first arrival, visits, orders and revenue.

    Everything is reduced per user or per session before it is joined, so an
    account with a large share of all sessions weighs no more than any other.
    """
    first = F.min_by(F.struct("website_session_id", C.channel_group(referer=F.lit(None)).alias("channel")),
                     F.struct("created_at", "website_session_id"))
    visits = (sessions.groupBy("user_id")
              .agg(F.count("*").alias("sessions"), F.min("created_at").alias("first_session_at"),
                   F.max("created_at").alias("last_session_at"), first.alias("first"))
              .withColumn("website_session_id", F.col("first.website_session_id")))
    landing = session_summary(pageviews).select("website_session_id", "landing_page")
    bought = orders.groupBy("user_id").agg(
        F.count("*").alias("orders"), F.min("created_at").alias("first_order_at"),
        F.max("created_at").alias("last_order_at"), F.sum("price_usd").alias("revenue_usd"))
    return (visits.join(landing, "website_session_id", "left").join(bought, "user_id", "full")
            .select("user_id", "first_session_at", "last_session_at",
                    F.col("first.channel").alias("first_channel_group"), F.col("landing_page").alias("first_landing_page"),
                    F.coalesce("sessions", F.lit(0)).cast("long").alias("sessions"), "first_order_at", "last_order_at",
                    F.coalesce("orders", F.lit(0)).cast("long").alias("orders"),
                    F.coalesce("revenue_usd", F.lit(0)).cast(MONEY_SUM).alias("revenue_usd")))


def rfm_scores(orders: DataFrame, levels: int = 5) -> DataFrame:
    """Every buyer scored 1 (worst) to ``levels`` by recency, orders and revenue.

    A score is 1 plus the whole part of ``levels`` times the share of buyers who
    are strictly worse, so equal values score alike. Scores rise with the value,
    so the lowest value of each score says all: they are found by ranking the
    distinct values, and one row of them is sent to every buyer.
    """
    last_day = orders.agg(F.to_date(F.max("created_at")).alias("last_day"))
    per = (orders.groupBy("user_id")
           .agg(F.to_date(F.max("created_at")).alias("day"), F.count("*").alias("orders"),
                F.sum("price_usd").cast(MONEY_SUM).alias("revenue_usd"))
           .crossJoin(F.broadcast(last_day))
           .select("user_id", F.datediff("last_day", "day").cast("long").alias("recency_days"), "orders", "revenue_usd"))
    upward = [(-F.col("recency_days")).cast(MONEY_SUM), F.col("orders").cast(MONEY_SUM), F.col("revenue_usd")]
    values = (per.select(F.posexplode(F.array(*upward)).alias("measure", "value"))
              .groupBy("measure", "value").agg(F.count("*").alias("n")))
    ranked = global_rank(values, [F.col("measure"), F.col("value")], sum_col="n")
    # Measures follow each other in the ranking and all buyers have each, so those before add whole buyer counts.
    scored = ranked.crossJoin(F.broadcast(per.agg(F.count("*").alias("buyers")))).withColumn(
        "score", F.expr(f"1 + {levels} * (running_sum - n - measure * buyers) div buyers"))
    lowest = scored.agg(*[
        F.min(F.when((F.col("measure") == i) & (F.col("score") >= k), F.col("value"))).alias(f"{name}_{k}")
        for i, name in enumerate(MEASURES) for k in range(2, levels + 1)])

    def score(i: int, name: str):
        reached = [F.coalesce(upward[i] >= F.col(f"{name}_{k}"), F.lit(False)).cast("int") for k in range(2, levels + 1)]
        return sum(reached, F.lit(1)).cast("int").alias(f"{name}_score")

    return per.crossJoin(F.broadcast(lowest)).select(
        "user_id", "recency_days", "orders", "revenue_usd", *[score(i, name) for i, name in enumerate(MEASURES)])


def repeat_purchase_forecast(sessions: DataFrame, orders: DataFrame, horizon_days: int = 90, windows: int = 8,
                             as_of: dt.date | str | None = None, prior: float = 50.0) -> DataFrame:
    """Orders each buyer is expected to place in the ``horizon_days`` from ``as_of``.

    Buyers are looked at on ``windows`` earlier days, one horizon apart. Those
    who then had as many orders (five or more count alike), as old a last order
    (in spells of 30 days, up to six) and had or had not come back since tell how
    many orders such buyers went on to place. A small group leans on the average of
    all, which weighs like ``prior`` buyers. ``as_of`` is the day after the last
    order by default; later rows are not used.
    """
    events = (orders.select("user_id", "created_at", F.lit(True).alias("is_order"))
              .unionByName(sessions.select("user_id", "created_at", F.lit(False).alias("is_order"))))
    today = (orders.agg(F.date_add(F.max("created_at").cast("date"), 1).alias("today")) if as_of is None
             else orders.sparkSession.range(1).select(F.lit(str(as_of)).cast("date").alias("today")))
    at = F.col("created_at")
    looks = (events.crossJoin(F.broadcast(today)).where(at < F.col("today"))
             .withColumn("window", F.explode(F.sequence(F.lit(0), F.lit(windows))))
             .withColumn("day", F.date_sub("today", F.col("window") * horizon_days))
             .where(at < F.date_add("day", horizon_days)))
    before, is_order = at < F.col("day"), F.col("is_order")
    states = (looks.groupBy("user_id", "window", "day")
              .agg(F.count_if(before & is_order).alias("orders"), F.count_if(~before & is_order).alias("next_orders"),
                   F.max(F.when(before & is_order, at)).alias("last_order_at"),
                   F.max(F.when(before & ~is_order, at)).alias("last_visit_at"))
              .where("orders > 0")
              .withColumn("group", F.struct(
                  F.least("orders", F.lit(5)).alias("orders"),
                  F.least(F.floor(F.datediff("day", "last_order_at") / 30), F.lit(6)).alias("age"),
                  F.coalesce(F.col("last_visit_at") > F.col("last_order_at"), F.lit(False)).alias("came_back"))))
    past = states.where("window > 0")
    overall = past.agg(F.coalesce(F.avg("next_orders"), F.lit(0.0)).alias("average"))
    groups = past.groupBy("group").agg(F.count("*").alias("buyers"), F.sum("next_orders").alias("placed"))
    # At most 5 x 7 x 2 groups.
    return (states.where("window = 0").join(F.broadcast(groups), "group", "left").crossJoin(F.broadcast(overall))
            .select("user_id", F.col("day").alias("as_of"), "orders", "last_order_at",
                    ((F.coalesce("placed", F.lit(0)) + prior * F.col("average"))
                     / (F.coalesce("buyers", F.lit(0)) + prior)).alias("expected_orders")))


def loyalty_tier_history(orders: DataFrame, top: float = 0.2) -> DataFrame:
    """Each buyer's loyalty tier over time, as intervals of months, with the orders placed in each.

    At the start of a month, the buyers with the highest revenue so far (a share of ``top``, rounded
    up) are 'premier' for that month, all others 'standard', as are new buyers. All months are ranked
    in one go over all tasks; a buyer's own months are few, so the intervals are found per buyer.
    """
    monthly = orders.groupBy("user_id", C.month_start("created_at").alias("month")).agg(
        F.count("*").alias("orders"), F.sum("price_usd").cast(MONEY_SUM).alias("revenue_usd"))
    last = monthly.agg(F.max("month").alias("last"))
    buyers = monthly.groupBy("user_id").agg(F.min("month").alias("first")).crossJoin(F.broadcast(last))
    by_month = Window.partitionBy("user_id").orderBy("month")
    months = buyers.select("user_id", F.explode(F.sequence("first", "last", F.expr("INTERVAL 1 MONTH"))).alias("month")).join(
        monthly, ["user_id", "month"], "left").select(
        "user_id", "month", F.coalesce("orders", F.lit(0)).alias("orders"),
        F.coalesce("revenue_usd", F.lit(0)).cast(MONEY_SUM).alias("revenue_usd"),
        F.sum("revenue_usd").over(by_month.rowsBetween(Window.unboundedPreceding, -1)).alias("before"))
    # Buyers in their first month have no earlier revenue and rank last.
    ranked = global_rank(months, [F.col("month"), F.col("before").desc_nulls_last(), F.col("user_id")])
    sizes = ranked.groupBy("month").agg(F.min("rank").alias("start"), F.count("before").alias("ranked"))
    place = F.col("rank") - F.col("start") + 1
    premier = F.col("before").isNotNull() & (place <= F.ceil(F.lit(str(top)).cast("decimal(9,8)") * F.col("ranked")))
    held = ranked.join(F.broadcast(sizes), "month").withColumn("tier", F.when(premier, "premier").otherwise("standard"))
    changed = F.coalesce((F.col("tier") != F.lag("tier").over(by_month)).cast("int"), F.lit(0))
    intervals = held.withColumn("changed", changed).withColumn("part", F.sum("changed").over(by_month)).groupBy(
        "user_id", "part", "tier").agg(F.min("month").alias("valid_from"), F.sum("orders").alias("orders"),
                                       F.sum("revenue_usd").cast(MONEY_SUM).alias("revenue_usd"))
    following = F.lead("valid_from").over(Window.partitionBy("user_id").orderBy("valid_from"))
    return intervals.select("user_id", "valid_from", following.alias("valid_to"), "tier", "orders", "revenue_usd")
