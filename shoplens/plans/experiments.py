"""A/B tests: landing-page and billing-page conversion, lift projections, significance."""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.functions import columns as C
from shoplens.functions.workers import ship_by_value
from shoplens.operators.sessions import session_summary
from shoplens.plans.bounce import first_id_of, in_segment, segment


def landing_test_population(sessions: DataFrame, pageviews: DataFrame, control: str = "/home",
                            variant: str = "/lander-1", seg: Column | None = None, end="2021-07-29",
                            after_id=None) -> DataFrame:
    """Segment sessions of the landing test with their arm.

    A session is in the test if its lowest-id pageview over all time is a
    tested page and that id is at least ``after_id`` (default: the first
    '/lander-1' view). Output: website_session_id, is_repeat_session, arm.
    """
    seg = segment() if seg is None else seg
    keep = sessions.filter(seg & C.in_range("created_at", None, end)).select("website_session_id", "is_repeat_session")
    first = in_segment(session_summary(pageviews), sessions, seg, None, end)
    if after_id is None:
        first = first.crossJoin(F.broadcast(first_id_of(pageviews, variant)))
        bound = F.col("_after_id")
    else:
        bound = F.lit(int(after_id))
    first = first.filter((F.col("first_pageview_id") >= bound) & F.col("landing_page").isin(control, variant))
    arm = F.when(F.col("landing_page") == F.lit(variant), F.lit("variant")).otherwise(F.lit("control"))
    return first.join(keep, "website_session_id", "inner").select("website_session_id", "is_repeat_session",
                                                                  arm.alias("arm"))


def _with_orders(population: DataFrame, orders: DataFrame) -> DataFrame:
    return population.join(orders.select("website_session_id", "order_id"), "website_session_id", "left")


def landing_test_rates(sessions: DataFrame, pageviews: DataFrame, orders: DataFrame, control: str = "/home",
                       variant: str = "/lander-1", seg: Column | None = None, end="2021-07-29",
                       after_id=None) -> DataFrame:
    """Conversion (distinct orders / distinct sessions) per visitor type and arm.

    Output: session_type ('new'/'repeat'), lander_1_rate (variant), home_rate (control).
    """
    pop = landing_test_population(sessions, pageviews, control, variant, seg, end, after_id)
    rows = _with_orders(pop, orders)
    stype = F.when(F.col("is_repeat_session") == 1, F.lit("repeat")).otherwise(F.lit("new"))
    per = rows.groupBy(stype.alias("session_type"), "arm").agg(
        F.count_distinct("order_id").alias("o"), F.count_distinct("website_session_id").alias("n"))
    out = per.groupBy("session_type").agg(
        F.max(F.when(F.col("arm") == "variant", C.ratio(F.col("o"), F.col("n")))).alias("lander_1_rate"),
        F.max(F.when(F.col("arm") == "control", C.ratio(F.col("o"), F.col("n")))).alias("home_rate"))
    return out


def conversion_lift(sessions: DataFrame, pageviews: DataFrame, orders: DataFrame, control: str = "/home",
                    variant: str = "/lander-1", seg: Column | None = None, end="2021-07-29", after_id=None,
                    projection: tuple = ("2021-07-29", "2021-11-27")) -> DataFrame:
    """Projected extra orders: (variant - control conversion) x later segment sessions.

    The unit is orders, unrounded and possibly negative; NULL if an arm is empty.
    """
    seg_col = segment() if seg is None else seg
    pop = landing_test_population(sessions, pageviews, control, variant, seg_col, end, after_id)
    rows = _with_orders(pop, orders)
    per = rows.groupBy("arm").agg(F.count_distinct("order_id").alias("o"),
                                  F.count_distinct("website_session_id").alias("n"))
    diff = per.agg((F.max(F.when(F.col("arm") == "variant", C.ratio(F.col("o"), F.col("n"))))
                    - F.max(F.when(F.col("arm") == "control", C.ratio(F.col("o"), F.col("n"))))).alias("d"))
    later = (sessions.filter(seg_col & C.in_range("created_at", *projection))
             .agg(F.count_distinct("website_session_id").alias("m")))
    return diff.crossJoin(later).select((F.col("m") * F.col("d")).alias("projected_incremental_sales"))


def _billing_views(pageviews: DataFrame, pages: list[str], start, end) -> DataFrame:
    return pageviews.filter(F.col("pageview_url").isin(*pages) & C.in_range("created_at", start, end)) \
        .select("website_session_id", "pageview_url")


def revenue_lift(pageviews: DataFrame, orders: DataFrame, control: str = "/billing", variant: str = "/billing-2",
                 test: tuple = ("2021-09-10", "2021-11-10"), projection: tuple = ("2021-11-10", "2021-11-27"),
                 per_session: bool = False) -> DataFrame:
    """Projected extra revenue from the billing test, rounded half up to cents.

    Revenue per exposed session per page, times sessions seeing either page in
    the projection range. By default an order counts once per billing view of
    its session, as the shop's test report did; ``per_session=True`` counts
    each session's distinct orders once.
    """
    views = _billing_views(pageviews, [control, variant], *test)
    o = orders.select("website_session_id", "order_id", "price_usd")
    if per_session:
        exposed = views.distinct()
        pairs = exposed.join(o, "website_session_id", "left")
        per = pairs.groupBy("pageview_url").agg(
            F.sum("price_usd").alias("rev"), F.count_distinct("website_session_id").alias("n"))
    else:
        pairs = views.join(o, "website_session_id", "left")
        per = pairs.groupBy("pageview_url").agg(
            F.sum("price_usd").alias("rev"), F.count_distinct("website_session_id").alias("n"))
    rps = C.ratio(F.col("rev"), F.col("n"))
    diff = per.agg((F.max(F.when(F.col("pageview_url") == F.lit(variant), rps))
                    - F.max(F.when(F.col("pageview_url") == F.lit(control), rps))).alias("d"))
    later = _billing_views(pageviews, [control, variant], *projection) \
        .agg(F.count_distinct("website_session_id").alias("m"))
    value = F.col("m").cast("double") * F.col("d")
    return diff.crossJoin(later).select(C.round_half_up(value, 2).alias("projected_incremental_revenue"))


@F.pandas_udf(T.DoubleType())
def _two_sided_normal_p(z: pd.Series) -> pd.Series:
    return z.map(lambda v: None if pd.isna(v) else math.erfc(abs(v) / math.sqrt(2.0)))


def billing_test_significance(pageviews: DataFrame, orders: DataFrame, control: str = "/billing",
                              variant: str = "/billing-2", test: tuple = ("2021-09-10", "2021-11-10")) -> DataFrame:
    """Two-proportion z-test of session conversion between the billing versions.

    A session seeing both pages is in both arms. The p-value is the two-sided
    normal tail; it is computed on the single result row.
    """
    views = _billing_views(pageviews, [control, variant], *test).distinct()
    converted = orders.select("website_session_id").distinct().withColumn("_c", F.lit(1))
    rows = views.join(converted, "website_session_id", "left")
    agg = rows.agg(
        F.count_if(F.col("pageview_url") == F.lit(control)).alias("control_sessions"),
        F.count_if((F.col("pageview_url") == F.lit(control)) & F.col("_c").isNotNull()).alias("control_conversions"),
        F.count_if(F.col("pageview_url") == F.lit(variant)).alias("variant_sessions"),
        F.count_if((F.col("pageview_url") == F.lit(variant)) & F.col("_c").isNotNull()).alias("variant_conversions"))
    n1, c1, n2, c2 = (F.col(c) for c in ["control_sessions", "control_conversions", "variant_sessions",
                                          "variant_conversions"])
    p1 = C.ratio(c1, n1)
    p2 = C.ratio(c2, n2)
    pooled = C.ratio(c1 + c2, n1 + n2)
    valid = (n1 > 0) & (n2 > 0) & (pooled > 0) & (pooled < 1)
    se = F.sqrt(pooled * (F.lit(1.0) - pooled) * (F.lit(1.0) / n1 + F.lit(1.0) / n2))
    z = F.when(valid, (p2 - p1) / se)
    out = agg.select(n1, c1, n2, c2, p1.alias("control_rate"), p2.alias("variant_rate"),
                     (p2 - p1).alias("lift"), z.alias("z_score"))
    return out.withColumn("p_value", _two_sided_normal_p(F.col("z_score")))


# Poisson(1) cumulative probabilities for k = 0..17; what lies beyond is less
# likely than the smallest step of a 53-bit draw.
_POISSON1_CDF = [math.exp(-1.0) * sum(1.0 / math.factorial(i) for i in range(k + 1)) for k in range(18)]


def poisson_weight(key: Column, replicate: Column, seed: int) -> Column:
    """Deterministic Poisson(1) bootstrap weight of one unit in one replicate.

    A uniform draw comes from a 53-bit slice of a hash of (key, replicate,
    seed), so every executor derives the same weight with no shared state.
    """
    bits = F.xxhash64(key, replicate, F.lit(seed)).bitwiseAND(F.lit((1 << 53) - 1))
    u = bits.cast("double") / F.lit(float(1 << 53))
    weight = F.lit(len(_POISSON1_CDF))
    for k in reversed(range(len(_POISSON1_CDF))):
        weight = F.when(u < F.lit(_POISSON1_CDF[k]), F.lit(k)).otherwise(weight)
    return weight


def bootstrap_difference(units: DataFrame, test: str, metric: str, replicates: int = 200, seed: int = 17,
                         level: float = 0.95) -> DataFrame:
    """Percentile bootstrap interval of (variant mean - control mean) of ``value`` per unit.

    ``units`` has website_session_id, arm ('control'/'variant') and value.
    Sessions are resampled with Poisson(1) weights (one weight per session
    and replicate, shared by both arms); each replicate is a weighted
    aggregate, so the work is spread over sessions x replicates.
    """
    reps = units.withColumn("replicate", F.explode(F.sequence(F.lit(1), F.lit(replicates))))
    reps = reps.withColumn("w", poisson_weight(F.col("website_session_id"), F.col("replicate"), seed))
    per = reps.groupBy("replicate", "arm").agg(
        F.try_divide(F.sum(F.col("w") * F.col("value")), F.sum("w").cast("double")).alias("mean"))
    lifts = per.groupBy("replicate").agg(
        (F.max(F.when(F.col("arm") == "variant", F.col("mean")))
         - F.max(F.when(F.col("arm") == "control", F.col("mean")))).alias("lift"))
    alpha = (1.0 - level) / 2.0
    interval = lifts.agg(F.percentile("lift", [alpha, 1.0 - alpha]).alias("_ci"),
                         F.count("lift").alias("replicates"))
    point = units.groupBy("arm").agg(F.avg("value").alias("mean")).agg(
        (F.max(F.when(F.col("arm") == "variant", F.col("mean")))
         - F.max(F.when(F.col("arm") == "control", F.col("mean")))).alias("point_estimate"))
    return point.crossJoin(interval).select(
        F.lit(test).alias("test"), F.lit(metric).alias("metric"), "point_estimate",
        F.col("_ci")[0].alias("ci_low"), F.col("_ci")[1].alias("ci_high"), "replicates")


def landing_test_units(sessions: DataFrame, pageviews: DataFrame, orders: DataFrame) -> DataFrame:
    """Landing-test sessions with their arm and order count."""
    pop = landing_test_population(sessions, pageviews)
    n = orders.groupBy("website_session_id").agg(F.count(F.lit(1)).alias("_n"))
    return pop.join(n, "website_session_id", "left").select(
        "website_session_id", "arm", F.coalesce(F.col("_n"), F.lit(0)).cast("double").alias("value"))


def billing_test_units(pageviews: DataFrame, orders: DataFrame, control: str = "/billing",
                       variant: str = "/billing-2", test: tuple = ("2021-09-10", "2021-11-10")) -> DataFrame:
    """Billing-test (session, page) exposures with the session's order revenue."""
    views = _billing_views(pageviews, [control, variant], *test).distinct()
    rev = orders.groupBy("website_session_id").agg(F.sum("price_usd").alias("_rev"))
    arm = F.when(F.col("pageview_url") == F.lit(variant), F.lit("variant")).otherwise(F.lit("control"))
    return views.join(rev, "website_session_id", "left").select(
        "website_session_id", arm.alias("arm"), F.coalesce(F.col("_rev"), F.lit(0)).cast("double").alias("value"))


def bootstrap_lift_interval(sessions: DataFrame, pageviews: DataFrame, orders: DataFrame,
                            replicates: int = 200, seed: int = 17) -> DataFrame:
    """Bootstrap intervals of the landing test (orders per session) and billing test (revenue per session).

    Output: test, metric, point_estimate, ci_low, ci_high, replicates.
    """
    landing = bootstrap_difference(landing_test_units(sessions, pageviews, orders), "landing_page",
                                   "orders_per_session", replicates, seed)
    billing = bootstrap_difference(billing_test_units(pageviews, orders), "billing_page",
                                   "revenue_per_session", replicates, seed)
    return landing.unionByName(billing)


ship_by_value(__name__)


def billing_test_monitor(pageviews: DataFrame, orders: DataFrame, control: str = "/billing", variant: str = "/billing-2",
                         start: str = "2021-09-10", end: str = "2021-11-10", spread: float = 0.1) -> DataFrame:
    """One row per day of the billing test: traffic and conversions so far, their difference, and a p-value.

    The test may be read every day and stopped as soon as ``p_value`` is low
    enough: it is the least value so far of a mixture sequential test, which
    stays under a level by chance with at most that probability, however often
    it is read. ``spread`` is the size of difference that one expects to find.
    """
    first = pageviews.where(F.col("pageview_url").isin(control, variant) & C.in_range("created_at", start, end)).groupBy(
        "website_session_id").agg(F.min_by(F.struct("pageview_url", F.to_date("created_at").alias("day")),
                                           "website_pageview_id").alias("view"))
    ordered = orders.groupBy("website_session_id").agg(F.to_date(F.min("created_at")).alias("ordered"))
    arms = first.join(ordered, "website_session_id", "left").select(
        F.when(F.col("view.pageview_url") == control, "control").otherwise("variant").alias("arm"),
        F.explode(F.array_compact(F.array(
            F.struct(F.col("view.day").alias("day"), F.lit("sessions").alias("what")),
            F.when(F.col("ordered").isNotNull(), F.struct(F.greatest("ordered", "view.day").alias("day"),
                                                          F.lit("conversions").alias("what")))))).alias("event"))
    names = [f"{arm}_{what}" for arm in ("control", "variant") for what in ("sessions", "conversions")]
    per_day = arms.groupBy(F.col("event.day").alias("test_date")).agg(*[
        F.count_if((F.col("arm") == name.split("_")[0]) & (F.col("event.what") == name.split("_")[1])).alias(name)
        for name in names])
    days = orders.sparkSession.range(1).select(F.explode(F.sequence(
        F.lit(start).cast("date"), F.date_sub(F.lit(end).cast("date"), 1))).alias("test_date"))
    so_far = Window.orderBy("test_date")  # one row per day of the test
    counts = days.join(per_day, "test_date", "left").select("test_date", *[
        F.coalesce(F.sum(name).over(so_far), F.lit(0)).alias(name) for name in names])
    n, m, x, y = (F.col(name) for name in ("control_sessions", "variant_sessions", "control_conversions", "variant_conversions"))
    pooled, t2 = C.ratio(x + y, n + m), spread ** 2
    known = counts.withColumn("lift", C.ratio(y, m) - C.ratio(x, n)).withColumn(
        "v", pooled * (1 - pooled) * (C.ratio(F.lit(1), n) + C.ratio(F.lit(1), m)))
    lift, v = F.col("lift"), F.col("v")
    value = F.when(v > 0, F.sqrt((v + t2) / v) * F.exp(-lift * lift * t2 / (2 * v * (v + t2)))).otherwise(1.0)
    return known.select("test_date", "control_sessions", "control_conversions", "variant_sessions", "variant_conversions",
                        "lift", F.least(F.min(value).over(so_far), F.lit(1.0)).alias("p_value"))
