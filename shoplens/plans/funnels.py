"""Checkout funnels and click-through analyses."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.functions import columns as C
from shoplens.operators.sequence import DEFAULT_HOT_ROWS, sequence_within
from shoplens.operators.sessions import SESSION, URL, step_flags, sum_flags
from shoplens.plans.bounce import in_segment, pageviews_after, segment

CHECKOUT_STEPS = ["/products", "/the-woolly-otter", "/cart", "/shipping", "/billing", "/thank-you-for-your-order"]
STEP_RATE_NAMES = ["to_products", "to_product_page", "to_cart", "to_shipping", "to_billing", "to_thank_you"]
SUMMARY_RATE_NAMES = ["product_clickthrough_rate", "product_page_rate", "cart_rate", "shipping_rate",
                      "billing_rate", "purchase_rate"]
PRODUCT_ANCHORS = [("/the-woolly-otter", "woolly_otter"), ("/the-velvet-fox", "velvet_fox")]
PRODUCT_STEPS = [("/cart", "add_to_cart"), ("/shipping", "proceed_to_shipping"),
                 ("/billing-2", "proceed_to_billing"), ("/thank-you-for-your-order", "completed_purchase")]
PRODUCT_TARGETS = ["/the-woolly-otter", "/the-velvet-fox"]


def _step_counts(sessions: DataFrame, pageviews: DataFrame, steps: Sequence[str], seg: Column,
                 start, end) -> DataFrame:
    """One row: total segment sessions in range and sessions that ever viewed each step."""
    keep = sessions.filter(seg & C.in_range("created_at", start, end)).select("website_session_id")
    names = [f"_s{i}" for i in range(len(steps))]
    flags = in_segment(step_flags(pageviews, steps, names), sessions, seg, start, end)
    per = keep.join(flags, "website_session_id", "left")
    return per.agg(F.count(F.lit(1)).alias("total_sessions"), *sum_flags(per, names))


def _chain_rates(names: Sequence[str], counts: Sequence[str], total: str, rounded: bool = False) -> list[Column]:
    prev = [total] + list(counts[:-1])
    out = []
    for name, num, den in zip(names, counts, prev):
        rate = C.rounded_ratio(F.col(num), F.col(den)) if rounded else C.ratio(F.col(num), F.col(den))
        out.append(rate.alias(name))
    return out


def funnel_step_rates(sessions: DataFrame, pageviews: DataFrame, steps: Sequence[str] = CHECKOUT_STEPS,
                      seg: Column | None = None, start="2021-08-05", end="2021-09-04",
                      names: Sequence[str] = STEP_RATE_NAMES) -> DataFrame:
    """Step-to-step click-through of the checkout funnel for a segment and range.

    Every segment session counts, also without pageviews. A session is at a
    step if it ever viewed the URL, in any order, so a rate can exceed 1.
    """
    seg = segment() if seg is None else seg
    counts = _step_counts(sessions, pageviews, steps, seg, start, end)
    cols = [f"_s{i}" for i in range(len(steps))]
    return counts.select(*_chain_rates(names, cols, "total_sessions"))


def funnel_summary(sessions: DataFrame, pageviews: DataFrame, steps: Sequence[str] = CHECKOUT_STEPS,
                   seg: Column | None = None, start="2021-08-05", end="2021-09-04",
                   names: Sequence[str] = SUMMARY_RATE_NAMES) -> DataFrame:
    """Session total and the same step-to-step rates as ``funnel_step_rates``."""
    seg = segment() if seg is None else seg
    counts = _step_counts(sessions, pageviews, steps, seg, start, end)
    cols = [f"_s{i}" for i in range(len(steps))]
    return counts.select(F.col("total_sessions"), *_chain_rates(names, cols, "total_sessions"))


def funnel_by_entry_page(sessions: DataFrame, pageviews: DataFrame, steps: Sequence[str] = CHECKOUT_STEPS,
                         seg: Column | None = None, end="2021-07-29", after_id=None,
                         entries: Sequence[tuple[str, str]] = (("/home", "home"), ("/lander-1", "lander-1")),
                         names: Sequence[str] = SUMMARY_RATE_NAMES) -> DataFrame:
    """Checkout funnel split by entry page during the landing test.

    Only pageviews with id at least ``after_id`` count, and a session needs
    one. The entry label is the first listed page the session viewed at all,
    else 'other'. Rates are rounded half up to 4 places.
    """
    seg = segment() if seg is None else seg
    pv = pageviews_after(pageviews, pageviews, after_id, inclusive=True)
    step_names = [f"_s{i}" for i in range(len(steps))]
    entry_names = [f"_e{i}" for i in range(len(entries))]
    flags = in_segment(step_flags(pv, list(steps) + [p for p, _ in entries], step_names + entry_names), sessions, seg,
                       None, end)
    label = F.lit("other")
    for (_, lbl), col in reversed(list(zip(entries, entry_names))):
        label = F.when(F.col(col) == 1, F.lit(lbl)).otherwise(label)
    grouped = flags.groupBy(label.alias("entry_page")).agg(
        F.count(F.lit(1)).alias("total_sessions"), *sum_flags(flags, step_names))
    return grouped.select("entry_page", "total_sessions",
                          *_chain_rates(names, step_names, "total_sessions", rounded=True))


# Device funnel: each step with the URLs that reach it. The product step is any
# of the shop's four product pages; billing has two page versions.
DEVICE_STEPS = [
    ("products", ["/products"]),
    ("product_page", ["/the-woolly-otter", "/the-velvet-fox", "/the-cocoa-koala", "/the-harbor-seal-mini"]),
    ("cart", ["/cart"]),
    ("shipping", ["/shipping"]),
    ("billing", ["/billing", "/billing-2"]),
    ("thank_you", ["/thank-you-for-your-order"]),
]


def clean_tag(c: Column | str) -> Column:
    """Lower-cased, trimmed tag; empty strings become NULL."""
    v = F.lower(F.trim(F.col(c) if isinstance(c, str) else c))
    return F.when(v != F.lit(""), v)


def clean_path(c: Column | str) -> Column:
    """Lower-cased, trimmed URL path without trailing slashes ('/' stays '/')."""
    v = F.lower(F.trim(F.col(c) if isinstance(c, str) else c))
    stripped = F.regexp_replace(v, "/+$", "")
    return F.when(stripped == F.lit(""), v).otherwise(stripped)


def funnel_by_device(sessions: DataFrame, pageviews: DataFrame,
                     steps: Sequence[tuple[str, Sequence[str]]] = DEVICE_STEPS) -> DataFrame:
    """Checkout funnel per device type over all sessions, to see where each device drops out.

    A session is at a step if it ever viewed one of the step's pages (URLs
    compared after trimming, lower-casing and dropping trailing slashes), in
    any order, so a rate can exceed 1. Sessions without pageviews count in
    ``sessions`` only. Device tags are trimmed and lower-cased; a missing tag
    is its own NULL group. Rates divide by the previous step's count (the
    first by all sessions) and are NULL when that count is 0.

    Pageviews are reduced to one flag row per session before the join, so a
    session with millions of pageviews reaches the join as a single row; the
    final grouping has one group per device and aggregates map-side.
    """
    names = [name for name, _ in steps]
    counts = [f"{name}_sessions" for name in names]
    url = clean_path(URL)
    wanted = sorted({page for _, pages in steps for page in pages})
    pv = pageviews.select(SESSION, url.alias("_url")).filter(F.col("_url").isin(wanted))
    flags = pv.groupBy(SESSION).agg(
        *[F.max(F.when(F.col("_url").isin(list(pages)), F.lit(1)).otherwise(F.lit(0))).alias(col)
          for (_, pages), col in zip(steps, counts)])
    per = sessions.select(SESSION, clean_tag("device_type").alias("device_type")) \
        .join(flags, SESSION, "left")
    grouped = per.groupBy("device_type").agg(F.count(F.lit(1)).alias("sessions"), *sum_flags(per, counts))
    rates = _chain_rates([f"to_{name}" for name in names], counts, "sessions")
    return grouped.select("device_type", "sessions", *counts, *rates)


def product_funnel(pageviews: DataFrame, anchors: Sequence[tuple[str, str]] = PRODUCT_ANCHORS,
                   steps: Sequence[tuple[str, str]] = PRODUCT_STEPS, start="2021-12-06",
                   end="2022-03-09") -> DataFrame:
    """Per product page, sessions reaching each later step after viewing it.

    Per (session, product) the lowest in-range product view id is compared
    with the highest id of each step view in that session; a step counts when
    it comes later in click order. Two aggregates and one join on session
    replace the row-by-row self join, so long sessions cannot blow up.
    """
    anchor_urls = [a for a, _ in anchors]
    first = (pageviews.filter(F.col("pageview_url").isin(*anchor_urls) & C.in_range("created_at", start, end))
             .groupBy("website_session_id", "pageview_url").agg(F.min("website_pageview_id").alias("first_id")))
    last = (pageviews.filter(F.col("pageview_url").isin(*[u for u, _ in steps]))
            .groupBy("website_session_id")
            .agg(*[F.max(F.when(F.col("pageview_url") == F.lit(u), F.col("website_pageview_id"))).alias(f"_l{i}")
                   for i, (u, _) in enumerate(steps)]))
    joined = first.join(last, "website_session_id", "left")
    label = F.lit(None).cast("string")
    for url, lbl in reversed(list(anchors)):
        label = F.when(F.col("pageview_url") == F.lit(url), F.lit(lbl)).otherwise(label)
    return joined.groupBy(label.alias("product_seen")).agg(
        F.count(F.lit(1)).alias("sessions_started"),
        *[F.count_if(F.col(f"_l{i}") > F.col("first_id")).alias(name) for i, (_, name) in enumerate(steps)])


def _with_next_url(pageviews: DataFrame, hot_rows: int) -> DataFrame:
    pv = pageviews.select("website_session_id", "website_pageview_id", "created_at", "pageview_url")
    return sequence_within(pv, "website_session_id", ["website_pageview_id"], carry=["pageview_url"],
                           hot_rows=hot_rows)


def next_page_clicks(pageviews: DataFrame, page: str = "/products", targets: Sequence[str] = PRODUCT_TARGETS,
                     start="2021-09-06", split="2021-12-06", end="2022-03-06",
                     periods: tuple[str, str] = ("pre_product", "post_product"),
                     hot_rows: int = DEFAULT_HOT_ROWS) -> DataFrame:
    """Where views of ``page`` lead next, before and after ``split``, in pageviews.

    Pageviews outside [start, end) are removed before the next URL is found,
    so the next URL is the next higher id among the remaining ones.
    """
    pv = _with_next_url(pageviews.filter(C.in_range("created_at", start, end)), hot_rows)
    rows = pv.filter(F.col("pageview_url") == F.lit(page))
    period = F.when(F.col("created_at") < C.ts(split), F.lit(periods[0])).otherwise(F.lit(periods[1]))
    nxt = F.col("next_pageview_url")
    out = rows.groupBy(period.alias("period")).agg(
        F.count(F.lit(1)).alias("total_sessions_on_products"),
        F.count_if(nxt.isin(*targets)).alias("next_page_clicks"),
        F.count_if(nxt == F.lit(targets[0])).alias("first_target_clicks"),
        F.count_if(nxt == F.lit(targets[1])).alias("second_target_clicks"))
    return out.select("period", "total_sessions_on_products", "next_page_clicks",
                      (F.lit(100.0) * C.ratio(F.col("next_page_clicks"), F.col("total_sessions_on_products")))
                      .alias("percent_next_page"),
                      "first_target_clicks", "second_target_clicks")


def next_page_sessions(pageviews: DataFrame, page: str = "/products", targets: Sequence[str] = PRODUCT_TARGETS,
                       split="2021-12-06", end="2022-03-06",
                       periods: tuple[str, str] = ("pre_production", "post_production"),
                       hot_rows: int = DEFAULT_HOT_ROWS) -> DataFrame:
    """As ``next_page_clicks`` but counting distinct sessions, with 0-1 rates.

    Flags are first reduced per (period, session), so the distinct counts
    become plain sums.
    """
    pv = _with_next_url(pageviews.filter(C.in_range("created_at", None, end)), hot_rows)
    rows = pv.filter(F.col("pageview_url") == F.lit(page))
    period = F.when(F.col("created_at") < C.ts(split), F.lit(periods[0])).otherwise(F.lit(periods[1]))
    nxt = F.col("next_pageview_url")
    per = rows.groupBy(period.alias("period"), "website_session_id").agg(
        F.max(nxt.isin(*targets).cast("int")).alias("_any"),
        F.max((nxt == F.lit(targets[0])).cast("int")).alias("_t1"),
        F.max((nxt == F.lit(targets[1])).cast("int")).alias("_t2"))
    out = per.groupBy("period").agg(
        F.count(F.lit(1)).alias("total_product_pageviews"),
        *[F.sum(F.coalesce(F.col(c), F.lit(0))).cast("long").alias(n)
          for c, n in [("_any", "total_next_pageviews"), ("_t1", "first_target_sessions"),
                       ("_t2", "second_target_sessions")]])
    tot = F.col("total_product_pageviews")
    return out.select("period", "total_product_pageviews", "total_next_pageviews",
                      C.ratio(F.col("total_next_pageviews"), tot).alias("click_through_rate_from_products"),
                      "first_target_sessions", C.ratio(F.col("first_target_sessions"), tot).alias("first_target_rate"),
                      "second_target_sessions", C.ratio(F.col("second_target_sessions"), tot).alias("second_target_rate"))


def cart_pre_post(pageviews: DataFrame, orders: DataFrame, cart: str = "/cart", next_step: str = "/shipping",
                  start="2022-08-25", split="2022-09-25", end="2022-10-25",
                  periods: tuple[str, str] = ("pre_cross_sell", "post_cross_sell")) -> DataFrame:
    """Cart-to-shipping click-through and order economics around a launch.

    Grain is (session, cart view time). Shipping counts if some shipping view
    of the session has a higher id than one of the row's cart views. Order
    id, units and price are each the session's maximum, taken separately.
    """
    carts = (pageviews.filter((F.col("pageview_url") == F.lit(cart)) & C.in_range("created_at", start, end))
             .groupBy("website_session_id", "created_at").agg(F.min("website_pageview_id").alias("cart_id")))
    ship = (pageviews.filter(F.col("pageview_url") == F.lit(next_step))
            .groupBy("website_session_id").agg(F.max("website_pageview_id").alias("ship_id")))
    per_order = orders.groupBy("website_session_id").agg(
        F.max("order_id").alias("order_id"), F.max("items_purchased").alias("items"),
        F.max("price_usd").alias("price"))
    rows = carts.join(ship, "website_session_id", "left").join(per_order, "website_session_id", "left")
    period = F.when(F.col("created_at") < C.ts(split), F.lit(periods[0])).otherwise(F.lit(periods[1]))
    out = rows.groupBy(period.alias("period")).agg(
        F.count(F.lit(1)).alias("cart_sessions"),
        F.count_if(F.col("ship_id") > F.col("cart_id")).alias("shipping_sessions_from_cart"),
        F.count("order_id").alias("total_orders"),
        F.sum("items").cast("long").alias("units_purchased"),
        F.sum("price").alias("_revenue"),
        F.avg(F.col("price").cast("double")).alias("average_order_value"))
    return out.select(
        "period", "cart_sessions", "shipping_sessions_from_cart",
        C.ratio(F.col("shipping_sessions_from_cart"), F.col("cart_sessions")).alias("cart_to_shipping_ctr"),
        "total_orders", "units_purchased",
        C.ratio(F.col("units_purchased"), F.col("total_orders")).alias("products_per_order"),
        F.col("_revenue").cast("double").alias("total_revenue"),
        "average_order_value",
        C.ratio(F.col("_revenue"), F.col("cart_sessions")).alias("revenue_per_cart_session"))


# ---- steps in true order ------------------------------------------------------

ORDERED_STEPS = [["/products"], ["/the-woolly-otter", "/the-velvet-fox", "/the-cocoa-koala", "/the-harbor-seal-mini"],
                 ["/cart"], ["/shipping"], ["/billing", "/billing-2"], ["/thank-you-for-your-order"]]
NEVER = 1 << 60


def steps_reached(pageviews: DataFrame, steps: Sequence[Sequence[str]] = ORDERED_STEPS, within_minutes: int = 30,
                  hot_rows: int = DEFAULT_HOT_ROWS) -> DataFrame:
    """Per session with a view of any step: ``reached``, the last step it came to in order and in time.

    Step k counts if there are views of steps 1 to k with rising ids, none more
    than ``within_minutes`` after that of step 1. Of all chains that have come to a
    step, the one that began last has the most time left, so its beginning is
    all that must be remembered per step while views pass by in order.

    A session with more than ``hot_rows`` views is cut into ranges of ids that are
    read side by side. A range can't know which chains enter it. So for every step
    at which one may stand on entry, it tells how early each later step can be
    had, and the ranges are joined from these few numbers.
    """
    n, limit = len(steps), within_minutes * 60_000_000
    url, epoch = F.col(URL), F.lit("1970-01-01").cast("timestamp_ntz")
    views = pageviews.select(SESSION, "website_pageview_id", F.coalesce(
        *[F.when(url.isin(*pages), place) for place, pages in enumerate(steps)]).alias("step"),
        F.timestamp_diff("MICROSECOND", epoch, F.col("created_at")).alias("at")).where("step IS NOT NULL")
    hot = views.groupBy(SESSION).agg(F.count("*").alias("n")).where(F.col("n") > hot_rows).select(
        SESSION, F.lit(True).alias("hot"))
    part = F.when(F.col("hot"), F.floor(F.col("website_pageview_id") / hot_rows)).otherwise(0)
    ranges = views.join(F.broadcast(hot), SESSION, "left").groupBy(SESSION, part.alias("part")).agg(
        F.first("hot").alias("hot"), F.array_sort(F.collect_list(F.struct("website_pageview_id", "step", "at"))).alias("views"))

    # Row 0: when the latest chain begun in this range that came to a step began. Row i: the earliest time by which a
    # chain that enters with i steps done can have each later step. One row will do if there is only one range.
    begun = F.array(*[F.lit(-NEVER)] * n)
    entered = F.array(begun, *[F.array(*[F.lit(NEVER)] * n)] * (n - 1))

    def pass_by(known: Column, view: Column) -> Column:
        def updated(row: Column, i: Column, old: Column, step: Column) -> Column:
            before = F.get(row, step - 1)
            here = F.when(step == 0, F.greatest(old, view["at"])).when(
                before >= view["at"] - limit, F.greatest(old, before)).otherwise(old)
            later = F.when(step < i, old).otherwise(F.least(old, F.greatest(F.when(step > i, before).otherwise(
                F.lit(-NEVER)), view["at"])))
            return F.when(i == 0, here).otherwise(later)

        return F.transform(known, lambda row, i: F.transform(
            row, lambda old, step: F.when(step == view["step"], updated(row, i, old, step)).otherwise(old)))

    summary = F.aggregate("views", F.when(F.col("hot"), entered).otherwise(F.array(begun)), pass_by)
    joined = ranges.select(SESSION, "part", summary.alias("known")).groupBy(SESSION).agg(
        F.array_sort(F.collect_list(F.struct("part", "known"))).alias("ranges"))

    def join_range(chains: Column, found: Column) -> Column:
        def latest(old: Column, step: Column) -> Column:
            return F.greatest(old, F.array_max(F.transform(found["known"], lambda row, i: F.when(i == 0, row[step]).when(
                (i <= step) & (F.get(chains, i - 1) >= row[step] - limit), F.get(chains, i - 1)).otherwise(-NEVER))))

        return F.transform(chains, latest)

    chains = F.aggregate("ranges", begun, join_range)
    return joined.select(SESSION, F.size(F.filter(chains, lambda start: start > -NEVER)).alias("reached"))


def ordered_checkout_funnel(sessions: DataFrame, pageviews: DataFrame,
                            steps: Sequence[Sequence[str]] = ORDERED_STEPS, within_minutes: int = 30,
                            hot_rows: int = DEFAULT_HOT_ROWS) -> DataFrame:
    """Sessions per month and checkout step, a step counting only in true order and in time."""
    reached = steps_reached(pageviews, steps, within_minutes, hot_rows)
    months = sessions.select(SESSION, C.month_start("created_at").alias("month_start")).join(
        reached, SESSION, "left").groupBy("month_start").agg(F.array(F.count("*"), *[
            F.count_if(F.col("reached") > step) for step in range(len(steps))]).alias("n"))
    return months.select("month_start", F.posexplode(F.slice("n", 2, len(steps))).alias("at", "sessions"), "n").select(
        "month_start", (F.col("at") + 1).alias("step_number"), "sessions",
        C.ratio(F.col("sessions"), F.col("n")[F.col("at")]).alias("step_rate"))
