"""Bounce-rate analyses: overall, truncated at a cutoff, per landing page, weekly."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.functions import columns as C

LANDING_TEST_PAGES = ["/home", "/lander-1"]


def segment(source: str = "gsearch", campaign: str = "nonbrand") -> Column:
    """Session predicate for one traffic segment, tags compared exactly."""
    return (F.col("utm_source") == F.lit(source)) & (F.col("utm_campaign") == F.lit(campaign))


def first_id_of(pageviews: DataFrame, url: str, name: str = "_after_id") -> DataFrame:
    """One-row frame: the lowest pageview id whose URL is exactly ``url``."""
    return pageviews.filter(F.col("pageview_url") == F.lit(url)).agg(F.min("website_pageview_id").alias(name))


def pageviews_after(pageviews: DataFrame, all_pageviews: DataFrame, after_id, inclusive: bool,
                    default_url: str = "/lander-1") -> DataFrame:
    """Rows of ``pageviews`` with id above (or at) a bound.

    By default the bound is the first id of ``default_url`` among
    ``all_pageviews`` (the whole table, not the subset being filtered). It is
    a one-row aggregate joined to every pageview, so it is computed on the
    cluster in the same job, never fetched to the driver.
    """
    if after_id is None:
        bound = first_id_of(all_pageviews, default_url)
        pv = pageviews.crossJoin(F.broadcast(bound))
        b = F.col("_after_id")
    else:
        pv = pageviews
        b = F.lit(int(after_id))
    cond = F.col("website_pageview_id") >= b if inclusive else F.col("website_pageview_id") > b
    return pv.filter(cond).drop("_after_id")


def bounce_rate(pageviews: DataFrame, end="2021-06-14") -> DataFrame:
    """Sessions active before ``end``; bounced if one pageview over all time.

    Output: total_sessions, bounced_sessions, bounce_rate (4 places, half up).
    """
    per = pageviews.groupBy("website_session_id").agg(
        F.count(F.lit(1)).alias("n"), F.min("created_at").alias("first_at"))
    active = per.filter(F.col("first_at") < C.ts(end))
    agg = active.agg(F.count(F.lit(1)).alias("total_sessions"),
                     F.coalesce(F.sum(F.when(F.col("n") == 1, 1).otherwise(0)), F.lit(0)).cast("long")
                     .alias("bounced_sessions"))
    return agg.select("total_sessions", "bounced_sessions",
                      C.rounded_ratio(F.col("bounced_sessions"), F.col("total_sessions")).alias("bounce_rate"))


def bounce_rate_truncated(pageviews: DataFrame, end="2021-06-14") -> DataFrame:
    """As ``bounce_rate`` but counting only pageviews before ``end``.

    A session crossing the cutoff can become a bounce. On empty input the
    bounced count and rate are NULL.
    """
    per = (pageviews.filter(F.col("created_at") < C.ts(end))
           .groupBy("website_session_id").agg(F.count(F.lit(1)).alias("n")))
    agg = per.agg(F.count(F.lit(1)).alias("total_sessions"),
                  F.sum(F.when(F.col("n") == 1, 1).otherwise(0)).cast("long").alias("bounced_sessions"))
    return agg.select("total_sessions", "bounced_sessions",
                      C.rounded_ratio(F.col("bounced_sessions"), F.col("total_sessions")).alias("bounce_rate"))


def in_segment(per_session: DataFrame, sessions: DataFrame, seg: Column, start, end) -> DataFrame:
    """Rows of ``per_session`` whose session belongs to the segment and range.

    Give it pageviews already reduced per session: a crawler's pageviews then
    reach the join as one row, not as the load of a single task.
    """
    keep = sessions.filter(seg & C.in_range("created_at", start, end)).select("website_session_id")
    return per_session.join(keep, "website_session_id", "left_semi")


def bounce_by_landing_page(sessions: DataFrame, pageviews: DataFrame, pages: Sequence[str] = LANDING_TEST_PAGES,
                           seg: Column | None = None, end="2021-07-29", after_id=None,
                           first_only: bool = False) -> DataFrame:
    """Bounce rate per tested landing page for one segment.

    Only pageviews with id above ``after_id`` are used (default: the first
    '/lander-1' view, the start of the test). By default every used view of a
    listed page is a landing row, so a session can count twice, as the shop's
    test report did; ``first_only=True`` lands each session once, on the URL of
    its lowest used id.

    Everything is one aggregate per session (used count, first URL and views
    per listed page) followed by a global aggregate: no join back to pageviews.
    """
    seg = segment() if seg is None else seg
    used = pageviews_after(pageviews, pageviews, after_id, inclusive=False)
    page_cols = [f"_p{i}" for i in range(len(pages))]
    per = used.groupBy("website_session_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.min_by("pageview_url", "website_pageview_id").alias("first_url"),
        *[F.sum(F.when(F.col("pageview_url") == F.lit(p), 1).otherwise(0)).alias(c)
          for p, c in zip(pages, page_cols)])
    per = in_segment(per, sessions, seg, None, end)
    bounced = F.col("n") == 1
    aggs = []
    for p, c in zip(pages, page_cols):
        hits = (F.col("first_url") == F.lit(p)).cast("long") if first_only else F.col(c)
        aggs.append(F.sum(hits).alias(f"t{c}"))
        aggs.append(F.sum(F.when(bounced, hits).otherwise(0)).alias(f"b{c}"))
    totals = per.agg(*aggs)
    rows = F.explode(F.array(*[
        F.struct(F.lit(p).alias("landing_page"), F.col(f"t{c}").cast("long").alias("total_sessions"),
                 F.col(f"b{c}").cast("long").alias("bounced_sessions"))
        for p, c in zip(pages, page_cols)]))
    out = totals.select(rows.alias("r")).select("r.*").filter(F.col("total_sessions") > 0)
    return out.select("landing_page", "total_sessions", "bounced_sessions",
                      C.rounded_ratio(F.col("bounced_sessions"), F.col("total_sessions")).alias("bounce_rate"))


def bounce_weekly(sessions: DataFrame, pageviews: DataFrame, seg: Column | None = None,
                  start="2021-06-01", end="2021-08-31", pages: Sequence[str] = LANDING_TEST_PAGES,
                  labels: Sequence[str] = ("home_sessions", "lander_1_sessions")) -> DataFrame:
    """Weekly pooled bounce rate and landing volume of the tested pages.

    Sessions are chosen by their start time; each view of a listed page is a
    landing row in the week ending on the Sunday on or after the view's date.
    Per (session, week) counts are pre-aggregated, then joined to the
    per-session pageview count.
    """
    seg = segment() if seg is None else seg
    n = pageviews.groupBy("website_session_id").agg(F.count(F.lit(1)).alias("n"))
    landing = (pageviews.filter(F.col("pageview_url").isin(*pages))
               .groupBy("website_session_id", C.week_ending_sunday("created_at").alias("weekly_session_start"))
               .agg(*[F.sum(F.when(F.col("pageview_url") == F.lit(p), 1).otherwise(0)).alias(lbl)
                      for p, lbl in zip(pages, labels)]))
    rows = in_segment(landing, sessions, seg, start, end).join(n, "website_session_id", "inner")
    hits = sum((F.col(lbl) for lbl in labels), F.lit(0))
    weekly = rows.groupBy("weekly_session_start").agg(
        F.sum(hits).alias("_rows"),
        F.sum(F.when(F.col("n") == 1, hits).otherwise(0)).alias("_bounced"),
        *[F.sum(lbl).cast("long").alias(lbl) for lbl in labels])
    return weekly.select("weekly_session_start",
                         C.rounded_ratio(F.col("_bounced"), F.col("_rows")).alias("bounce_rate"), *labels)
