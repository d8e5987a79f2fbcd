"""Click paths: page transitions, exits, most frequent full paths, late arrivals.

Click order within a session is pageview-id order. All ordered work goes
through ``sequence_within``, which splits oversized sessions (crawlers) into
ranges so that no task holds one session's whole history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions import columns as C
from shoplens.operators.sequence import DEFAULT_HOT_ROWS, sequence_within

PATH_SEPARATOR = " > "


def _ordered(pageviews: DataFrame, hot_rows: int, running_max=()) -> DataFrame:
    pv = pageviews.select("website_session_id", "website_pageview_id", "created_at", "pageview_url")
    return sequence_within(pv, "website_session_id", ["website_pageview_id"], carry=["pageview_url"],
                           running_max=running_max, hot_rows=hot_rows)


def page_transition_matrix(pageviews: DataFrame, hot_rows: int = DEFAULT_HOT_ROWS) -> DataFrame:
    """Counts of consecutive (from, to) page pairs and of sessions holding each pair.

    Pairs are first counted per session, so the distinct-session count is a
    second, much smaller aggregate rather than a distinct over all clicks.
    """
    seq = _ordered(pageviews, hot_rows).filter(F.col("next_pageview_url").isNotNull())
    per = seq.groupBy(F.col("pageview_url").alias("from_page"), F.col("next_pageview_url").alias("to_page"),
                      "website_session_id").agg(F.count(F.lit(1)).alias("n"))
    return per.groupBy("from_page", "to_page").agg(F.sum("n").cast("long").alias("transitions"),
                                                    F.count(F.lit(1)).alias("sessions"))


def exit_pages(pageviews: DataFrame) -> DataFrame:
    """Per URL: views, exits (last view of a session), exit rate and sessions.

    The last view of each session is found by an aggregate (highest id) and
    matched on the pageview id, a uniformly spread key, so no session-keyed
    shuffle carries a crawler session whole.
    """
    pv = pageviews.select("website_session_id", "website_pageview_id", "pageview_url")
    last_ids = pv.groupBy("website_session_id").agg(F.max("website_pageview_id").alias("website_pageview_id"))
    exits = (pv.join(last_ids.select("website_pageview_id"), "website_pageview_id", "left_semi")
             .groupBy("pageview_url").agg(F.count(F.lit(1)).alias("exits")))
    per = (pv.groupBy("pageview_url", "website_session_id").agg(F.count(F.lit(1)).alias("n"))
           .groupBy("pageview_url").agg(F.sum("n").cast("long").alias("pageviews"),
                                        F.count(F.lit(1)).alias("sessions")))
    out = per.join(exits, "pageview_url", "left")
    exits_col = F.coalesce(F.col("exits"), F.lit(0)).cast("long")
    return out.select("pageview_url", "pageviews", exits_col.alias("exits"),
                      C.ratio(exits_col, F.col("pageviews")).alias("exit_rate"), "sessions")


def top_click_paths(pageviews: DataFrame, k: int = 20, hot_rows: int = DEFAULT_HOT_ROWS) -> DataFrame:
    """The k most frequent full click paths, by sessions, ties by path text.

    Each session's path gets a fingerprint summed from hashes of (position,
    URL), which needs no per-session list. Sessions are counted per
    fingerprint; only paths that can still reach the top k (count at least
    the k-th largest count) are spelled out as text, once per distinct path,
    from one representative session.
    """
    seq = _ordered(pageviews, hot_rows)
    h1 = F.xxhash64(F.col("pos"), F.col("pageview_url")).cast("decimal(20,0)")
    h2 = F.hash(F.col("pageview_url"), F.col("pos"), F.lit("path")).cast("decimal(20,0)")
    per_session = seq.groupBy("website_session_id").agg(
        F.count(F.lit(1)).alias("_n"), F.sum(h1).alias("_h1"), F.sum(h2).alias("_h2"))
    paths = per_session.groupBy("_n", "_h1", "_h2").agg(
        F.count(F.lit(1)).alias("sessions"), F.min("website_session_id").alias("_rep"))
    kth = paths.orderBy(F.col("sessions").desc()).limit(k).agg(F.min("sessions").alias("_kth"))
    candidates = paths.crossJoin(F.broadcast(kth)).filter(F.col("sessions") >= F.col("_kth"))
    reps = candidates.select(F.col("_rep").alias("website_session_id"), "sessions")
    steps = seq.select("website_session_id", "pos", "pageview_url").join(
        reps.select("website_session_id"), "website_session_id", "left_semi")
    text = steps.groupBy("website_session_id").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("pos", "pageview_url"))),
                                 lambda x: x["pageview_url"]), PATH_SEPARATOR).alias("path"))
    ranked = reps.join(text, "website_session_id", "inner").orderBy(F.col("sessions").desc(), F.col("path").asc()) \
        .limit(k)
    total = per_session.agg(F.count(F.lit(1)).alias("_all"))
    w = Window.orderBy(F.col("sessions").desc(), F.col("path").asc())
    return ranked.crossJoin(F.broadcast(total)).select(
        F.row_number().over(w).cast("int").alias("path_rank"), "path", "sessions",
        C.ratio(F.col("sessions"), F.col("_all")).alias("share"))


def late_pageview_report(pageviews: DataFrame, hot_rows: int = DEFAULT_HOT_ROWS) -> DataFrame:
    """Daily pageviews that arrived out of order within their session.

    A pageview is late when some lower-id pageview of its session has a
    strictly later time; its delay is measured to the latest such time.
    """
    seq = _ordered(pageviews, hot_rows, running_max=["created_at"])
    late = F.col("max_before_created_at") > F.col("created_at")
    delay = F.when(late, C.seconds_between("created_at", "max_before_created_at"))
    per = seq.groupBy(F.to_date("created_at").alias("report_date"), "website_session_id").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(late).alias("late"), F.max(delay).alias("delay"))
    return per.groupBy("report_date").agg(
        F.sum("n").cast("long").alias("pageviews"), F.sum("late").cast("long").alias("late_pageviews"),
        F.count_if(F.col("late") > 0).alias("sessions_with_late"),
        F.max("delay").cast("long").alias("max_delay_seconds"))
