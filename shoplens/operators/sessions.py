"""Per-session building blocks over de-duplicated pageviews.

All of them are hash or sort aggregates grouped by session, so each map task
pre-aggregates before the shuffle: a crawler session holding a large share of
all pageviews reaches the reducer as one partial row per map task, not as
millions of rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SESSION = "website_session_id"
PAGEVIEW = "website_pageview_id"
URL = "pageview_url"


def session_summary(pv: DataFrame) -> DataFrame:
    """Per session with pageviews: count, lowest pageview id and its URL.

    Output: website_session_id, total_pageviews, first_pageview_id, landing_page.
    The landing page is the URL of the lowest id, i.e. click order, not time.
    """
    return pv.groupBy(SESSION).agg(
        F.count(F.lit(1)).alias("total_pageviews"),
        F.min(PAGEVIEW).alias("first_pageview_id"),
        F.min_by(URL, PAGEVIEW).alias("landing_page"),
    )


def ever_viewed(url: Column | str, page: str) -> Column:
    """Aggregate: 1 if any row of the group has exactly this URL, else 0."""
    u = F.col(url) if isinstance(url, str) else url
    return F.max(F.when(u == F.lit(page), F.lit(1)).otherwise(F.lit(0)))


def step_flags(pv: DataFrame, steps: Sequence[str], names: Sequence[str] | None = None) -> DataFrame:
    """Per session, one 0/1 column per step URL: did the session ever view it.

    Order of views is ignored on purpose: a step counts without earlier steps.
    """
    names = list(names) if names is not None else [f"step_{i + 1}" for i in range(len(steps))]
    return pv.groupBy(SESSION).agg(*[ever_viewed(URL, page).alias(name) for page, name in zip(steps, names)])


def sum_flags(df: DataFrame, names: Sequence[str]) -> list[Column]:
    """Aggregates summing 0/1 flag columns; NULL flags (no pageviews) count as 0."""
    return [F.sum(F.coalesce(F.col(n), F.lit(0))).cast("long").alias(n) for n in names]
