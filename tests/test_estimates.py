"""Approximate and model-based jobs against exact or brute-force computations."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from shoplens import jobs
from shoplens.plans import buyers, experiments, predictive
from shoplens.sources.tables import ShopTables

from .conftest import data_root, duck

EXACT_DAILY_VISITORS = """
SELECT CAST(created_at AS DATE) AS d, count(DISTINCT user_id) AS users, count(DISTINCT website_session_id) AS s
FROM web_sessions GROUP BY 1
"""

# Smallest duration d with at least q x n sessions at or below d.
EXACT_DURATION_QUANTILES = """
WITH pv AS (SELECT DISTINCT * FROM web_pageviews),
per AS (SELECT website_session_id, count(*) AS n, min(created_at) AS a, max(created_at) AS b FROM pv GROUP BY 1),
d AS (SELECT CAST(date_trunc('month', a) AS DATE) AS m, date_diff('second', a, b) AS dur FROM per WHERE n >= 2),
r AS (SELECT m, dur, row_number() OVER (PARTITION BY m ORDER BY dur) AS k, count(*) OVER (PARTITION BY m) AS n FROM d)
SELECT m, max(n) AS n,
       min(dur) FILTER (WHERE k >= ceil(0.5 * n)) AS p50,
       min(dur) FILTER (WHERE k >= ceil(0.9 * n)) AS p90,
       min(dur) FILTER (WHERE k >= ceil(0.99 * n)) AS p99
FROM r GROUP BY m
"""


def test_daily_visitors_within_three_percent(spark, sf001):
    got = {r["session_date"]: (r["sessions"], r["approx_visitors"])
           for r in jobs.approx_daily_unique_visitors(spark, sf001).collect()}
    exact = duck(sf001).execute(EXACT_DAILY_VISITORS).fetchall()
    assert len(got) == len(exact)
    for d, users, sessions in exact:
        assert got[d][0] == sessions
        assert abs(got[d][1] - users) <= 0.03 * users


def test_duration_quantiles_within_five_percent(spark, sf001):
    got = {r["month_start"]: r for r in jobs.approx_session_duration_quantiles(spark, sf001).collect()}
    exact = duck(sf001).execute(EXACT_DURATION_QUANTILES).fetchall()
    assert len(got) == len(exact)
    for m, n, p50, p90, p99 in exact:
        row = got[m]
        assert row["sessions"] == n
        for est, ref in [(row["p50_seconds"], p50), (row["p90_seconds"], p90), (row["p99_seconds"], p99)]:
            assert abs(est - ref) <= 0.05 * abs(ref)


def _value_iteration(counts: pd.DataFrame, removed=None, rounds=2000) -> float:
    """P(conversion from start) by repeated substitution, an independent solver."""
    totals = counts.groupby("from_state")["transitions"].sum().to_dict()
    prob = {}
    for _ in range(rounds):
        new = {}
        for f in totals:
            if f == removed:
                continue
            acc = 0.0
            for t, n in counts[counts.from_state == f][["to_state", "transitions"]].itertuples(index=False):
                if t == "conversion":
                    acc += n / totals[f]
                elif t not in ("null", removed):
                    acc += n / totals[f] * prob.get(t, 0.0)
            new[f] = acc
        prob = new
    return prob.get("start", 0.0)


JOURNEY_TRANSITIONS = """
WITH s AS (SELECT DISTINCT * FROM web_sessions), o AS (SELECT DISTINCT * FROM shop_orders),
f AS (SELECT user_id, min(created_at) AS fo FROM o GROUP BY 1),
j AS (SELECT s.user_id, s.created_at, s.website_session_id, f.fo,
             CASE WHEN s.utm_campaign IS NULL AND s.utm_source IN ('https://www.gsearch.com', 'https://www.bsearch.com') THEN 'organic'
                  WHEN s.utm_campaign = 'brand' THEN 'paid_brand' WHEN s.utm_campaign = 'nonbrand' THEN 'paid_nonbrand'
                  WHEN s.utm_source IS NULL THEN 'direct_type_in' WHEN s.utm_source = 'socialbook' THEN 'paid_social'
                  ELSE 'other' END AS ch
      FROM s LEFT JOIN f USING (user_id) WHERE f.fo IS NULL OR s.created_at <= f.fo),
q AS (SELECT *, row_number() OVER w AS k,
             lead(ch) OVER w AS nxt FROM j WINDOW w AS (PARTITION BY user_id ORDER BY created_at, website_session_id)),
e AS (SELECT 'start' AS from_state, ch AS to_state FROM q WHERE k = 1
      UNION ALL SELECT ch, coalesce(nxt, CASE WHEN fo IS NULL THEN 'null' ELSE 'conversion' END) FROM q)
SELECT from_state, to_state, count(*) AS transitions FROM e GROUP BY 1, 2
"""


def test_markov_removal_effects_match_brute_force(spark, sf0001):
    got = {r["channel_group"]: r["removal_effect"] for r in jobs.markov_channel_attribution(spark, sf0001).collect()}
    counts = duck(sf0001).execute(JOURNEY_TRANSITIONS).df()
    base = _value_iteration(counts)
    channels = sorted(set(counts.to_state) - {"start", "conversion", "null"})
    assert sorted(got) == channels
    for c in channels:
        assert math.isclose(got[c], 1 - _value_iteration(counts, removed=c) / base, rel_tol=1e-6, abs_tol=1e-9)


def test_markov_shares_sum_to_one(spark, sf001):
    shares = [r["attribution_share"] for r in jobs.markov_channel_attribution(spark, sf001).collect()]
    assert math.isclose(sum(shares), 1.0, rel_tol=1e-9)


def test_bootstrap_interval_matches_numpy_on_same_weights(spark, sf001):
    t = ShopTables(spark, sf001)
    units = experiments.billing_test_units(t.pageviews, t.orders)
    got = experiments.bootstrap_difference(units, "billing_page", "revenue_per_session", replicates=50).collect()[0]
    reps = (units.withColumn("replicate", F.explode(F.sequence(F.lit(1), F.lit(50))))
            .withColumn("w", experiments.poisson_weight(F.col("website_session_id"), F.col("replicate"), 17))
            .toPandas())
    lifts = []
    for _, g in reps.groupby("replicate"):
        means = {a: (x.w * x.value).sum() / x.w.sum() for a, x in g.groupby("arm")}
        lifts.append(means["variant"] - means["control"])
    u = units.toPandas()
    point = u[u.arm == "variant"].value.mean() - u[u.arm == "control"].value.mean()
    assert math.isclose(got["point_estimate"], point, rel_tol=1e-9)
    assert math.isclose(got["ci_low"], float(np.percentile(lifts, 2.5)), rel_tol=1e-9)
    assert math.isclose(got["ci_high"], float(np.percentile(lifts, 97.5)), rel_tol=1e-9)
    assert got["ci_low"] <= got["ci_high"]


def test_poisson_weights_have_mean_one(spark):
    w = spark.range(0, 200000).select(experiments.poisson_weight(F.col("id"), F.lit(1), 17).alias("w"))
    stats = w.agg(F.avg("w"), F.variance("w")).collect()[0]
    assert abs(stats[0] - 1.0) < 0.01 and abs(stats[1] - 1.0) < 0.02


def test_propensity_beats_chance_on_held_out_sessions(spark, sf001):
    scored = jobs.conversion_propensity_model(spark, sf001)
    held = scored.filter("is_holdout").withColumn("converted", F.col("converted").cast("double"))
    auc = BinaryClassificationEvaluator(rawPredictionCol="propensity", labelCol="converted").evaluate(held)
    assert auc > 0.53
    train = scored.filter(~F.col("is_holdout")).agg(F.avg("propensity"), F.avg("converted")).collect()[0]
    assert abs(train[0] - train[1]) < 0.2 * train[1]
    assert scored.count() == ShopTables(spark, sf001).sessions.count()


def test_forecast_matches_numpy_least_squares(spark, sf001):
    got = jobs.daily_revenue_forecast(spark, sf001).toPandas()
    daily = jobs.daily_channel_summary(spark, sf001).toPandas()
    last = daily.report_date.max()
    for channel, g in daily.groupby("channel_group"):
        series = g.groupby("report_date", as_index=False).total_revenue_usd.sum() \
            .rename(columns={"total_revenue_usd": "revenue"})
        series["channel_group"] = channel
        series["last_date"] = last
        want = predictive.fit_and_forecast(series, 28)
        have = got[got.channel_group == channel].sort_values("forecast_date")
        assert len(have) == 28
        assert np.allclose(have.forecast_revenue_usd.to_numpy(), want.forecast_revenue_usd.to_numpy(), rtol=1e-9)
        assert (have.lower_usd <= have.upper_usd).all()


def test_repeat_purchase_forecast_favours_those_who_return(spark):
    """As of a day 90 days before the end. Too few order again there to compare totals."""
    t = ShopTables(spark, f"{data_root()}/sf0.1")
    day = "2023-10-01"
    forecast = buyers.repeat_purchase_forecast(t.sessions, t.orders, as_of=day)
    placed = t.orders.where(f"created_at >= '{day}' AND created_at < date_add('{day}', 90)").groupBy("user_id").agg(
        F.count("*").alias("placed"))
    rows = forecast.join(placed, "user_id", "left").fillna(0, ["placed"]).toPandas()
    assert len(rows) == t.orders.where(f"created_at < '{day}'").select("user_id").distinct().count()
    came_back = rows["placed"] > 0
    assert rows["expected_orders"][came_back].mean() > 2 * rows["expected_orders"][~came_back].mean()


def test_repeat_purchase_forecast_foretells_totals(spark):
    """Made-up buyers, four new ones a day; every third orders once more, 45 days later."""
    first = spark.range(4000).selectExpr("id AS user_id", "date_add(DATE'2021-01-01', CAST(id div 4 AS INT)) AS day")
    again = first.where("xxhash64(user_id) % 3 = 0").selectExpr("user_id", "date_add(day, 45)")
    orders = first.union(again).selectExpr("user_id", "CAST(day AS TIMESTAMP_NTZ) AS created_at")
    day = "2023-03-01"
    rows = buyers.repeat_purchase_forecast(orders, orders, as_of=day).toPandas()
    placed = again.toDF("user_id", "day").where(f"day >= '{day}' AND date_sub(day, 45) < '{day}'").count()
    assert placed > 40
    assert 0.75 < rows["expected_orders"].sum() / placed < 1.33
    waiting = (rows["orders"] == 1) & (rows["last_order_at"] >= "2023-02-01")
    assert rows["expected_orders"][waiting].mean() > 10 * rows["expected_orders"][~waiting].mean()
