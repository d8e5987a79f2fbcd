"""The skew-safe operators against their plain single-partition counterparts."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from shoplens.operators.ranking import global_rank
from shoplens.operators.sequence import sequence_within
from shoplens.operators.spread_join import join_values
from shoplens.plans import paths
from shoplens.sources.tables import ShopTables

from .conftest import assert_same_rows


def _plain_sequence(pv):
    w = Window.partitionBy("website_session_id").orderBy("website_pageview_id")
    return pv.select(
        "website_pageview_id", F.row_number().over(w).alias("pos"),
        F.lag("pageview_url").over(w).alias("prev"), F.lead("pageview_url").over(w).alias("next"),
        F.max("created_at").over(w.rowsBetween(Window.unboundedPreceding, -1)).alias("max_before"))


def test_split_sessions_match_plain_window(spark, sf001):
    pv = ShopTables(spark, sf001).pageviews.select(
        "website_session_id", "website_pageview_id", "created_at", "pageview_url")
    # hot_rows=40 splits the crawler session and every long session into many ranges.
    split = sequence_within(pv, "website_session_id", ["website_pageview_id"], carry=["pageview_url"],
                            running_max=["created_at"], hot_rows=40)
    got = split.select("website_pageview_id", "pos", "prev_pageview_url", "next_pageview_url",
                       "max_before_created_at")
    assert_same_rows([tuple(r) for r in got.collect()], [tuple(r) for r in _plain_sequence(pv).collect()])


def test_split_keeps_nulls_inside_ranges(spark):
    # Made-up rows: one long group with NULL values in the middle of a range.
    rows = [(1, i, None if i % 5 == 0 else f"u{i}") for i in range(1, 200)] + [(2, 1, "x")]
    df = spark.createDataFrame(rows, "g long, i long, v string")
    split = sequence_within(df, "g", ["i"], carry=["v"], hot_rows=10).select("g", "i", "pos", "prev_v", "next_v")
    w = Window.partitionBy("g").orderBy("i")
    plain = df.select("g", "i", F.row_number().over(w), F.lag("v").over(w), F.lead("v").over(w))
    assert_same_rows([tuple(r) for r in split.collect()], [tuple(r) for r in plain.collect()])


def test_transition_matrix_does_not_depend_on_splitting(spark, sf001):
    pv = ShopTables(spark, sf001).pageviews
    a = paths.page_transition_matrix(pv, hot_rows=25).collect()
    b = paths.page_transition_matrix(pv).collect()
    assert_same_rows([tuple(r) for r in a], [tuple(r) for r in b])


def test_join_to_values_spreads_a_hot_key(spark):
    # Made-up rows, a third of which share one key; some keys are null or have no value.
    rows = spark.range(3000).select(F.when(F.col("id") % 3 == 0, 7).when(F.col("id") % 50 > 0, F.col("id") % 40).alias("k"), "id")
    values = spark.range(5, 60).select(F.col("id").alias("k"), (F.col("id") * 10).alias("v"))
    for how in ("left", "inner"):
        plain = [tuple(r) for r in rows.join(values, "k", how).collect()]
        for hot_rows in (50, 1_000_000):
            assert_same_rows([tuple(r) for r in join_values(rows, values, "k", how, hot_rows).collect()], plain)


def test_global_rank_matches_single_window(spark):
    # Made-up values with many ties, so the id tie-break decides the order.
    df = spark.range(0, 5000).select(F.col("id").alias("k"), (F.col("id") % 37).cast("decimal(12,2)").alias("v"))
    order = [F.col("v").desc(), F.col("k").asc()]
    got = global_rank(df, order, sum_col="v", partitions=7).select("k", "rank", "running_sum")
    w = Window.orderBy(*order)
    plain = df.select("k", F.row_number().over(w), F.sum("v").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    assert_same_rows([tuple(r) for r in got.collect()], [tuple(r) for r in plain.collect()])


def test_global_rank_with_columns_that_the_order_does_not_use(spark):
    df = spark.range(400_000).select(F.xxhash64("id").alias("k"), F.repeat(F.lit("x"), 30).alias("name"), "id")
    got = global_rank(df, [F.col("k")], partitions=16)
    assert got.agg(F.count_distinct("rank"), F.min("rank"), F.max("rank")).first() == (400_000, 1, 400_000)
    assert got.columns == ["k", "name", "id", "rank"]


def test_daily_merge_resumes_without_double_counting(spark, sf0001, tmp_path):
    from shoplens.plans import model
    from shoplens.streaming.daily_merge import DailySessionState
    t = ShopTables(spark, sf0001)
    state = DailySessionState(spark, str(tmp_path / "state"))
    first = state.merge(t.pageviews, through="2022-06-30")
    assert first and max(first).isoformat() <= "2022-06-30"
    rest = state.merge(t.pageviews)
    assert rest and min(rest) > max(first)
    assert state.merge(t.pageviews) == []
    want = model.session_dimension(t.sessions, t.pageviews)
    assert_same_rows([tuple(r) for r in state.dimension(t.sessions).collect()], [tuple(r) for r in want.collect()])


def test_daily_merge_stopped_between_two_days_of_a_run(spark, sf0001, tmp_path, monkeypatch):
    from shoplens.plans import model
    from shoplens.streaming.daily_merge import DailySessionState
    t = ShopTables(spark, sf0001)
    state, merge_days = DailySessionState(spark, str(tmp_path / "state")), DailySessionState._merge_days

    def stops_after_two_days(self, dated, pending):
        if len(self.committed_days()) == 2:
            raise InterruptedError
        return merge_days(self, dated, pending)

    monkeypatch.setattr(DailySessionState, "_merge_days", stops_after_two_days)
    with pytest.raises(InterruptedError):
        state.merge(t.pageviews, days_at_once=1)
    monkeypatch.undo()
    done = [day for day, _ in state.committed_days()]
    seen = t.pageviews.filter(F.to_date("created_at") <= F.lit(done[-1]))
    want = model.session_dimension(t.sessions, seen)
    assert len(done) == 2
    assert_same_rows([tuple(r) for r in state.dimension(t.sessions).collect()], [tuple(r) for r in want.collect()])
    assert min(state.merge(t.pageviews)) > done[-1]
    want = model.session_dimension(t.sessions, t.pageviews)
    assert_same_rows([tuple(r) for r in state.dimension(t.sessions).collect()], [tuple(r) for r in want.collect()])


def test_daily_merge_takes_in_the_rest_of_a_day(spark, sf0001, tmp_path):
    from shoplens.plans import model
    from shoplens.streaming.daily_merge import DailySessionState
    t = ShopTables(spark, sf0001)
    state = DailySessionState(spark, str(tmp_path / "state"))

    def check(seen):
        want = model.session_dimension(t.sessions, seen)
        assert_same_rows([tuple(r) for r in state.dimension(t.sessions).collect()], [tuple(r) for r in want.collect()])

    day = t.pageviews.groupBy(F.to_date("created_at").alias("d")).count().orderBy(F.desc("count"), "d").first()["d"]
    noon = F.lit(f"{day} 12:00:00").cast("timestamp_ntz")
    morning = t.pageviews.filter(F.col("created_at") < noon)
    state.merge(morning)
    check(morning)
    # The afternoon is still missing when the days after it arrive.
    gap = t.pageviews.filter((F.col("created_at") < noon) | (F.to_date("created_at") > F.lit(day)))
    assert min(state.merge(gap)) > day
    check(gap)
    # Now the whole day arrives, without the days after it.
    assert min(state.merge(t.pageviews.filter(F.to_date("created_at") <= F.lit(day)))) == day
    check(t.pageviews)
    assert state.merge(t.pageviews) == []


def test_daily_merge_notices_rows_replaced_one_for_one(spark, sf0001, tmp_path):
    from shoplens.plans import model
    from shoplens.streaming.daily_merge import DailySessionState
    t = ShopTables(spark, sf0001)
    state = DailySessionState(spark, str(tmp_path / "state"))
    state.merge(t.pageviews)
    first = t.pageviews.orderBy("created_at", "website_pageview_id").first()
    changed = t.pageviews.withColumn("pageview_url", F.when(
        F.col("website_pageview_id") == first.website_pageview_id, "/corrected").otherwise(F.col("pageview_url")))
    assert min(state.merge(changed)) == first.created_at.date()
    want = model.session_dimension(t.sessions, changed)
    assert_same_rows([tuple(r) for r in state.dimension(t.sessions).collect()], [tuple(r) for r in want.collect()])


def test_daily_merge_state_as_of_a_day(spark, sf0001, tmp_path):
    from shoplens.streaming.daily_merge import DailySessionState
    t = ShopTables(spark, sf0001)
    state = DailySessionState(spark, str(tmp_path / "state"))
    state.merge(t.pageviews)
    cut = "2022-06-30"
    early = t.pageviews.filter(F.to_date("created_at") <= F.lit(cut).cast("date"))
    want = early.groupBy("website_session_id").agg(
        F.count(F.lit(1)), F.min("website_pageview_id"), F.min_by("pageview_url", "website_pageview_id"))
    assert_same_rows([tuple(r) for r in state.state_as_of(cut).collect()], [tuple(r) for r in want.collect()])


def test_user_sequences_do_not_depend_on_splitting(spark, sf001):
    from shoplens.plans import behaviour, model, views
    t = ShopTables(spark, sf001)
    # hot_rows=3 sends the monitoring account and every user with more than three
    # sessions or orders through the range-splitting path.
    pairs = [
        (behaviour.days_to_second_session(t.sessions, hot_rows=3), behaviour.days_to_second_session(t.sessions)),
        (behaviour.days_to_return(t.sessions, hot_rows=3), behaviour.days_to_return(t.sessions)),
    ]
    dim = model.session_dimension(t.sessions, t.pageviews)
    fact = model.fact_orders(t.orders)
    pairs.append((views.customer_loyalty(fact, dim, hot_rows=2), views.customer_loyalty(fact, dim)))
    for split, plain in pairs:
        assert_same_rows([tuple(r) for r in split.collect()], [tuple(r) for r in plain.collect()])
