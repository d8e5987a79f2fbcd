"""Refreshing reports after dump files arrived: in full, and from changed records alone."""

from __future__ import annotations

import pytest

from shoplens import jobs
from shoplens.plans import model, refresh, views, warehouse
from shoplens.sinks.versioned import VersionedStore
from shoplens.sources.tables import ShopTables

from .conftest import assert_same_rows, data_root

# Made-up records: a session moves to another channel and day, a pageview moves to that session, an order gets
# another price and day, and a session with an order arrives.
LINES = """INSERT INTO website_sessions VALUES
({session},'2022-02-02 10:00:00',5,0,'bsearch','brand','b_ad_1','mobile','https://www.bsearch.com'),
(900000001,'2012-03-19 08:04:16',900000001,0,'gsearch','nonbrand','g_ad_1','mobile','https://www.gsearch.com');
INSERT INTO website_pageviews VALUES
({pageview},'2022-02-02 10:00:00',{session},'/home'),
(900000001,'2012-03-19 08:04:16',900000001,'/home');
INSERT INTO orders VALUES
({order},'2022-02-03 10:00:00',{session},5,1,1,12.34,5.00),
(900000001,'2012-03-19 09:04:16',900000001,900000001,1,1,49.99,19.49);"""


def dump_lines(spark, tables: ShopTables):
    orders = tables.orders.orderBy("order_id").limit(2).collect()
    pageview = tables.pageviews.orderBy("website_pageview_id").first().website_pageview_id
    lines = LINES.format(session=orders[0].website_session_id, order=orders[1].order_id, pageview=pageview).split("\n")
    return spark.createDataFrame([("a.sql", i + 1, line) for i, line in enumerate(lines)],
                                 "file_name string, line_no long, line string")


def rows(df):
    return [tuple(r) for r in df.collect()]


def full_report(tables: ShopTables):
    return views.daily_channel_summary(model.session_dimension(tables.sessions, tables.pageviews),
                                       model.fact_orders(tables.orders))


def test_later_sessions_read_the_newest_finished_reports(spark, sf0001, tmp_path, monkeypatch):
    tables, roots = ShopTables(spark, sf0001), [f"{tmp_path}/{name}" for name in ("warehouse", "reports")]
    raw = VersionedStore(spark, f"{tmp_path}/raw")
    empty = refresh.nightly_refresh(tables, dump_lines(spark, tables), raw, *roots)
    assert empty.count() == 0
    reader = spark.newSession()
    assert warehouse.open_reports(reader, roots[1]) == sorted(warehouse.REPORTING_VIEWS)
    first = rows(reader.table("daily_channel_summary"))
    assert_same_rows(first, rows(full_report(refresh.StoredTables(spark, raw))))
    assert reader.sql("SELECT day_of_week FROM daily_channel_summary WHERE report_date = DATE'2012-03-19'").first()[0] == "Monday"

    def broken(*args, **kwargs):
        raise RuntimeError("stopped half-way")

    monkeypatch.setattr(views, "billing_exposures", broken)
    with pytest.raises(RuntimeError, match="half-way"):
        refresh.nightly_refresh(tables, dump_lines(spark, tables), VersionedStore(spark, f"{tmp_path}/raw"), *roots)
    after = spark.newSession()
    assert warehouse.open_reports(after, roots[1]) == sorted(warehouse.REPORTING_VIEWS)
    assert_same_rows(rows(after.table("daily_channel_summary")), first)


def test_jobs_agree_and_repeat_also_with_odd_rows(spark):
    data = f"{data_root()}/odd"
    report = rows(jobs.nightly_refresh(spark, data))
    changes = rows(jobs.report_change_refresh(spark, data))
    old = {(r[0], r[1]): (r[4], r[5], r[7], r[8]) for r in rows(jobs.daily_channel_summary(spark, data))}
    new = {(r[0], r[1]): (r[4], r[5], r[7], r[8]) for r in report}
    none = (0, 0, 0, 0.0)
    assert_same_rows([(*r[:2], *map(float, r[2:])) for r in changes], [
        (*k, *(float(x) for pair in zip(old.get(k, none), new.get(k, none)) for x in pair))
        for k in old.keys() | new.keys() if old.get(k) != new.get(k)])
    assert_same_rows(rows(jobs.report_change_refresh(spark, data)), changes)
