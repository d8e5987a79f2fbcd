"""Versioned tables and batch logs: reruns replace, failed runs stay invisible, batches count once."""

from __future__ import annotations

from pyspark.sql import types as T

from shoplens.plans import warehouse
from shoplens.sinks.versioned import VersionedStore
from shoplens.sources.tables import ShopTables
from shoplens.streaming.batch_log import BatchLog, UpsertLog

SCHEMA = T.StructType([T.StructField("k", T.LongType()), T.StructField("v", T.StringType())])


def test_rerun_replaces_and_uncommitted_run_stays_invisible(spark, tmp_path):
    root = str(tmp_path / "store")
    first = VersionedStore(spark, root)
    first.write("t", spark.createDataFrame([(1, "a"), (2, "b")], SCHEMA))
    first.commit()
    second = VersionedStore(spark, root)
    second.write("t", spark.createDataFrame([(3, "c")], SCHEMA))
    second.commit()
    assert sorted(tuple(r) for r in VersionedStore(spark, root).current("t").collect()) == [(3, "c")]
    failed = VersionedStore(spark, root)
    failed.write("t", spark.createDataFrame([(9, "x")], SCHEMA))
    # No commit: as if the run had stopped before publishing.
    assert sorted(tuple(r) for r in VersionedStore(spark, root).current("t").collect()) == [(3, "c")]


def test_batch_written_once_even_when_rerun(spark, tmp_path):
    log = BatchLog(spark, str(tmp_path / "log"), SCHEMA)
    assert log.append(spark.createDataFrame([(1, "a")], SCHEMA), 0)
    assert not log.append(spark.createDataFrame([(1, "a"), (2, "b")], SCHEMA), 0)
    assert log.append(spark.createDataFrame([(2, "b")], SCHEMA), 1)
    assert sorted(tuple(r) for r in log.read().collect()) == [(1, "a"), (2, "b")]


def test_upsert_log_keeps_latest_row_per_key(spark, tmp_path):
    log = UpsertLog(spark, str(tmp_path / "up"), SCHEMA, ["k"])
    log.append(spark.createDataFrame([(1, "a"), (2, "b")], SCHEMA), 0)
    log.append(spark.createDataFrame([(2, "B")], SCHEMA), 1)
    assert sorted(tuple(r) for r in log.current().collect()) == [(1, "a"), (2, "B")]


def test_warehouse_rebuild_writes_the_same_rows(spark, sf0001, tmp_path):
    t = ShopTables(spark, sf0001)
    root = str(tmp_path / "warehouse")
    once = dict(tuple(r) for r in warehouse.build_warehouse(t, root).collect())
    twice = dict(tuple(r) for r in warehouse.build_warehouse(t, root).collect())
    assert once == twice and once["dim_date"] == 1461
    assert set(once) == set(warehouse.WAREHOUSE_TABLES)
    store = VersionedStore(spark, root)
    assert store.current("fact_orders").count() == once["fact_orders"]
    published = dict(tuple(r) for r in warehouse.publish_views(spark, t, root).collect())
    assert set(published) == set(warehouse.REPORTING_VIEWS)
    assert spark.table("customer_cohorts").count() == published["customer_cohorts"]


def test_compacted_log_reads_base_and_later_batches(spark, tmp_path):
    import datetime as dt
    schema = T.StructType([T.StructField("k", T.LongType()), T.StructField("at", T.TimestampNTZType())])
    log = BatchLog(spark, str(tmp_path / "log"), schema, day_of="at")
    day = dt.datetime(2024, 1, 1, 12, 0)
    for b in range(3):
        log.append(spark.createDataFrame([(b, day + dt.timedelta(days=b))], schema), b)
    log.compact(1)
    assert log.base()[0] == 1
    assert not log.append(spark.createDataFrame([(9, day)], schema), 1)
    assert sorted(r["k"] for r in log.read().collect()) == [0, 1, 2]
    days = sorted(r["_day"] for r in log.read(with_day=True).collect())
    assert days == [dt.date(2024, 1, 1), dt.date(2024, 1, 2), dt.date(2024, 1, 3)]
    reopened = BatchLog(spark, str(tmp_path / "log"), schema, day_of="at")
    assert reopened.base()[0] == 1 and reopened.read().count() == 3


def test_compacted_upsert_log_keeps_latest_row_per_key(spark, tmp_path):
    log = UpsertLog(spark, str(tmp_path / "up"), SCHEMA, ["k"])
    log.append(spark.createDataFrame([(1, "a"), (2, "b")], SCHEMA), 0)
    log.append(spark.createDataFrame([(2, "B")], SCHEMA), 1)
    log.compact(1)
    log.append(spark.createDataFrame([(1, "A2")], SCHEMA), 2)
    assert sorted(tuple(r) for r in log.current().collect()) == [(1, "A2"), (2, "B")]
