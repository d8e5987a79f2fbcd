"""Warehouse jobs: build the star schema, publish reports for one session or for all, backfill channels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.plans import model, views
from shoplens.sinks.versioned import VersionedStore
from shoplens.sources.tables import ShopTables

WAREHOUSE_TABLES = ["dim_session_activity", "fact_orders", "fact_order_items", "dim_date"]
REPORTING_VIEWS = ["daily_channel_summary", "customer_loyalty", "customer_cohorts", "session_landing_pages",
                   "billing_exposures"]


def build_warehouse(tables: ShopTables, root: str, calendar_start="2021-01-01",
                    calendar_end="2024-12-31") -> DataFrame:
    """Full refresh of the dimensional model into a new committed version under ``root``.

    Writes the session dimension with channels, both facts and the calendar
    from de-duplicated raw rows, then commits them together. Returns
    (table_name, row_count) of the tables as written.
    """
    store = VersionedStore(tables.spark, root)
    store.write("dim_session_activity", model.session_dimension(tables.sessions, tables.pageviews))
    store.write("fact_orders", model.fact_orders(tables.orders))
    store.write("fact_order_items", model.fact_order_items(tables.order_items))
    store.write("dim_date", model.dim_date(tables.spark, calendar_start, calendar_end))
    return store.commit()


def report_frames(tables: ShopTables, root: str) -> dict[str, DataFrame]:
    """The five reports over the newest warehouse version and the raw session and pageview tables."""
    store = VersionedStore(tables.spark, root)
    dim, fact = store.current("dim_session_activity"), store.current("fact_orders")
    return {
        "daily_channel_summary": views.daily_channel_summary(dim, fact),
        "customer_loyalty": views.customer_loyalty(fact, dim),
        "customer_cohorts": views.customer_cohorts(fact),
        "session_landing_pages": views.session_landing_pages(tables.sessions, tables.pageviews, fact),
        "billing_exposures": views.billing_exposures(tables.sessions, tables.pageviews, fact),
    }


def store_reports(tables: ShopTables, warehouse_root: str, reports_root: str) -> None:
    """Write the five reports as tables and switch all of them at once.

    Later sessions read them with ``open_reports``. Until the switch, and if
    this run fails, they see the reports of the last finished run.
    """
    store = VersionedStore(tables.spark, reports_root)
    for name, frame in report_frames(tables, warehouse_root).items():
        store.write(name, frame)
    store.commit()


def open_reports(spark: SparkSession, reports_root: str) -> list[str]:
    """Make the reports of the newest finished run readable by name in this session; returns the names."""
    paths = VersionedStore(spark, reports_root).current_paths().collect()  # one row per report
    for row in paths:
        spark.read.parquet(row.path).createOrReplaceTempView(row.table_name)
    return sorted(row.table_name for row in paths)


def publish_views(spark: SparkSession, tables: ShopTables, root: str) -> DataFrame:
    """Drop and recreate the five reporting views over the newest warehouse version.

    Views are session temporary views (what a BI connection on this session
    sees); the reports over the raw session and pageview tables read them
    de-duplicated. Returns (view_name, row_count).
    """
    frames = report_frames(tables, root)
    out = None
    for name in REPORTING_VIEWS:
        spark.catalog.dropTempView(name)
        frames[name].createTempView(name)
        part = spark.table(name).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("view_name"), "row_count")
        out = part if out is None else out.unionByName(part)
    return out


def backfill_channels(spark: SparkSession, dim: DataFrame, root: str) -> DataFrame:
    """Fill ``channel_group`` where NULL or empty and write the dimension back as a new version.

    Returns the dimension as written. Filled values are kept, so a second
    run over its own output writes the same rows.
    """
    store = VersionedStore(spark, root)
    written = store.write("dim_session_activity", model.backfill_channel_group(dim))
    store.commit()
    return written
