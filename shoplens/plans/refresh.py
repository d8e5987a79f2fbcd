"""Runs that take new dump files all the way to the reports: in full every night, or from changed records alone."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.plans import model, raw_update, warehouse
from shoplens.sinks.versioned import VersionedStore
from shoplens.sources import dump
from shoplens.sources.tables import (KEYS, ORDERS, PAGEVIEWS, SCHEMAS, SESSIONS, SHOP_TABLES, ShopTables, distinct_rows)
from shoplens.streaming.batch_log import UpsertLog


class StoredTables(ShopTables):
    """The newest committed raw tables of a store. They hold no repeated rows."""

    def __init__(self, spark: SparkSession, store: VersionedStore):
        super().__init__(spark, store.root)
        self.store = store

    def raw(self, name: str) -> DataFrame:
        return self.store.current(name).select(*SCHEMAS[name].names)

    def clean(self, name: str) -> DataFrame:
        return self.raw(name)


def nightly_refresh(tables: ShopTables, lines: DataFrame, raw: VersionedStore, warehouse_root: str,
                    reports_root: str) -> DataFrame:
    """Update the raw tables from dump files, rebuild the warehouse and replace the stored reports.

    Each of the three is committed when it is complete, the reports last and all
    at once. A failed run can be repeated; readers keep the earlier reports until one
    finishes. Returns the raw tables that are left without rows: table_name.
    """
    raw_update.update_raw_tables(tables, lines, raw)
    updated = StoredTables(tables.spark, raw)
    # Dumps may bring sessions of any age: the calendar covers them all.
    first, last = updated.sessions.agg(F.min("created_at"), F.max("created_at")).first()
    warehouse.build_warehouse(updated, warehouse_root, *(
        [min("2021-01-01", str(first)[:10]), max("2024-12-31", str(last)[:10])] if first else []))
    warehouse.store_reports(updated, warehouse_root, reports_root)
    return raw.current_paths().where(F.col("table_name").isin(SHOP_TABLES) & (F.col("row_count") == 0)).select("table_name")


# ---- the daily channel report, corrected from changed records -------------------

FIGURES = ["sessions", "bounced", "orders", "revenue_usd"]
REPORT_SCHEMA = T.StructType([
    T.StructField("report_date", T.DateType()), T.StructField("channel_group", T.StringType()),
    *[T.StructField(name, T.LongType()) for name in FIGURES[:3]], T.StructField("revenue_usd", T.DecimalType(22, 2))])


def report_amounts(sessions: DataFrame, pageviews: DataFrame, orders: DataFrame, end: str = "2023-12-01") -> DataFrame:
    """What these sessions and their orders add to the daily channel report, per day and channel.

    Amounts of different sessions simply add up. A day and channel with orders
    but no session is listed here and not in the report, because a session
    that arrives later brings its orders to light.
    """
    dim = model.session_dimension(sessions, pageviews)
    none = F.lit(0).cast("long")
    traffic = dim.where(F.col("session_date") < F.lit(end).cast("date")).select(
        F.col("session_date").alias("report_date"), "channel_group", (none + 1).alias("sessions"),
        F.col("is_bounced").cast("long").alias("bounced"), none.alias("orders"),
        F.lit(0).cast("decimal(22,2)").alias("revenue_usd"))
    sales = orders.join(dim.select(F.col("session_id").alias("website_session_id"), "channel_group"),
                        "website_session_id").select(
        F.to_date("created_at").alias("report_date"), "channel_group", none.alias("sessions"), none.alias("bounced"),
        (none + 1).alias("orders"), F.col("price_usd").cast("decimal(22,2)").alias("revenue_usd"))
    return traffic.unionByName(sales).groupBy("report_date", "channel_group").agg(
        *[F.sum(c).cast(REPORT_SCHEMA[c].dataType).alias(c) for c in FIGURES])


def _of_sessions(tables: ShopTables, touched: DataFrame) -> list[DataFrame]:
    """Sessions, pageviews and orders of the given sessions; repeats are removed after the others are gone."""
    return [distinct_rows(tables.raw(name).join(touched, "website_session_id", "left_semi"), name)
            for name in (SESSIONS, PAGEVIEWS, ORDERS)]


def touched_sessions(before: ShopTables, after: ShopTables, updates: DataFrame) -> DataFrame:
    """Sessions that a changed record names now, or named before it changed."""
    found = None
    for name, raw in dump.DUMP_TABLES.items():
        if raw in (SESSIONS, PAGEVIEWS, ORDERS):
            keys = dump.cast_table(updates, name).select(*KEYS[raw])
            for tables in (before, after):
                part = tables.raw(raw).join(keys, KEYS[raw], "left_semi").select("website_session_id")
                found = part if found is None else found.union(part)
    return found.distinct()


class StoredReport:
    """The daily channel report as stored rows, of which a correction rewrites only those that change."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root
        self.log = UpsertLog(spark, f"{root}/daily_amounts", REPORT_SCHEMA, ["report_date", "channel_group"])

    def build(self, tables: ShopTables) -> None:
        """Store the report over whole tables. Does nothing if it is there already."""
        self.log.append(report_amounts(tables.sessions, tables.pageviews, tables.orders), 0)

    def rows(self) -> DataFrame:
        """The report's figures per day and channel with sessions."""
        return self.log.current().where("sessions > 0")

    def correct(self, before: ShopTables, after: ShopTables, updates: DataFrame) -> DataFrame:
        """Bring the report from ``before`` to ``after``, given the dump records that lie between them.

        Only sessions touched by these records are computed: what they added to the
        report before is taken off, what they add now is put on. Returns the
        figures that changed, old and new, 0 where the report lacks the row.
        The same records again change nothing.
        """
        steps = VersionedStore(self.spark, self.root)
        touched = steps.write("touched_sessions", touched_sessions(before, after, updates))
        off, on = (report_amounts(*_of_sessions(tables, touched)) for tables in (before, after))
        change = off.select("report_date", "channel_group", *[(-F.col(c)).alias(c) for c in FIGURES]).unionByName(on)
        change = change.groupBy("report_date", "channel_group").agg(*[F.sum(c).alias(f"d_{c}") for c in FIGURES])
        change = change.where(" OR ".join(f"d_{c} <> 0" for c in FIGURES))
        old = lambda c: F.coalesce(F.col(c), F.lit(0))
        changed = steps.write("changes", change.join(self.log.current(), ["report_date", "channel_group"], "left").select(
            "report_date", "channel_group", *[old(c).cast(REPORT_SCHEMA[c].dataType).alias(f"old_{c}") for c in FIGURES],
            *[(old(c) + F.col(f"d_{c}")).cast(REPORT_SCHEMA[c].dataType).alias(f"new_{c}") for c in FIGURES]))
        if not changed.isEmpty():
            self.log.append(changed.select("report_date", "channel_group", *[F.col(f"new_{c}").alias(c) for c in FIGURES]),
                            max(batch for batch, _ in self.log.committed()) + 1)

        def shown(side: str, figure: str) -> Column:
            value = F.col(f"{side}_{figure}")
            return F.when(F.col(f"{side}_sessions") > 0, value).otherwise(0).cast(value_type(figure)).alias(f"{side}_{figure}")

        value_type = lambda figure: REPORT_SCHEMA[figure].dataType
        seen = changed.select("report_date", "channel_group", *[shown(side, c) for c in FIGURES for side in ("old", "new")])
        return seen.where(" OR ".join(f"old_{c} <> new_{c}" for c in FIGURES))
