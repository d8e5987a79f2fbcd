"""Structured Streaming jobs over arriving pageview and order files.

Every job reads a folder of arriving Parquet files with the declared schema
(no inference) and handles each micro-batch in ``foreachBatch``:

1. drop rows whose key was already stored (repeats are exact copies), by an
   anti join against the stored rows, and append the new rows to the job's
   input log (``BatchLog``, exactly once per batch id);
2. recompute the output rows of every key the new rows touch, from all
   stored rows of those keys, and merge them into the output (``UpsertLog``).

Late rows, however late, land in the key they belong to, and the result over
the whole stream equals the batch computation. Progress lives in the
streaming checkpoint; a restart resumes after the last completed batch, and a
batch re-run after a failure writes nothing twice.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.functions import columns as C
from shoplens.sources.tables import ORDERS, PAGEVIEWS, SCHEMAS
from shoplens.streaming.batch_log import BatchLog, UpsertLog

HOURLY_SCHEMA = T.StructType([
    T.StructField("hour_start", T.TimestampNTZType()),
    T.StructField("pageview_url", T.StringType()),
    T.StructField("pageviews", T.LongType()),
    T.StructField("sessions", T.LongType()),
])
SESSION_SCHEMA = T.StructType([
    T.StructField("session_id", T.LongType()),
    T.StructField("landing_page", T.StringType()),
    T.StructField("total_pageviews", T.LongType()),
    T.StructField("is_bounced", T.IntegerType()),
    T.StructField("session_date", T.DateType()),
    T.StructField("channel_group", T.StringType()),
])
ENRICHED_ORDER_SCHEMA = T.StructType(list(SCHEMAS[ORDERS].fields) + [T.StructField("channel_group", T.StringType())])
ORDER_REVENUE_SCHEMA = T.StructType([
    T.StructField("order_date", T.DateType()),
    T.StructField("channel_group", T.StringType()),
    T.StructField("orders", T.LongType()),
    T.StructField("revenue_usd", T.DecimalType(22, 2)),
])

CART_STEPS = {"/cart": 1, "/shipping": 2, "/billing": 3, "/billing-2": 3}
CART_EVENT_SCHEMA = T.StructType([
    T.StructField("website_session_id", T.LongType()),
    T.StructField("last_cart_at", T.TimestampNTZType()),
    T.StructField("furthest", T.IntegerType()),
    T.StructField("ordered", T.BooleanType()),
])
CART_SCHEMA = T.StructType([
    T.StructField("website_session_id", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("last_cart_at", T.TimestampNTZType()),
    T.StructField("furthest_step", T.StringType()),
    T.StructField("abandoned", T.BooleanType()),
])


@dataclass
class StreamSettings:
    """Where a streaming job reads, keeps its state and checkpoints, and how it triggers.

    ``available_now=True`` processes everything that has arrived and stops
    (a scheduled incremental run); otherwise it runs every
    ``processing_time`` until stopped. ``max_files_per_trigger`` bounds the
    size of one micro-batch. Every ``compact_every`` batches the stored logs
    are compacted into one base folder each.
    """

    source_dir: str
    root: str
    checkpoint_dir: str
    max_files_per_trigger: int | None = None
    available_now: bool = True
    processing_time: str = "1 minute"
    compact_every: int = 100


def read_stream(spark: SparkSession, settings: StreamSettings, table: str) -> DataFrame:
    reader = spark.readStream.schema(SCHEMAS[table]).option("recursiveFileLookup", "true")
    if settings.max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(settings.max_files_per_trigger))
    return reader.parquet(settings.source_dir)


def _run(stream: DataFrame, settings: StreamSettings, handler, name: str) -> None:
    writer = stream.writeStream.queryName(name).foreachBatch(handler) \
        .option("checkpointLocation", settings.checkpoint_dir)
    writer = writer.trigger(availableNow=True) if settings.available_now \
        else writer.trigger(processingTime=settings.processing_time)
    query = writer.start()
    if settings.available_now:
        query.awaitTermination()


def _store_new(log: BatchLog, batch: DataFrame, batch_id: int, key: str, settings: StreamSettings,
               transform=None) -> DataFrame:
    """Append the batch's not-yet-stored rows to ``log`` once; return this batch's stored rows.

    Repeats are exact copies, so a repeat has its original's event day: the
    anti join reads only the stored days the batch touches (the compacted
    base is partitioned by day, so those are the only files read from it).
    """
    if not log.has_batch(batch_id):
        fresh = batch.dropDuplicates([key]).withColumn("_day", F.to_date(log.day_of))
        days = fresh.select("_day").distinct()
        stored = log.read(with_day=True).join(F.broadcast(days), "_day", "left_semi").select("_day", key)
        new = fresh.join(stored, ["_day", key], "left_anti").drop("_day")
        if transform is not None:
            new = transform(new)
        log.append(new, batch_id)
        log.maybe_compact(batch_id, settings.compact_every)
    return log.read_batch(batch_id)


def pageview_log(spark: SparkSession, root: str) -> BatchLog:
    return BatchLog(spark, f"{root}/pageviews", SCHEMAS[PAGEVIEWS], day_of="created_at")


def ingest_pageviews(spark: SparkSession, settings: StreamSettings) -> BatchLog:
    """Append arriving pageviews to the raw pageview table, one row per pageview id."""
    log = pageview_log(spark, settings.root)

    def handle(batch: DataFrame, batch_id: int) -> None:
        _store_new(log, batch, batch_id, "website_pageview_id", settings)

    _run(read_stream(spark, settings, PAGEVIEWS), settings, handle, "pageview_ingest")
    return log


def hourly_page_counts(spark: SparkSession, settings: StreamSettings) -> UpsertLog:
    """Maintain pageviews and distinct sessions per (clock hour, URL)."""
    log = pageview_log(spark, settings.root)
    out = UpsertLog(spark, f"{settings.root}/hourly_page_counts", HOURLY_SCHEMA, ["hour_start", "pageview_url"])
    hour = F.date_trunc("hour", F.col("created_at")).cast("timestamp_ntz")

    def handle(batch: DataFrame, batch_id: int) -> None:
        if out.has_batch(batch_id):
            return
        new = _store_new(log, batch, batch_id, "website_pageview_id", settings)
        touched = new.select(F.to_date("created_at").alias("_day"), hour.alias("hour_start"),
                             "pageview_url").distinct()
        stored = log.read(with_day=True).withColumn("hour_start", hour)
        counts = (stored.join(touched, ["_day", "hour_start", "pageview_url"], "left_semi")
                  .groupBy("hour_start", "pageview_url")
                  .agg(F.count(F.lit(1)).alias("pageviews"),
                       F.count_distinct("website_session_id").alias("sessions")))
        out.append(counts, batch_id)
        out.maybe_compact(batch_id, settings.compact_every)

    _run(read_stream(spark, settings, PAGEVIEWS), settings, handle, "hourly_page_counts")
    return out


def session_activity(spark: SparkSession, settings: StreamSettings, sessions: DataFrame) -> UpsertLog:
    """Keep the session dimension current as pageviews arrive; late pageviews update old sessions.

    ``sessions`` is the de-duplicated session table; pageviews of unknown
    sessions are left out.
    """
    log = pageview_log(spark, settings.root)
    out = UpsertLog(spark, f"{settings.root}/session_activity", SESSION_SCHEMA, ["session_id"])
    known = sessions.select("website_session_id", F.to_date("created_at").alias("session_date"),
                            C.channel_group().alias("channel_group"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        if out.has_batch(batch_id):
            return
        new = _store_new(log, batch, batch_id, "website_pageview_id", settings)
        touched = new.select("website_session_id").distinct()
        per = (log.read().join(touched, "website_session_id", "left_semi")
               .groupBy("website_session_id")
               .agg(F.count(F.lit(1)).alias("total_pageviews"),
                    F.min_by("pageview_url", "website_pageview_id").alias("landing_page")))
        rows = per.join(known, "website_session_id", "inner").select(
            F.col("website_session_id").alias("session_id"), "landing_page", "total_pageviews",
            F.when(F.col("total_pageviews") == 1, 1).otherwise(0).cast("int").alias("is_bounced"),
            "session_date", "channel_group")
        out.append(rows, batch_id)
        out.maybe_compact(batch_id, settings.compact_every)

    _run(read_stream(spark, settings, PAGEVIEWS), settings, handle, "session_activity")
    return out


def order_revenue_by_channel(spark: SparkSession, settings: StreamSettings, sessions: DataFrame,
                             unknown: str = "unknown") -> UpsertLog:
    """Running daily orders and revenue per channel from arriving orders."""
    log = BatchLog(spark, f"{settings.root}/orders", ENRICHED_ORDER_SCHEMA, day_of="created_at")
    out = UpsertLog(spark, f"{settings.root}/order_revenue_by_channel", ORDER_REVENUE_SCHEMA,
                    ["order_date", "channel_group"])
    chan = sessions.select("website_session_id", C.channel_group().alias("_channel"))

    def enrich(new: DataFrame) -> DataFrame:
        return new.join(chan, "website_session_id", "left").withColumn(
            "channel_group", F.coalesce(F.col("_channel"), F.lit(unknown))).drop("_channel")

    def handle(batch: DataFrame, batch_id: int) -> None:
        if out.has_batch(batch_id):
            return
        new = _store_new(log, batch, batch_id, "order_id", settings, enrich)
        touched = new.select(F.to_date("created_at").alias("_day"), "channel_group").distinct()
        totals = (log.read(with_day=True).join(touched, ["_day", "channel_group"], "left_semi")
                  .withColumn("order_date", F.col("_day"))
                  .groupBy("order_date", "channel_group")
                  .agg(F.count(F.lit(1)).alias("orders"),
                       F.sum("price_usd").cast("decimal(22,2)").alias("revenue_usd")))
        out.append(totals, batch_id)
        out.maybe_compact(batch_id, settings.compact_every)

    _run(read_stream(spark, settings, ORDERS), settings, handle, "order_revenue_by_channel")
    return out


class CartList(UpsertLog):
    """Carts with their present state; ``abandoned()`` lists those that wait for an order."""

    def abandoned(self) -> DataFrame:
        return self.current().where("abandoned").drop("abandoned")


def abandoned_carts(spark: SparkSession, settings: StreamSettings, orders_dir: str, sessions: DataFrame) -> CartList:
    """Keep the list of carts without an order from two streams: pageviews in ``source_dir``, orders in ``orders_dir``.

    What is known of a session is the latest cart view, the furthest checkout
    page and whether an order came. These only grow and repeats leave them as they are, so
    rows may come in any order and more than once: each batch stores what it adds per
    session, and the list gets the new state of the sessions it touched. A cart
    leaves the list with its order, however late.
    """
    log = BatchLog(spark, f"{settings.root}/cart_events", CART_EVENT_SCHEMA)
    out = CartList(spark, f"{settings.root}/carts", CART_SCHEMA, ["website_session_id"])
    url = F.col("pageview_url")
    step = F.coalesce(*[F.when(url == page, place) for page, place in CART_STEPS.items()])
    views = read_stream(spark, settings, PAGEVIEWS).where(url.isin(*CART_STEPS)).select(
        "website_session_id", F.when(url == "/cart", F.col("created_at")).alias("last_cart_at"), step.alias("furthest"),
        F.lit(False).alias("ordered"))
    orders = read_stream(spark, replace(settings, source_dir=orders_dir), ORDERS).select(
        "website_session_id", F.lit(None).cast("timestamp_ntz").alias("last_cart_at"), F.lit(0).alias("furthest"),
        F.lit(True).alias("ordered"))

    def known(rows: DataFrame) -> DataFrame:
        return rows.groupBy("website_session_id").agg(*[F.max(c).alias(c) for c in CART_EVENT_SCHEMA.names[1:]])

    def handle(batch: DataFrame, batch_id: int) -> None:
        if out.has_batch(batch_id):
            return
        log.append(known(batch), batch_id)
        touched = log.read_batch(batch_id).select("website_session_id")
        carts = known(log.read().join(touched, "website_session_id", "left_semi")).where("last_cart_at IS NOT NULL")
        users = sessions.select("website_session_id", "user_id")
        out.append(carts.join(users, "website_session_id", "left").select(
            "website_session_id", "user_id", "last_cart_at",
            F.element_at(F.array(*map(F.lit, ("cart", "shipping", "billing"))), F.col("furthest")).alias("furthest_step"),
            (~F.col("ordered")).alias("abandoned")), batch_id)
        log.maybe_compact(batch_id, settings.compact_every)
        out.maybe_compact(batch_id, settings.compact_every)

    _run(views.unionByName(orders), settings, handle, "abandoned_carts")
    return out
