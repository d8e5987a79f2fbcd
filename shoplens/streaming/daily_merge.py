"""Keep the session dimension current day by day, restartable after any stop.

Pageviews arrive as daily batches (by pageview date), oldest first; a
pageview may belong to a session that started days earlier. After each daily
batch the stored dimension holds, for every session seen so far, its
pageview count and its landing page (lowest pageview id) over all pageviews
seen so far.

A day may have been merged before all of its pageviews had arrived. The
manifest therefore keeps each day's number of rows and a checksum over them, and a
day where one of these has changed is merged again, with the days after it. Days that the input no longer
holds stay as they were merged.

Days are merged and committed one after another, or, where many are waiting
(a first run over years of data), several at once: ``days_at_once`` of them
share one distributed job and one commit, since a job per day would spend its time on
starting tasks. Such a job works as follows:

1. per (session, day) partials of the pending days: pageview count and
   lowest (pageview id, URL); unchanged days after a changed one bring the
   partials stored with them;
2. the stored state of the touched sessions is the starting point; a running
   window per session over its days (bounded by the number of days, not by
   pageviews) gives the session's state after each day;
3. each day's new session states are written as that day's own partition
   (the day's batch, kept for reading the dimension as of any day), and a
   snapshot of the whole current state is written once per job;
4. one manifest append with a row per day, each naming the job's snapshot,
   commits its days.

A stop loses only the days of the job under way; the next run picks
up after the last committed day. Where a day was committed more than once, the newest commit
counts. Reading the current dimension reads the
newest snapshot, one folder, instead of every day.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.functions import columns as C
from shoplens.sinks.versioned import read_if_present

DAY_LOG_SCHEMA = T.StructType([
    T.StructField("batch_day", T.DateType()),
    T.StructField("path", T.StringType()),
    T.StructField("committed_at", T.TimestampNTZType()),
    T.StructField("snapshot", T.StringType()),
    T.StructField("input_rows", T.LongType()),
    T.StructField("input_hash", T.LongType()),
])
STATE_SCHEMA = T.StructType([
    T.StructField("website_session_id", T.LongType()),
    T.StructField("total_pageviews", T.LongType()),
    T.StructField("first_id", T.LongType()),
    T.StructField("landing_page", T.StringType()),
])
# A day's file: each session's state after the day, and what the day itself brought.
DAY_SCHEMA = T.StructType([
    *STATE_SCHEMA.fields,
    T.StructField("day_pageviews", T.LongType()),
    T.StructField("day_first", T.StructType([
        T.StructField("website_pageview_id", T.LongType()),
        T.StructField("pageview_url", T.StringType()),
    ])),
])


class DailySessionState:
    """Day-versioned per-session state under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @property
    def manifest(self) -> str:
        return f"{self.root}/_days"

    def _log(self) -> dict[dt.date, Row]:
        """The newest manifest row of each committed day, oldest day first: one small row per day."""
        log = read_if_present(self.spark, self.manifest, DAY_LOG_SCHEMA)
        if log is None:
            return {}
        newest = log.groupBy("batch_day").agg(F.max_by(F.struct(*DAY_LOG_SCHEMA.fieldNames()), "committed_at").alias("r"))
        return {r["batch_day"]: r for r in newest.select("r.*").orderBy("batch_day").collect()}

    def committed_days(self) -> list[tuple[dt.date, str]]:
        """(day, partition path) of each committed daily batch."""
        return [(day, r["path"]) for day, r in self._log().items()]

    def _snapshot(self) -> str | None:
        log = self._log()
        return max(log.values(), key=lambda r: r["committed_at"])["snapshot"] if log else None

    def last_day(self) -> dt.date | None:
        days = self.committed_days()
        return days[-1][0] if days else None

    def state(self) -> DataFrame:
        """Each session's state as of the last committed day (the newest snapshot)."""
        snapshot = self._snapshot()
        if snapshot is None:
            return self.spark.createDataFrame([], STATE_SCHEMA)
        return self.spark.read.schema(STATE_SCHEMA).parquet(snapshot)

    def _day_files(self, paths: list[str]) -> DataFrame:
        return self.spark.read.schema(DAY_SCHEMA).parquet(*paths).withColumn(
            "_day", F.regexp_extract(F.col("_metadata.file_path"), r"batch_day=([0-9-]+)", 1).cast("date"))

    def state_as_of(self, day) -> DataFrame:
        """Each session's state after a given committed day, from the daily partitions."""
        paths = [p for d, p in self.committed_days() if d <= dt.date.fromisoformat(str(day))]
        if not paths:
            return self.spark.createDataFrame([], STATE_SCHEMA)
        latest = self._day_files(paths).groupBy("website_session_id").agg(F.max_by(F.struct(*STATE_SCHEMA.fieldNames()[1:]),
                                                                 "_day").alias("s"))
        return latest.select("website_session_id", "s.*")

    def merge(self, pageviews: DataFrame, through=None, days_at_once: int = 366) -> list[dt.date]:
        """Merge every daily batch, up to ``through``, that is new or has changed since it was merged.

        At most ``days_at_once`` new days are committed together. Days that
        changed, or arrived after later ones, are merged first and together,
        because all days after them have to be written again.
        Returns the days committed by this run: those, and the days after the
        first of them.
        """
        log = self._log()
        dated = pageviews.withColumn("_day", F.to_date("created_at"))
        if through is not None:
            dated = dated.filter(F.col("_day") <= F.lit(str(through)).cast("date"))
        marks = dated.where("_day IS NOT NULL").groupBy("_day").agg(F.count("*"), F.bit_xor(F.xxhash64(*pageviews.columns)))
        arrived = {day: mark for day, *mark in marks.collect()}
        pending = sorted(day for day, mark in arrived.items()
                         if day not in log or [log[day]["input_rows"], log[day]["input_hash"]] != mark)
        changed = [day for day in pending if log and day <= max(log)]
        new = pending[len(changed):]
        groups = [changed] if changed else []
        groups += [new[i:i + days_at_once] for i in range(0, len(new), days_at_once)]
        return sorted({day for group in groups for day in self._merge_days(dated, {d: arrived[d] for d in group})})

    def _merge_days(self, dated: DataFrame, pending: dict[dt.date, list[int]]) -> list[dt.date]:
        """Merge and commit the given days of the input, each with its number of rows and checksum."""
        log = self._log()
        start, end = min(pending), max(pending) + dt.timedelta(days=1)
        in_time = (F.col("created_at") >= C.ts(str(start))) & (F.col("created_at") < C.ts(str(end)))  # reaches the scan
        partials = (dated.filter(in_time & F.col("_day").isin(list(pending)))
                    .dropDuplicates(["website_pageview_id"])
                    .groupBy("website_session_id", "_day")
                    .agg(F.count(F.lit(1)).alias("n"),
                         F.min(F.struct("website_pageview_id", "pageview_url")).alias("first")))
        later = [r["path"] for d, r in log.items() if d > start and d not in pending]
        if later:
            partials = partials.unionByName(self._day_files(later).select(
                "website_session_id", "_day", F.col("day_pageviews").alias("n"), F.col("day_first").alias("first")))
        touched = partials.select("website_session_id").distinct()
        current = self.state() if not log or start > max(log) else self.state_as_of(start - dt.timedelta(days=1))
        prior = (current.join(touched, "website_session_id", "left_semi")
                 .select("website_session_id", F.lit(None).cast("date").alias("_day"),
                         F.col("total_pageviews").alias("n"),
                         F.struct(F.col("first_id").alias("website_pageview_id"),
                                  F.col("landing_page").alias("pageview_url")).alias("first")))
        w = (Window.partitionBy("website_session_id").orderBy(F.col("_day").asc_nulls_first())
             .rowsBetween(Window.unboundedPreceding, 0))
        running = (prior.unionByName(partials)
                   .select("website_session_id", "_day", F.sum("n").over(w).alias("total_pageviews"),
                           F.min("first").over(w).alias("first"), F.col("n").alias("day_pageviews"),
                           F.col("first").alias("day_first"))
                   .filter(F.col("_day").isNotNull())
                   .select("website_session_id", F.col("_day").alias("batch_day"), "total_pageviews",
                           F.col("first.website_pageview_id").alias("first_id"),
                           F.col("first.pageview_url").alias("landing_page"), "day_pageviews", "day_first"))
        run = uuid.uuid4().hex
        path = f"{self.root}/days/run={run}"
        # Kept for the length of this merge only: the day files, the list of
        # days and the snapshot all come from it without reading the files back.
        running = running.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            # One file per day; AQE splits a day that is much larger than the others.
            running.hint("rebalance", "batch_day").write.mode("errorifexists").partitionBy("batch_day") \
                .parquet(path)
            days = [r["batch_day"] for r in running.select("batch_day").distinct().orderBy("batch_day").collect()]
            newest = running.groupBy("website_session_id").agg(
                F.max_by(F.struct(*STATE_SCHEMA.fieldNames()[1:]), "batch_day").alias("s")).select(
                "website_session_id", "s.*")
            snapshot = f"{self.root}/snapshots/run={run}"
            current.join(newest.select("website_session_id"), "website_session_id", "left_anti") \
                .unionByName(newest).write.mode("errorifexists").parquet(snapshot)
        finally:
            running.unpersist()
        now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        rows = [(d, f"{path}/batch_day={d.isoformat()}", now, snapshot,
                 *(pending[d] if d in pending else (log[d]["input_rows"], log[d]["input_hash"]))) for d in days]
        self.spark.createDataFrame(rows, DAY_LOG_SCHEMA).coalesce(1).write.mode("append").parquet(self.manifest)
        return days

    def dimension(self, sessions: DataFrame) -> DataFrame:
        """The session dimension with channels from the committed state."""
        s = sessions.select("website_session_id", "created_at", "is_repeat_session", "utm_source", "utm_campaign",
                            "device_type", "http_referer")
        rows = self.state().join(s, "website_session_id", "inner")
        return rows.select(
            F.col("website_session_id").alias("session_id"), F.to_date("created_at").alias("session_date"),
            "landing_page", F.col("total_pageviews").cast("long").alias("total_pageviews"),
            F.when(F.col("total_pageviews") == 1, 1).otherwise(0).cast("int").alias("is_bounced"),
            F.col("utm_source").alias("traffic_source"), F.col("utm_campaign").alias("traffic_campaign"),
            "device_type", C.referrer_domain("http_referer").alias("referrer_domain"),
            F.col("is_repeat_session").cast("int").alias("is_returning"),
            C.channel_group().alias("channel_group"))
