"""Exactly-once sinks for ``foreachBatch`` on plain Parquet.

``foreachBatch`` may run a micro-batch again after a failure or restart.
``BatchLog`` makes that harmless: each batch writes into its own new folder,
then appends one manifest row (batch_id, path). Readers use the first
committed attempt of every batch id, so a re-run batch is ignored and a batch
that died before its manifest row is invisible. Nothing is overwritten or
deleted.

A log can be compacted: all committed batches up to some id are rewritten
once into a base folder (partitioned by event day when the log has one),
recorded in a second manifest. Readers use the newest base plus the batches
after it, so the number of folders read stays small and joins on the day
column prune the base to the days they need.

``UpsertLog`` adds merge-by-key on top: every batch writes the full new rows
of the keys it changed, and the current table holds, per key, the row of the
highest batch id.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.sinks.versioned import read_if_present

LOG_SCHEMA = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("path", T.StringType()),
    T.StructField("committed_at", T.TimestampNTZType()),
])
BASE_SCHEMA = T.StructType([
    T.StructField("upto_batch", T.LongType()),
    T.StructField("path", T.StringType()),
    T.StructField("committed_at", T.TimestampNTZType()),
])


class BatchLog:
    """Append-only table made of micro-batch outputs, each visible exactly once."""

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType, day_of: str | None = None):
        """``day_of`` names a timestamp column; compacted bases are partitioned by its day."""
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.day_of = day_of
        self._committed: list[tuple[int, str]] | None = None
        self._base: tuple[int, str] | None | bool = False

    @property
    def manifest(self) -> str:
        return f"{self.root}/_batches"

    def _entries(self) -> DataFrame | None:
        return read_if_present(self.spark, self.manifest, LOG_SCHEMA)

    def committed(self) -> list[tuple[int, str]]:
        """(batch_id, path) of the first committed attempt of each batch, in batch order.

        This is metadata: one small row per micro-batch. It is read from the
        manifest once per log object and then kept up to date by ``append``
        (the streaming query is the log's only writer).
        """
        if self._committed is None:
            entries = self._entries()
            if entries is None:
                self._committed = []
            else:
                first = entries.groupBy("batch_id").agg(F.min_by("path", "committed_at").alias("path"))
                self._committed = [(r["batch_id"], r["path"]) for r in first.orderBy("batch_id").collect()]
        return list(self._committed)

    def has_batch(self, batch_id: int) -> bool:
        return any(b == batch_id for b, _ in self.committed())

    @property
    def bases_manifest(self) -> str:
        return f"{self.root}/_bases"

    def base(self) -> tuple[int, str] | None:
        """(last batch id included, path) of the newest compacted base, if any."""
        if self._base is False:
            bases = read_if_present(self.spark, self.bases_manifest, BASE_SCHEMA)
            rows = [] if bases is None else bases.orderBy(
                F.col("upto_batch").desc(), F.col("committed_at").asc()).limit(1).collect()
            self._base = (rows[0]["upto_batch"], rows[0]["path"]) if rows else None
        return self._base

    def _day_schema(self) -> T.StructType:
        return T.StructType(list(self.schema.fields) + [T.StructField("_day", T.DateType())])

    def read(self, with_batch_id: bool = False, with_day: bool = False) -> DataFrame:
        """All committed rows: the newest base plus the batches after it.

        ``with_batch_id`` adds each row's batch id (rows of a base carry the
        base's last batch id, which keeps "latest batch wins" merges right);
        ``with_day`` adds the event day of a day-keyed log.
        """
        base = self.base()
        upto = base[0] if base else -1
        paths = [p for b, p in self.committed() if b > upto]
        frames = []
        if base:
            if self.day_of:
                df = self.spark.read.schema(self._day_schema()).parquet(base[1])
            else:
                df = self.spark.read.schema(self.schema).parquet(base[1])
            if with_batch_id:
                df = df.withColumn("batch_id", F.lit(upto).cast("long"))
            frames.append(df)
        if paths:
            df = self.spark.read.schema(self.schema).parquet(*paths)
            if self.day_of:
                df = df.withColumn("_day", F.to_date(self.day_of))
            if with_batch_id:
                df = df.withColumn("batch_id", F.regexp_extract(F.col("_metadata.file_path"), r"/batch=(\d+)/", 1)
                                   .cast("long"))
            frames.append(df)
        if not frames:
            schema = self._day_schema() if self.day_of else self.schema
            empty = self.spark.createDataFrame([], schema)
            frames.append(empty.withColumn("batch_id", F.lit(None).cast("long")) if with_batch_id else empty)
        out = frames[0]
        for f in frames[1:]:
            out = out.unionByName(f)
        if self.day_of and not with_day:
            out = out.drop("_day")
        return out

    def compact(self, upto_batch: int) -> None:
        """Rewrite every committed row up to ``upto_batch`` into a new base folder.

        Runs as one job; per-batch folders are left in place (the base manifest
        says which batches the base covers).
        """
        if upto_batch <= (self.base() or (-1, ""))[0]:
            return
        rows = self.read(with_batch_id=True, with_day=True)
        rows = rows.filter(F.col("batch_id") <= F.lit(upto_batch)).drop("batch_id")
        path = f"{self.root}/base/upto={upto_batch}-{uuid.uuid4().hex}"
        if self.day_of:
            rows.hint("rebalance", "_day").write.mode("errorifexists").partitionBy("_day").parquet(path)
        else:
            rows.write.mode("errorifexists").parquet(path)
        now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        self.spark.createDataFrame([(int(upto_batch), path, now)], BASE_SCHEMA) \
            .coalesce(1).write.mode("append").parquet(self.bases_manifest)
        self._base = (int(upto_batch), path)

    def maybe_compact(self, batch_id: int, every: int) -> None:
        """Compact when ``every`` batches have been committed since the last base."""
        if every and batch_id - (self.base() or (-1, ""))[0] >= every:
            self.compact(batch_id)

    def read_batch(self, batch_id: int) -> DataFrame:
        """The committed rows of one batch (empty if that batch is not committed)."""
        paths = [p for b, p in self.committed() if b == batch_id]
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(paths[0])

    def append(self, df: DataFrame, batch_id: int) -> bool:
        """Write one batch's rows unless that batch is already committed; True if written."""
        if self.has_batch(batch_id):
            return False
        path = f"{self.root}/batch={batch_id}/attempt={uuid.uuid4().hex}"
        df.select(*[f.name for f in self.schema.fields]).write.mode("errorifexists").parquet(path)
        now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        self.spark.createDataFrame([(int(batch_id), path, now)], LOG_SCHEMA) \
            .coalesce(1).write.mode("append").parquet(self.manifest)
        self._committed = sorted(self.committed() + [(int(batch_id), path)])
        return True


class UpsertLog(BatchLog):
    """A keyed table maintained by merging each batch's changed rows."""

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType, keys: Sequence[str]):
        super().__init__(spark, root, schema)
        self.keys = list(keys)

    def _latest(self, rows: DataFrame) -> DataFrame:
        w = Window.partitionBy(*self.keys).orderBy(F.col("batch_id").desc())
        return rows.withColumn("_k", F.row_number().over(w)).filter(F.col("_k") == 1).drop("_k")

    def current(self) -> DataFrame:
        """Per key, the row written by the highest batch id."""
        return self._latest(self.read(with_batch_id=True)).drop("batch_id")

    def compact(self, upto_batch: int) -> None:
        """Rewrite the newest row of every key up to ``upto_batch`` into a new base."""
        if upto_batch <= (self.base() or (-1, ""))[0]:
            return
        rows = self.read(with_batch_id=True).filter(F.col("batch_id") <= F.lit(upto_batch))
        path = f"{self.root}/base/upto={upto_batch}-{uuid.uuid4().hex}"
        self._latest(rows).drop("batch_id").write.mode("errorifexists").parquet(path)
        now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        self.spark.createDataFrame([(int(upto_batch), path, now)], BASE_SCHEMA) \
            .coalesce(1).write.mode("append").parquet(self.bases_manifest)
        self._base = (int(upto_batch), path)
