"""Versioned table storage on plain Parquet: full refresh without in-place overwrite.

Each run writes its tables into a new folder ``<root>/<table>/run=<run_id>``
that nothing else uses. After every table of the run is written, one
manifest row per table is appended to ``<root>/_manifest``. Readers take,
per table, the newest committed run. So:

* a rerun replaces what readers see, and never appends to an earlier version;
* a run that fails before its commit leaves the previous version current;
* nothing is deleted or overwritten, which also makes a retried task or a
  lost executor harmless: Spark's commit protocol only publishes whole files.

Old versions stay until an operator removes them; the manifest says which
ones are current.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

MANIFEST_SCHEMA = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("committed_at", T.TimestampNTZType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("path", T.StringType()),
    T.StructField("row_count", T.LongType()),
])


def new_run_id() -> str:
    """Sortable, unique run id: UTC time to the microsecond plus a random suffix."""
    return dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%fZ") + "-" + uuid.uuid4().hex[:8]


def read_if_present(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame | None:
    """The table at ``path``, or None if nothing was ever written there. Any other problem is raised."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as problem:
        if problem.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


@dataclass
class VersionedStore:
    """A folder of versioned tables with an append-only manifest."""

    spark: SparkSession
    root: str
    run_id: str = field(default_factory=new_run_id)
    _written: dict = field(default_factory=dict, repr=False)

    @property
    def manifest_path(self) -> str:
        return f"{self.root.rstrip('/')}/_manifest"

    def path_for(self, table: str) -> str:
        return f"{self.root.rstrip('/')}/{table}/run={self.run_id}"

    def write(self, table: str, df: DataFrame, partition_by: list[str] | None = None) -> DataFrame:
        """Write one table of this run to its own new folder and return it read back."""
        path = self.path_for(table)
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        back = self.spark.read.schema(df.schema).parquet(path)  # an empty table has no files to infer it from
        self._written[table] = path
        return back

    def register(self, table: str, path: str) -> None:
        """Publish an existing folder written in this run (e.g. one partition of a table) as a table."""
        self._written[table] = path

    def commit(self) -> DataFrame:
        """Publish every table written in this run; returns (table_name, row_count)."""
        now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        rows = []
        for table, path in self._written.items():
            written = read_if_present(self.spark, path, T.StructType())
            count = written.count() if written is not None else 0
            rows.append((self.run_id, now, table, path, count))
        manifest = self.spark.createDataFrame(rows, MANIFEST_SCHEMA)
        manifest.coalesce(1).write.mode("append").parquet(self.manifest_path)
        return self.spark.createDataFrame([(t, c) for _, _, t, _, c in rows], "table_name string, row_count long")

    def current_paths(self) -> DataFrame:
        """Latest committed (table_name, path, run_id, row_count)."""
        m = self.spark.read.schema(MANIFEST_SCHEMA).parquet(self.manifest_path)
        w = Window.partitionBy("table_name").orderBy(F.col("run_id").desc())
        return m.withColumn("_k", F.row_number().over(w)).filter(F.col("_k") == 1).drop("_k")

    def current(self, table: str) -> DataFrame:
        """The newest committed version of one table."""
        rows = self.current_paths().filter(F.col("table_name") == F.lit(table)).select("path").collect()
        if not rows:
            raise KeyError(f"no committed version of {table} under {self.root}")
        return self.spark.read.parquet(rows[0]["path"])


def upsert(current: DataFrame, updates: DataFrame, keys: list[str]) -> DataFrame:
    """Replace whole rows by key: rows of ``updates`` win, other rows of ``current`` stay.

    An anti join plus a union, both partitioned on the key; write the result
    as a new version with ``VersionedStore`` rather than over the table read.
    """
    return current.join(updates.select(*keys), keys, "left_anti").unionByName(updates)
