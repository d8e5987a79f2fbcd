"""Global ranking and running totals without a single-partition window.

``Window.orderBy(...)`` with no partition moves every row into one task. For
a ranking over all buyers that is one task holding the whole table. Here the
rows are range-partitioned on the ranking order (Spark samples the bounds,
so partitions are balanced even when values are heavily skewed) and written once,
because another run of the same plan may sample other bounds; each
partition ranks its own rows; and a per-partition summary (one row per
partition, so its size is bounded by the partition count) gives each
partition its offset in count and in running sum.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.session import new_run_dir


def global_rank(df: DataFrame, order: Sequence[Column], sum_col: str | None = None,
                partitions: int | None = None, rank_name: str = "rank",
                running_name: str = "running_sum") -> DataFrame:
    """Add a 1-based row number over ``order`` and, optionally, a running sum.

    ``order`` must be a total order (end with a unique key) so that ranks
    are deterministic. The running sum includes the row itself.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    path = new_run_dir(spark, "ranked")
    df.repartitionByRange(n, *order).withColumn("_part", F.spark_partition_id()).write.parquet(path)
    ranged = spark.read.parquet(path)
    w = Window.partitionBy("_part").orderBy(*order)
    local = ranged.withColumn("_lrank", F.row_number().over(w))
    aggs = [F.count(F.lit(1)).alias("_pcount")]
    if sum_col:
        local = local.withColumn("_lsum", F.sum(sum_col).over(w.rowsBetween(Window.unboundedPreceding, 0)))
        aggs.append(F.sum(sum_col).alias("_psum"))
    parts = local.groupBy("_part").agg(*aggs)
    wp = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.select(
        "_part", F.coalesce(F.sum("_pcount").over(wp), F.lit(0)).alias("_ocount"),
        *([F.sum("_psum").over(wp).alias("_osum")] if sum_col else []))
    out = local.join(F.broadcast(offsets), "_part", "inner")
    out = out.withColumn(rank_name, (F.col("_lrank") + F.col("_ocount")).cast("long"))
    if sum_col:
        out = out.withColumn(running_name, F.col("_lsum") + F.coalesce(F.col("_osum"), F.lit(0)))
    return out.drop("_part", "_lrank", "_lsum", "_ocount", "_osum")
