"""Ordered operations within a group that stay balanced when one group is huge.

A plain ``Window.partitionBy(session).orderBy(id)`` sends every row of a
session to one task. One crawler session can hold a large share of all
pageviews, and then one task sorts that whole share while the rest of the
cluster waits. ``sequence_within`` avoids that:

1. A hash aggregate (partial on the map side) gives each group's row count and
   the range of its first ordering column.
2. Groups above ``hot_rows`` rows are cut into contiguous ranges of that
   column (equal width, ``oversplit`` times more ranges than strictly needed
   to absorb uneven spacing). Rows with equal values fall in one range, so the
   range order agrees with the full ordering. The hot-group table has at most
   ``rows / hot_rows`` entries, which bounds what is broadcast.
3. The window runs per (group, range): position, previous and next values and
   the running maximum are computed inside each range.
4. A small per-range summary of the hot groups, windowed per group over its
   ranges, supplies the offsets and the neighbours across range edges.

Cold groups take a single range and pay only the extra count aggregate.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

DEFAULT_HOT_ROWS = 1_000_000


def _numeric(c: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, (T.TimestampNTZType, T.TimestampType)):
        epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
        return F.timestamp_diff("MICROSECOND", epoch, c.cast("timestamp_ntz")).cast("double")
    if isinstance(dtype, T.DateType):
        return F.datediff(c, F.lit("1970-01-01").cast("date")).cast("double")
    return c.cast("double")


def sequence_within(df: DataFrame, group: str, order: Sequence[str], carry: Sequence[str] = (),
                    running_max: Sequence[str] = (), hot_rows: int = DEFAULT_HOT_ROWS,
                    oversplit: int = 4, prefix: str = "") -> DataFrame:
    """Add, per row, its place in the group's order and its neighbours.

    Adds ``{prefix}pos`` (1-based position), ``{prefix}prev_<c>`` and
    ``{prefix}next_<c>`` for each ``carry`` column (NULL at the group's
    ends) and ``{prefix}max_before_<c>`` (maximum over strictly earlier rows)
    for each ``running_max`` column. ``order`` must be a total order within
    the group (end it with a key) for positions to be deterministic.
    """
    order = list(order)
    first_type = df.schema[order[0]].dataType
    key = _numeric(F.col(order[0]), first_type)

    stats = (df.groupBy(group)
             .agg(F.count(F.lit(1)).alias("_n"), F.min(key).alias("_lo"), F.max(key).alias("_hi")))
    hot = (stats.filter(F.col("_n") > F.lit(hot_rows))
           .select(group, "_lo",
                   (F.ceil(F.col("_n") * F.lit(oversplit) / F.lit(hot_rows))).alias("_nb"),
                   F.col("_hi")))
    hot = hot.withColumn("_width", (F.col("_hi") - F.col("_lo") + F.lit(1.0)) / F.col("_nb")).drop("_hi")

    x = df.join(F.broadcast(hot), group, "left")
    x = (x.withColumn("_hot", F.col("_nb").isNotNull())
          .withColumn("_bucket", F.when(F.col("_hot"),
                                        F.least(F.floor((key - F.col("_lo")) / F.col("_width")),
                                                F.col("_nb") - 1)).otherwise(F.lit(0)).cast("long"))
          .drop("_lo", "_nb", "_width"))

    w = Window.partitionBy(group, "_bucket").orderBy(*order)
    w_before = w.rowsBetween(Window.unboundedPreceding, -1)
    local = (x.withColumn("_lpos", F.row_number().over(w))
              .withColumn("_lhasnext", F.lead(F.lit(True)).over(w)))
    for c in carry:
        local = (local.withColumn(f"_lprev_{c}", F.lag(c).over(w))
                      .withColumn(f"_lnext_{c}", F.lead(c).over(w)))
    for c in running_max:
        local = local.withColumn(f"_lmax_{c}", F.max(c).over(w_before))

    # Per-range summary of hot groups only: a handful of rows per hot group.
    order_struct = F.struct(*[F.col(o) for o in order])
    aggs = [F.count(F.lit(1)).alias("_cnt")]
    for c in carry:
        aggs.append(F.min_by(F.col(c), order_struct).alias(f"_first_{c}"))
        aggs.append(F.max_by(F.col(c), order_struct).alias(f"_last_{c}"))
    for c in running_max:
        aggs.append(F.max(c).alias(f"_bmax_{c}"))
    summary = local.filter(F.col("_hot")).groupBy(group, "_bucket").agg(*aggs)
    wb = Window.partitionBy(group).orderBy("_bucket")
    wb_before = wb.rowsBetween(Window.unboundedPreceding, -1)
    edges = summary.select(
        group, "_bucket",
        F.coalesce(F.sum("_cnt").over(wb_before), F.lit(0)).alias("_offset"),
        *[F.lag(f"_last_{c}").over(wb).alias(f"_eprev_{c}") for c in carry],
        *[F.lead(f"_first_{c}").over(wb).alias(f"_enext_{c}") for c in carry],
        *[F.max(f"_bmax_{c}").over(wb_before).alias(f"_emax_{c}") for c in running_max],
    )

    out = local.join(F.broadcast(edges), [group, "_bucket"], "left")
    out = out.withColumn(f"{prefix}pos", (F.col("_lpos") + F.coalesce(F.col("_offset"), F.lit(0))).cast("long"))
    for c in carry:
        out = (out.withColumn(f"{prefix}prev_{c}", F.when(F.col("_lpos") == 1, F.col(f"_eprev_{c}"))
                                                     .otherwise(F.col(f"_lprev_{c}")))
                  .withColumn(f"{prefix}next_{c}", F.when(F.col("_lhasnext").isNull(), F.col(f"_enext_{c}"))
                                                     .otherwise(F.col(f"_lnext_{c}"))))
    for c in running_max:
        out = out.withColumn(f"{prefix}max_before_{c}", F.greatest(F.col(f"_lmax_{c}"), F.col(f"_emax_{c}")))
    helper = [c for c in out.columns if c.startswith("_l") or c.startswith("_e")
              or c in ("_offset", "_hot", "_bucket")]
    return out.drop(*helper)
