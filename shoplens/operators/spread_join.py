"""Join rows to one value per key when a single key may own a large share of the rows.

A join sends all rows of a key to one task, and Spark splits such a key at run
time only if the other side is not an aggregate, which per-key values usually
are. Here the keys with very many rows are dealt over several tasks by a salt,
and their value is copied once per salt. There are at most ``rows / hot_rows``
such keys and about as many copies, so both stay small whatever the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.operators.sequence import DEFAULT_HOT_ROWS


def join_values(rows: DataFrame, values: DataFrame, key: str, how: str = "left",
                hot_rows: int = DEFAULT_HOT_ROWS) -> DataFrame:
    """``rows`` with the columns of ``values``, which holds each ``key`` once. ``how`` is 'left' or 'inner'."""
    hot = F.broadcast(rows.groupBy(key).agg(F.count("*").alias("_n")).where(F.col("_n") > hot_rows).select(
        key, F.ceil(F.col("_n") / hot_rows).alias("_salts")))
    salts = F.coalesce("_salts", F.lit(1))
    dealt = rows.join(hot, key, "left").withColumn("_salt", F.pmod(F.xxhash64(*rows.columns), salts)).drop("_salts")
    copied = values.join(hot, key, "left").withColumn("_salt", F.explode(F.sequence(
        F.lit(0).cast("long"), salts - 1))).drop("_salts")
    return dealt.join(copied, [key, "_salt"], how).drop("_salt")
