"""Intermediate tables in the shared folder, which every executor can read."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplens.session import new_run_dir


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet under the shared folder and return it as read back.

    Work behind it is done once, and a lost executor costs no recomputation of
    it. The folder is new for every call; it stays until an operator of the
    cluster removes it, because the returned DataFrame is lazy.
    """
    spark: SparkSession = df.sparkSession
    path = new_run_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
