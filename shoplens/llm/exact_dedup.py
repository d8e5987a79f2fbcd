"""Exact de-duplication of documents that survives any number of copies.

Equal texts are found in three steps. Each task first reduces the copies it
reads to one row (the map side of the first aggregate). Those rows are then
merged per digest and salt, so that a text with billions of copies is spread
over many tasks. The salt winners, at most ``salts`` per text, are combined
last. The full text is part of the grouping key in every step, so two different
texts that share a digest are never taken for copies.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.llm.storage import materialize

SALTS = 32


def sha256_hex(text: Column) -> Column:
    return F.sha2(text, 256)


def _content(docs: DataFrame, doc_id: str, text: str, salts: int, digest: Callable[[Column], Column]) -> DataFrame:
    body = F.coalesce(F.col(text), F.lit(""))
    return docs.select(F.col(doc_id).alias("doc_id"), body.alias("text"), digest(body).alias("digest"),
                       F.pmod(F.xxhash64(doc_id), F.lit(salts)).alias("salt"))


def mark_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", salts: int = SALTS,
                digest: Callable[[Column], Column] = sha256_hex) -> DataFrame:
    """One row per input row: doc_id, keep_id, group_size, kept, digest.

    Of rows with equal text the one with the largest ``doc_id`` is kept. A null
    text counts as empty. Rows that repeat a ``doc_id`` with the same text are
    counted in ``group_size`` and share their mark, as the mark belongs to the
    id; a null ``doc_id`` is kept only if its whole group has none. An empty
    table gives no rows; other columns are ignored.
    """
    rows = _content(docs, doc_id, text, salts, digest)
    salted = rows.groupBy("digest", "salt", "text").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("n"))
    texts = (salted.repartition("digest").groupBy("digest", "text")
             .agg(F.max("keep_id").alias("keep_id"), F.sum("n").alias("n")))
    # One row per digest that occurs more than once; without a hash collision it stands for one text.
    groups = materialize(
        texts.groupBy("digest").agg(F.count("*").alias("texts"), F.max("keep_id").alias("keep_id"),
                                    F.sum("n").alias("group_size")).where("group_size > 1"), "exact-groups")
    collisions = groups.where("texts > 1").select("digest")
    marked = (rows.select("doc_id", "digest").join(groups, "digest", "left")
              .select("doc_id", "digest", "texts", F.when(F.col("group_size").isNull(), F.col("doc_id"))
                      .otherwise(F.col("keep_id")).alias("keep_id"),
                      F.coalesce("group_size", F.lit(1)).alias("group_size")))
    if not collisions.isEmpty():
        clashing = rows.join(collisions, "digest", "left_semi")
        exact = clashing.groupBy("digest", "text").agg(F.max("doc_id").alias("keep_id"),
                                                       F.count("*").alias("group_size"))
        marked = marked.where("texts IS NULL OR texts = 1").unionByName(
            clashing.join(exact, ["digest", "text"]).select("doc_id", "digest", F.lit(2).cast("long").alias("texts"),
                                                            "keep_id", "group_size"))
    return marked.select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
                         "digest")


def drop_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", salts: int = SALTS) -> DataFrame:
    """The input's rows and columns with one row left per distinct text.

    The row with the largest ``doc_id`` stays; of rows that repeat that id, the
    one whose columns have the largest hash. The row travels with its text
    through the same steps as in ``mark_copies``, so no join back is needed.
    """
    others = [F.col(f"`{c}`") for c in docs.columns if c != text]
    row = F.struct(*others, F.col(text).isNull().alias("__null_text"))
    order = F.struct(F.col(doc_id), F.xxhash64(*others))
    rows = docs.select(F.coalesce(F.col(text), F.lit("")).alias("text"), row.alias("row"), order.alias("rank"),
                       F.pmod(F.xxhash64(doc_id), F.lit(salts)).alias("salt"))
    rows = rows.withColumn("digest", F.sha2("text", 256))
    best = [F.max_by("row", "rank").alias("row"), F.max("rank").alias("rank")]
    salted = rows.groupBy("digest", "salt", "text").agg(*best)
    kept = salted.groupBy("digest", "text").agg(*best)
    body = F.when(~F.col("row.__null_text"), F.col("text"))
    return kept.select(*[body.alias(c) if c == text else F.col(f"row.`{c}`") for c in docs.columns])
