"""Connected components of a distributed edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.storage import materialize


def _relink(edges: DataFrame, upwards: bool) -> DataFrame:
    """Point neighbours of every node at the least node among it and them.

    ``upwards`` relinks each node's larger neighbours, else its smaller ones.
    """
    ends = edges.select(F.col("high").alias("node"), F.col("low").alias("other"))
    if upwards:
        ends = ends.union(edges.select("low", "high"))
    least = ends.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("least"))
    linked = ends.join(least, "node")
    moved = linked.where("other > node" if upwards else "other > least").select(
        F.col("other").alias("high"), F.col("least").alias("low"))
    if not upwards:
        moved = moved.union(least.select("node", "least"))
    return moved.where("high <> low").distinct()


def component_roots(edges: DataFrame) -> DataFrame:
    """(node, root) for every node with an edge, other than the root itself.

    ``edges`` has two long columns, in any order. ``root`` is the least node
    of the component. Alternating relinking halves the height of every
    component in each pass, so few passes are needed; each is a written table.
    """
    a, b = edges.columns
    links = materialize(edges.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
                        .where("high <> low").distinct(), "links")
    seen = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if state == seen:
            return links.select(F.col("high").alias("node"), F.col("low").alias("root"))
        seen = state
        links = materialize(_relink(_relink(links, upwards=True), upwards=False), "links")
