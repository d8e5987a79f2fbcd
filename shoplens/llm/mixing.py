"""Mix sources towards target weights within one token budget.

Documents sit at the leaves of a tree, e.g. domain, language, source. The
budget runs down the tree by weight. A node that cannot use its share (its
documents, repeated ``max_epochs`` times, are too few) keeps what it can, and
the shortage goes to its siblings first; only what a whole subtree cannot use
returns to the siblings of its ancestor. Each leaf then takes documents in
seeded random order: whole epochs first, then the start of one more epoch, until
its tokens are reached.

Only DataFrame expressions are used. Texts are never shuffled: the choice is
made on (leaf, order, tokens) rows and returns to the documents as one cut-off
per leaf. A leaf may hold most of the rows: its order is cut into ranges whose
sums locate the cut-off, and only the one range around it is sorted.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.llm.storage import materialize

WORD = r"[^\x20\x09-\x0D]+"
RANGES = 4096


def word_count(text: str = "text") -> Column:
    """Words of a text, the default measure of its tokens; 0 for null."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")


def length_class(tokens: Column) -> Column:
    """Documents by length: books, articles and notes differ in how they are written."""
    return F.when(tokens >= 1000, "long").when(tokens >= 100, "medium").otherwise("short")


def _weight(values: Column, weights: Mapping[str, float]) -> Column:
    if not weights:
        return F.lit(1.0)
    table = F.create_map(*[F.lit(x) for pair in weights.items() for x in pair])
    return F.coalesce(F.try_element_at(table, values), F.lit(1.0)).cast("double")


def _share_out(nodes: DataFrame, parents: Sequence[str], node: str, weights: Mapping[str, float]) -> DataFrame:
    """Split each parent's ``budget`` among its children by weight, none above its capacity.

    Children are ordered by how soon they fill up. A child is full if the
    budget suffices to give everyone after it at least the same amount per
    weight; the others share the rest by weight.
    """
    w = Window.partitionBy(*parents).orderBy(F.col("capacity") / F.col("weight"), node)
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    after = w.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    level = F.col("capacity") / F.col("weight")
    return (nodes.withColumn("weight", _weight(F.col(node), weights)).where("weight > 0")
            .withColumn("filled", F.coalesce(F.sum("capacity").over(before), F.lit(0)))
            .withColumn("open_weight", F.sum("weight").over(after))
            .withColumn("full", F.col("filled") + level * F.col("open_weight") <= F.col("budget"))
            .withColumn("rest", F.col("budget") - F.coalesce(
                F.sum(F.when(F.col("full"), F.col("capacity"))).over(Window.partitionBy(*parents)), F.lit(0)))
            .withColumn("rest_weight", F.sum(F.when(~F.col("full"), F.col("weight"))).over(
                Window.partitionBy(*parents)))
            .withColumn("budget", F.when(F.col("full"), F.col("capacity")).otherwise(
                F.floor(F.col("rest") * F.col("weight") / F.col("rest_weight"))).cast("long"))
            .drop("weight", "filled", "open_weight", "full", "rest", "rest_weight"))


def leaf_budgets(leaves: DataFrame, levels: Sequence[str], weights: Sequence[Mapping[str, float]],
                 budget_share: float, max_epochs: int) -> DataFrame:
    """``leaves`` (levels, tokens) with the budget of each leaf in tokens."""
    tree = leaves.withColumn("capacity", F.col("tokens") * max_epochs)
    total = tree.agg(F.floor(F.sum("tokens") * budget_share).cast("long").alias("budget"))
    above: list[str] = ["root"]
    budgets = total.withColumn("root", F.lit(0))
    for depth, level in enumerate(levels):
        nodes = (tree.withColumn("root", F.lit(0)).groupBy(*above, level)
                 .agg(F.sum("capacity").alias("capacity")).join(budgets, above))
        above = [*above, level]
        budgets = _share_out(nodes, above[:-1], level, weights[depth]).select(*above, "budget")
    return tree.join(budgets.drop("root"), list(levels)).select(*levels, "tokens", "budget")


def mix(docs: DataFrame, levels: Mapping[str, Column], weights: Sequence[Mapping[str, float]], tokens: Column,
        budget_share: float = 1.0, max_epochs: int = 4, seed: int = 7, doc_id: str = "doc_id") -> DataFrame:
    """One row per selected copy of a document: struct ``doc`` (the input's columns), ``epoch``, ``tokens``, levels.

    ``levels`` names the tree's levels from the top, each with the column that
    tells a document's node; ``weights`` gives per level the weights of named
    nodes (others weigh 1, and 0 leaves a node out). The budget is
    ``budget_share`` of all tokens. Null and empty node names are one node.
    A document counts whole: the one that crosses its leaf's budget is still
    taken, so a leaf misses its budget by less than one document. Documents
    without tokens come along with those around them. Rows that repeat a
    ``doc_id`` within a leaf are taken or left together. An empty table gives no rows.
    """
    names = [f"level_{i}" for i in range(len(levels))]
    keys = [F.coalesce(c.cast("string"), F.lit("")).alias(n) for n, c in zip(names, levels.values())]
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"), F.col(doc_id).alias("id"),
                       tokens.cast("long").alias("tokens"), *keys)
    ledger = materialize(rows.select("id", "tokens", *names), "mix-ledger")
    leaves = materialize(leaf_budgets(ledger.groupBy(*names).agg(F.sum("tokens").alias("tokens")), names, weights,
                                      budget_share, max_epochs)
                         .withColumn("full_epochs", F.when(F.col("tokens") > 0, F.floor(
                             F.col("budget") / F.col("tokens"))).otherwise(1))
                         .withColumn("rest", F.col("budget") - F.col("full_epochs") * F.col("tokens"))
                         .select(*names, "full_epochs", "rest"), "mix-leaves")
    # Place of a document in an epoch of its leaf: range first, then position within the range.
    place = F.xxhash64("id", "full_epochs", F.lit(seed))
    part = F.shiftrightunsigned(place, 64 - (RANGES - 1).bit_length())
    ordered = (ledger.join(leaves.where("rest > 0"), names).withColumn("place", place).withColumn("part", part))
    sums = ordered.groupBy(*names, "part", "rest").agg(F.sum("tokens").alias("sum"))
    up_to = Window.partitionBy(*names).orderBy("part")
    edge = (sums.withColumn("before", F.sum("sum").over(up_to) - F.col("sum"))
            .where("before < rest AND before + sum >= rest").select(*names, "part", "before"))
    inside = Window.partitionBy(*names).orderBy("place", "id")
    cut = (ordered.join(edge, [*names, "part"])
           .withColumn("so_far", F.col("before") + F.sum("tokens").over(inside))
           .where("so_far >= rest").groupBy(*names)
           .agg(F.min(F.struct("place", F.col("id").alias("last_id"))).alias("cut")))
    cuts = materialize(leaves.join(cut, names, "left").select(
        *names, "full_epochs", F.col("cut.place").alias("cut_place"), F.col("cut.last_id").alias("cut_id")), "mix-cuts")
    # The unsigned order of ranges and the signed order of places agree within one range; compare both in turn.
    cut_part = F.shiftrightunsigned("cut_place", 64 - (RANGES - 1).bit_length())
    taken = F.coalesce((part < cut_part) | ((part == cut_part) & (
        (place < F.col("cut_place")) | ((place == F.col("cut_place")) & (F.coalesce("id", F.lit(0)) <= F.coalesce(
            "cut_id", F.lit(0)))))), F.lit(False))
    epochs = F.col("full_epochs") + taken.cast("long")
    return (rows.join(cuts, names).where(epochs > 0)
            .select("doc", "tokens", F.explode(F.sequence(F.lit(1).cast("long"), epochs)).alias("epoch"),
                    *[F.col(n).alias(level) for n, level in zip(names, levels)]))
