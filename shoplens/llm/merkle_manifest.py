"""Merkle tree over a dataset: one root to publish, and for every row a proof that it belongs to it.

Rows are leaves. Those of a group (say, a language) form a tree of their own in
order of their ids, and the groups' roots form the tree above them. A row's proof
holds the digests next to its path, from the leaf to the root of all.

Nodes are processed in order of their labels, level by level, as in time-forward
processing: every node sends its digest to its parent through a priority queue, and
has all it waits for when its own turn comes. A second sweep in reverse order sends
each node's way to the root down to its children. Within a block of neighbouring
leaves the queue lives in one task; between blocks Spark's sorted shuffle is the
queue. A block answers with a single digest, so each round of blocks leaves a few
thousand times fewer nodes, and no task or group ever holds a whole level.
"""

from __future__ import annotations

import hashlib
import heapq
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.workers import ship_by_value
from shoplens.llm.storage import materialize

FAN_OUT = 2
BLOCK_LEVELS = 13
Label = tuple[int, int]  # a node's level above the leaves and its place there
Step = tuple[str, str]  # digests before and after one's own, as they are joined for the parent
STEPS = "array<struct<before:string,after:string>>"


def spelled(column: Column) -> Column:
    """A value as ``<UTF-8 bytes>:<value>``, or ``-`` if it is null; so no two rows are spelled alike."""
    value = column.cast("string")
    return F.when(value.isNull(), "-").otherwise(F.concat(F.octet_length(value), F.lit(":"), value))


def row_digest(columns: Iterable[Column]) -> Column:
    """SHA-256 of a row as lowercase hex."""
    return F.sha2(F.concat(*map(spelled, columns)), 256)


def fold(leaf: Column, proof: Column) -> Column:
    """The root that follows from a leaf and its proof."""
    return F.aggregate(proof, leaf, lambda own, step: F.sha2(F.concat(step["before"], own, step["after"]), 256))


def send_up(leaves: list[str], whole_tree: bool, fan_out: int, levels: int) -> tuple[str, Label, dict[Label, list[str]]]:
    """Top digest and label of a block of leaves, and the digests that each inner node got, in order of labels.

    A whole tree ends where one node is left. A part of a larger tree ends
    ``levels`` above its leaves, even if it is the last and has few of them.
    """
    queue: list[tuple[Label, str]] = [((0, place), digest) for place, digest in enumerate(leaves)]
    received: dict[Label, list[str]] = {}
    while True:
        (level, place), digest = heapq.heappop(queue)
        last = not queue or queue[0][0][0] > level
        if level == levels or (whole_tree and last and place == 0):
            return digest, (level, place), received
        parent = (level + 1, place // fan_out)
        received.setdefault(parent, []).append(digest)
        if last or place % fan_out == fan_out - 1:
            heapq.heappush(queue, (parent, hashlib.sha256("".join(received[parent]).encode()).hexdigest()))


def send_down(top: Label, received: dict[Label, list[str]], way: list[Step], fan_out: int) -> dict[Label, list[Step]]:
    """The way from every node to the root of all, given that of the block's top."""
    ways = {top: way}
    for (level, place), digests in reversed(received.items()):
        for i in range(len(digests)):
            step = ("".join(digests[:i]), "".join(digests[i + 1:]))
            ways[level - 1, place * fan_out + i] = [step, *ways[level, place]]
    return ways


def steps_array(ways: list[list[Step]]) -> pa.Array:
    steps, ends = [step for way in ways for step in way], [0]
    for way in ways:
        ends.append(ends[-1] + len(way))
    sides = [pa.array([step[side] for step in steps], pa.string()) for side in (0, 1)]
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays(sides, ["before", "after"]))


def numbered(rows: DataFrame, group: str | None, order: list[str]) -> DataFrame:
    """Add each row's place in its group (``pos``, from 0) and the group's ``size``, without one task per group.

    Rows are sorted over all tasks and written; a place follows from the rows
    before it in the same file and the counts of earlier files.
    """
    names = [group, *order] if group else order
    at = F.monotonically_increasing_id()
    tied = materialize(rows.withColumn("tie", at), "manifest-rows")  # equal rows may be many: the tie spreads them
    placed = materialize(tied.repartitionByRange(*names, "tie").sortWithinPartitions(*names, "tie")
                         .withColumn("at", at).withColumn("file", F.shiftright("at", 33)), "manifest-sorted")
    own = F.col(group) if group else F.lit(None).cast("string")
    files = placed.groupBy(own.alias("of"), F.col("file").alias("part")).agg(F.min("at").alias("first"),
                                                                           F.count("*").alias("n"))
    all_files = Window.partitionBy("of")
    before = all_files.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = files.select("of", "part", (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first")).alias("shift"),
                          F.sum("n").over(all_files).alias("size"))
    found = placed.join(starts, own.eqNullSafe(F.col("of")) & (F.col("file") == F.col("part")))
    return found.select(*rows.columns, (F.col("at") + F.col("shift")).alias("pos"), "size")


def climb(nodes: DataFrame, fan_out: int, levels: int) -> list[DataFrame]:
    """Tables of nodes (tree, pos, size, digest), from the given ones up to one node per tree."""
    width = fan_out ** levels

    def up(table: pa.Table) -> pa.Table:
        table = table.sort_by("pos")
        tree, pos, size = (table.column(c)[0].as_py() for c in ("tree", "pos", "size"))
        digest, _, _ = send_up(table.column("digest").to_pylist(), size <= width, fan_out, levels)
        return pa.table({"tree": [tree], "pos": [pos // width], "size": [-(-size // width)], "digest": [digest]})

    found, largest = [nodes], nodes.agg(F.max("size")).first()[0] or 0
    while len(found) == 1 or largest > 1:
        block = F.floor(F.col("pos") / width).alias("block")
        found.append(materialize(found[-1].select("tree", "pos", "size", "digest").groupBy("tree", block).applyInArrow(
            up, "tree long, pos long, size long, digest string"), "manifest-nodes"))
        largest = -(-largest // width)
    return found


def descend(tables: list[DataFrame], tops: DataFrame, fan_out: int, levels: int) -> DataFrame:
    """The first of the tables with subroot, root and way of each node.

    ``tops`` has them for the nodes of the last table, by ``tree``.
    """
    width = fan_out ** levels

    def down(table: pa.Table, above: pa.Table) -> pa.Table:
        table = table.sort_by("pos")
        _, top, received = send_up(table.column("digest").to_pylist(), table.column("size")[0].as_py() <= width,
                                   fan_out, levels)
        way = [(step["before"], step["after"]) for step in above.column("way")[0].as_py()]
        ways = send_down(top, received, way, fan_out)
        for name in ("subroot", "root"):
            table = table.append_column(name, pa.array([above.column(name)[0].as_py()] * len(table), pa.string()))
        return table.append_column("way", steps_array([ways[0, i] for i in range(len(table))]))

    for nodes in reversed(tables[:-1]):
        schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in nodes.schema)
        tops = (nodes.groupBy("tree", F.floor(F.col("pos") / width).alias("block"))
                .cogroup(tops.groupBy("tree", F.col("pos").alias("block")))
                .applyInArrow(down, f"{schema}, subroot string, root string, way {STEPS}"))
    return tops


def build_manifest(docs: DataFrame, columns: list[str], group: str = "lang", doc_id: str = "doc_id",
                   carry: dict[str, Column] | None = None, fan_out: int = FAN_OUT,
                   block_levels: int = BLOCK_LEVELS) -> DataFrame:
    """One row per input row: doc_id, leaf, subroot, root, proof, and the columns of ``carry``.

    A leaf is the digest of the row's ``columns``, nulls and texts of any length
    included; other columns are ignored. Leaves are in order of ``doc_id`` within
    their ``group``, groups in order of their values, nulls first. Rows that share an id are
    ordered by their digests, and each repeated row is a leaf of its own. ``carry`` names expressions over the input that
    come along. An empty table gives no rows.
    """
    row = F.struct(F.col(doc_id).alias("doc_id"), *[value.alias(name) for name, value in (carry or {}).items()])
    leaves = numbered(docs.select(F.col(group).alias("of_group"), F.col(doc_id).alias("key"), row.alias("row"),
                                  row_digest(map(F.col, columns)).alias("digest")), "of_group", ["key", "digest"])
    leaves = materialize(leaves, "manifest-leaves")
    groups = numbered(leaves.select(F.col("of_group").alias("name")).distinct(), None, ["name"])
    trees = materialize(groups.select("name", F.col("pos").alias("tree"), F.col("size").alias("trees")), "manifest-groups")
    leaves = leaves.join(trees, F.col("of_group").eqNullSafe(F.col("name"))).select(
        "tree", "pos", "size", "digest", "row")
    within = climb(leaves, fan_out, block_levels)
    subroots = within[-1].join(trees, "tree").select(F.lit(0).cast("long").alias("tree"), F.col("tree").alias("pos"),
                                                     F.col("trees").alias("size"), "digest")
    across = climb(subroots, fan_out, block_levels)
    root = across[-1].select("tree", "pos", F.lit(None).cast("string").alias("subroot"), F.col("digest").alias("root"),
                             F.array().cast(STEPS).alias("way"))
    tops = descend(across, root, fan_out, block_levels).select(
        F.col("pos").alias("tree"), F.lit(0).cast("long").alias("pos"), F.col("digest").alias("subroot"), "root", "way")
    found = descend(within, tops, fan_out, block_levels)
    return found.select("row.doc_id", F.col("digest").alias("leaf"), "subroot", "root", F.col("way").alias("proof"),
                        *[F.col(f"row.`{name}`") for name in carry or {}])


ship_by_value(__name__)
