"""Near-duplicate documents by SimHash fingerprints and vantage-point trees.

A document's 64-bit fingerprint holds, per bit, the majority over its word
shingles, so similar texts get fingerprints that differ in few bits. Pairs
within ``max_bits`` are found exactly. Distinct fingerprints are divided by
their Hamming distance from vantage points: those within the median distance
go inside, the others outside. By the triangle inequality a pair can only be
split between the two if its inner end lies within ``max_bits`` of the border,
so those border points are copied outside and no pair is lost. The top of the
tree comes from a bounded sample and deals fingerprints to shards; each shard
goes on dividing the same way until blocks are small enough to compare whole.

Documents with equal fingerprints count as one point, and a shard returns the
links that hold its groups together, not all their pairs, so large groups of
copies cost no more than small ones.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.workers import ship_by_value
from shoplens.llm.components import component_roots
from shoplens.llm.storage import materialize

SEED = 42
SHARD_POINTS = 50_000
SAMPLE_POINTS = 20_000
BLOCK = 512
Tree = list[tuple[int, int] | None]  # vantage point and border distance per node of a binary heap


def fingerprint(text: bytes | None, shingle: int) -> int:
    """SimHash of a UTF-8 text: A-Z lower-cased, words split at ASCII white space; 0 without words."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    grams = map(b" ".join, zip(*[words[i:] for i in range(min(shingle, len(words)))]))
    counts, n = np.zeros(64, np.int64), 0
    while part := [xxhash.xxh64_intdigest(g, SEED) for g in itertools.islice(grams, 1 << 15)]:
        bits = np.unpackbits(np.array(part, dtype="<u8").view(np.uint8), bitorder="little").reshape(-1, 64)
        counts += bits.sum(axis=0, dtype=np.int64)
        n += len(part)
    return int(np.packbits(2 * counts > n, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, fp) per row, ``fp`` being the fingerprint as a signed long."""
    def mapped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = [fingerprint(t, shingle) for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.array(points, dtype=np.uint64).view(np.int64))], names=["doc_id", "fp"])

    return docs.select(F.col(doc_id).cast("long"), F.col(text).cast("binary")).mapInArrow(
        mapped, "doc_id long, fp long")


def _split(points: np.ndarray, vantage: int, border: int, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions inside the border, and outside it with the inner points that may have partners there."""
    far = np.bitwise_count(points ^ np.uint64(vantage))
    return np.flatnonzero(far <= border), np.flatnonzero(far.astype(np.int16) > border - max_bits)


def grow_tree(sample: np.ndarray, depth: int) -> Tree:
    """Vantage points for ``depth`` levels, each the first point of its part of the sample."""
    tree: Tree = [None] * (2 ** depth - 1)

    def grow(node: int, points: np.ndarray) -> None:
        if node < len(tree) and len(points) > 1:
            far = np.bitwise_count(points ^ points[0])
            border = int(np.median(far))
            tree[node] = (int(points[0]), border)
            grow(2 * node + 1, points[far <= border])
            grow(2 * node + 2, points[far > border])

    grow(0, sample)
    return tree


def shards_of(points: np.ndarray, tree: Tree, max_bits: int) -> Iterator[tuple[int, np.ndarray]]:
    """(shard, positions of its points); points near a border come in several shards."""
    waiting = [(0, np.arange(len(points)))]
    while waiting:
        node, at = waiting.pop()
        if node >= len(tree) or tree[node] is None:
            yield node, at
        else:
            inside, outside = _split(points[at], *tree[node], max_bits)
            waiting += [(2 * node + 1, at[inside]), (2 * node + 2, at[outside])]


def _groups(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Least member of each point's group, given links a-b."""
    least = np.arange(n)
    while True:
        new = least.copy()
        np.minimum.at(new, a, least[b])
        np.minimum.at(new, b, least[a])
        new = new[new]
        if np.array_equal(new, least):
            return least
        least = new


def links_within(points: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links (positions) that connect exactly the points which chains of close pairs connect."""
    found: list[tuple[np.ndarray, np.ndarray]] = []
    rng = np.random.default_rng(SEED)

    def compare(left: np.ndarray, right: np.ndarray) -> None:
        close = np.bitwise_count(points[left][:, None] ^ points[right][None, :]) <= max_bits
        i, j = np.nonzero(close)
        if len(both := np.unique(np.concatenate([left[i], right[j]]))):
            least = _groups(len(both), np.searchsorted(both, left[i]), np.searchsorted(both, right[j]))
            moved = least != np.arange(len(both))
            found.append((both[moved], both[least[moved]]))

    waiting = [np.arange(len(points))]
    while waiting:
        at = waiting.pop()
        if len(at) > BLOCK:
            halves = []
            for vantage in rng.choice(at, 4):
                far = np.bitwise_count(points[at] ^ points[vantage])
                halves.append(_split(points[at], int(points[vantage]), int(np.median(far)), max_bits))
            inside, outside = min(halves, key=lambda h: max(len(h[0]), len(h[1])))
            if max(len(inside), len(outside)) < 0.95 * len(at):
                waiting += [at[inside], at[outside]]
                continue
        blocks = [at[k:k + BLOCK] for k in range(0, len(at), BLOCK)]  # one, unless nothing divides these points
        for k, left in enumerate(blocks):
            for right in blocks[k:]:
                compare(left, right)
    if not found:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    a, b = (np.concatenate(side) for side in zip(*found))
    least = _groups(len(points), a, b)
    moved = np.flatnonzero(least != np.arange(len(points)))
    return moved, least[moved]


def near_duplicate_groups(docs: DataFrame, shingle: int = 3, max_bits: int = 2, doc_id: str = "doc_id",
                          text: str = "text") -> DataFrame:
    """One row per input row: doc_id, fp (signed long), component_id.

    Documents are linked if their fingerprints differ in at most ``max_bits``
    bits; ``component_id`` is the least ``doc_id`` that links lead to, the
    document's own included. Texts with fewer words than a shingle are one
    shingle; null, empty and blank texts have fingerprint 0 and are linked like
    any other. Repeated rows share their component. An empty table gives no rows.
    """
    marks = materialize(fingerprints(docs, shingle, doc_id, text), "fingerprints")
    points = materialize(marks.groupBy("fp").agg(F.min("doc_id").alias("node")).where("node IS NOT NULL"),
                         "fingerprint-points")
    count = points.count()
    depth = max(0, -(-count // SHARD_POINTS) - 1).bit_length()
    # A sample of fixed size shapes the tree; it has no say in which pairs are found.
    sample = points.select("fp").orderBy(F.xxhash64("fp")).limit(SAMPLE_POINTS).toPandas()["fp"]
    tree = grow_tree(sample.to_numpy(np.int64).view(np.uint64), depth)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard, at in shards_of(batch.column(0).to_numpy().view(np.uint64), tree, max_bits):
                if len(at):
                    part = batch.take(pa.array(at))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(at), shard)), part.column(0), part.column(1)],
                        names=["shard", "fp", "node"])

    def link(table: pa.Table) -> pa.Table:
        nodes = table.column("node").to_numpy()
        a, b = links_within(table.column("fp").to_numpy().view(np.uint64), max_bits)
        return pa.table({"a": nodes[a], "b": nodes[b]})

    links = (points.select("fp", "node").mapInArrow(deal, "shard long, fp long, node long")
             .groupBy("shard").applyInArrow(link, "a long, b long"))
    roots = component_roots(links)
    # Only fingerprints whose component starts elsewhere need a second lookup.
    named = materialize(points.join(roots, "node", "left").select("fp", F.coalesce("root", "node").alias(
        "component_id")), "fingerprint-components")
    return marks.join(named, "fp", "left").select("doc_id", "fp", "component_id")


def keep_one_per_group(docs: DataFrame, shingle: int = 3, max_bits: int = 2, doc_id: str = "doc_id",
                       text: str = "text") -> DataFrame:
    """The rows of ``docs`` without those that have a near duplicate of smaller ``doc_id`` in their group."""
    groups = near_duplicate_groups(docs, shingle, max_bits, doc_id, text)
    dropped = materialize(groups.where("component_id <> doc_id").select(F.col("doc_id").alias("__dropped")).distinct(),
                          "near-duplicates")
    return docs.join(dropped, F.col(doc_id) == F.col("__dropped"), "left_anti")


ship_by_value(__name__)
