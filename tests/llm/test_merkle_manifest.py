"""The Merkle tree and its proofs against a plain recursive version."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from shoplens.llm import merkle_manifest

COLUMNS = ["doc_id", "text", "lang", "n"]


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def spelled(value) -> str:
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


def climb(nodes: list[str], fan_out: int) -> tuple[str, list[list[str]]]:
    """Root of a list of nodes, and each node's siblings from the bottom up."""
    siblings, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for own, place in zip(siblings, at):
            start = place // fan_out * fan_out
            own += [d for i, d in enumerate(nodes[start:start + fan_out], start) if i != place]
        nodes = [digest("".join(nodes[i:i + fan_out])) for i in range(0, len(nodes), fan_out)]
        at = [place // fan_out for place in at]
    return nodes[0], siblings


@pytest.mark.parametrize("fan_out,block_levels", [(2, 2), (3, 1), (2, 13)])
def test_equals_recursive_tree(spark, fan_out, block_levels):
    sizes = {None: 1, "": 2, "de": 37, "en": 16, "fr": 5, "é": 17, "ab": 4}
    rows = [(key * 100 + i, f"text {i} é" if i % 5 else None, lang, None if i % 7 == 0 else i, "clash", 1)
            for key, (lang, n) in enumerate(sizes.items()) for i in range(n)]
    rows += [rows[9], rows[9], (None, "x" * 300_000, "de", 1, "clash", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, n int, root string, pos int").repartition(5)
    altered = merkle_manifest.row_digest([F.col("doc_id"), F.lit("other"), F.col("lang"), F.col("n")])
    got = merkle_manifest.build_manifest(docs, COLUMNS, carry={"altered": altered}, fan_out=fan_out,
                                         block_levels=block_levels).select(
        "*", merkle_manifest.fold(F.col("leaf"), F.col("proof")).alias("folded"),
        merkle_manifest.fold(F.col("altered"), F.col("proof")).alias("wrong")).collect()
    groups = defaultdict(list)
    for row in rows:
        groups[row[2]].append((row[0], digest("".join(map(spelled, row[:4])))))
    order = sorted(groups, key=lambda lang: (lang is not None, (lang or "").encode()))
    trees = []
    for lang in order:
        groups[lang].sort(key=lambda leaf: (leaf[0] is not None, leaf[0] or 0, leaf[1]))
        trees.append(climb([leaf for _, leaf in groups[lang]], fan_out))
    root, above = climb([subroot for subroot, _ in trees], fan_out)
    expected = [(key, leaf, subroot, root, tuple(own + up)) for lang, (subroot, ways), up in zip(order, trees, above)
                for (key, leaf), own in zip(groups[lang], ways)]
    assert all(r.folded == r.root != r.wrong for r in got)
    found = [(r.doc_id, r.leaf, r.subroot, r.root, tuple(
        side[i:i + 64] for step in r.proof for side in step for i in range(0, len(side), 64))) for r in got]
    by_text = lambda row: tuple(map(str, row))
    assert sorted(found, key=by_text) == sorted(expected, key=by_text)


def test_empty_table_and_single_row(spark):
    docs = spark.createDataFrame([(None, None, None, None)], "doc_id long, text string, lang string, n int")
    row, = merkle_manifest.build_manifest(docs, COLUMNS).collect()
    assert row.leaf == row.subroot == row.root == digest("----") and row.proof == []
    assert merkle_manifest.build_manifest(docs.where("false"), COLUMNS).count() == 0
