"""Repeated passages against a brute-force version."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import pytest

from shoplens.llm import name_exchange, repeated_passages


def brute_force(texts: list[bytes], length: int) -> list[tuple[int, int, int, str]]:
    seen = Counter(t[i:i + length] for t in texts for i in range(len(t) - length + 1))
    rows = []
    for t in texts:
        gone = [False] * len(t)
        for i in range(len(t) - length + 1):
            if seen[t[i:i + length]] > 1:
                gone[i:i + length] = [True] * length
        kept = bytes(b for b, g in zip(t, gone) if not g)
        spans = sum(g and not p for g, p in zip(gone, [False] + gone))
        rows.append((len(t), sum(gone), spans, hashlib.sha256(kept).hexdigest()))
    return rows


def made_up_texts(seed: int) -> list[str | None]:
    """Random words with shared passages, copies, periodic runs and odd rows, made up for the test."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 7)))
    passages = [" ".join(word() for _ in range(n)) for n in (9, 12, 15, 40, 90)]
    texts = []
    for _ in range(60):
        parts = [" ".join(word() for _ in range(rng.randint(0, 60)))]
        for _ in range(rng.randint(0, 3)):
            p = rng.choice(passages)
            cut = rng.randint(0, len(p) // 2)
            parts += [p[cut:], " ".join(word() for _ in range(rng.randint(0, 20)))]
        texts.append("".join(parts))
    return texts + [None, "", "short", "a" * 150, "ab" * 120, "xyz" * 30 + "q" + "xyz" * 30, texts[0], texts[0]]


@pytest.mark.parametrize("length,seed", [(40, 1), (64, 2), (57, 3), (200, 4)])
def test_equals_brute_force(spark, length, seed):
    texts = made_up_texts(seed)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)
    got = repeated_passages.remove_repeats(docs, length=length).orderBy("doc_id").collect()
    assert [tuple(r)[1:5] for r in got] == brute_force([(t or "").encode() for t in texts], length)
    assert all(hashlib.sha256(r.kept_text).hexdigest() == r.kept_sha256 for r in got)


def test_more_text_is_dealt_over_more_parts(spark, monkeypatch):
    texts = made_up_texts(5)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    least = int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert name_exchange.part_count(docs, "text") == name_exchange.part_count(docs.where("false"), "text") == least
    monkeypatch.setattr(name_exchange, "PART_BYTES", 500)
    size = sum(len((t or "").encode()) for t in texts)
    assert name_exchange.part_count(docs, "text") == -(-size // 500) > least
    got = repeated_passages.remove_repeats(docs, length=40).orderBy("doc_id").collect()
    assert [tuple(r)[1:5] for r in got] == brute_force([(t or "").encode() for t in texts], 40)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, name string")
    assert repeated_passages.remove_repeats(docs).count() == 0
