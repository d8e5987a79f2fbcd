"""Ranked search against scores computed one document at a time."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

from shoplens.llm import ranked_search

TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def terms(text: str | None) -> list[str]:
    return re.findall(TERM, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(docs: list[tuple], items: list[tuple], k: int) -> list[tuple]:
    counts = [(key, Counter(terms(text))) for key, text, *_ in docs]
    n_docs, n_terms = sum(bool(c) for _, c in counts), sum(c.total() for _, c in counts)
    df, rows = Counter(t for _, c in counts for t in c), []
    for item, text, *_ in items:
        found = []
        for key, held in counts:
            m = 25 + 75 * held.total() * n_docs // max(n_terms, 1)
            score = sum(times * math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1)))
                        * (1_000_000_000 * held[t] // (1000 * held[t] + 8 * m)) for t, times in Counter(terms(text)).items())
            if score > 0:
                found.append((-score, key is not None, key or 0, key))
        rows += [(item, rank, key, -score) for rank, (score, _, _, key) in enumerate(sorted(found)[:k], 1)]
    return sorted(rows, key=str)


def test_equals_brute_force(spark, monkeypatch):
    rng = random.Random(12)
    words = ["the", "The", "of", "é", "Éa", "x1", "don't", "a-b", "日本", "\u0085", *(f"w{i}" for i in range(150))]
    text = lambda most: rng.choice([" ", ", ", "\x1c"]).join(words[int(len(words) * rng.random() ** 3)]
                                                            for _ in range(rng.randint(0, most)))
    docs = [(i, text(60), "n") for i in range(500)]
    docs += [(1000 + i, docs[7][1], "n") for i in range(40)] + [(None, docs[7][1], "n"), (3, docs[3][1], "n"),
                                                               (2000, None, "n"), (2001, "", "n"), (2002, "?!", "n"),
                                                               (2003, "w5 " * 100_000, "n")]
    items = [(i, text(12), "n") for i in range(30)] + [(50, docs[7][1], "n"), (51, None, "n"), (52, "unknown", "n"),
                                                       (None, "w9 w9 w30", "n"), (4, "w5", "n")]
    monkeypatch.setattr(ranked_search, "BUNDLE", 10)
    a = spark.createDataFrame(docs, "doc_id long, text string, term string").repartition(6)
    b = spark.createDataFrame(items, "item_id long, text string, term string").repartition(3)
    assert sorted((tuple(r) for r in ranked_search.search(a, b, k=10).collect()), key=str) == brute_force(docs, items, 10)
    assert ranked_search.search(a.where("false"), b).count() == ranked_search.search(a, b.where("false")).count() == 0
