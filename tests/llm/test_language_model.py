"""The language model against a dictionary-based version, and its probabilities' sums."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from shoplens.llm import language_model


def brute_force(rows: list[tuple[int, str | None, bool]]):
    """Scores of all rows, and the model's probability of a word after a history."""
    docs = [(i, ["<s>", *(t or "").lower().split(), "</s>"], h) for i, t, h in rows]
    words = Counter(w for _, d, h in docs if not h for w in d[1:])
    pairs = Counter(p for _, d, h in docs if not h for p in zip(d, d[1:]))
    factors = language_model.discounts(Counter(min(c, 7) for c in pairs.values()))
    n, events, after = sum(words.values()), len(words) + 1, defaultdict(dict)
    for (a, b), c in pairs.items():
        after[a][b] = c
    low = lambda w: (words[w] + 0.1) / (n + 0.1 * events)

    def chance(a: str, b: str) -> float:
        seen = after.get(a, {})
        total = sum(seen.values()) + 1
        kept = {w: c * factors[min(c, 6)] / total for w, c in seen.items()}
        return kept[b] if b in kept else (1 - sum(kept.values())) / (1 - sum(map(low, seen))) * low(b)

    scores = {i: (h, len(d) - 1, sum(words[w] > 0 for w in d[1:]), n, sum(math.log10(low(w)) for w in d[1:]),
                  sum(math.log10(chance(a, b)) for a, b in zip(d, d[1:]))) for i, d, h in docs}
    return scores, chance, [*words, "an-unknown-word"], [*after, "an-unknown-word"]


def test_equals_brute_force_and_sums_to_one(spark):
    rng = random.Random(5)
    words = ["the", "The", "of", *(f"w{i}" for i in range(40))]
    rows = [(i, " ".join(rng.choice(words[:rng.randint(2, 43)]) for _ in range(rng.randint(0, 80))), i % 7 == 0)
            for i in range(120)] + [(200, None, False), (201, "", True), (202, "never seen \t before", True)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, h boolean").repartition(6)
    got = {r.doc_id: tuple(r)[1:] for r in language_model.score_documents(docs, F.col("h")).collect()}
    expected, chance, events, histories = brute_force(rows)
    assert got.keys() == expected.keys()
    for key, row in expected.items():
        assert got[key] == pytest.approx(row, rel=1e-9), key
    for history in histories:
        assert sum(chance(history, w) for w in events) == pytest.approx(1)


def test_no_training_documents_and_empty_table(spark):
    docs = spark.createDataFrame([(1, "a b"), (None, "a")], "doc_id long, text string")
    rows = language_model.score_documents(docs, F.lit(True)).collect()
    assert {(r.doc_id, r.n_tokens, r.n_known, r.train_tokens, r.score) for r in rows} == {(1, 3, 0, 0, 0), (None, 2, 0, 0, 0)}
    assert language_model.score_documents(docs.where("false"), F.lit(False)).count() == 0
