"""Secrets against plain regular expressions. Every credential here is made up for the test."""

from __future__ import annotations

import random
import re

import pytest

from shoplens.llm import secret_scan
from shoplens.llm.secret_scan import RULES


def made_up_texts() -> list[str | None]:
    rng = random.Random(11)
    pieces = ["the token of", "password=", 'API_KEY: "', "apikey =", "secret", "x:", "é", "🙂", "AKIA", "AKIAABCDEFGH1234",
              "AKIA" + "Q7" * 10, "deadbeef" * 5, "0123abcd", "abcdefgh1234", "a.b/c+d=", "short", "İK", "\n", "'",
              "password=token: abcdefgh", "ghp_" + "a1" * 20, "postgres://user:pass-word1@db.example/x",
              "-----BEGIN RSA PRIVATE KEY-----", "eyJabcdef.eyJghijkl.mnopqr", "xoxb-1234567890-ab"]
    return [rng.choice(["", " "]).join(rng.choice(pieces) for _ in range(rng.randint(1, 25))) for _ in range(400)] + [
        None, "", " ", "password=" + "x" * 200_000, "token=abcdefgh " * 3000]


def brute_force(text: str) -> list[tuple[int, int, int, str]]:
    return sorted((m.start(), place, m.end(), rule.kind) for place, rule in enumerate(RULES)
                  for m in re.finditer(rule.pattern, text, re.ASCII) if len(m[rule.value]) >= rule.shortest)


def test_equals_brute_force(spark):
    texts = made_up_texts()
    rows = [(None if i == 3 else i // 2, t, "x", "y") for i, t in enumerate(texts)]  # ids repeat
    docs = spark.createDataFrame(rows, "doc_id long, text string, kinds string, found string").repartition(5)
    got = secret_scan.find_secrets(docs).collect()
    expected = [(key, brute_force(text or "")) for key, text, *_ in rows]
    order = lambda row: (row[0] is None, row[0] or 0, row[1])
    assert sorted(((r.doc_id, [tuple(s) for s in r.found]) for r in got), key=order) == sorted(expected, key=order)
    assert {kind for _, found in expected for *_, kind in found} == {rule.kind for rule in RULES} - {"google"}
    assert secret_scan.find_secrets(docs.where("false")).count() == 0


@pytest.mark.parametrize("pattern,query", [
    ("AKIA[A-Z]+", [[["aki", "kia"]]]),
    ("(?:abc|abd)e?f", [[["abc", "bce", "cef"], ["abc", "bcf"], ["abd", "bde", "def"], ["abd", "bdf"]]]),
    ("ab[0-9]+xyz", [[["xyz"]]]),
    ("(pass|password)=", [[["ass", "ord", "pas", "rd=", "ssw", "swo", "wor"], ["ass", "pas", "ss="]]]),
    ("[0-9a-f]{32,}", []), ("(abc)*", []), ("a b c", []), ("key|x", []),
])
def test_trigram_queries(pattern, query):
    assert secret_scan.trigram_query(pattern) == query


def test_only_documents_that_satisfy_a_query_are_candidates(spark):
    docs = spark.createDataFrame([(1, "my ToKeN is"), (2, "tok oke"), (3, "AKIA"), (4, None)], "doc_id long, text string")
    found = secret_scan.candidates(secret_scan.trigram_index(docs)).collect()
    assert {(r.doc_id, *r.kinds) for r in found} == {(1, "assign"), (3, "access")}
