"""De-duplication, mixing, quality rules and the classifier on small tables made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from shoplens.llm import exact_dedup, mixing, near_duplicates, quality_classifier, quality_rules

SCHEMA = "doc_id long, text string, lang string, source string, row string"


def texts(seed: int, n: int = 150) -> list[str | None]:
    rng = random.Random(seed)
    words = ["the", "of", "and", *("".join(rng.choice("aeioubdstr") for _ in range(rng.randint(2, 8)))
                                   for _ in range(200))]
    found = [" ".join(rng.choice(words) for _ in range(rng.randint(1, 200))) for _ in range(n)]
    near = [re.sub(r"\w+", lambda m: "edit" if rng.random() < 0.01 else m[0], t) for t in found[:60]]
    return [*found, *near, *found[:40], *found[:20], "A\tb", "a b", None, None, "", " \n", "x" * 300_000]


def table(spark, rows: list[str | None]):
    return spark.createDataFrame([(i, t, [None, "en", "de"][i % 3], f"s{i % 4}", "r") for i, t in enumerate(rows)],
                                 SCHEMA).repartition(5)


@pytest.mark.parametrize("digest", [exact_dedup.sha256_hex, lambda t: F.length(t)])
def test_exact_copies_also_with_colliding_digests(spark, digest):
    rows, groups = texts(1), defaultdict(list)
    for i, t in enumerate(rows):
        groups[t or ""].append(i)
    got = exact_dedup.mark_copies(table(spark, rows), digest=digest).collect()
    assert sorted((r.doc_id, r.keep_id, r.group_size, r.kept) for r in got) == sorted(
        (i, max(g), len(g), i == max(g)) for g in groups.values() for i in g)
    docs = table(spark, rows)
    kept = exact_dedup.drop_copies(docs.union(docs))
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(max(g) for g in groups.values())
    assert exact_dedup.mark_copies(docs.where("false")).count() == exact_dedup.drop_copies(docs.where("false")).count() == 0


def brute_fingerprint(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    grams = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicate_groups_equal_all_pairs(spark):
    rows = texts(2)
    prints = [brute_fingerprint(t) for t in rows]
    least = list(range(len(rows)))
    for _ in rows:  # until nothing changes
        new = [min(least[j] for j in range(len(rows)) if (prints[i] ^ prints[j]).bit_count() <= 2)
               for i in range(len(rows))]
        if new == least:
            break
        least = new
    got = {r.doc_id: r for r in near_duplicates.near_duplicate_groups(table(spark, rows)).collect()}
    assert [got[i].fp % 2**64 for i in range(len(rows))] == prints
    assert [got[i].component_id for i in range(len(rows))] == least
    assert near_duplicates.keep_one_per_group(table(spark, rows)).count() == len(set(least))
    assert near_duplicates.near_duplicate_groups(table(spark, rows).where("false")).count() == 0


def test_tree_and_shards_lose_no_link():
    rng = np.random.default_rng(4)
    base = rng.integers(0, 2**63, 6000, dtype=np.uint64)
    flip = np.uint64(1) << rng.integers(0, 64, (2, 3000)).astype(np.uint64)
    points = np.unique(np.concatenate([base, base[:3000] ^ flip[0] ^ flip[1]]))

    def groups(links):
        a, b = (np.concatenate(x) for x in zip(*links))
        return near_duplicates._groups(len(points), a, b)

    pairs = [np.nonzero(np.bitwise_count(points[i:i + 500, None] ^ points) <= 2) for i in range(0, len(points), 500)]
    expected = groups([(a + 500 * k, b) for k, (a, b) in enumerate(pairs)])
    shards = near_duplicates.shards_of(points, near_duplicates.grow_tree(points[::7], 3), 2)
    found = groups([tuple(at[x] for x in near_duplicates.links_within(points[at], 2)) for _, at in shards])
    assert np.array_equal(found, expected)


def test_budget_shortage_goes_to_siblings_first(spark):
    leaves = spark.createDataFrame([("a", "x", 10), ("a", "y", 1000), ("b", "z", 1000)], "d string, s string, tokens long")
    got = {r.s: r.budget for r in mixing.leaf_budgets(leaves, ["d", "s"], [{}, {}], 0.5, 1).collect()}
    assert got == {"x": 10, "y": 492, "z": 502}  # half of 1005 each; what x lacks goes to y, rounded down


def test_mix_repeats_whole_epochs_then_a_part(spark):
    docs = table(spark, texts(3))
    levels = {"lang": F.col("lang"), "source": F.col("source")}
    rows = mixing.mix(docs, levels, [{"de": 9.0}, {}], mixing.word_count(), 1.0, 3).collect()
    copies = Counter(r.doc.doc_id for r in rows)
    assert max(copies.values()) == 3 and {r.epoch for r in rows} == {1, 2, 3}
    total = sum(len((t or "").split()) for t in texts(3))
    assert total - 12 <= sum(r.tokens for r in rows) <= total + 12 * 200
    assert mixing.mix(docs.where("false"), levels, [{}, {}], mixing.word_count()).count() == 0


def test_quality_measurements_equal_brute_force(spark):
    rows = texts(5) + ["one two three four five six seven eight nine " * 5, "a line\na line\n\n\na line #*", "w " * 8, "w " * 9]
    docs = table(spark, rows)
    got = quality_rules.judge(docs, quality_rules.language_references(docs)).select("doc.doc_id", "quality.*").collect()
    for r in got:
        text = rows[r.doc_id] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        seen = Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
        covered = {j for i in range(len(words) - 7) if seen[tuple(words[i:i + 8])] > 1 for j in range(i, i + 8)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        failed = len(words) < 20 or 100 * len(covered) > 30 * len(words)
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len(covered), failed)
        assert not (r.kept and failed)
    assert quality_rules.keep_good(docs).columns == docs.columns
    assert quality_rules.keep_good(docs.where("false")).count() == 0


def prose(rng: random.Random, common: list[str], n: int) -> str:
    """A made-up text: half of its words are common ones, the others hardly ever repeat."""
    return " ".join(rng.choice(common) if rng.random() < 0.5 else "".join(rng.choices("aeioubdstr", k=7))
                    for _ in range(n))


def test_short_texts_are_judged_by_their_make_up(spark):
    # All texts are made up for the test; the junk has no common words or no letters.
    rng, common = random.Random(8), ["the", "of", "and", "to", "in", "is", "it", "for", "on", "as"]
    clean = [prose(rng, common, n) for n in [400] * 40 + list(range(20, 100))]
    junk = [prose(rng, ["".join(rng.choices("aeioubdstr", k=3)) for _ in range(500)], n) for n in (25, 40, 60, 99)]
    digits = [" ".join(str(rng.randint(100, 999)) for _ in range(n)) for n in (20, 45)]
    docs = spark.createDataFrame([(i, t, "en") for i, t in enumerate(clean + junk + digits)],
                                 "doc_id long, text string, lang string")
    assert sorted(r.doc_id for r in quality_rules.keep_good(docs).collect()) == list(range(len(clean)))


def test_rare_languages_are_judged_too(spark):
    # All texts are made up for the test: a frequent language, and one with 13 of 15,013 documents.
    rng = random.Random(9)
    frequent = spark.range(15_000).select("id", F.lit(prose(rng, ["the", "of", "and", "to"], 30)).alias("text"),
                                          F.lit("en").alias("lang"))
    clean = [prose(rng, ["ja", "on", "ei", "se", "oli", "kun"], 300) for _ in range(10)]
    junk = [prose(rng, ["".join(rng.choices("aeioubdstr", k=3)) for _ in range(500)], 110),
            " ".join(str(rng.randint(100, 999)) for _ in range(60)), "#$% &*| " * 2 + "<> ".join(map(str, range(40)))]
    rare = spark.createDataFrame([(i, t, "fi") for i, t in enumerate(clean + junk)], "id long, text string, lang string")
    kept = quality_rules.keep_good(frequent.union(rare)).groupBy("lang").agg(F.sort_array(F.collect_set("id")), F.count("*"))
    found = {r[0]: r for r in kept.collect()}
    assert found["en"][2] == 15_000 and found["fi"][1] == list(range(len(clean)))


def test_classifier_on_held_out_texts(spark):
    rng = random.Random(6)
    good = [t for t in texts(7, 400) if t and len(t) < 10_000]
    rows = [t if i % 3 else " ".join(w.upper() + rng.choice(["!!", "***"]) for w in t.split()) for i, t in enumerate(good)]
    docs = table(spark, rows + [None, ""])
    labels = docs.select("doc_id", (F.col("doc_id") % 3 != 0).cast("int").alias("quality")).where("doc_id % 5 > 0")
    scores = {r.doc_id: r.score for r in quality_classifier.score(docs, quality_classifier.train(docs, labels)).collect()}
    held_out = [i for i in range(0, len(rows), 5)]
    assert np.mean([(scores[i] >= 0.5) == (i % 3 != 0) for i in held_out]) > 0.95
    assert len(scores) == len(rows) + 2 and all(0 <= s <= 1 for s in scores.values())
    blank = quality_classifier.train(docs, labels.where("false"))
    assert {r.score for r in quality_classifier.score(docs, blank).collect()} == {0.5}
    assert quality_classifier.score(docs.where("false"), blank).count() == 0
