"""Word-by-word encoding, section counts, the token store and packing against whole-text encoding."""

from __future__ import annotations

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from shoplens.llm import packing, token_counts, token_store
from shoplens.llm.worker_text import WordEncoder

FILES = ["word_bpe_49k.json", "byte_bpe_50k.json"]


def path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def odd_texts() -> list[str | None]:
    """Texts made up for the test from pieces that split badly."""
    rng = random.Random(3)
    pieces = ["the", "The", "don't", "it's,", "end.", "A.B.", "...", "x,", ",x", "é", "é", "ΟΔΟΣ", "straße", "12", "3.4",
              "日本語", "🙂", "a\tb", "c d", "​", "\x1c", "'s", "I'LL!", "\r", "ǅ", "ß?", "²."]
    gaps = [" ", " ", " ", " ", "\n", "  ", "\n\n", " \n", "\t", ""]
    texts = ["".join(rng.choice(pieces) + rng.choice(gaps[:rng.choice([4, 5, 10])]) for _ in range(rng.randint(1, 30)))
             for _ in range(800)]
    special = ["a <|endoftext|> b", "<|ENDOFTEXT|>", "x <|StartOfText|>.", "<|startoftext|>", "<|endoftext|"]
    return [*texts, *(t.strip() for t in texts), *special, *(f"{t} {s}" for t in texts[:20] for s in special), None, "", " ", "\n", "a", "word " * 20_000]


def plain_ids(name: str, texts: list[str | None], end: list[int]) -> list[bytes]:
    """Ids of whole texts by the tokenizer as it comes."""
    tokenizer = Tokenizer.from_file(path(name))
    return [np.array(tokenizer.encode(t or "", add_special_tokens=False).ids + end, "<u4").tobytes() for t in texts]


@pytest.mark.parametrize("name", FILES)
@pytest.mark.parametrize("end", [None, 2])
def test_words_in_a_row_equal_whole_text(name, end):
    texts = odd_texts()
    encoder = WordEncoder(path(name))
    for _ in range(2):  # the second time from memory
        ids, ends = encoder.encode(pa.array(["skipped", *texts]).slice(1), end)
        parts = np.split(ids.astype("<u4"), ends[:-1])
        for text, got, expected in zip(texts, parts, plain_ids(name, texts, [] if end is None else [end]), strict=True):
            assert got.tobytes() == expected, repr(text)


def table(spark, texts):
    rows = [(i, t, "en") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows + rows[:2], "doc_id long, text string, start string").repartition(4)


def test_token_store_round_trip(spark):
    texts = odd_texts()[-150:] + [None]
    manifest = token_store.write_store(table(spark, texts), path(FILES[1]), end_id=2)
    got = sorted(tuple(r) for r in token_store.read_store(manifest).collect())
    ids = plain_ids(FILES[1], texts, [2])
    expected, start = [], 0
    for key in sorted([*range(len(texts)), 0, 1]):
        expected.append((key, start, len(ids[key]) // 4, zlib.crc32(ids[key])))
        start += len(ids[key]) // 4
    assert got == expected
    assert token_store.read_store(token_store.write_store(
        table(spark, texts).where("false"), path(FILES[1]), end_id=2)).count() == 0


@pytest.mark.parametrize("block_ids", [1, 50, 1 << 22])
def test_documents_are_found_by_key(spark, monkeypatch, block_ids):
    monkeypatch.setattr(token_store, "BLOCK_IDS", block_ids)
    texts = odd_texts()[-150:] + [None]
    manifest = token_store.write_store(table(spark, texts), path(FILES[1]), end_id=2)
    ids = plain_ids(FILES[1], texts, [2])
    keys = [0, 1, 2, 3, 77, len(texts) - 1]
    asked = spark.createDataFrame([(k,) for k in [*keys, 2, 2, None, -5, len(texts), 10**12]], "k long")
    got = sorted((r.doc_id, np.array(r.ids, "<u4").tobytes()) for r in token_store.look_up(manifest, asked).collect())
    assert got == sorted((k, ids[k]) for k in [0, 1, *keys])


def test_key_index_is_minimal_and_rejects_unknown_keys():
    keys = np.unique(np.random.default_rng(1).integers(-2**62, 2**62, 50_000))
    index = token_store.KeyIndex.build(keys[::2], np.arange(len(keys[::2])))
    assert np.array_equal(np.sort(index._numbers(keys[::2])), np.arange(len(keys[::2])))
    assert np.array_equal(index.find(keys[::2]), np.arange(len(keys[::2])))
    assert (index.find(keys[1::2]) == -1).all()


def test_section_counts_add_up_to_the_whole(spark):
    texts = odd_texts()[-300:] + [None]
    rows = token_counts.count_tokens(table(spark, texts), path(FILES[1])).collect()
    totals = defaultdict(int)
    for r in rows:
        totals[r.doc_id] += r.n_tokens
    tokenizer = Tokenizer.from_file(path(FILES[1]))
    for key, text in enumerate(texts):
        encoded = tokenizer.encode(text or "", add_special_tokens=False)
        assert totals[key] == len(encoded.ids) * (2 if key < 2 else 1)
        title = ((text or "").find("\n") + 1) or len(text or "")
        inside = sum(a < title for a, _ in encoded.offsets)
        # Several tokens of one character share its offsets, so compare only where each has its own.
        if (text or "").isascii():
            assert {r.n_tokens for r in rows if (r.doc_id, r.section) == (key, "title")} == {inside}


def test_sections_of_an_empty_table(spark):
    assert token_counts.count_tokens(table(spark, ["a"]).where("false"), path(FILES[1])).count() == 0


def test_packing_covers_every_token_once(spark):
    texts = odd_texts()
    rows = packing.pack(table(spark, texts), path(FILES[0]), size=64).collect()
    ids = plain_ids(FILES[0], texts, [2])
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append(r)
        assert r.ids_crc32 == zlib.crc32(ids[r.doc_id][4 * r.start:4 * (r.start + r.length)])
        assert r.doc_tokens == len(ids[r.doc_id]) // 4
    for key, whole in enumerate(ids):
        spans = sorted((r.start, r.length) for r in pieces[key])[::2 if key < 2 else 1]
        assert [a for a, _ in spans] == [0, *np.cumsum([n for _, n in spans])[:-1]]
        assert sum(n for _, n in spans) == len(whole) // 4
    for members in sequences.values():
        end = 0
        for r in sorted(members, key=lambda r: r.offset):
            assert r.offset == end
            end += r.length
        assert end <= 64
    assert sum(map(len, ids)) / 4 / 64 / len(sequences) > 0.98
    assert packing.pack(table(spark, texts).where("false"), path(FILES[0])).count() == 0


def test_tightest_window_is_taken():
    lengths = np.array([7, 6, 4, 3, 2, 2])
    windows, offsets = packing.best_fit_decreasing(lengths, 10)
    assert windows.tolist() == [0, 1, 1, 0, 2, 2] and offsets.tolist() == [0, 0, 6, 7, 0, 2]
