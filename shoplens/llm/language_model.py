"""Score documents with a Katz backoff model learned from the corpus itself.

The model is a bigram table over words with Good-Turing discounts. A word seen
after its history gets its discounted share; any other word gets its unigram
probability times the history's backoff weight, which makes the probabilities
after every history sum to exactly one. Unigrams are smoothed by a small
constant, with one more event for all unknown words.

The tables of words, bigrams and histories are partitioned by name. Chunks of
documents send each distinct word, bigram and history once to its part of the
table and get the count or weight back, so a word that fills a third of the
corpus costs its part no more than a rare one. Documents that are held out ask,
but do not count.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.functions.workers import ship_by_value
from shoplens.llm.name_exchange import (MAIL, Arrays, ChunkFolder, answer, answers_of, letters, mix, part_count,
                                        text_chunks, unpack)
from shoplens.llm.storage import materialize
from shoplens.session import new_run_dir

ADDED = 0.1  # to every unigram count
LARGEST_DISCOUNTED = 5  # counts above are taken as they are
START, END = b" ", b""  # no word is empty or blank
RESULT = ("doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, "
          "score double")


class Numbering(dict):
    """Words to 0, 1, 2, ... in order of appearance."""

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number


def tokenize(chunk: Arrays) -> Arrays:
    """A chunk's texts as numbers of its distinct words, which are sorted by name.

    Each document reads: start, its words with A-Z lower-cased, end.
    """
    numbers, tokens, sizes, begin = Numbering(), [], [], 0
    start, end = numbers[START], numbers[END]
    text = chunk["text"].tobytes()
    for after in chunk["ends"].tolist():
        words = text[begin:after].lower().split()
        tokens += [np.array([start]), np.fromiter(map(numbers.__getitem__, words), np.int64, len(words)),
                   np.array([end])]
        sizes.append(len(words) + 2)
        begin = after
    names = np.fromiter(map(xxhash.xxh64_intdigest, numbers), np.uint64, len(numbers))
    order = np.argsort(names)
    rank = np.empty(len(order), "<u4")
    rank[order] = np.arange(len(order))
    return {"ids": chunk["ids"], "has_id": chunk["has_id"], "held_out": chunk["marks"],
            "sizes": np.array(sizes, np.int64), "tokens": rank[np.concatenate(tokens)], "names": names[order],
            "start": rank[start:start + 1]}


def bigrams(chunk: Arrays) -> tuple[np.ndarray, ...]:
    """First and second word of the chunk's distinct bigrams in order of name, their names and training counts;
    then for every token but the starts its bigram and its document."""
    tokens, n = chunk["tokens"].astype(np.int64), len(chunk["names"])
    doc = np.repeat(np.arange(len(chunk["sizes"])), chunk["sizes"])
    follows = np.flatnonzero(tokens != chunk["start"])
    pairs, place = np.unique(tokens[follows - 1] * n + tokens[follows], return_inverse=True)
    first, second = pairs // n, pairs % n
    names = mix(chunk["names"][first], chunk["names"][second])
    order = np.argsort(names)
    rank = np.empty(len(order), np.int64)
    rank[order] = np.arange(len(order))
    place, doc = rank[place], doc[follows]
    times = np.bincount(place[~chunk["held_out"][doc]], minlength=len(names))
    return first[order], second[order], names[order], times, place, doc


def total_counts(asked: Arrays) -> Arrays:
    """The corpus count of each name. One of the chunks that know a name is its speaker, for sums over all names."""
    _, first, place = np.unique(asked["names"], return_index=True, return_inverse=True)
    speaker = np.zeros(len(place), bool)
    speaker[first] = True
    return {"count": np.bincount(place, asked["times"]).astype("<u8")[place] if len(place) else place,
            "speaker": speaker}


def discounts(of_counts: dict[int, int]) -> np.ndarray:
    """Good-Turing factors for counts 0..k+1, given how many bigrams have each count.

    Counts above k, the last entry, keep all. Where the numbers are too few or
    too uneven for a factor between 0 and 1, half a count is taken off instead.
    """
    k = LARGEST_DISCOUNTED
    n = [of_counts.get(r, 0) for r in range(k + 2)]
    common = (k + 1) * n[k + 1] / n[1] if n[1] else 1.0
    factors = np.ones(k + 2)
    for r in range(1, k + 1):
        good = (r + 1) * n[r + 1] / (r * n[r]) if n[r] else 0.0
        factor = (good - common) / (1 - common) if common < 1 else 0.0
        factors[r] = factor if 0 < factor < 1 else 1 - 0.5 / r
    return factors


def history_weights(asked: Arrays) -> Arrays:
    """Count and backoff weight of each history.

    One count is added to a history for what never followed it, so that some
    probability is always left to back off with.
    """
    if not len(asked["names"]):
        return {"total": np.empty(0), "backoff": np.empty(0)}
    _, place = np.unique(asked["names"], return_inverse=True)
    total, kept, lower = (np.bincount(place, asked[k]) for k in ("times", "kept", "lower"))
    return {"total": (total + 1)[place], "backoff": ((1 - kept / (total + 1)) / (1 - lower))[place]}


def _sums(replies: DataFrame, count: Callable[[np.ndarray], dict[int, int]]) -> dict[int, int]:
    """Add up numbers over the counts of all distinct names; ``count`` gives a few per letter."""
    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for body in batch.column(0).to_pylist():
                reply = unpack(body)
                found = count(reply["count"][reply["speaker"]].astype(np.int64))
                yield pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.int64()), pa.array(
                    found.values(), pa.int64())], names=["key", "n"])

    rows = replies.select("body").mapInArrow(summed, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))
    return {r.key: r.n for r in rows.collect()}


def score_documents(docs: DataFrame, held_out: Column, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score.

    The model learns from the documents where ``held_out`` is not true.
    ``score`` is the log10 probability of the text, its end included;
    ``base_score`` is that of the unigram model alone. ``n_known`` counts the
    tokens that occur in training texts, ``train_tokens`` all training tokens.
    Null texts count as empty: their only token is the end. Repeated rows are
    learned and scored as often as they occur. Without training documents every
    word is equally unknown.
    """
    uri, parts = new_run_dir(docs.sparkSession, "language-model"), part_count(docs, text)

    def ask_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, texts in text_chunks(batches):
            chunk = tokenize(texts)
            ChunkFolder(uri).save(f"{number}-tokens", **chunk)
            learned = chunk["tokens"][np.repeat(~chunk["held_out"], chunk["sizes"])]
            times = np.bincount(learned, minlength=len(chunk["names"]))
            times[chunk["start"]] = 0
            yield letters(number, parts, chunk["names"], times=times.astype("<u4"))

    def next_letters(answers: DataFrame, ask: Callable[[pa.Table], pa.Table]) -> DataFrame:
        return answers.repartition(parts, "chunk").groupBy("chunk").applyInArrow(ask, MAIL)

    rows = docs.select(F.col(doc_id).cast("long"), F.col(text).cast("binary"), held_out)
    words = materialize(answer(rows.mapInArrow(ask_words, MAIL), parts, total_counts), "word-counts")
    sizes = _sums(words, lambda n: {0: int(n.sum()), 1: int(np.count_nonzero(n))})
    n_train, n_events = sizes.get(0, 0), sizes.get(1, 0) + 1

    def unigram(counts: np.ndarray) -> np.ndarray:
        return (counts + ADDED) / (n_train + ADDED * n_events)

    def ask_bigrams(table: pa.Table) -> pa.Table:
        folder, (number, replies) = ChunkFolder(uri), answers_of(table)
        folder.save(f"{number}-words", count=replies["count"])
        _, _, names, times, _, _ = bigrams(folder.load(f"{number}-tokens"))
        return pa.Table.from_batches([letters(number, parts, names, times=times.astype("<u4"))])

    pairs = materialize(answer(next_letters(words, ask_bigrams), parts, total_counts), "bigram-counts")
    factors = discounts(_sums(pairs, lambda n: dict(enumerate(np.bincount(
        n[n <= LARGEST_DISCOUNTED + 1], minlength=LARGEST_DISCOUNTED + 2).tolist()))))

    def discounted(counts: np.ndarray) -> np.ndarray:
        return counts * factors[np.minimum(counts, LARGEST_DISCOUNTED + 1).astype(np.int64)]

    def ask_histories(table: pa.Table) -> pa.Table:
        folder, (number, replies) = ChunkFolder(uri), answers_of(table)
        folder.save(f"{number}-bigrams", count=replies["count"])
        chunk, lower = folder.load(f"{number}-tokens"), unigram(folder.load(f"{number}-words")["count"])
        first, second, *_ = bigrams(chunk)
        own = replies["speaker"] & (replies["count"] > 0)
        total = lambda values: np.bincount(first[own], values[own], len(chunk["names"]))
        return pa.Table.from_batches([letters(
            number, parts, chunk["names"], times=total(replies["count"]), kept=total(discounted(replies["count"])),
            lower=total(lower[second]))])

    def score(table: pa.Table) -> pa.Table:
        folder, (number, history) = ChunkFolder(uri), answers_of(table)
        chunk, words = folder.load(f"{number}-tokens"), folder.load(f"{number}-words")["count"]
        first, second, _, _, place, doc = bigrams(chunk)
        seen = folder.load(f"{number}-bigrams")["count"]
        chance = np.where(seen > 0, discounted(seen) / history["total"][first],
                          history["backoff"][first] * unigram(words)[second])
        n = len(chunk["sizes"])
        add = lambda values: np.bincount(doc, values[place], n)
        return pa.table([pa.array(chunk["ids"], mask=~chunk["has_id"]), pa.array(chunk["held_out"]),
                         pa.array(chunk["sizes"] - 1), pa.array(add(words[second] > 0).astype(np.int64)),
                         pa.array(np.full(n, n_train)), pa.array(add(np.log10(unigram(words))[second])),
                         pa.array(add(np.log10(chance)))], names=[c.split()[0] for c in RESULT.split(", ")])

    histories = answer(next_letters(pairs, ask_histories), parts, history_weights)
    return histories.groupBy("chunk").applyInArrow(score, RESULT)


ship_by_value(__name__)
