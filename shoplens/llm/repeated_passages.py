"""Remove passages that occur more than once anywhere in the corpus.

A byte goes if a string of ``length`` bytes that covers it also starts at
another position, in the same document or another one. Strings are compared by
prefix doubling: the name of a string follows from the names of its two halves,
so names of 8, 16, 32, ... bytes lead to names of the full length in a few
passes over the text, and equal strings get equal names everywhere.

Not every position has to be compared with all others. Each window of ``length``
bytes is represented by the least name among the shorter strings in it, which
equal windows share. Neighbouring windows with the same representative form a
stretch. In the first round stretches are compared: those whose representative
is unique are done, as are those that occur as a whole elsewhere. Only windows
of the remaining stretches, at the borders of repeated passages, are compared
one by one in the second round.

Names are 64-bit hashes. Two different strings share one with a chance of about
one in 10^19 per pair.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.workers import ship_by_value
from shoplens.llm.name_exchange import (MAIL, Arrays, ChunkFolder, answer, answers_of, letters, mix, part_count,
                                        text_chunks)
from shoplens.session import new_run_dir

BLOCK_BYTES = 1 << 19
WHOLE, SHARED, SPEAKER = 1, 2, 4  # answers on stretches
RESULT = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept_text binary"


def names_of_length(data: np.ndarray, lengths: tuple[int, ...]) -> list[np.ndarray]:
    """Names of the strings of each length that start at every position, by doubling."""
    padded = np.concatenate([data, np.zeros(7, np.uint8)])
    eight = np.ascontiguousarray(np.lib.stride_tricks.sliding_window_view(padded, 8)).view("<u8")[:, 0]
    known, size, found = mix(eight, eight), 8, []
    for length in lengths:
        while 2 * size <= length:
            known, size = mix(known[:-size], known[size:]), 2 * size
        rest = length - size  # the second half may overlap the first
        found.append(mix(known[:len(known) - rest], known[rest:]) if rest else known)
    return found


def stretches(data: np.ndarray, ends: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """First and last window of each stretch, their representatives' names, and all windows' names.

    ``data`` holds whole documents that end at ``ends``.
    """
    short = length // 2
    span = length - short + 1
    none = np.empty(0, np.int64)
    if len(data) < length:
        return none, none, none.astype(np.uint64), none.astype(np.uint64)
    grams, windows = names_of_length(data, (short, length))
    # The low bits hold the position, so that the first of several equal strings represents a window.
    low = np.uint64((1 << len(data).bit_length()) - 1)
    marks = (grams & ~low) | np.arange(len(grams), dtype=np.uint64)
    table = np.concatenate([marks, np.full(-len(marks) % span, ~np.uint64(0))]).reshape(-1, span)
    up = np.minimum.accumulate(table, axis=1).ravel()
    down = np.minimum.accumulate(table[:, ::-1], axis=1)[:, ::-1].ravel()
    at = (np.minimum(down[:len(windows)], up[span - 1:span - 1 + len(windows)]) & low).astype(np.int64)
    starts = np.concatenate([[0], ends[:-1]])
    inside = np.zeros(len(data) + 1, np.int8)
    fits = ends - starts >= length
    inside[starts[fits]] = 1
    inside[ends[fits] - length + 1] -= 1
    valid = np.flatnonzero(np.cumsum(inside[:len(windows)], dtype=np.int8))
    if not len(valid):
        return none, none, none.astype(np.uint64), windows
    new = np.flatnonzero((np.diff(at[valid]) != 0) | (np.diff(valid) != 1)) + 1
    first, last = valid[np.append(0, new)], valid[np.append(new, len(valid)) - 1]
    # Least names are small numbers; mixed again, they spread over all parts of the exchange.
    return first, last, mix(grams[at[first]], np.uint64(length)), windows


def blocks(chunk: Arrays) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Whole documents of a chunk, about half a megabyte at a time: offset, bytes, ends."""
    ends, begin, row = chunk["ends"], 0, 0
    while row < len(ends):
        after = max(row + 1, int(np.searchsorted(ends, begin + BLOCK_BYTES, "right")))
        yield begin, chunk["text"][begin:ends[after - 1]], ends[row:after] - begin
        begin, row = int(ends[after - 1]), after


def all_stretches(chunk: Arrays, length: int) -> Arrays:
    """Stretches of a chunk in order of their names, and which of them are told apart."""
    first, last, name, whole = [], [], [], []
    for begin, data, ends in blocks(chunk):
        a, b, gram, windows = stretches(data, ends, length)
        first.append(a + begin)
        last.append(b + begin)
        name.append(gram)
        whole.append(mix(mix(windows[a], windows[b]), (b - a).astype(np.uint64)) if len(a) else gram)
    found = {"first": np.concatenate(first), "last": np.concatenate(last), "name": np.concatenate(name),
             "whole": np.concatenate(whole)}
    order = np.lexsort((found["first"], found["whole"], found["name"]))
    found = {k: v[order] for k, v in found.items()}
    found["new"] = np.append(True, (np.diff(found["name"]) != 0) | (np.diff(found["whole"]) != 0))[:len(order)]
    return found


def judge_stretches(asked: Arrays) -> Arrays:
    """Does a stretch occur twice as a whole, do others share its representative, and does this entry speak for it?"""
    name, whole = asked["names"], asked["whole"]
    order = np.lexsort((whole, name))
    new_name = np.append(True, np.diff(name[order]) != 0)[:len(order)]
    new = new_name | np.append(True, np.diff(whole[order]) != 0)[:len(order)]
    kind, group = np.cumsum(new) - 1, np.cumsum(new_name) - 1
    twice = np.bincount(kind, asked["times"][order]) >= 2
    shared = np.bincount(group, new) >= 2
    flags = np.empty(len(order), np.uint8)
    flags[order] = WHOLE * twice[kind] + SHARED * shared[group] + SPEAKER * new
    return {"flags": flags}


def judge_windows(asked: Arrays) -> Arrays:
    _, place = np.unique(asked["names"], return_inverse=True)
    return {"twice": (np.bincount(place, asked["times"]) >= 2)[place] if len(place) else np.empty(0, bool)}


def open_windows(chunk: Arrays, found: Arrays, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions and names of the windows that the second round compares."""
    flags = found["flags"]
    ask = (flags & SHARED > 0) & ((flags & WHOLE == 0) | ((flags & SPEAKER > 0) & found["new"]))
    size = (found["last"] - found["first"] + 1)[ask]
    at = np.repeat(found["first"][ask] - np.cumsum(size) + size, size) + np.arange(size.sum())
    at.sort()
    names = [np.empty(0, np.uint64)]
    for begin, data, _ in blocks(chunk):
        here = at[np.searchsorted(at, begin):np.searchsorted(at, begin + len(data))] - begin
        if len(here):
            names.append(names_of_length(data, (length,))[0][here])
    return at, np.concatenate(names)


def remove_repeats(docs: DataFrame, length: int = 200, keep_text: bool = True, doc_id: str = "doc_id",
                   text: str = "text") -> DataFrame:
    """One row per document: doc_id, n_bytes, n_removed, n_spans, kept_sha256, kept_text.

    Texts are judged as they come, as UTF-8 bytes; a null text counts as empty,
    and texts shorter than ``length`` stay whole. A repeated row repeats every
    string of its text. ``n_spans`` counts maximal removed runs. ``kept_text``
    is what remains, null if ``keep_text`` is off; it is binary, because a
    passage may begin within a character. An empty table gives no rows; other
    columns are ignored.
    """
    uri, parts = new_run_dir(docs.sparkSession, "passages"), part_count(docs, text)

    def ask_stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        folder = ChunkFolder(uri)
        for number, chunk in text_chunks(batches):
            folder.save(f"{number}-text", **chunk)
            found = all_stretches(chunk, length)
            folder.save(f"{number}-stretches", first=found["first"].astype("<u4"),
                        size=(found["last"] - found["first"]).astype("<u2"), new=found["new"])
            begin = np.flatnonzero(found["new"])
            times = np.minimum(np.diff(np.append(begin, len(found["new"]))), 2).astype(np.uint8)
            yield letters(number, parts, found["name"][begin], whole=found["whole"][begin], times=times)

    def with_flags(folder: ChunkFolder, number: int, flags: np.ndarray) -> Arrays:
        found = folder.load(f"{number}-stretches")
        first = found["first"].astype(np.int64)
        return {"first": first, "last": first + found["size"], "new": found["new"],
                "flags": flags[np.cumsum(found["new"]) - 1] if len(first) else flags}

    def ask_windows(table: pa.Table) -> pa.Table:
        folder, (number, replies) = ChunkFolder(uri), answers_of(table)
        found = with_flags(folder, number, replies["flags"])
        folder.save(f"{number}-flags", flags=replies["flags"])
        _, names = open_windows(folder.load(f"{number}-text"), found, length)
        names, times = np.unique(names, return_counts=True)
        return pa.Table.from_batches([letters(number, parts, names, times=np.minimum(times, 2).astype(np.uint8))])

    def cut(table: pa.Table) -> pa.Table:
        folder, (number, replies) = ChunkFolder(uri), answers_of(table)
        chunk = folder.load(f"{number}-text")
        found = with_flags(folder, number, folder.load(f"{number}-flags")["flags"])
        at, names = open_windows(chunk, found, length)
        repeated = at[replies["twice"][np.unique(names, return_inverse=True)[1]]] if len(at) else at
        whole = found["flags"] & WHOLE > 0
        edges = np.zeros(len(chunk["text"]) + 1, np.int32)
        np.add.at(edges, np.concatenate([repeated, found["first"][whole]]), 1)
        np.add.at(edges, np.concatenate([repeated, found["last"][whole]]) + length, -1)
        gone = np.cumsum(edges[:-1]) > 0
        rows, begin = [], 0
        for key, known, end in zip(chunk["ids"].tolist(), chunk["has_id"].tolist(), chunk["ends"].tolist()):
            own = gone[begin:end]
            kept = chunk["text"][begin:end][~own].tobytes()
            spans = int(np.count_nonzero(own[1:] & ~own[:-1])) + int(own[:1].sum())
            rows.append((key if known else None, end - begin, end - begin - len(kept), spans,
                         hashlib.sha256(kept).hexdigest(), kept if keep_text else None))
            begin = end
        kinds = [pa.int64()] * 4 + [pa.string(), pa.binary()]
        return pa.table([pa.array(c, k) for c, k in zip(zip(*rows), kinds)],
                        names=[c.split()[0] for c in RESULT.split(", ")])

    asked = docs.select(F.col(doc_id).cast("long"), F.col(text).cast("binary"), F.lit(False)).mapInArrow(
        ask_stretches, MAIL)
    borders = answer(asked, parts, judge_stretches).groupBy("chunk").applyInArrow(ask_windows, MAIL)
    return answer(borders, parts, judge_windows).groupBy("chunk").applyInArrow(cut, RESULT)


ship_by_value(__name__)
