"""Pack documents into fixed-size token windows with little padding.

Documents are tokenized once. One longer than a window is first cut into full
windows and a remainder. Remainders and short documents are then packed
best-fit decreasing: longest first, each into the open window it leaves the
least room in, found by a segment tree over remaining capacity. Pieces are dealt
at random to shards of bounded size that are packed side by side; each shard
leaves at most a few windows partly empty. Token ids themselves are not
shuffled, only lengths and checksums.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.workers import ship_by_value
from shoplens.llm.storage import materialize
from shoplens.llm.worker_text import word_encoder

PIECES_PER_SHARD = 200_000
PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"


class OpenWindows:
    """Windows with room left, in a segment tree whose leaves are remaining capacities."""

    def __init__(self, size: int):
        self.width = 1 << size.bit_length()
        self.filled = [0] * (2 * self.width)  # open windows below each node
        self.windows: list[list[int]] = [[] for _ in range(size + 1)]

    def add(self, window: int, room: int) -> None:
        self.windows[room].append(window)
        node = self.width + room
        while node:
            self.filled[node] += 1
            node >>= 1

    def take_tightest(self, need: int) -> tuple[int, int] | None:
        """Remove and return the window with the least room of at least ``need``, and that room."""
        node = self.width + need
        while not self.filled[node]:
            while node & 1:  # a right child: what lies further right hangs on an ancestor
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.width:
            node = 2 * node if self.filled[2 * node] else 2 * node + 1
        room = node - self.width
        while node:
            self.filled[node] -= 1
            node >>= 1
        return self.windows[room].pop(), room


def best_fit_decreasing(lengths: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Window number and offset of each piece; pieces of equal length are taken in order."""
    windows, offsets = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    free, made = OpenWindows(size), 0
    for at in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[at])
        window, room = free.take_tightest(length) or (made, size)
        made += window == made
        windows[at], offsets[at] = window, size - room
        if room > length:
            free.add(window, room - length)
    return windows, offsets


def cut_documents(docs: DataFrame, tokenizer: str, size: int, end_id: int, doc_id: str = "doc_id",
                  text: str = "text") -> DataFrame:
    """Tokenize documents and cut them into pieces of at most ``size`` tokens."""
    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer)
        for rows, ids, ends in (part for batch in batches for part in encoder.encode_parts(batch, 1, end_id)):
            ids, lengths = ids.astype("<u4"), np.diff(ends, prepend=0)
            times = -(-lengths // size)
            doc = np.repeat(np.arange(len(ends)), times)
            start = (np.arange(len(doc)) - np.repeat(np.cumsum(times) - times, times)) * size
            length = np.minimum(lengths[doc] - start, size)
            begin = (ends - lengths)[doc] + start
            crc = [zlib.crc32(ids[a:b]) for a, b in zip(begin.tolist(), (begin + length).tolist())]
            yield pa.RecordBatch.from_arrays(
                [rows.column(0).take(pa.array(doc)), pa.array(start), pa.array(length), pa.array(crc, pa.int64()),
                 pa.array(lengths[doc])], names=[c.split()[0] for c in PIECES.split(", ")])

    return docs.select(F.col(doc_id).cast("long"), F.col(text)).mapInArrow(pieces, PIECES)


def pack(docs: DataFrame, tokenizer: str, size: int = 4096, end_id: int = 2, doc_id: str = "doc_id",
         text: str = "text") -> DataFrame:
    """One row per piece: doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset.

    Every document ends with ``end_id``, so a null or empty text still fills
    one token. ``offset`` is the piece's place in its sequence; the pieces of a
    sequence follow each other without gaps. Repeated rows are packed as often
    as they occur. An empty table gives no rows.
    """
    pieces = materialize(cut_documents(docs, tokenizer, size, end_id, doc_id, text), "pack-pieces")
    shards = pieces.count() // PIECES_PER_SHARD + 1

    def packed(table: pa.Table) -> pa.Table:
        windows, offsets = best_fit_decreasing(table.column("length").to_numpy(), size)
        shard = table.column("shard").to_numpy()
        return (table.drop_columns(["shard"]).append_column("sequence_id", pa.array(windows * shards + shard))
                .append_column("offset", pa.array(offsets)))

    return (pieces.withColumn("shard", F.pmod(F.xxhash64("doc_id", "start"), F.lit(shards)))
            .groupBy("shard").applyInArrow(packed, f"{PIECES}, sequence_id long, offset long"))


ship_by_value(__name__)
