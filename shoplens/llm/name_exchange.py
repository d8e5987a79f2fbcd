"""Let chunks of a corpus ask about names that may occur in any other chunk.

Some questions need every occurrence of an item, such as "is this string found
elsewhere?". Shuffling the occurrences would move far more than the texts
themselves. Here documents are stored once as chunks of bounded size in the
shared folder. A chunk sends its distinct names (64-bit hashes), each once
however often it occurs, to the tasks that own those names; these see one entry
per chunk at most, also for a name that is everywhere, and answer in the
same order. The next step gets a chunk's number and answers and opens its file.

Chunk numbers and contents follow from the input's partitions alone, so a task
that is run again after the loss of an executor writes and asks the same.
"""

from __future__ import annotations

import io
import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.workers import ship_by_value

Arrays = dict[str, np.ndarray]
CHUNK_BYTES = 12 << 20  # a task's arrays take about 20 times as much memory
PART_BYTES = 32 << 20  # of text for every part
MAIL = "chunk long, part int, body binary"


def mix(a: np.ndarray, b: np.ndarray | np.uint64) -> np.ndarray:
    """One well-mixed 64-bit name for a pair of names."""
    with np.errstate(over="ignore"):
        x = a * np.uint64(0x9E3779B97F4A7C15)
        x ^= x >> np.uint64(29)
        x += b
        x *= np.uint64(0xBF58476D1CE4E5B9)
        x ^= x >> np.uint64(32)
        return x


def pack(**arrays: np.ndarray) -> bytes:
    plain = io.BytesIO()
    np.savez(plain, **arrays)
    return plain.tell().to_bytes(8, "little") + pa.compress(plain.getvalue(), "zstd", asbytes=True)


def unpack(packed: bytes) -> Arrays:
    size = int.from_bytes(packed[:8], "little")
    return dict(np.load(io.BytesIO(pa.decompress(packed[8:], size, "zstd", asbytes=True))))


def squeeze(names: np.ndarray) -> np.ndarray:
    """Sorted names as byte planes of their distances, whose upper planes compress to nothing."""
    return np.diff(names, prepend=np.uint64(0)).astype("<u8").view(np.uint8).reshape(-1, 8).T.copy()


def unsqueeze(planes: np.ndarray) -> np.ndarray:
    return np.cumsum(np.ascontiguousarray(planes.T).view("<u8").ravel(), dtype=np.uint64)


class ChunkFolder:
    """Named array files in the shared folder, written whole or not at all."""

    def __init__(self, uri: str):
        local = uri.startswith(("/", "file:"))
        plain = "file://" + uri.removeprefix("file://").removeprefix("file:") if local else uri
        self.store, self.path = fs.FileSystem.from_uri(plain)

    def save(self, name: str, **arrays: np.ndarray) -> None:
        self.store.create_dir(self.path, recursive=True)
        own = f"{self.path}/.{uuid.uuid4().hex}"
        with self.store.open_output_stream(own) as out:
            out.write(pack(**arrays))
        self.store.move(own, f"{self.path}/{name}")

    def load(self, name: str) -> Arrays:
        with self.store.open_input_file(f"{self.path}/{name}") as f:
            return unpack(f.read())


def text_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, Arrays]]:
    """Group rows (id, text, mark) into numbered chunks.

    A chunk has ids, has_id, marks, the ends of the texts and their joined UTF-8 bytes.
    """
    from pyspark import TaskContext

    number, rows, size = TaskContext.get().partitionId() << 24, [], 0

    def chunk() -> Arrays:
        ids = [r[0] for r in rows]
        return {"ids": np.array([i or 0 for i in ids], np.int64), "has_id": np.array([i is not None for i in ids]),
                "marks": np.array([bool(r[2]) for r in rows]), "ends": np.cumsum([len(r[1]) for r in rows], dtype=np.int64),
                "text": np.frombuffer(b"".join(r[1] for r in rows), np.uint8)}

    for batch in batches:
        for row in zip(*(column.to_pylist() for column in batch.columns)):
            rows.append((row[0], row[1] or b"", row[2]))
            size += len(rows[-1][1])
            if size >= CHUNK_BYTES:
                yield number, chunk()
                number, rows, size = number + 1, [], 0
    if rows:
        yield number, chunk()


def part_count(docs: DataFrame, text: str) -> int:
    """How many parts should own the names of these texts: at least the session's shuffle partitions, and more
    for larger corpora, so that a part's share of the questions doesn't grow with the corpus."""
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    return max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-size // PART_BYTES))


def letters(chunk: int, parts: int, names: np.ndarray, **columns: np.ndarray) -> pa.RecordBatch:
    """A chunk's questions, one letter per part. ``names`` are sorted, so each part owns one stretch of them.
    They have to be spread evenly over all 64-bit numbers.

    Every part gets a letter, so every chunk gets answers even if it asks nothing.
    """
    owner = ((names >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)
    cuts = np.searchsorted(owner, np.arange(parts + 1)).tolist()
    bodies = [pack(names=squeeze(names[a:b]), **{k: v[a:b] for k, v in columns.items()}) for a, b in zip(cuts, cuts[1:])]
    return pa.RecordBatch.from_arrays([pa.array([chunk] * parts, pa.int64()), pa.array(range(parts), pa.int32()),
                                       pa.array(bodies, pa.binary())], names=["chunk", "part", "body"])


def answer(questions: DataFrame, parts: int, reply: Callable[[Arrays], Arrays]) -> DataFrame:
    """Let each part answer its letters. ``reply`` gets all letters' columns, joined, and returns aligned columns.

    Answers are small but stand for a whole chunk's work, so they are dealt out
    by chunk over a fixed number of tasks instead of being merged by size.
    """
    def answered(table: pa.Table) -> pa.Table:
        table = table.sort_by("chunk")
        asked = [unpack(b) for b in table.column("body").to_pylist()]
        asked = [a | {"names": unsqueeze(a["names"])} for a in asked]
        cuts = np.cumsum([0] + [len(a["names"]) for a in asked]).tolist()
        replies = reply({k: np.concatenate([a[k] for a in asked]) for k in asked[0]})
        bodies = [pack(**{k: v[a:b] for k, v in replies.items()}) for a, b in zip(cuts, cuts[1:])]
        return pa.table({"chunk": table.column("chunk"), "part": table.column("part"), "body": pa.array(bodies, pa.binary())})

    return (questions.repartition(parts, "part").groupBy("part").applyInArrow(answered, MAIL)
            .repartition(parts, "chunk"))


def answers_of(table: pa.Table) -> tuple[int, Arrays]:
    """A chunk's number and its answers, in the order of the names it sent."""
    table = table.sort_by("part")
    replies = [unpack(b) for b in table.column("body").to_pylist()]
    return table.column("chunk")[0].as_py(), {k: np.concatenate([r[k] for r in replies]) for k in replies[0]}


ship_by_value(__name__)
