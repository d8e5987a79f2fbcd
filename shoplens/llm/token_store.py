"""Token ids as binary shards with constant-time access by document key.

A shard is two files. ``<name>.ids`` holds nothing but token ids, documents in
ascending key order, so a trainer can map it into memory as one array.
``<name>.index.npz`` holds the arrays of the shard's index: a minimal perfect
hash over its keys, whose slots store a fingerprint of the key and the row where
the key's documents begin, and the rows' keys and offsets into the ids.

Tasks write their files under names of their own and report them in a manifest
table. Only files in the manifest count, so a task that was lost or run twice
leaves nothing that a reader would see.
"""

from __future__ import annotations

import io
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.workers import ship_by_value
from shoplens.llm.storage import materialize
from shoplens.llm.worker_text import word_encoder
from shoplens.session import new_run_dir

NO_KEY = np.iinfo(np.int64).min  # documents without a key are stored under this one
LEVELS = 40
BLOCK_IDS, BLOCK_ROWS = 1 << 22, 1 << 16  # read from a shard at once


def _mix(keys: np.ndarray, seed: int) -> np.ndarray:
    """Well-mixed 64-bit hashes of 64-bit keys."""
    with np.errstate(over="ignore"):
        x = keys.astype(np.uint64) + np.uint64((seed + 1) * 0x9E3779B97F4A7C15 % 2**64)
        x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        return x ^ (x >> np.uint64(31))


class KeyIndex:
    """Minimal perfect hash: n distinct keys to the numbers 0..n-1, each with a fingerprint and a value.

    Each level hashes the keys that are left into a bit array and settles those
    that land alone; a key's number is the count of set bits before its own.
    """

    def __init__(self, arrays: dict[str, np.ndarray]):
        self.arrays = arrays

    @classmethod
    def build(cls, keys: np.ndarray, values: np.ndarray) -> KeyIndex:
        left, sizes, bits = keys, [], []
        while len(left):
            size = 64 * (2 * len(left) // 64 + 1)
            slot = _mix(left, len(sizes)) % np.uint64(size)
            alone = np.bincount(slot.astype(np.int64), minlength=size) == 1
            sizes.append(size)
            bits.append(alone)
            left = left[~alone[slot]]
            if len(sizes) > LEVELS:
                raise ValueError("the keys of an index must be distinct")
        words = np.packbits(np.concatenate(bits or [np.zeros(64, bool)]), bitorder="little").view("<u8")
        before = np.concatenate([[0], np.cumsum(np.bitwise_count(words), dtype=np.int64)[:-1]])
        index = cls({"sizes": np.array(sizes, np.int64), "words": words, "before": before})
        at = index._numbers(keys)
        index.arrays["prints"] = np.empty(len(keys), "<u4")
        index.arrays["prints"][at] = _mix(keys, -1).astype(np.uint32)
        index.arrays["values"] = np.empty(len(keys), np.int64)
        index.arrays["values"][at] = values
        return index

    def _numbers(self, keys: np.ndarray) -> np.ndarray:
        """Each key's number; -1 for some of the keys that the index was not built with."""
        words, found, base = self.arrays["words"], np.full(len(keys), -1, np.int64), 0
        open_ = np.arange(len(keys))
        for level, size in enumerate(self.arrays["sizes"].tolist()):
            slot = (_mix(keys[open_], level) % np.uint64(size)).astype(np.int64) + base
            word, bit = slot >> 6, (slot & 63).astype(np.uint64)
            hit = (words[word] >> bit) & np.uint64(1) == 1
            below = np.bitwise_count(words[word] & ((np.uint64(1) << bit) - np.uint64(1)))
            found[open_[hit]] = (self.arrays["before"][word] + below)[hit]
            open_, base = open_[~hit], base + size
        return found

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The value of each key; -1 for unknown keys (one in four billion of which goes unnoticed)."""
        at = self._numbers(keys)
        known = at >= 0
        known[known] = self.arrays["prints"][at[known]] == _mix(keys[known], -1).astype(np.uint32)
        return np.where(known, self.arrays["values"][at] if len(self.arrays["values"]) else -1, -1)


def _filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Spark writes local paths as ``/x``, ``file:/x`` or ``file:///x``; other schemes go to their own file system."""
    return fs.FileSystem.from_uri("file://" + uri.removeprefix("file://").removeprefix("file:")
                                  if uri.startswith(("/", "file:")) else uri)


class Shard:
    """One shard, opened for reading: its index is in memory, ids are read from their places in the file."""

    def __init__(self, path: str, id_type: str):
        self.store, self.path = _filesystem(path)
        self.id_type = np.dtype(id_type)
        with self.store.open_input_file(self.path + ".index.npz") as f:
            self.arrays = dict(np.load(io.BytesIO(f.read())))
        self.keys, self.offsets, self.index = self.arrays["keys"], self.arrays["offsets"], KeyIndex(self.arrays)

    def rows(self, keys: np.ndarray) -> np.ndarray:
        """Rows of all documents stored under the given distinct keys, found through the index."""
        first = self.index.find(keys)
        keys, first = keys[first >= 0], first[first >= 0]
        first = first[self.keys[first] == keys]  # an unknown key may rarely share a fingerprint
        copies = np.searchsorted(self.keys, self.keys[first], side="right") - first
        return np.repeat(first - np.cumsum(copies) + copies, copies) + np.arange(copies.sum())

    def read(self, rows: np.ndarray) -> Iterator[tuple[np.ndarray, list[np.ndarray]]]:
        """The rows in ascending order, in blocks, with their documents' ids.

        Neighbours are read together, up to ``BLOCK_IDS`` ids at once; a longer document makes a block of its own.
        """
        rows = np.sort(rows)
        at = 0
        with self.store.open_input_file(self.path + ".ids") as f:
            while at < len(rows):
                begin = int(self.offsets[rows[at]])
                gap = np.flatnonzero(np.diff(rows[at:at + BLOCK_ROWS]) != 1)
                after = at + (int(gap[0]) + 1 if len(gap) else len(rows[at:at + BLOCK_ROWS]))
                fits = np.searchsorted(self.offsets[rows[at:after] + 1], begin + BLOCK_IDS, side="right")
                block = rows[at:at + max(1, int(fits))]
                places = self.offsets[block[0]:block[-1] + 2] - begin
                ids = np.frombuffer(f.read_at(int(places[-1]) * self.id_type.itemsize, begin * self.id_type.itemsize),
                                    self.id_type)
                yield block, np.split(ids, places[1:-1])
                at += len(block)


def write_store(docs: DataFrame, tokenizer: str, end_id: int, id_type: str = "<u2", doc_id: str = "doc_id",
                text: str = "text") -> DataFrame:
    """Write all documents as shards; returns the manifest (shard, path, docs, ids, first_key, last_key, start).

    Shards are in ascending key order and ``start`` counts the ids before a
    shard. ``first_key`` and ``last_key`` tell which shard holds a key. Each document ends with ``end_id``; null texts count as empty.
    Texts of any length are stored whole, an empty table gives an empty manifest, and other columns are ignored.
    Documents that repeat a key are stored next to each other. ``id_type`` must
    hold the tokenizer's largest id: two bytes do for vocabularies up to 65,536.
    """
    folder = new_run_dir(docs.sparkSession, "token-store")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        encoder, path = word_encoder(tokenizer), f"{folder}/{uuid.uuid4().hex}"
        store, name = _filesystem(path)
        store.create_dir(name.rpartition("/")[0], recursive=True)
        keys, lengths = [], []
        with store.open_output_stream(name + ".ids") as out:
            for rows, ids, ends in (part for batch in batches for part in encoder.encode_parts(batch, 1, end_id)):
                keys.append(rows.column(0).fill_null(int(NO_KEY)).to_numpy())
                lengths.append(np.diff(ends, prepend=0))
                out.write(ids.astype(id_type).tobytes())
        if lengths:
            row_keys = np.concatenate(keys)
            offsets = np.concatenate([[0], np.cumsum(np.concatenate(lengths))])
            index = KeyIndex.build(*np.unique(row_keys, return_index=True))
            packed = io.BytesIO()
            np.savez(packed, keys=row_keys, offsets=offsets, **index.arrays)
            with store.open_output_stream(name + ".index.npz") as out:
                out.write(packed.getvalue())
            yield pa.RecordBatch.from_pylist([{
                "shard": TaskContext.get().partitionId(), "path": path, "docs": len(row_keys), "ids": int(offsets[-1]),
                "first_key": int(row_keys[0]), "last_key": int(row_keys[-1])}])

    ordered = docs.select(F.col(doc_id).cast("long"), F.col(text)).repartitionByRange(F.col(doc_id))
    shards = materialize(ordered.sortWithinPartitions(doc_id).mapInArrow(
        write, "shard long, path string, docs long, ids long, first_key long, last_key long"), "token-manifest")
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)  # one row per shard
    return shards.withColumn("start", F.coalesce(F.sum("ids").over(before), F.lit(0)))


def _dealt(shards: DataFrame) -> DataFrame:
    """Rows that name shards, dealt over a fixed number of tasks: by their own size they would all go to one."""
    return shards.repartition(int(shards.sparkSession.conf.get("spark.sql.shuffle.partitions")), "path")


def read_store(manifest: DataFrame, id_type: str = "<u2") -> DataFrame:
    """One row per stored document, looked up through the index: doc_id, start, n_tokens, ids_crc32.

    The checksum covers the document's ids as little-endian unsigned 32-bit integers.
    An empty manifest gives no rows.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                shard = Shard(path, id_type)
                rows = shard.rows(np.unique(shard.keys))
                if len(rows) != len(shard.keys):
                    raise ValueError(f"the index of {path} does not fit its keys")
                for block, documents in shard.read(rows):
                    keys, begin, end = shard.keys[block], shard.offsets[block], shard.offsets[block + 1]
                    crc = [zlib.crc32(ids.astype("<u4").tobytes()) for ids in documents]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(keys, mask=keys == NO_KEY), pa.array(begin + start), pa.array(end - begin),
                         pa.array(crc, pa.int64())], names=["doc_id", "start", "n_tokens", "ids_crc32"])

    return (_dealt(manifest.select("path", "start"))
            .mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long"))


def look_up(manifest: DataFrame, keys: DataFrame, id_type: str = "<u2") -> DataFrame:
    """Token ids of the documents with the given keys: doc_id, ids.

    ``keys`` has one column. Repeated keys count once, unknown and null ones give no
    row, and documents that share a key give one row each. The manifest's key
    ranges name the shards to open; in them only the documents asked for are read.
    """
    def find(table: pa.Table) -> pa.Table:
        shard = Shard(table.column("path")[0].as_py(), id_type)
        found = [(int(shard.keys[row]), ids.tolist()) for block, documents in shard.read(
            shard.rows(table.column("key").to_numpy())) for row, ids in zip(block, documents)]
        return pa.table({"doc_id": pa.array([key for key, _ in found], pa.int64()),
                         "ids": pa.array([ids for _, ids in found], pa.list_(pa.int32()))})

    wanted = keys.select(F.col(keys.columns[0]).cast("long").alias("key")).where(F.col("key") > int(NO_KEY)).distinct()
    ranges = manifest.select("path", "first_key", "last_key")
    return (_dealt(wanted.join(ranges, F.col("key").between(F.col("first_key"), F.col("last_key"))).select("path", "key"))
            .groupBy("path").applyInArrow(find, "doc_id long, ids array<int>"))


ship_by_value(__name__)
