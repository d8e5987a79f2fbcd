"""A factorisation machine that scores how likely a document is of good quality.

Its features are hashed words, statistics of the text's structure and its
length. Besides a weight, every feature has a short vector; the product of two
features' vectors is the weight of seeing both. All pairs are summed in linear
time, as half of the squared sum less the sum of squares.

The model is fitted on a sample of at most ``SAMPLE`` labelled documents, in one
task, and is a few megabytes large at any size of the input. Scoring reads every
document whole.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.functions.workers import ship_by_value

SAMPLE = 10_000
BUCKETS = 1 << 15
FACTORS = 8
EPOCHS = 12
BATCH = 128
RATE = 0.05
SHRINK = 1e-5
SYMBOLS = b"#*$%&|<>!"


def structure(text: bytes, words: list[bytes]) -> list[float]:
    """Statistics between 0 and about 1 that hold for any text, an empty one too."""
    n, n_words = max(1, len(text)), max(1, len(words))
    lines = [x for x in text.split(b"\n") if x.strip()]
    capitals = len(text) - len(text.translate(None, b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"))
    return [1.0, np.log1p(len(text)) / 15, np.log1p(len(words)) / 12, min(n / n_words, 40) / 20, 4 * capitals / n,
            4 * (len(text) - len(text.translate(None, b"0123456789"))) / n,
            4 * (len(text) - len(text.translate(None, SYMBOLS))) / n,
            4 * (len(text) - len(text.translate(None, b".,;:?"))) / n,
            len(set(words)) / n_words, 1 - len(set(lines)) / max(1, len(lines)), float(not words)]


STATISTICS = len(structure(b"", []))


def features(texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Feature numbers, their values, and where each document's features begin.

    A word's value is the square root of its share of the document.
    """
    hashes, sizes, extra = [], [], []
    for text in texts:
        words = (text or b"").split()
        hashes.append(np.fromiter(map(zlib.crc32, words), np.int64, len(words)) % BUCKETS)
        sizes.append(len(words))
        extra.append(structure(text or b"", words))
    rows = np.repeat(np.arange(len(texts)), sizes)
    pairs, counts = np.unique(rows * BUCKETS + np.concatenate(hashes), return_counts=True)
    row = pairs // BUCKETS
    value = np.sqrt(counts / np.array(sizes)[row])
    # The statistics come first in each document, so no document is without features.
    at = np.concatenate([np.repeat(np.arange(len(texts)), STATISTICS), row])
    order = np.argsort(at, kind="stable")
    number = np.concatenate([np.tile(BUCKETS + np.arange(STATISTICS), len(texts)), pairs % BUCKETS])[order]
    return (number, np.concatenate([np.ravel(extra), value])[order].astype(np.float32),
            np.searchsorted(at[order], np.arange(len(texts))))


def margins(model: np.ndarray, number: np.ndarray, value: np.ndarray, begin: np.ndarray) -> tuple[np.ndarray, ...]:
    """The log-odds of each document, and its summed vectors. Column 0 of the model holds the weights."""
    scaled = model[number] * value[:, None]
    sums = np.add.reduceat(scaled, begin, axis=0)
    squares = np.add.reduceat(scaled[:, 1:] ** 2, begin, axis=0)
    return sums[:, 0] + (sums[:, 1:] ** 2 - squares).sum(axis=1) / 2, sums


def fit(texts: list[bytes | None], labels: np.ndarray, seed: int = 0) -> np.ndarray:
    """Weights and vectors by stochastic gradient descent with a step size per parameter."""
    rng = np.random.default_rng(seed)
    model = rng.normal(0, 0.02, (BUCKETS + STATISTICS, FACTORS + 1)).astype(np.float32)
    model[:, 0] = 0
    scale = np.full_like(model, 1e-4)
    groups = [features(texts[i:i + BATCH]) for i in range(0, len(texts), BATCH)]
    for _ in range(EPOCHS):
        for g in rng.permutation(len(groups)):
            number, value, begin = groups[g]
            truth = labels[g * BATCH:(g + 1) * BATCH]
            odds, sums = margins(model, number, value, begin)
            error = 1 / (1 + np.exp(-odds)) - truth
            doc = np.repeat(np.arange(len(begin)), np.diff(np.append(begin, len(number))))
            step = sums[doc] - model[number] * value[:, None]
            step[:, 0] = 1
            step *= (error[doc] * value / len(begin))[:, None]
            used, place = np.unique(number, return_inverse=True)
            slope = np.stack([np.bincount(place, column, len(used)) for column in step.T], axis=1) + SHRINK * model[used]
            scale[used] += slope ** 2
            model[used] -= RATE * slope / np.sqrt(scale[used])
    return model


def train(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text",
          label: str = "quality") -> np.ndarray:
    """Fit the model on up to ``SAMPLE`` documents with a label, chosen by the hash of their id.

    Rows with a null label are left out. Without any labelled document the
    model knows nothing and gives every text about one half.
    """
    sample = (labels.where(F.col(label).isNotNull()).select(F.col(doc_id).alias("id"), F.col(label).alias("label"))
              .orderBy(F.xxhash64("id"), "id", "label").limit(SAMPLE))
    rows = (docs.select(F.col(doc_id).alias("id"), F.col(text).cast("binary").alias("text"))
            .join(F.broadcast(sample), "id").select(F.lit(0).alias("all"), "id", "text", "label"))

    def fitted(table: pa.Table) -> pa.Table:
        table = table.sort_by([("id", "ascending"), ("label", "ascending")])
        order = np.random.default_rng(0).permutation(table.num_rows)
        table = table.take(pa.array(order))
        model = fit(table.column("text").to_pylist(), table.column("label").to_numpy().astype(np.float32))
        return pa.table({"model": pa.array([model.tobytes()], pa.binary())})

    found = rows.groupBy("all").applyInArrow(fitted, "model binary").collect()
    if not found:
        return np.zeros((BUCKETS + STATISTICS, FACTORS + 1), np.float32)
    return np.frombuffer(found[0].model, np.float32).reshape(-1, FACTORS + 1)


def score(docs: DataFrame, model: np.ndarray, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, score) per row: the probability of good quality.

    A null text counts as empty; an empty table gives no rows, and other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                rows = batch.slice(at, 256)
                odds, _ = margins(shared.value, *features(rows.column(1).to_pylist()))
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0), pa.array(1 / (1 + np.exp(-odds.astype(np.float64))))], names=["doc_id", "score"])

    return docs.select(F.col(doc_id).cast("long"), F.col(text).cast("binary")).mapInArrow(
        scored, "doc_id long, score double")


def fold(doc_id: Column, folds: int) -> Column:
    """A document's fold: the checksum of its id as text, so that it never changes."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds


ship_by_value(__name__)
