"""Rank the documents of a corpus for text queries by BM25 in whole numbers.

Terms are owned by stages: the first owns rare terms, the last the most frequent
ones. Queries travel in bundles, one carrier for each shard of documents, and
each carrier takes along the scores of the documents found so far. A stage meets
the carriers with its terms' postings, adds what its terms contribute and sends them
on. Most documents share only frequent terms with a query, so the scores that
travel stay few; the last stage adds the rest and keeps each query's best documents.
Every document that shares a term with a query is scored in full.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.workers import ship_by_value
from shoplens.llm.storage import materialize

SHARD_BITS = 14  # documents in a shard, as a power of two
BUNDLE = 256  # queries in a bundle
RARE_SHARES = (0.005, 0.05)  # borders between stages: the share of documents that hold a term
LONG_TEXTS = 75  # percent of a text's length that counts, against the average length
SATURATION = 8  # the larger, the more each further occurrence of a term counts
EMPTY = -1  # number of the empty term, which every document with terms holds once
NO_ID = np.iinfo(np.int64).min  # stands for a missing doc_id while ranking
# ASCII characters other than letters and digits separate terms; A-Z become a-z.
LETTERS = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()
CARRIER = "bundle long, shard long, query long, item_id long, terms array<long>, times array<long>"
SCORES = "docs array<long>, scores array<long>"
BEST = "query long, item_id long, doc_id long, score long"


def count_terms(rows: DataFrame, key: str, text: str) -> DataFrame:
    """(row, key, n, term, tf): each text's distinct terms, ``n`` being all its terms with repeats.

    A text with terms also has the empty term once, which stands for the text itself.
    """
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [Counter((t or b"").translate(LETTERS).split()) for t in batch.column(2).to_pylist()]
            ends = np.cumsum([0] + [len(c) + 1 if c else 0 for c in found])
            terms = pa.array([t for c in found if c for t in (b"", *c)], pa.binary()).cast(pa.string())
            times = pa.array([n for c in found if c for n in (0, *c.values())], pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array([c.total() for c in found], pa.int64()),
                 pa.ListArray.from_arrays(pa.array(ends, pa.int32()), terms),
                 pa.ListArray.from_arrays(pa.array(ends, pa.int32()), times)], names=["row", "key", "n", "terms", "times"])

    counts = rows.select(F.monotonically_increasing_id().alias("row"), F.col(key).cast("long").alias("key"),
                         F.col(text).cast("binary")).mapInArrow(
        counted, "row long, key long, n long, terms array<string>, times array<long>")
    return counts.select("row", "key", "n", F.explode(F.arrays_zip("terms", "times")).alias("t")).select(
        "row", "key", "n", F.col("t.terms").alias("term"), F.col("t.times").alias("tf"))


def contribution(n_docs: int, n_terms: int) -> Column:
    """What ``weight``, ``tf`` and the length ``n`` of a text add to its score, in whole numbers."""
    length = f"(100 - {LONG_TEXTS} + CAST({LONG_TEXTS} AS DECIMAL(3,0)) * n * {n_docs} div {max(n_terms, 1)})"
    return F.expr(f"weight * (1000000000 * tf div (1000 * tf + {SATURATION} * {length}))")


def best_documents(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the k highest scores above 0, equal ones in order of their ids."""
    found = np.flatnonzero(scores)
    if len(found) > k:
        found = found[scores[found] >= np.partition(scores[found], -k)[-k]]
    return found[np.lexsort((ids[found], -scores[found]))][:k]


def meet_postings(carriers: pa.Table, postings: pa.Table) -> tuple[list[np.ndarray], np.ndarray]:
    """Scores of the shard's documents for each carrier, with this stage's terms added; and the documents' ids.

    The ids come with the empty term, in the last stage.
    """
    term, doc, value = (postings.column(name).to_numpy() for name in ("term", "doc", "value"))
    order = np.argsort(term, kind="stable")
    known, first = np.unique(term[order], return_index=True)
    docs, values = (dict(zip(known.tolist(), np.split(x[order], first[1:]))) for x in (doc, value))
    ids, totals = np.full(1 << SHARD_BITS, NO_ID), []
    if EMPTY in docs:
        ids[docs[EMPTY]] = values[EMPTY]
    for row in range(len(carriers)):
        scores = np.zeros(1 << SHARD_BITS, np.int64)
        if "docs" in carriers.column_names:
            scores[carriers.column("docs")[row].values.to_numpy()] = carriers.column("scores")[row].values.to_numpy()
        for own, times in zip(*(carriers.column(name)[row].as_py() for name in ("terms", "times"))):
            if own in docs:
                scores[docs[own]] += times * values[own]  # a term has one posting per document
        totals.append(scores)
    return totals, ids


def lists_of(arrays: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0] + [len(a) for a in arrays])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate([np.empty(0, np.int64), *arrays])))


def send_on(carriers: pa.Table, postings: pa.Table) -> pa.Table:
    """The carriers with the documents found so far and their scores."""
    totals, _ = meet_postings(carriers, postings)
    found = [np.flatnonzero(scores) for scores in totals]
    plain = carriers.select([field.split()[0] for field in CARRIER.split(", ")])
    return plain.append_column("docs", lists_of(found)).append_column(
        "scores", lists_of([scores[at] for scores, at in zip(totals, found)]))


def search(docs: DataFrame, items: DataFrame, k: int = 10, doc_id: str = "doc_id", text: str = "text",
           item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """The k best documents for each item: item_id, rank, doc_id, score.

    Terms are runs of letters, digits and characters beyond ASCII, with A-Z in
    lower case. Only scores above 0 are listed; equal ones rank by ascending
    ``doc_id``, missing ids first. Null and empty texts have no terms and match
    nothing; texts of any length count whole. Repeated rows are documents and
    items of their own. Other columns are ignored, and empty tables give no rows.
    """
    # Written first, so that Spark knows their sizes: small ones are sent to all tasks, others joined by key.
    asked = materialize(count_terms(items, item_id, item_text), "search-items")
    wanted = materialize(asked.select("term").union(asked.sparkSession.sql("SELECT ''")).distinct(), "search-terms")
    held = materialize(count_terms(docs, doc_id, text).join(wanted, "term"), "search-postings")
    n_docs, n_terms = held.where("term = ''").agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    share = F.col("df") / max(n_docs, 1)
    stage = F.when(F.col("term") == "", len(RARE_SHARES))
    for place, border in enumerate(RARE_SHARES):
        stage = stage.when(share < border, place)
    terms = materialize(held.groupBy("term").agg(F.count("*").alias("df")).select(
        "term", F.when(F.col("term") == "", EMPTY).otherwise(F.monotonically_increasing_id()).alias("number"),
        F.floor(1000 * F.log((2 * n_docs + 2) / (2 * F.col("df") + 1))).alias("weight"),
        stage.otherwise(len(RARE_SHARES)).alias("stage")), "search-weights")

    bundles = asked.select("row").distinct().count() // BUNDLE + 1
    asked = asked.join(terms, "term").withColumn("bundle", F.pmod(F.xxhash64("row"), F.lit(bundles)))
    queries = materialize(asked.where("term <> ''").groupBy("bundle", F.col("row").alias("query"), F.col("key").alias(
        "item_id")).agg(F.collect_list(F.struct("number", "tf")).alias("t")).select(
        "bundle", "query", "item_id", F.col("t.number").alias("terms"), F.col("t.tf").alias("times")), "search-queries")
    by_bundle = materialize(asked.select("bundle", "term").distinct(), "search-bundles")

    shard = F.shiftright("row", SHARD_BITS).alias("shard")
    carriers = held.where("term = ''").select(shard).distinct().select(
        "shard", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(bundles - 1).cast("long"))).alias("bundle")).join(
        queries, "bundle").select([field.split()[0] for field in CARRIER.split(", ")])

    def finish(carriers: pa.Table, postings: pa.Table) -> pa.Table:
        totals, ids = meet_postings(carriers, postings)
        best = [best_documents(scores, ids, k) for scores in totals]
        of = np.repeat(np.arange(len(best)), [len(b) for b in best])
        found = ids[np.concatenate(best)] if best else ids[:0]
        return pa.table([carriers.column("query").take(pa.array(of)), carriers.column("item_id").take(pa.array(of)),
                         pa.array(found, mask=found == NO_ID), pa.array(np.concatenate(
                             [np.empty(0, np.int64), *[scores[b] for scores, b in zip(totals, best)]]))],
                        names=[field.split()[0] for field in BEST.split(", ")])

    value = F.when(F.col("term") == "", F.coalesce("key", F.lit(int(NO_ID)))).otherwise(contribution(n_docs, n_terms))
    for place in range(len(RARE_SHARES) + 1):
        postings = held.join(terms.where(F.col("stage") == place), "term").join(by_bundle, "term").select(
            "bundle", shard, F.col("number").alias("term"), F.col("row").bitwiseAND((1 << SHARD_BITS) - 1).alias("doc"),
            value.alias("value"))
        last = place == len(RARE_SHARES)
        carriers = carriers.groupBy("bundle", "shard").cogroup(postings.groupBy("bundle", "shard")).applyInArrow(
            finish if last else send_on, BEST if last else f"{CARRIER}, {SCORES}")
    order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_first("doc_id"))
    return carriers.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "item_id", "rank", "doc_id", "score")


ship_by_value(__name__)
