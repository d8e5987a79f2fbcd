"""Every operator applied to a whole ``documents`` table with production parameters.

Each function takes ``(spark, data_folder)`` and returns one lazy DataFrame.
Tokenizer files are looked up in the folder that the environment variable
``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm import (exact_dedup, language_model, merkle_manifest, mixing, near_duplicates, packing,
                          quality_classifier, quality_rules, ranked_search, repeated_passages, secret_scan,
                          token_counts, token_store)
from shoplens.sources.tables import table_path

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"
END_ID = 2

# Target weights per level: document length, then language, then source. What is not named weighs 1.
LENGTHS = {"long": 3.0, "medium": 2.0, "short": 1.0}
LANGUAGES = {"en": 6.0, "de": 2.0, "fr": 2.0, "es": 2.0}


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "documents"))


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which document stays of each group of equal texts."""
    return exact_dedup.mark_copies(documents(spark, data_dir)).withColumnRenamed("digest", "text_sha256")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as pieces of 4,096-token training sequences."""
    return packing.pack(documents(spark, data_dir), tokenizer_file(WORD_TOKENIZER), size=4096, end_id=END_ID)


def near_duplicates_by_simhash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = near_duplicates.near_duplicate_groups(documents(spark, data_dir), shingle=3, max_bits=2)
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")


def mixing_levels() -> dict:
    return {"length": mixing.length_class(mixing.word_count()), "lang": F.col("lang"), "source": F.col("source")}


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents chosen, and how often, for a mix of as many tokens as there are, with small sources repeated."""
    mixed = mixing.mix(documents(spark, data_dir), mixing_levels(), [LENGTHS, LANGUAGES, {}], mixing.word_count(),
                       budget_share=1.0, max_epochs=4)
    return mixed.select("doc.doc_id", "epoch", "tokens", "length", "lang", "source")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measurements and verdict of the quality rules for every document."""
    docs = documents(spark, data_dir)
    return quality_rules.judge(docs, quality_rules.language_references(docs)).select("doc.doc_id", "quality.*")


def section_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens in the title line and in the body of every document."""
    return token_counts.count_tokens(documents(spark, data_dir), tokenizer_file(BYTE_TOKENIZER))


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as binary token shards and read every document back."""
    return token_store.read_store(token_store.write_store(documents(spark, data_dir), tokenizer_file(BYTE_TOKENIZER),
                                                          end_id=END_ID))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document by a model that never saw the labels of the held-out third."""
    docs = documents(spark, data_dir)
    held_out = quality_classifier.fold(F.col("doc_id"), 3) == 1
    labels = spark.read.parquet(table_path(data_dir, "labels")).where(~held_out)
    scores = quality_classifier.score(docs, quality_classifier.train(docs, labels))
    return scores.select("doc_id", held_out.alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def without_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What remains of every document without passages of 200 bytes or more that occur elsewhere."""
    return repeated_passages.remove_repeats(documents(spark, data_dir), length=200, keep_text=False).drop("kept_text")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of every document under a model learned from nine tenths of them."""
    held_out = quality_classifier.fold(F.col("doc_id"), 10) == 0
    return language_model.score_documents(documents(spark, data_dir), held_out)


def secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in every document: counts of the basic kinds, a digest of their places, and all places."""
    found = secret_scan.find_secrets(documents(spark, data_dir))
    basic = [rule.kind for rule in secret_scan.BASE_RULES]
    of = lambda *kinds: F.filter("found", lambda secret: secret["kind"].isin(*kinds))
    return found.select("doc_id", *[F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in basic],
                        F.sha2(secret_scan.spelled(of(*basic)), 256).alias("base_sha256"),
                        secret_scan.spelled(F.col("found")).alias("spans"))


def verified_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merkle tree over all documents, and whether each still belongs to it after every seventh was tampered with.

    Tampering adds one to ``n_chars`` of the rows whose id has a checksum divisible by seven.
    """
    columns = ["doc_id", "source", "lang", "n_chars", "text"]
    altered = [F.col(c) + 1 if c == "n_chars" else F.col(c) for c in columns]
    chosen = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 0
    manifest = merkle_manifest.build_manifest(documents(spark, data_dir), columns, carry={
        "altered": F.when(chosen, merkle_manifest.row_digest(altered))})
    siblings = F.array_join(F.transform("proof", lambda step: F.concat(step["before"], step["after"])), "")
    folded = merkle_manifest.fold(F.coalesce("altered", "leaf"), F.col("proof"))
    return manifest.select("doc_id", "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"),
                           folded.alias("folded_root")).withColumn("verified", F.col("folded_root") == F.col("root"))


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return ranked_search.search(documents(spark, data_dir), spark.read.parquet(table_path(data_dir, "benchmark")))
