"""Turn a documents table into packed training sequences.

Five stages run in order, each on everything the one before it kept: quality
rules, exact de-duplication, near-duplicate removal, mixing sources to target
weights, and packing. Every stage but the last returns the columns of
``documents``. ``run`` writes each stage's result to the shared folder, so a
stage is computed once and a lost executor costs no earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplens.llm import exact_dedup, mixing, near_duplicates, packing, quality_rules
from shoplens.llm.queries import (END_ID, LANGUAGES, LENGTHS, WORD_TOKENIZER, documents, mixing_levels,
                                  tokenizer_file)
from shoplens.llm.storage import materialize


def reject_poor(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules."""
    return quality_rules.keep_good(docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return exact_dedup.drop_copies(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_duplicates.keep_one_per_group(docs, shingle=3, max_bits=2)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Shift the mix towards the target weights using nine tenths of the tokens, no document twice."""
    return mixing.mix(docs, mixing_levels(), [LENGTHS, LANGUAGES, {}], mixing.word_count(), budget_share=0.9,
                      max_epochs=1).select("doc.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into 4,096-token sequences."""
    return packing.pack(docs, tokenizer_file(WORD_TOKENIZER), size=4096, end_id=END_ID)


STAGES = [
    ("quality rules", reject_poor),
    ("exact dedup", drop_exact_copies),
    ("near-duplicate removal", drop_near_duplicates),
    ("source mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``; returns the packed pieces."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), f"pipeline-{name.replace(' ', '-')}")
    return docs
