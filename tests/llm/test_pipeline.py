"""All stages of the corpus pipeline in order, on texts made up for the test."""

from __future__ import annotations

import random

import corpus_pipeline


def test_stages_run_in_order_and_keep_clean_documents(spark, tmp_path):
    rng = random.Random(31)
    common = ["the", "of", "and", "to", "in", "is", "it", "for"]
    prose = lambda n: " ".join(rng.choice(common) if rng.random() < 0.5 else "".join(rng.choices("aeioubdstr", k=7))
                               for _ in range(n))
    clean = [prose(rng.randint(60, 400)) for _ in range(80)]
    texts = [*clean, clean[0], clean[0], clean[1], "buy now " * 100, "too short", None, "", prose(6000)]
    docs = spark.createDataFrame([(i, t, [None, "en"][i > 0], f"s{i % 3}", len(t or ""), "clash") for i, t in enumerate(texts)],
                                 "doc_id long, text string, lang string, source string, n_chars long, tokens string")
    kept, docs_columns = [], docs.columns
    for name, stage in corpus_pipeline.STAGES:
        docs.write.parquet(f"{tmp_path}/{len(kept)}")
        docs = stage(spark, spark.read.parquet(f"{tmp_path}/{len(kept)}"), str(tmp_path))
        kept.append({r.doc_id for r in docs.select("doc_id").collect()})
        assert docs.columns == docs_columns or name == "packing"
    good, distinct, different, mixed, packed = kept
    assert good == {*range(83), 87}
    assert distinct == good - {0, 1, 80}  # the copy with the largest id stays
    assert different == distinct
    assert packed == mixed <= different and len(mixed) > 0.8 * len(different)
    assert all(stage(spark, spark.read.parquet(f"{tmp_path}/0").where("false"), "").count() == 0
               for _, stage in corpus_pipeline.STAGES)
