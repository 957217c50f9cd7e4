"""The whole corpus pipeline on a small table with odd rows and columns of clashing names."""

from __future__ import annotations

import random

import corpus_pipeline
from pyspark.sql import functions as F


def test_pipeline_keeps_clean_documents_of_an_odd_table(spark, scratch_dir):
    # Made up: two invented languages, copies, a leaked benchmark text and rows without text, id or label.
    draw = random.Random(6)
    words = {"xx": ["tha", "ing", "wher", "ly", "ock"], "yy": ["schö", "ung", "keit", "ver", "lich"]}
    texts = [(lang, " ".join(draw.choice(words[lang]) + draw.choice("aeiou") for _ in range(70))) for _ in range(120) for lang in ["xx", "yy"]]
    leaked = " ".join(draw.choice(words["xx"]) + draw.choice("aeiou") for _ in range(40))
    rows = [(i, text, lang, "s", len(text)) for i, (lang, text) in enumerate(texts)]
    rows += [(900 + i, texts[5][1], "yy", "s", 0) for i in range(9)]
    rows += [(950, "so " + leaked + " and on", "xx", "s", 0), (951, None, "xx", None, None), (952, "", None, None, None), (953, texts[3][1], None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    for name in ("_copy", "_found", "_leaks", "copy_id", "component_id", "leaks", "found"):
        docs = docs.withColumn(name, F.lit("x"))
    docs.write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([(1, leaked), (2, None), (None, "x")], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    kept = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, scratch_dir)
        assert kept.columns == docs.columns, name
    found = corpus_pipeline.run(spark, scratch_dir).collect()
    assert sorted(r.doc_id for r in found) == list(range(240))
    assert all(r.lossless for r in found)


def test_pipeline_of_an_empty_table(spark, scratch_dir):
    spark.createDataFrame([], "doc_id long, text string, lang string").write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    assert corpus_pipeline.run(spark, scratch_dir).isEmpty()
