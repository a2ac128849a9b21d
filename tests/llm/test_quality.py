"""The quality classifier on held-out labels, and the whole pipeline on small tables."""

import os

from pyspark.sql import functions as F

import corpus_pipeline
from textpulse.llm import jobs
from textpulse.llm.quality import classify_quality, signs


def test_held_out_labels(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.1")
    docs, bad = spark.read.parquet(f"{folder}/documents.parquet"), jobs.labelled_bad(spark, folder)
    held = F.crc32(F.col("doc_id").cast("string")) % 3 == 0
    got = classify_quality(docs, bad.where(~held)).join(bad.where(held), "doc_id")
    n = {(r.bad, r.keep): r["count"] for r in got.groupBy("bad", "keep").count().collect()}
    assert n[True, False] > 0.9 * (n[True, False] + n.get((True, True), 0)), n
    assert n[False, True] > 0.98 * (n[False, True] + n.get((False, False), 0)), n


def test_words_after_accented_and_non_latin_ones_are_signs():
    for text in ("été pourri partout", "это очень плохой текст", "这 是 坏 文本", "~ plain words"):
        words = [w for w in text.split() if w != "~"]
        assert set(words) <= signs(text).keys()
        assert signs(text)[words[-1]] == words[-2]


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, None, None), (2, "", "a", None), (2, "fine text", None, "en"), (None, "x", "a", "en")],
                                 "doc_id long, text string, source string, lang string")
    none = spark.createDataFrame([], "doc_id long, bad boolean")
    assert [r.keep for r in classify_quality(docs, none).collect()] == [True] * 4
    assert classify_quality(docs.limit(0), none).count() == 0


def test_pipeline_keeps_clean_documents(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    counts = []
    for name, stage in corpus_pipeline.STAGES[:4]:
        docs = corpus_pipeline.stored(stage(spark, docs, folder), name)
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        counts.append(docs.count())
    assert 700 < counts[1] < counts[0] < 1000 and counts[2] == counts[1]
    encoded = corpus_pipeline.encode(spark, docs, folder)
    assert encoded.count() == docs.count()
