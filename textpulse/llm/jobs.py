"""Ready-made jobs ``(spark, folder) -> DataFrame`` over the corpus tables of a folder.

The folder holds ``documents`` (doc_id, text, lang, source, n_chars), ``labels``
(doc_id, quality, toxic), ``embeddings`` (vec_id, embedding, label) and ``benchmark`` (item_id,
text) as Parquet.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textpulse.llm import (
    bpe, codebooks, contamination, forest, langid, mixing, neardup, negatives, passages, ppm, quality, substrings, vectors,
)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_model(path: str | None = None) -> str:
    """The JSON text of a tokenizer file, by default of the byte-level BPE in TOKENIZER_DIR."""
    return Path(path or Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")).read_text(encoding="utf-8")


def encode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and digests of ids and decoded text of every document."""
    return bpe.encode(_table(spark, folder, "documents"), tokenizer_model(), digests=True)


def remove_repeated_substrings(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the 200-byte strings that the corpus repeats."""
    return substrings.remove_repeats(_table(spark, folder, "documents")).drop("kept")


def mix_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a 3 : 1 : 2 mix of the sources takes of every document, 150% of all words in total."""
    return mixing.mix_sources(_table(spark, folder, "documents"), [3, 1, 2], 1.5, keep=["doc_id"])


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return neardup.near_duplicates(_table(spark, folder, "documents"))


def labelled_bad(spark: SparkSession, folder: str) -> DataFrame:
    """Labels as (doc_id, bad): documents of low quality and toxic ones are bad."""
    return _table(spark, folder, "labels").select("doc_id", ((F.col("quality") == 0) | (F.col("toxic") == 1)).alias("bad"))


def classify_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Chance that each document is bad, and whether to keep it."""
    return quality.classify_quality(_table(spark, folder, "documents"), labelled_bad(spark, folder))


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document; a fifth of them by id is held out from learning."""
    docs = _table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    found = langid.identify(docs, ~held_out)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """About the 20 nearest embeddings of every twentieth one."""
    return forest.nearest(_table(spark, folder, "embeddings"), F.col("id") % 20 == 0)


def exact_top_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Exactly the 20 highest integer inner products of every twentieth embedding."""
    return vectors.exact_top(_table(spark, folder, "embeddings"), F.col("id") % 20 == 0)


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document; a seventh of them by id is held out from training."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    return ppm.score(_table(spark, folder, "documents"), ~held_out).withColumn("held_out", held_out)


def find_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of 50 words or more that occur nearly unchanged in several places."""
    return passages.repeated_passages(_table(spark, folder, "documents"))


def mine_hard_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives of every hundredth embedding; every seventh one first moves to the next label."""
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return negatives.hard_negatives(_table(spark, folder, "embeddings").withColumn("label", moved), F.col("id") % 100 == 0)


def compress_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Eight-byte codes of all embeddings with their errors, each and by label."""
    codes, books = codebooks.compress(_table(spark, folder, "embeddings"), keep={"label": F.col("label")})
    return codebooks.with_group_error(codes, "label").select(
        F.col("id").alias("vec_id"), "code", "error", "label_error", F.lit(codebooks.fingerprint(books)).alias("codebooks_sha256"))


def find_benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that lie in passages of ten words from benchmark items."""
    found = contamination.contaminated(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", "n_items", F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"), "items", "spans")
