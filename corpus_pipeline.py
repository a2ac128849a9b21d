"""Raw documents to a mixed, tokenized training corpus.

Each stage takes ``(spark, docs, sf_dir)`` and works on all documents that the one before it
kept; ``run`` writes every result as Parquet and hands it on. All but the last return the
columns of ``documents``, and other columns that the input may have, whatever their names.
Null texts stay null, and an empty table stays empty. Rows may repeat; ids that several rows share, or that are
null, are handled row by row from the second stage on. The first one judges all rows of an id together and keeps
rows without one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textpulse.llm import bpe, jobs, mixing, neardup, quality, substrings
from textpulse.llm.store import stored


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that the quality classifier rejects."""
    judged = quality.classify_quality(docs, jobs.labelled_bad(spark, sf_dir))
    return docs.join(judged.where("not keep").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def keep_one_of_each_class(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of every near-duplicate class: that with the smallest id, or the first row where ids aren't unique."""
    columns, row = docs.columns, "doc_id"
    if not docs.groupBy(row).count().where((F.col("count") > 1) | F.isnull(row)).isEmpty():
        row = "row_of_" + max(columns, key=len)  # longer than any name, so it can't clash
        docs = stored(docs.withColumn(row, F.monotonically_increasing_id()), "numbered")
    classes = neardup.near_duplicates(docs, row_id=row)
    return docs.join(classes.where(F.col(row) != F.col("class_id")).select(row), row, "left_anti").select(columns)


def _numbered(docs: DataFrame) -> tuple[DataFrame, dict[str, str]]:
    """``docs`` with numbered column names, which can't clash with an operator's own, and those names."""
    names = {c: f"column{i}" for i, c in enumerate(docs.columns)}
    return docs.toDF(*names.values()), names


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cuts repeated 200-byte strings out of the texts. Characters cut in half go with them."""
    rows, names = _numbered(docs)
    left = substrings.remove_repeats(rows, row_id=names["doc_id"], text=names["text"], keep=rows.columns)
    valid, mark, before = F.make_valid_utf8(F.col("kept").cast("string")), F.lit("\ufffd"), F.col(names["text"])
    # half characters become marks; a text that has such marks of its own keeps them all
    cut = F.when(F.contains(before, mark), valid).otherwise(F.replace(valid, mark, F.lit("")))
    text = F.when(F.col("n_removed") == 0, before).otherwise(cut)
    new = {"text": text, "n_chars": F.length(text).cast("long")}
    return left.select(*[new.get(c, F.col(names[c])).alias(c) for c in docs.columns])


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeats or drops documents so that the sources meet their target weights."""
    rows, names = _numbered(docs)
    mixed = mixing.mix_sources(rows, [3, 1, 2], 1.5, row_id=names["doc_id"], text=names["text"], source=names["source"])
    copies = F.when(F.col("size") > 0, F.col("taken") / F.col("size")).otherwise(0).cast("int")
    return mixed.select(*rows.columns, F.explode(F.array_repeat(F.lit(0), copies))).select(*rows.columns).toDF(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document of the mix."""
    return bpe.encode(docs, jobs.tokenizer_model())


STAGES = [
    ("quality", keep_good),
    ("near_duplicates", keep_one_of_each_class),
    ("repeated_substrings", cut_repeats),
    ("mix", mix),
    ("encode", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages in turn over the ``documents`` of a folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
