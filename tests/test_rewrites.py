"""Named tables, corrections and reports that follow a loaded table, also after stops and repeated runs."""

import pytest
from pyspark.sql import functions as F
from textpulse.functions.sentiment import Lexicon, polarity
from textpulse.operators.enrich import enrich_tweets, score_texts_by_join
from textpulse.tables import Tables


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def files_of_days(target, spark):
    listed = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(target).select("path")
    return {r.path for r in listed.collect()}


def test_long_word_lists_score_like_the_join(spark, small):
    t = Tables(spark, small)
    words = t.lexicon().entries + tuple((f"w{i}", "polarity", i % 7 - 3) for i in range(4000))
    texts = t.tweet_rows.select(F.concat_ws(" ", F.lower("text"), F.concat(F.lit("w"), F.col("_c0") % 5000)).alias("text_cleaned")).distinct()
    table = spark.createDataFrame(words, "word string, kind string, weight int")
    want = score_texts_by_join(texts, table).select("text_cleaned", "sentiment")
    assert _rows(texts.select("text_cleaned", polarity("text_cleaned", Lexicon(words)))) == _rows(want)
