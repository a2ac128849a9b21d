"""The Python hooks agree with the native operators."""

import re
import uuid

from pyspark.sql import functions as F

from textpulse.functions import Lexicon, label, scrub_text
from textpulse.functions.udfs import scorer_udf, text_udf
from textpulse.operators.reports import sentiment_share
from textpulse.tables import Tables

LEXICON = Lexicon.from_dict({"good": 60, "bad": -60}, {"very": 150}, ["not"])


def test_text_hook_matches_native_scrub(spark, small):
    def python_scrub(text):
        return re.sub(r"(@[A-Za-z0-9]+)|([^0-9A-Za-z \t])|(\w+://\S+)", " ", text).lower()

    texts = Tables(spark, small).tweet_rows.select("text").distinct()
    hook = text_udf(python_scrub)
    diff = texts.select(hook("text").alias("a"), scrub_text("text").alias("b")).where(F.col("a") != F.col("b"))
    assert diff.count() == 0


def test_scorer_hook_guards_nan_and_errors(spark):
    def make():
        def score(text):
            if text == "boom":
                raise TypeError("made-up failure for the test")
            if text == "nan":
                return float("nan")
            return 0.5 if "good" in text else -0.5
        return score
    rows = [("good day",), ("bad day",), ("boom",), ("nan",), (None,)]
    df = spark.createDataFrame(rows, "t string")
    got = [(r.s, r.l) for r in df.select(scorer_udf(make)("t").alias("s")).select("s", label("s").alias("l")).collect()]
    assert got == [(0.5, "positive"), (-0.5, "negative"), (0.0, "neutral"), (0.0, "neutral"), (0.0, "neutral")]


def test_share_by_group_sums_to_one(spark):
    rows = [("en", "positive"), ("en", "negative"), ("de", "neutral"), ("de", "neutral"), ("en", "positive")]
    df = spark.createDataFrame(rows, "language string, sentiment_analysis string")
    out = sentiment_share(df, by=("language",))
    sums = {r.language: r.s for r in out.groupBy("language").agg(F.sum("share").alias("s")).collect()}
    assert all(abs(v - 1.0) < 1e-12 for v in sums.values())
