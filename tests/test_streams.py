"""Streaming batches may be replayed, arrive late or overlap; results equal the batch version."""

from textpulse.functions import hashtag_list
from textpulse.operators.enrich import enrich_tweets


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_hashtag_lists(spark):
    # made up for the test: lists as the collector prints them, and broken ones
    cases = {"[{'text': 'A', 'indices': [0, 1]}, {'text': \"b'c\"}, {'text': 'a'}]": ["a", "b'c"], ' [{"text": "x"}] ': ["x"], "[]": [],
             "[{'text': 'a'}] junk]": [], "[{'text': 'a'}][]": [], "[{'text': 'a'}], [{'text': 'b'}]": [], "[{'text': 'a'": [], "x": [], None: []}
    rows = spark.createDataFrame([(k,) for k in cases], "hashtags string").select("hashtags", hashtag_list("hashtags").alias("tags"))
    assert {r.hashtags: r.tags for r in rows.collect()} == cases
