"""Golden cases for cleaning, scoring and hashtag parsing."""

from hypothesis import given, settings
from hypothesis import strategies as st

from textpulse.functions import Lexicon, hashtag_list, polarity, scrub_text, strip_retweet_marker

CLEANING = [
    ["RT @bob: Good news!", " Good news!", "rt    good news "],
    ["rt @bob: hi", "rt @bob: hi", "rt    hi"],
    ["x RT @é: y", "x  y", "x rt     y"],
    ["@a_b hi", "@a_b hi", "  b hi"],
    ["see https://t.co/x1, ok", "see https://t.co/x1, ok", "see   ok"],
    ["caféhttp://x y", "caféhttp://x y", "  y"],
    ["http://x good", "http://x good", "  good"],
    ["#Peace now", "#Peace now", " peace now"],
    ["isn't good", "isn't good", "isn t good"],
    ["a\nb\tc", "a\nb\tc", "a b\tc"],
    ["a &amp; b", "a &amp; b", "a  amp  b"],
    ["café", "café", "caf "],
    ["Мир 😀", "Мир 😀", "     "],
    ["", "", ""],
    [None, "invalid text", "invalid text"],
]

LEXICON = Lexicon.from_dict(
    {"best": 90, "great": 80, "good": 60, "safe": 50, "hopeful": 40,
     "sad": -50, "bad": -60, "stupid": -70, "terrible": -100},
    {"very": 150, "slightly": 50}, ["no", "not", "never"])

SCORES = [["good", 0.6], ["very good", 0.9], ["not good", -0.3], ["not a good day", -0.3],
          ["not very good", -0.45], ["very terrible", -1.0], ["slightly sad", -0.25],
          ["good bad", 0.0], ["great but sad", 0.15], ["isn t good", 0.6],
          ["not today good", 0.6], ["invalid text", 0.0], ["", 0.0]]


def test_cleaning_cases(spark):
    df = spark.createDataFrame([(c[0],) for c in CLEANING], "text string")
    got = df.select(strip_retweet_marker("text").alias("a"), scrub_text("text").alias("b")).collect()
    assert [(r.a, r.b) for r in got] == [(c[1], c[2]) for c in CLEANING]


def test_scoring_cases(spark):
    df = spark.createDataFrame([(c[0],) for c in SCORES], "t string")
    got = [r.p for r in df.select(polarity("t", LEXICON).alias("p")).collect()]
    for (text, want), value in zip(SCORES, got):
        assert abs(value - want) < 1e-6, text


def test_hashtags_parse_both_quotes_and_fold_case(spark):
    # made-up hashtag lists, including a broken one
    rows = [("[{'text': 'Peace', 'indices': [1, 2]}, {'text': 'PEACE'}, {\"text\": \"Мир\"}]",),
            ("[]",), (None,), ("not a list",)]
    df = spark.createDataFrame(rows, "h string")
    got = [sorted(r.t) for r in df.select(hashtag_list("h").alias("t")).collect()]
    assert got == [["peace", "мир"], [], [], []]


@settings(max_examples=12, deadline=None)
@given(st.lists(st.text(max_size=40), min_size=1, max_size=20))
def test_scrubbed_text_alphabet(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    for r in df.select(scrub_text("text").alias("c"), polarity(scrub_text("text"), LEXICON).alias("p")).collect():
        assert set(r.c) <= set("abcdefghijklmnopqrstuvwxyz0123456789 \t")
        assert -1.0 <= r.p <= 1.0


def test_join_scorer_equals_inline(spark, small):
    from textpulse.operators.enrich import enrich_tweets
    from textpulse.tables import Tables

    t = Tables(spark, small)
    inline = enrich_tweets(t.tweet_rows, t.lexicon())
    joined = enrich_tweets(t.tweet_rows, t.read("lexicon"))
    assert sorted(map(tuple, inline.collect()), key=repr) == sorted(map(tuple, joined.collect()), key=repr)


def test_large_lexicon_works_in_every_job(spark, small):
    from textpulse.functions.sentiment import MAX_INLINE_WORDS
    from textpulse.operators import enrich, terms
    from textpulse.tables import Tables

    t = Tables(spark, small)
    filler = spark.range(MAX_INLINE_WORDS).selectExpr("concat('zz', id, 'zz') AS word", "'polarity' AS kind", "5 AS weight")
    large = t.read("lexicon").unionByName(filler)
    rows = t.tweet_rows
    for job in (lambda words: enrich.score_texts(rows, words),
                lambda words: terms.lexicon_coverage(enrich.enrich_tweets(rows, words), words)):
        assert sorted(map(tuple, job(large).collect()), key=repr) == sorted(map(tuple, job(t.lexicon()).collect()), key=repr)
