"""Enrichment: the transform at the heart of every load.

``enrich_tweets`` turns collected rows into the 23-column enriched table. It
removes repeated records first (one shuffle over the raw columns, with a
map-side partial aggregate), then derives the day key, both cleaned texts and
the sentiment with native expressions, so the derivations run once per distinct
record and inside generated code. Deduplicating before deriving is equivalent to
deduplicating after: every derived column is a deterministic function of the
raw columns, which are themselves kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import day_key, label, polarity, scrub_text, strip_retweet_marker
from ..functions.sentiment import Lexicon
from ..schema import ENRICHED_COLUMNS, RECORD_COLUMNS, RENAMES


def dedup_full_rows(rows: DataFrame, file_column: str = "file_name") -> DataFrame:
    """One row per distinct record, ignoring the record index ``_c0``.

    NULLs compare equal. Copies inside one file collapse; the same post in two
    files stays twice, as do rows that differ in any counter. Idempotent.
    """
    columns = [c for c in RECORD_COLUMNS] + [file_column]
    return rows.select(*columns).dropDuplicates()


def derive_enriched(records: DataFrame, lexicon, file_column: str = "file_name") -> DataFrame:
    """Add the derived columns to already de-duplicated records, in output order.

    ``lexicon`` is a ``Lexicon`` (scored inline, no shuffle) or, for word lists
    too large to embed in the plan, the (word, kind, weight) table itself,
    which is then scored once per distinct text by a join.
    """
    out = records.withColumnsRenamed(RENAMES)
    out = out.withColumns({
        "filename": F.col(file_column),
        "date": day_key("tweet_creation_date"),
        "cleaned_text": strip_retweet_marker("text"),
        "text_cleaned": scrub_text("text"),
    })
    return with_sentiment(out, lexicon).select(*ENRICHED_COLUMNS)


def with_sentiment(rows: DataFrame, lexicon: Lexicon | DataFrame) -> DataFrame:
    """Add polarity and label of ``text_cleaned``, by a ``Lexicon`` or a word table of any size."""
    if isinstance(lexicon, DataFrame):
        scores = score_texts_by_join(rows.select("text_cleaned"), lexicon).select("text_cleaned", "sentiment")
        rows = rows.join(scores, "text_cleaned", "left")
    else:
        rows = rows.withColumn("sentiment", polarity("text_cleaned", lexicon))
    return rows.withColumn("sentiment_analysis", label("sentiment"))


def enrich_tweets(rows: DataFrame, lexicon, file_column: str = "file_name") -> DataFrame:
    """Collected rows -> enriched table (renamed fields, day key, cleaned texts,
    sentiment score and label), one row per distinct record."""
    return derive_enriched(dedup_full_rows(rows, file_column), lexicon, file_column)


def clean_texts(rows: DataFrame) -> DataFrame:
    """Both cleaned texts of every distinct post body (NULL is one body)."""
    texts = rows.select("text").distinct()
    return texts.select(
        "text",
        strip_retweet_marker("text").alias("cleaned_text"),
        scrub_text("text").alias("text_cleaned"),
    )


def score_texts(rows: DataFrame, lexicon: Lexicon | DataFrame) -> DataFrame:
    """Polarity and label of every distinct post body (NULL is one body)."""
    texts = rows.select("text").distinct().withColumn("text_cleaned", scrub_text("text"))
    return with_sentiment(texts, lexicon).select("text", "text_cleaned", "sentiment", "sentiment_analysis")


def score_texts_by_join(texts: DataFrame, lexicon_table: DataFrame, text_column: str = "text_cleaned") -> DataFrame:
    """Score scrubbed texts against a lexicon of any size with a join.

    For word lists too large to embed in the plan: tokens are exploded with
    their positions, looked up by an equi-join (Spark picks broadcast or
    shuffle by the lexicon's measured size), and regrouped per text. Each text
    is scored once, so repeated bodies cost nothing extra. Gives the same
    values as ``functions.polarity``.
    """
    from ..functions.text import tokens

    distinct = texts.select(text_column).distinct()
    exploded = distinct.select(text_column, F.posexplode(tokens(text_column)).alias("pos", "token"))
    lex = lexicon_table.select(F.col("word").alias("token"), "kind", "weight")
    tagged = exploded.join(lex, "token", "left")
    grouped = tagged.groupBy(text_column).agg(
        F.map_from_entries(F.collect_list(F.struct("pos", F.struct("kind", "weight")))).alias("by_pos")
    )

    def at(i, kind):
        e = F.try_element_at(F.col("by_pos"), i)
        return F.when(e["kind"] == kind, e["weight"].cast("long"))

    hits = F.filter(F.map_keys("by_pos"), lambda p: F.try_element_at(F.col("by_pos"), p)["kind"] == "polarity")

    def value(p):
        w = at(p, "polarity")
        m_prev = at(p - 1, "modifier")
        m = F.coalesce(m_prev, F.lit(100).cast("long"))
        raw = F.least(F.greatest(w * m, F.lit(-10000)), F.lit(10000))
        negated = at(p - 1, "negator").isNotNull() | (m_prev.isNotNull() & at(p - 2, "negator").isNotNull())
        return F.when(F.coalesce(negated, F.lit(False)), -raw).otherwise(raw * 2)

    values = F.transform(hits, value)
    n = F.size(values)
    total = F.aggregate(values, F.lit(0).cast("long"), lambda acc, v: acc + v)
    scored = grouped.select(
        text_column,
        F.when(n > 0, total / (F.lit(20000) * n)).otherwise(F.lit(0.0)).cast("float").alias("sentiment"),
    )
    no_tokens = distinct.join(scored, text_column, "left_anti").withColumn("sentiment", F.lit(0.0).cast("float"))
    out = scored.unionByName(no_tokens)
    return out.withColumn("sentiment_analysis", label("sentiment"))


# Reference SQL (DuckDB, over a view named tweet_rows): distinct records, and
# the enriched-row reports that do not depend on cleaning or scoring.
DISTINCT_RECORDS_SQL = r"""
SELECT DISTINCT userid, username, acctdesc, location, following, followers, totaltweets, usercreatedts,
       tweetid, tweetcreatedts, retweetcount, text, hashtags, language, coordinates, favorite_count,
       extractedts, file_name
FROM tweet_rows
"""

TWEETS_PER_DAY_SQL = r"""
SELECT strftime(timezone('UTC', tweetcreatedts), '%Y-%m-%d') AS date, count(*) AS tweets
FROM (""" + DISTINCT_RECORDS_SQL + r""") GROUP BY 1
"""

TWEETS_BY_LOCATION_SQL = r"""
SELECT location, count(*) AS tweets FROM (""" + DISTINCT_RECORDS_SQL + r""") GROUP BY 1
"""

TOP_LANGUAGES_SQL = r"""
SELECT language, tweets, CAST(row_number() OVER (ORDER BY tweets DESC, language ASC NULLS LAST) AS INTEGER) AS rank
FROM (SELECT language, count(*) AS tweets FROM (""" + DISTINCT_RECORDS_SQL + r""") GROUP BY 1)
ORDER BY tweets DESC, language ASC NULLS LAST LIMIT 10
"""


# Reference SQL (DuckDB, over views tweet_rows and lexicon) of the enriched
# table, written independently of the Spark expressions: scoring joins the
# tokens with the lexicon and looks back with window functions.
ENRICHED_SQL = r"""
WITH rec AS (
  SELECT DISTINCT userid, username, acctdesc, location, following, followers, totaltweets, usercreatedts,
         tweetid, tweetcreatedts, retweetcount, text, hashtags, language, coordinates, favorite_count,
         extractedts, file_name
  FROM tweet_rows),
cleaned AS (
  SELECT *,
    coalesce(regexp_replace(text, 'RT @[\p{L}\p{N}_]+: ', ' ', 'g'), 'invalid text') AS cleaned_text,
    coalesce(lower(regexp_replace(text, '@[A-Za-z0-9]+|[^0-9A-Za-z \t]|[\p{L}\p{N}_]+://[^\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+', ' ', 'g')), 'invalid text') AS text_cleaned
  FROM rec),
texts AS (SELECT DISTINCT text_cleaned FROM cleaned),
toks AS (
  SELECT text_cleaned, unnest(regexp_extract_all(text_cleaned, '[a-z0-9]{2,}')) AS tok,
         unnest(range(1, len(regexp_extract_all(text_cleaned, '[a-z0-9]{2,}')) + 1)) AS pos
  FROM texts),
tagged AS (
  SELECT t.text_cleaned, t.pos, l.kind, l.weight,
         lag(l.kind, 1) OVER w AS k1, lag(l.weight, 1) OVER w AS w1, lag(l.kind, 2) OVER w AS k2
  FROM toks t LEFT JOIN lexicon l ON l.word = t.tok
  WINDOW w AS (PARTITION BY t.text_cleaned ORDER BY t.pos)),
vals AS (
  SELECT text_cleaned,
    greatest(least(CAST(weight AS BIGINT) * CASE WHEN k1 = 'modifier' THEN w1 ELSE 100 END, 10000), -10000)
      * CASE WHEN k1 = 'negator' OR (k1 = 'modifier' AND k2 = 'negator') THEN -1 ELSE 2 END AS v
  FROM tagged WHERE kind = 'polarity'),
scores AS (
  SELECT text_cleaned, CAST(sum(v) AS DOUBLE) / (20000 * count(*)) AS s FROM vals GROUP BY text_cleaned)
SELECT c.userid, c.username, c.acctdesc AS account_description, c.location, c.following, c.followers,
       c.totaltweets, c.usercreatedts AS user_creation_date, c.tweetid, c.tweetcreatedts AS tweet_creation_date,
       c.retweetcount, c.text, c.hashtags, c.language, c.coordinates, c.favorite_count, c.extractedts,
       c.file_name AS filename, strftime(timezone('UTC', c.tweetcreatedts), '%Y-%m-%d') AS date,
       c.cleaned_text, c.text_cleaned, CAST(coalesce(s.s, 0.0) AS FLOAT) AS sentiment,
       CASE WHEN coalesce(s.s, 0.0) > 0 THEN 'positive' WHEN coalesce(s.s, 0.0) < 0 THEN 'negative'
            ELSE 'neutral' END AS sentiment_analysis
FROM cleaned c LEFT JOIN scores s USING (text_cleaned)
"""

CLEAN_TWEET_TEXT_SQL = r"""
SELECT DISTINCT text, cleaned_text, text_cleaned FROM (""" + ENRICHED_SQL + r""")
"""

SCORE_TWEET_SENTIMENT_SQL = r"""
SELECT DISTINCT text, text_cleaned, sentiment, sentiment_analysis FROM (""" + ENRICHED_SQL + r""")
"""
