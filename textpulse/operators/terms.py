"""Word-level reports over scrubbed post text."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import Lexicon, distinct_tokens, has_hit, tokens, week_start
from .enrich import ENRICHED_SQL
from .ranking import top_k_per_group


def top_terms_per_sentiment(enriched: DataFrame, k: int = 20) -> DataFrame:
    """The k words found in the most posts of each sentiment label."""
    terms = enriched.select(F.col("sentiment_analysis").alias("label"),
                            F.explode(distinct_tokens("text_cleaned")).alias("term"))
    counts = terms.groupBy("label", "term").agg(F.count(F.lit(1)).alias("tweets"))
    ranked = top_k_per_group(counts, ["label"], k, [F.col("tweets").desc(), F.col("term").asc()])
    return ranked.select("label", "rank", "term", "tweets")


def distinctive_terms_per_month(enriched: DataFrame, k: int = 10) -> DataFrame:
    """The k words of each month with the highest tf-idf against other months.

    tf counts occurrences in the month's posts; idf is ln(M / df) over the M
    months with posts, df being the months where the word occurs. Only the
    number of months reaches the driver.
    """
    rows = enriched.where(F.col("date").isNotNull()).select(F.substring("date", 1, 7).alias("month"), "text_cleaned")
    tf = (rows.select("month", F.explode(tokens("text_cleaned")).alias("term"))
          .groupBy("month", "term").agg(F.count(F.lit(1)).alias("tf")))
    months = rows.select("month").distinct().count()
    df_ = F.count(F.lit(1)).over(Window.partitionBy("term"))
    scored = tf.withColumn("score", (F.col("tf") * F.log(F.lit(float(months)) / df_)).cast("double"))
    scored = scored.where(F.col("score") > 0)
    ranked = top_k_per_group(scored, ["month"], k, [F.col("score").desc(), F.col("term").asc()])
    return ranked.select("month", "rank", "term", "tf", "score")


def lexicon_coverage(enriched: DataFrame, lexicon: Lexicon | DataFrame) -> DataFrame:
    """Share of each language's posts with at least one scored word."""
    if isinstance(lexicon, DataFrame):
        scored = lexicon.where(F.col("kind") == "polarity").select(F.col("word").alias("token"))
        words = enriched.select("text_cleaned").distinct().select("text_cleaned", F.explode(distinct_tokens("text_cleaned")).alias("token"))
        hits = words.join(scored, "token", "left_semi").select("text_cleaned", F.lit(True).alias("hit")).distinct()
        enriched, hit = enriched.join(hits, "text_cleaned", "left"), F.col("hit")
    else:
        hit = has_hit("text_cleaned", lexicon)
    agg = enriched.groupBy("language").agg(
        F.count(F.lit(1)).alias("tweets"), F.count_if(hit).cast("long").alias("hit_rows"))
    return agg.withColumn("coverage", (F.col("hit_rows") / F.col("tweets")).cast("double"))


def weekly_sentiment_drivers(enriched: DataFrame, lexicon_table: DataFrame) -> DataFrame:
    """What each scored word adds to the change in tone from one week to the next.

    A hit is one occurrence of a polarity word. ``shift`` is the change of the word's share of all hits, times its
    weight, so a week's shifts add up to the change in the mean weight of a hit. Weeks without hits, or
    after a week without any, have no rows.
    """
    scored = lexicon_table.where("kind = 'polarity' and word is not null").select("word", "weight")
    words = enriched.where(F.col("date").isNotNull()).select(
        week_start(F.to_date("date")).alias("week"), F.explode(tokens("text_cleaned")).alias("word"))
    hits = words.groupBy("week", "word").agg(F.count(F.lit(1)).alias("n")).join(scored, "word")
    # a week's hits count for itself and, as the hits before, for the next one
    turns = F.explode(F.array(F.struct(F.col("week"), F.col("n").alias("hits"), F.lit(0).cast("long").alias("prev_hits")),
                              F.struct(F.date_add("week", 7).alias("week"), F.lit(0).cast("long").alias("hits"), F.col("n").alias("prev_hits"))))
    both = (hits.select("word", "weight", turns.alias("t")).groupBy("t.week", "word", "weight")
            .agg(F.sum("t.hits").alias("hits"), F.sum("t.prev_hits").alias("prev_hits")))
    week = Window.partitionBy("week")
    both = both.withColumn("all", F.sum("hits").over(week)).withColumn("all_prev", F.sum("prev_hits").over(week))
    shift = F.col("weight") / 100 * (F.col("hits") / F.col("all") - F.col("prev_hits") / F.col("all_prev"))
    return both.where("`all` > 0 and all_prev > 0").select(
        F.col("week").cast("string").alias("week_start"), "word", "hits", "prev_hits", shift.cast("double").alias("shift"))


# Reference SQL (DuckDB, over views tweet_rows and lexicon) of the word reports.
TOP_TERMS_PER_SENTIMENT_SQL = r"""
WITH enriched AS (""" + ENRICHED_SQL + r"""),
t AS (SELECT sentiment_analysis AS label, unnest(list_distinct(regexp_extract_all(text_cleaned, '[a-z0-9]{2,}'))) AS term
      FROM enriched),
c AS (SELECT label, term, count(*) AS tweets FROM t GROUP BY label, term),
r AS (SELECT *, row_number() OVER (PARTITION BY label ORDER BY tweets DESC, term) AS rank FROM c)
SELECT label, CAST(rank AS INTEGER) AS rank, term, tweets FROM r WHERE rank <= 20
"""

DISTINCTIVE_TERMS_PER_MONTH_SQL = r"""
WITH enriched AS (""" + ENRICHED_SQL + r"""),
rows_ AS (SELECT substr(date, 1, 7) AS month, text_cleaned FROM enriched WHERE date IS NOT NULL),
t AS (SELECT month, unnest(regexp_extract_all(text_cleaned, '[a-z0-9]{2,}')) AS term FROM rows_),
tf AS (SELECT month, term, count(*) AS tf FROM t GROUP BY month, term),
m AS (SELECT count(DISTINCT month) AS months FROM rows_),
df AS (SELECT term, count(*) AS df FROM tf GROUP BY term),
s AS (SELECT tf.month, tf.term, tf.tf, tf.tf * ln(CAST(m.months AS DOUBLE) / df.df) AS score
      FROM tf JOIN df USING (term) CROSS JOIN m),
r AS (SELECT *, row_number() OVER (PARTITION BY month ORDER BY score DESC, term) AS rank FROM s WHERE score > 0)
SELECT month, CAST(rank AS INTEGER) AS rank, term, tf, score FROM r WHERE rank <= 10
"""

LEXICON_COVERAGE_SQL = r"""
WITH enriched AS (""" + ENRICHED_SQL + r"""),
x AS (SELECT text_cleaned, unnest(regexp_extract_all(text_cleaned, '[a-z0-9]{2,}')) AS tok
      FROM (SELECT DISTINCT text_cleaned FROM enriched)),
h AS (SELECT DISTINCT x.text_cleaned AS hit_text FROM x JOIN lexicon l ON l.word = x.tok AND l.kind = 'polarity')
SELECT language, count(*) AS tweets, count(h.hit_text) AS hit_rows,
       CAST(count(h.hit_text) AS DOUBLE) / count(*) AS coverage
FROM enriched e LEFT JOIN h ON h.hit_text = e.text_cleaned GROUP BY language
"""

WEEKLY_SENTIMENT_DRIVERS_SQL = r"""
WITH enriched AS (""" + ENRICHED_SQL + r"""),
t AS (SELECT date_trunc('week', CAST(date AS DATE)) AS week, unnest(regexp_extract_all(text_cleaned, '[a-z0-9]{2,}')) AS word
      FROM enriched WHERE date IS NOT NULL),
h AS (SELECT week, word, weight, count(*) AS n FROM t JOIN lexicon USING (word) WHERE kind = 'polarity' GROUP BY ALL),
a AS (SELECT week, sum(n) AS n FROM h GROUP BY week),
pairs AS (SELECT a.week, a.n AS n, b.n AS prev_n FROM a JOIN a b ON b.week + INTERVAL 7 DAY = a.week),
w AS (SELECT DISTINCT p.*, h.word, h.weight FROM pairs p JOIN h ON h.week IN (p.week, p.week - INTERVAL 7 DAY))
SELECT strftime(w.week, '%Y-%m-%d') AS week_start, w.word, coalesce(x.n, 0) AS hits, coalesce(y.n, 0) AS prev_hits,
       w.weight / 100.0 * (coalesce(x.n, 0) / CAST(w.n AS DOUBLE) - coalesce(y.n, 0) / CAST(w.prev_n AS DOUBLE)) AS shift
FROM w LEFT JOIN h x ON x.week = w.week AND x.word = w.word
       LEFT JOIN h y ON y.week + INTERVAL 7 DAY = w.week AND y.word = w.word
"""
