"""Human sentiment labels: majority votes and agreement tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .ranking import latest_per_tweet


def majority_labels(tweet_labels: DataFrame) -> DataFrame:
    """Per tweetid the label most of its rows give; a tie gives 'neutral'.

    Returns tweetid, human_label and the number of label rows.
    """
    votes = tweet_labels.groupBy("tweetid", "label").agg(F.count(F.lit(1)).alias("n"))
    per_post = votes.groupBy("tweetid").agg(
        F.max("n").alias("_top"),
        F.sum("n").alias("rows"),
        F.collect_list(F.struct("n", "label")).alias("_votes"),
    )
    winners = F.filter("_votes", lambda v: v["n"] == F.col("_top"))
    human = F.when(F.size(winners) == 1, winners[0]["label"]).otherwise(F.lit("neutral"))
    return per_post.select("tweetid", human.alias("human_label"), "rows")


def annotator_agreement(tweet_labels: DataFrame) -> DataFrame:
    """How often each annotator agrees with the majority label on posts
    labelled by two or more rows."""
    majority = majority_labels(tweet_labels)
    joined = tweet_labels.join(majority, "tweetid")
    shared = F.col("rows") >= 2
    agg = joined.groupBy("annotator").agg(
        F.count(F.lit(1)).alias("labels"),
        F.count_if(shared).cast("long").alias("shared"),
        F.count_if(shared & (F.col("label") == F.col("human_label"))).cast("long").alias("agreed"),
    )
    return agg.withColumn("rate", F.when(F.col("shared") > 0, F.col("agreed") / F.col("shared")).cast("double"))


def lexicon_annotator_agreement(tweet_labels: DataFrame, enriched: DataFrame) -> DataFrame:
    """Confusion table of majority human labels against the lexicon labels of
    each post's latest collected version. Only labelled posts are ranked."""
    majority = majority_labels(tweet_labels)
    labelled = enriched.join(majority.select("tweetid"), "tweetid", "left_semi")
    latest = latest_per_tweet(labelled).select("tweetid", F.col("sentiment_analysis").alias("lexicon_label"))
    return majority.join(latest, "tweetid").groupBy("human_label", "lexicon_label").agg(F.count(F.lit(1)).alias("tweets"))


# Reference SQL (DuckDB, over a view named tweet_labels) of annotator_agreement.
ANNOTATOR_AGREEMENT_SQL = r"""
WITH v AS (SELECT tweetid, label, count(*) AS n FROM tweet_labels GROUP BY tweetid, label),
m AS (SELECT tweetid, max(n) AS top, sum(n) AS rows FROM v GROUP BY tweetid),
h AS (SELECT m.tweetid, m.rows, CASE WHEN count(*) = 1 THEN min(v.label) ELSE 'neutral' END AS human
      FROM m JOIN v ON v.tweetid = m.tweetid AND v.n = m.top GROUP BY m.tweetid, m.rows),
j AS (SELECT l.annotator, l.label, h.rows, h.human FROM tweet_labels l JOIN h USING (tweetid))
SELECT annotator, count(*) AS labels,
       count(*) FILTER (WHERE rows >= 2) AS shared,
       count(*) FILTER (WHERE rows >= 2 AND label = human) AS agreed,
       CASE WHEN count(*) FILTER (WHERE rows >= 2) > 0
            THEN CAST(count(*) FILTER (WHERE rows >= 2 AND label = human) AS DOUBLE)
                 / count(*) FILTER (WHERE rows >= 2) END AS rate
FROM j GROUP BY annotator
"""


# Reference SQL (DuckDB) of the confusion table of human and lexicon labels.
def _lexicon_agreement_sql() -> str:
    from .ranking import LATEST_PER_TWEET_SQL

    return r"""
WITH latest AS (""" + LATEST_PER_TWEET_SQL + r"""),
v AS (SELECT tweetid, label, count(*) AS n FROM tweet_labels GROUP BY tweetid, label),
m AS (SELECT tweetid, max(n) AS top FROM v GROUP BY tweetid),
h AS (SELECT m.tweetid, CASE WHEN count(*) = 1 THEN min(v.label) ELSE 'neutral' END AS human_label
      FROM m JOIN v ON v.tweetid = m.tweetid AND v.n = m.top GROUP BY m.tweetid)
SELECT h.human_label, l.sentiment_analysis AS lexicon_label, count(*) AS tweets
FROM h JOIN latest l USING (tweetid) GROUP BY 1, 2
"""


LEXICON_ANNOTATOR_AGREEMENT_SQL = _lexicon_agreement_sql()
