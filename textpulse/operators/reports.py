"""Dashboard and trend reports over the enriched table.

Every report is a grouped aggregation with map-side partial results, so the
shuffle carries one row per group and partition, not one per post. Windows are
only applied to the aggregated rows (days, weeks, hashtags per day), whose
number is bounded by the calendar or the vocabulary, never by the post count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import hashtag_list, is_repost, iso_weekday, normalize_place, utc_day, utc_hour, week_start
from .ranking import LATEST_PER_TWEET_SQL, latest_per_tweet, top_k, top_k_per_group, with_position


def _count_label(label: str) -> Column:
    return F.count_if(F.col("sentiment_analysis") == label).cast("long").alias(label)


# The dashboard's charts and the column that each counts.
CHARTS = {"sentiment": "sentiment_analysis", "day": "date", "language": "language", "location": "location"}


def dashboard_charts(enriched: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Posts per sentiment, day, language and location in one pass: (*by, chart, category, tweets)."""
    values = F.array(*[F.struct(F.lit(k).alias("chart"), F.col(c).alias("category")) for k, c in CHARTS.items()])
    return enriched.select(*by, F.inline(values)).groupBy(*by, "chart", "category").agg(F.count("*").alias("tweets"))


def sentiment_share(enriched: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Number and share of posts per sentiment label (the dashboard pie),
    optionally within groups ``by`` (for example per language)."""
    counts = enriched.groupBy(*by, F.col("sentiment_analysis").alias("label")).agg(
        F.count(F.lit(1)).alias("tweets"))
    total = F.sum("tweets").over(Window.partitionBy(*by))
    return counts.withColumn("share", (F.col("tweets") / total).cast("double"))


def tweets_per_day(enriched: DataFrame) -> DataFrame:
    """Posts per UTC posting day; NULL days form one row."""
    return enriched.groupBy("date").agg(F.count(F.lit(1)).alias("tweets"))


def sentiment_per_day(enriched: DataFrame) -> DataFrame:
    """Positive, neutral and negative post counts per posting day."""
    return enriched.groupBy("date").agg(_count_label("positive"), _count_label("neutral"), _count_label("negative"))


def tweets_by_location(enriched: DataFrame) -> DataFrame:
    """Posts per author location exactly as stored (the dashboard map)."""
    return enriched.groupBy("location").agg(F.count(F.lit(1)).alias("tweets"))


def top_categories(enriched: DataFrame, column: str = "language", k: int = 10) -> DataFrame:
    """The k values of ``column`` with the most posts (the dashboard bar chart).

    Ordered by count descending, then value ascending with NULL last.
    """
    counts = enriched.groupBy(column).agg(F.count(F.lit(1)).alias("tweets"))
    return top_k(counts, k, [F.col("tweets").desc(), F.col(column).asc_nulls_last()]).select(column, "tweets", "rank")


def hashtag_sentiment_counts(enriched: DataFrame) -> DataFrame:
    """Posts per lower-cased hashtag and sentiment label."""
    tags = enriched.select(F.explode(hashtag_list("hashtags")).alias("hashtag"),
                           F.col("sentiment_analysis").alias("label"))
    return tags.groupBy("hashtag", "label").agg(F.count(F.lit(1)).alias("tweets"))


def normalized_location_counts(enriched: DataFrame) -> DataFrame:
    """Posts and distinct authors per normalized location (case and blanks folded)."""
    keyed = enriched.select(normalize_place("location").alias("location_key"), "userid")
    return keyed.groupBy("location_key").agg(F.count(F.lit(1)).alias("tweets"),
                                             F.countDistinct("userid").alias("users"))


def sentiment_by_language(enriched: DataFrame) -> DataFrame:
    """Label counts and mean polarity per language code."""
    return enriched.groupBy("language").agg(
        F.count(F.lit(1)).alias("tweets"),
        _count_label("positive"), _count_label("neutral"), _count_label("negative"),
        F.avg(F.col("sentiment").cast("double")).alias("mean_sentiment"),
    )


def language_mix_per_day(enriched: DataFrame) -> DataFrame:
    """Share of each language among each day's posts."""
    counts = (enriched.where(F.col("date").isNotNull())
              .groupBy("date", "language").agg(F.count(F.lit(1)).alias("tweets")))
    day_total = F.sum("tweets").over(Window.partitionBy("date"))
    return counts.withColumn("share", (F.col("tweets") / day_total).cast("double"))


def retweet_share_per_day(enriched: DataFrame) -> DataFrame:
    """Daily count and share of reposts ('RT @' prefix)."""
    daily = (enriched.where(F.col("date").isNotNull())
             .groupBy("date").agg(F.count(F.lit(1)).alias("tweets"),
                                  F.count_if(is_repost("text")).cast("long").alias("retweets")))
    return daily.withColumn("share", (F.col("retweets") / F.col("tweets")).cast("double"))


def _daily_calendar(enriched: DataFrame) -> DataFrame:
    """Per calendar day from the first to the last posting day: row count and
    sentiment sum, zero-filled. One row per day, so later windows are tiny."""
    daily = (enriched.where(F.col("date").isNotNull())
             .groupBy("date").agg(F.count(F.lit(1)).alias("tweets"),
                                  F.sum(F.col("sentiment").cast("double")).alias("sent_sum"),
                                  F.count("sentiment").alias("sent_n")))
    span = daily.agg(F.min(F.to_date("date")).alias("lo"), F.max(F.to_date("date")).alias("hi"))
    days = span.select(F.explode(F.sequence("lo", "hi")).alias("day")).select(F.col("day").cast("string").alias("date"))
    filled = days.join(daily, "date", "left").na.fill(0, ["tweets", "sent_n"])
    return filled


def daily_sentiment_moving_average(enriched: DataFrame) -> DataFrame:
    """Daily volume and mean sentiment, smoothed over a trailing 7-day window
    of calendar days (days without posts count as zero)."""
    cal = _daily_calendar(enriched)
    w = Window.orderBy("date").rowsBetween(-6, 0)
    sum7 = F.sum("sent_sum").over(w)
    n7 = F.sum("sent_n").over(w)
    return cal.select(
        "date",
        F.col("tweets").cast("long").alias("tweets"),
        F.when(F.col("sent_n") > 0, F.col("sent_sum") / F.col("sent_n")).alias("mean_sentiment"),
        F.avg(F.col("tweets").cast("double")).over(w).alias("avg7_tweets"),
        F.when(n7 > 0, sum7 / n7).alias("avg7_sentiment"),
    )


def daily_volume_anomalies(enriched: DataFrame, days: int = 28, threshold: float = 3.0) -> DataFrame:
    """Flag days whose volume departs from the previous ``days`` calendar days
    by at least ``threshold`` population standard deviations."""
    cal = _daily_calendar(enriched)
    w = Window.orderBy("date").rowsBetween(-days, -1)
    full = F.count(F.lit(1)).over(w) == days
    t = F.col("tweets").cast("double")
    out = cal.select(
        "date", F.col("tweets").cast("long").alias("tweets"),
        F.when(full, F.avg(t).over(w)).alias("mean28"),
        F.when(full, F.stddev_pop(t).over(w)).alias("std28"),
    )
    z = F.when(F.col("std28").isNotNull() & (F.col("std28") != 0),
               (F.col("tweets") - F.col("mean28")) / F.col("std28"))
    out = out.withColumn("z", z)
    return out.withColumn("anomaly", F.coalesce(F.abs("z") >= threshold, F.lit(False)))


def week_over_week_sentiment_change(enriched: DataFrame) -> DataFrame:
    """Weekly (Monday-Sunday) positive and negative shares, and the change in
    positive share from the calendar week before."""
    weekly = (enriched.where(F.col("date").isNotNull())
              .withColumn("week_start", week_start(F.to_date("date")).cast("string"))
              .groupBy("week_start").agg(F.count(F.lit(1)).alias("tweets"),
                                         _count_label("positive"), _count_label("negative")))
    weekly = weekly.select(
        "week_start", "tweets",
        (F.col("positive") / F.col("tweets")).alias("positive_share"),
        (F.col("negative") / F.col("tweets")).alias("negative_share"),
    )
    prev = weekly.select(
        F.date_add(F.to_date("week_start"), 7).cast("string").alias("week_start"),
        F.col("positive_share").alias("_prev"),
    )
    out = weekly.join(prev, "week_start", "left")
    return out.withColumn("positive_change", F.col("positive_share") - F.col("_prev")).drop("_prev")


def _day_hashtag_counts(enriched: DataFrame) -> DataFrame:
    tags = enriched.where(F.col("date").isNotNull()).select("date", F.explode(hashtag_list("hashtags")).alias("hashtag"))
    return tags.groupBy("date", "hashtag").agg(F.count(F.lit(1)).alias("tweets"))


def top_hashtags_per_day(enriched: DataFrame, k: int = 5) -> DataFrame:
    """The k most used hashtags of each posting day (ties by hashtag)."""
    counts = _day_hashtag_counts(enriched)
    ranked = top_k_per_group(counts, ["date"], k, [F.col("tweets").desc(), F.col("hashtag").asc()])
    return ranked.select("date", "rank", "hashtag", "tweets")


def trending_hashtags(enriched: DataFrame) -> DataFrame:
    """Day-over-day lift (tweets + 1) / (previous day's tweets + 1) of every hashtag."""
    counts = _day_hashtag_counts(enriched)
    prev = counts.select(F.date_add(F.to_date("date"), 1).cast("string").alias("date"), "hashtag",
                         F.col("tweets").alias("prev_tweets"))
    out = counts.join(prev, ["date", "hashtag"], "left").na.fill(0, ["prev_tweets"])
    return out.withColumn("lift", ((F.col("tweets") + 1) / (F.col("prev_tweets") + 1)).cast("double"))


def sentiment_by_hashtag_per_week(enriched: DataFrame) -> DataFrame:
    """Weekly posts and mean polarity of every hashtag, and its place by use over all weeks (ties by hashtag)."""
    tags = enriched.where(F.col("date").isNotNull()).select(
        week_start(F.to_date("date")).cast("string").alias("week_start"), F.explode(hashtag_list("hashtags")).alias("hashtag"),
        F.col("sentiment").cast("double").alias("sentiment"))
    weekly = tags.groupBy("week_start", "hashtag").agg(F.count(F.lit(1)).alias("tweets"), F.avg("sentiment").alias("mean_sentiment"))
    uses = weekly.groupBy("hashtag").agg(F.sum("tweets").alias("uses"))
    ranked = with_position(uses, [F.col("uses").desc(), F.col("hashtag").asc()], "usage_rank")
    return weekly.join(ranked.drop("uses"), "hashtag").select("week_start", "hashtag", "tweets", "mean_sentiment", "usage_rank")


def hashtag_cooccurrence(enriched: DataFrame) -> DataFrame:
    """Posts holding each unordered pair of distinct hashtags (tag_a < tag_b).

    Pairs are formed inside one post's own short hashtag list, then counted
    with a partial aggregation.
    """
    tags = enriched.select(F.array_sort(hashtag_list("hashtags")).alias("h"))
    pairs = tags.select(F.explode(F.flatten(F.transform(
        "h", lambda x, i: F.transform(F.slice("h", i + 2, F.lit(1_000_000)), lambda y: F.struct(x.alias("tag_a"), y.alias("tag_b"))))
    )).alias("p"))
    return pairs.groupBy(F.col("p.tag_a").alias("tag_a"), F.col("p.tag_b").alias("tag_b")).agg(
        F.count(F.lit(1)).alias("tweets"))


def hourly_sentiment_heatmap(enriched: DataFrame) -> DataFrame:
    """Volume and mean sentiment by UTC weekday (1 = Monday) and hour."""
    rows = enriched.where(F.col("tweet_creation_date").isNotNull())
    keyed = rows.select(iso_weekday(utc_day("tweet_creation_date")).alias("weekday"),
                        utc_hour("tweet_creation_date").alias("hour"), "sentiment")
    return keyed.groupBy("weekday", "hour").agg(F.count(F.lit(1)).alias("tweets"),
                                                F.avg(F.col("sentiment").cast("double")).alias("mean_sentiment"))


def sentiment_rollup_cube(enriched: DataFrame) -> DataFrame:
    """Counts per (language, label) with subtotals per language, per label and overall."""
    cube = enriched.withColumnRenamed("sentiment_analysis", "label").cube("language", "label").agg(
        F.count(F.lit(1)).alias("tweets"),
        F.grouping("language").alias("_gl"), F.grouping("label").alias("_gb"))
    return cube.select("language", "label", (F.col("_gl") == 1).alias("all_languages"),
                       (F.col("_gb") == 1).alias("all_labels"), "tweets")


def daily_engagement(enriched: DataFrame) -> DataFrame:
    """Reposts and likes per posting day, taking each post's latest counters."""
    latest = latest_per_tweet(enriched).where(F.col("date").isNotNull())
    return latest.groupBy("date").agg(
        F.count(F.lit(1)).alias("posts"),
        F.coalesce(F.sum("retweetcount"), F.lit(0)).cast("long").alias("retweets"),
        F.coalesce(F.sum("favorite_count"), F.lit(0)).cast("long").alias("likes"),
    )


def sentiment_by_follower_band(enriched: DataFrame) -> DataFrame:
    """Label shares and mean sentiment per follower-count band."""
    f = F.col("followers")
    band = (F.when(f.isNull() | (f < 0), "unknown").when(f < 100, "0-99").when(f < 1000, "100-999")
            .when(f < 10000, "1000-9999").when(f < 100000, "10000-99999").otherwise("100000+"))
    agg = enriched.withColumn("band", band).groupBy("band").agg(
        F.count(F.lit(1)).alias("tweets"), F.countDistinct("userid").alias("authors"),
        _count_label("positive"), _count_label("negative"),
        F.avg(F.col("sentiment").cast("double")).alias("mean_sentiment"))
    return agg.select("band", "tweets", "authors",
                      (F.col("positive") / F.col("tweets")).alias("positive_share"),
                      (F.col("negative") / F.col("tweets")).alias("negative_share"), "mean_sentiment")


def _over_enriched(body: str) -> str:
    from .enrich import ENRICHED_SQL

    return "WITH enriched AS (" + ENRICHED_SQL + ")\n" + body


# Reference SQL (DuckDB) of reports over the enriched table.
SENTIMENT_SHARE_SQL = _over_enriched(r"""
SELECT sentiment_analysis AS label, count(*) AS tweets,
       CAST(count(*) AS DOUBLE) / sum(count(*)) OVER () AS share
FROM enriched GROUP BY 1
""")

SENTIMENT_PER_DAY_SQL = _over_enriched(r"""
SELECT date, count(*) FILTER (WHERE sentiment_analysis = 'positive') AS positive,
       count(*) FILTER (WHERE sentiment_analysis = 'neutral') AS neutral,
       count(*) FILTER (WHERE sentiment_analysis = 'negative') AS negative
FROM enriched GROUP BY date
""")

SENTIMENT_BY_LANGUAGE_SQL = _over_enriched(r"""
SELECT language, count(*) AS tweets,
       count(*) FILTER (WHERE sentiment_analysis = 'positive') AS positive,
       count(*) FILTER (WHERE sentiment_analysis = 'neutral') AS neutral,
       count(*) FILTER (WHERE sentiment_analysis = 'negative') AS negative,
       avg(CAST(sentiment AS DOUBLE)) AS mean_sentiment
FROM enriched GROUP BY language
""")

LANGUAGE_MIX_PER_DAY_SQL = _over_enriched(r"""
SELECT date, language, count(*) AS tweets,
       CAST(count(*) AS DOUBLE) / sum(count(*)) OVER (PARTITION BY date) AS share
FROM enriched WHERE date IS NOT NULL GROUP BY date, language
""")

RETWEET_SHARE_PER_DAY_SQL = _over_enriched(r"""
SELECT date, count(*) AS tweets, count(*) FILTER (WHERE starts_with(text, 'RT @')) AS retweets,
       CAST(count(*) FILTER (WHERE starts_with(text, 'RT @')) AS DOUBLE) / count(*) AS share
FROM enriched WHERE date IS NOT NULL GROUP BY date
""")

HOURLY_SENTIMENT_HEATMAP_SQL = _over_enriched(r"""
SELECT CAST(isodow(timezone('UTC', tweet_creation_date)) AS INTEGER) AS weekday,
       CAST(hour(timezone('UTC', tweet_creation_date)) AS INTEGER) AS hour,
       count(*) AS tweets, avg(CAST(sentiment AS DOUBLE)) AS mean_sentiment
FROM enriched WHERE tweet_creation_date IS NOT NULL GROUP BY 1, 2
""")

SENTIMENT_BY_FOLLOWER_BAND_SQL = _over_enriched(r"""
SELECT band, count(*) AS tweets, count(DISTINCT userid) AS authors,
       CAST(count(*) FILTER (WHERE sentiment_analysis = 'positive') AS DOUBLE) / count(*) AS positive_share,
       CAST(count(*) FILTER (WHERE sentiment_analysis = 'negative') AS DOUBLE) / count(*) AS negative_share,
       avg(CAST(sentiment AS DOUBLE)) AS mean_sentiment
FROM (SELECT *, CASE WHEN followers IS NULL OR followers < 0 THEN 'unknown' WHEN followers < 100 THEN '0-99'
                     WHEN followers < 1000 THEN '100-999' WHEN followers < 10000 THEN '1000-9999'
                     WHEN followers < 100000 THEN '10000-99999' ELSE '100000+' END AS band FROM enriched)
GROUP BY band
""")

SENTIMENT_ROLLUP_CUBE_SQL = _over_enriched(r"""
SELECT language, sentiment_analysis AS label, grouping(language) = 1 AS all_languages,
       grouping(sentiment_analysis) = 1 AS all_labels, count(*) AS tweets
FROM enriched GROUP BY CUBE (language, sentiment_analysis)
""")

DAILY_ENGAGEMENT_SQL = r"""
WITH latest AS (""" + LATEST_PER_TWEET_SQL + r""")
SELECT date, count(*) AS posts, CAST(coalesce(sum(retweetcount), 0) AS BIGINT) AS retweets,
       CAST(coalesce(sum(favorite_count), 0) AS BIGINT) AS likes
FROM latest WHERE date IS NOT NULL GROUP BY date
"""

NORMALIZED_LOCATION_COUNTS_SQL = _over_enriched(r"""
SELECT CASE WHEN k = '' THEN NULL ELSE k END AS location_key, count(*) AS tweets, count(DISTINCT userid) AS users
FROM (SELECT lower(trim(regexp_replace(location, '[\t-\r \x{1c}-\x{1f}\x{85}\p{Z}]+', ' ', 'g'))) AS k, userid FROM enriched)
GROUP BY 1
""")

WEEK_OVER_WEEK_SENTIMENT_CHANGE_SQL = _over_enriched(r"""
, w AS (SELECT strftime(date_trunc('week', CAST(date AS DATE)), '%Y-%m-%d') AS week_start, count(*) AS tweets,
              count(*) FILTER (WHERE sentiment_analysis = 'positive') AS pos,
              count(*) FILTER (WHERE sentiment_analysis = 'negative') AS neg
       FROM enriched WHERE date IS NOT NULL GROUP BY 1),
s AS (SELECT week_start, tweets, CAST(pos AS DOUBLE) / tweets AS positive_share,
             CAST(neg AS DOUBLE) / tweets AS negative_share FROM w)
SELECT a.week_start, a.tweets, a.positive_share, a.negative_share, a.positive_share - b.positive_share AS positive_change
FROM s a LEFT JOIN s b ON CAST(b.week_start AS DATE) + 7 = CAST(a.week_start AS DATE)
""")

_CALENDAR = r"""
, d AS (SELECT date, count(*) AS tweets, sum(CAST(sentiment AS DOUBLE)) AS ss FROM enriched
        WHERE date IS NOT NULL GROUP BY date),
cal AS (SELECT strftime(x, '%Y-%m-%d') AS date FROM (
          SELECT unnest(generate_series(CAST(min(CAST(date AS DATE)) AS TIMESTAMP),
                                        CAST(max(CAST(date AS DATE)) AS TIMESTAMP), INTERVAL 1 DAY)) AS x FROM d)),
f AS (SELECT cal.date, coalesce(d.tweets, 0) AS tweets, d.ss FROM cal LEFT JOIN d USING (date))
"""

DAILY_SENTIMENT_MOVING_AVERAGE_SQL = _over_enriched(_CALENDAR + r"""
SELECT date, tweets, CASE WHEN tweets > 0 THEN ss / tweets END AS mean_sentiment,
       avg(CAST(tweets AS DOUBLE)) OVER w AS avg7_tweets,
       CASE WHEN sum(tweets) OVER w > 0 THEN sum(coalesce(ss, 0)) OVER w / sum(tweets) OVER w END AS avg7_sentiment
FROM f WINDOW w AS (ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
""")

DAILY_VOLUME_ANOMALIES_SQL = _over_enriched(_CALENDAR + r"""
, s AS (SELECT date, tweets,
              CASE WHEN count(*) OVER w = 28 THEN avg(CAST(tweets AS DOUBLE)) OVER w END AS mean28,
              CASE WHEN count(*) OVER w = 28 THEN stddev_pop(CAST(tweets AS DOUBLE)) OVER w END AS std28
       FROM f WINDOW w AS (ORDER BY date ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING)),
z AS (SELECT *, CASE WHEN std28 IS NOT NULL AND std28 <> 0 THEN (tweets - mean28) / std28 END AS z FROM s)
SELECT date, tweets, mean28, std28, z, coalesce(abs(z) >= 3, false) AS anomaly FROM z
""")

# Posts with their distinct lower-cased hashtags; the single-quoted lists are
# read as JSON after swapping the quote character.
_TAGGED = r"""
, tagged AS (
  SELECT row_number() OVER () AS rid, date, sentiment, sentiment_analysis,
         CASE WHEN json_valid(replace(hashtags, chr(39), chr(34)))
              THEN list_distinct(list_filter(list_transform(
                     CAST(json_extract_string(replace(hashtags, chr(39), chr(34)), '$[*].text') AS VARCHAR[]),
                     lambda x: lower(x)), lambda x: x IS NOT NULL))
              ELSE [] END AS tags
  FROM enriched),
tags AS (SELECT rid, date, sentiment, sentiment_analysis, unnest(tags) AS hashtag FROM tagged)
"""

HASHTAG_SENTIMENT_COUNTS_SQL = _over_enriched(_TAGGED + r"""
SELECT hashtag, sentiment_analysis AS label, count(*) AS tweets FROM tags GROUP BY 1, 2
""")

TOP_HASHTAGS_PER_DAY_SQL = _over_enriched(_TAGGED + r"""
, c AS (SELECT date, hashtag, count(*) AS tweets FROM tags WHERE date IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY date ORDER BY tweets DESC, hashtag) AS rank FROM c)
SELECT date, CAST(rank AS INTEGER) AS rank, hashtag, tweets FROM r WHERE rank <= 5
""")

TRENDING_HASHTAGS_SQL = _over_enriched(_TAGGED + r"""
, c AS (SELECT date, hashtag, count(*) AS tweets FROM tags WHERE date IS NOT NULL GROUP BY 1, 2)
SELECT a.date, a.hashtag, a.tweets, coalesce(b.tweets, 0) AS prev_tweets,
       CAST(a.tweets + 1 AS DOUBLE) / (coalesce(b.tweets, 0) + 1) AS lift
FROM c a LEFT JOIN c b ON b.hashtag = a.hashtag AND CAST(b.date AS DATE) + 1 = CAST(a.date AS DATE)
""")

HASHTAG_COOCCURRENCE_SQL = _over_enriched(_TAGGED + r"""
SELECT a.hashtag AS tag_a, b.hashtag AS tag_b, count(*) AS tweets
FROM tags a JOIN tags b ON a.rid = b.rid AND a.hashtag < b.hashtag GROUP BY 1, 2
""")

SENTIMENT_BY_HASHTAG_PER_WEEK_SQL = _over_enriched(_TAGGED + r"""
, t AS (SELECT strftime(date_trunc('week', CAST(date AS DATE)), '%Y-%m-%d') AS week_start, hashtag, CAST(sentiment AS DOUBLE) AS s
        FROM tags WHERE date IS NOT NULL),
u AS (SELECT hashtag, row_number() OVER (ORDER BY count(*) DESC, hashtag) AS usage_rank FROM t GROUP BY hashtag)
SELECT week_start, hashtag, count(*) AS tweets, avg(s) AS mean_sentiment, any_value(usage_rank) AS usage_rank
FROM t JOIN u USING (hashtag) GROUP BY week_start, hashtag
""")
