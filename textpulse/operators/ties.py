"""Ties between accounts: shared messages at about the same time, and who addresses whom by account id."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import mentioned_handles
from .enrich import ENRICHED_SQL

DAY_MICROS = 86_400_000_000

# Accounts of one message and day that meet in one task; more are dealt over several.
MEETING = 2_000


def coordinated_pairs(enriched: DataFrame, min_chars: int = 20, min_bodies: int = 2) -> DataFrame:
    """Pairs of accounts that posted at least ``min_bodies`` equal messages within 24 hours of each other.

    Messages are compared without case, punctuation and emoji; shorter ones than ``min_chars`` don't count.
    Of an account's posts of one message on one day only the first and last time matter: posts of one day are always near
    enough, and between neighbouring days the last of one and the first of the other decide. So repeated
    posts cost nothing, and messages only meet by day. Every pair counts, however many accounts posted a message;
    what grows with them is the result.
    """
    body = F.trim(F.regexp_replace(F.lower("cleaned_text"), r"[^\p{L}\p{N}]+", " "))
    posts = enriched.where("userid is not null and tweet_creation_date is not null and text is not null").select(
        "userid", body.alias("body"), F.unix_micros("tweet_creation_date").alias("t")).where(F.length("body") >= min_chars)
    days = posts.groupBy(F.md5("body").alias("body"), "userid", F.floor(F.col("t") / DAY_MICROS).alias("day")).agg(
        F.min("t").alias("first"), F.max("t").alias("last"))
    # accounts without enough messages that others posted too can't be in a pair
    shared = days.groupBy("body").agg(F.min("userid").alias("a"), F.max("userid").alias("b")).where("a < b").select("body")
    days = days.join(shared, "body", "left_semi")
    able = days.select("userid", "body").distinct().groupBy("userid").count().where(F.col("count") >= min_bodies)
    days = days.join(able, "userid", "left_semi")
    crowds = days.groupBy("body", "day").agg(F.ceil(F.count("*") / MEETING).alias("parts")).where("parts > 1")

    def dealt(side: DataFrame, part) -> DataFrame:
        return side.join(crowds, ["body", "day"], "left").withColumn("part", part(F.coalesce("parts", F.lit(1)))).drop("parts")

    one = dealt(days, lambda n: F.pmod(F.xxhash64("userid"), n))
    later = days.select("body", "userid", "first", F.explode(F.array(F.col("day"), F.col("day") - 1)).alias("day"), F.col("day").alias("own_day"))
    two = dealt(later, lambda n: F.explode(F.sequence(F.lit(0).cast("long"), n - 1)))
    a, b = F.col("one.userid"), F.col("two.userid")
    near = F.when(F.col("own_day") == F.col("day"), a < b).otherwise((a != b) & (F.col("two.first") - F.col("one.last") <= DAY_MICROS))
    pairs = one.alias("one").join(two.alias("two"), ["body", "day", "part"]).where(near)
    return (pairs.select("body", F.least(a, b).alias("userid_a"), F.greatest(a, b).alias("userid_b")).distinct()
            .groupBy("userid_a", "userid_b").agg(F.count("*").alias("shared_bodies")).where(F.col("shared_bodies") >= min_bodies))


def handle_holders(rows: DataFrame) -> DataFrame:
    """Who held each handle from when until when: (handle, since, until, holder), in microseconds.

    The first holder counts from the beginning of time, the last one has no ``until``. Within an hour in which
    only one account used a handle its first sighting is enough, so a busy account costs one row an hour.
    """
    seen = (rows.where("userid is not null and username is not null and extractedts is not null")
            .groupBy(F.lower("username").alias("handle"), F.unix_micros("extractedts").alias("since")).agg(F.min("userid").alias("holder")))
    hour = F.floor(F.col("since") / (DAY_MICROS // 24)).alias("hour")
    hours = seen.groupBy("handle", hour).agg(F.min("since").alias("since"), F.min("holder").alias("holder"), F.max("holder").alias("other"))
    mixed = hours.where("holder != other").select("handle", "hour")
    some = hours.where("holder = other").select("handle", "since", "holder").union(
        seen.withColumn("hour", hour).join(mixed, ["handle", "hour"], "left_semi").select("handle", "since", "holder"))
    order = Window.partitionBy("handle").orderBy("since")
    turns = some.withColumn("before", F.lag("holder").over(order)).where("before is null or before != holder")
    since = F.when(F.col("before").isNotNull(), F.col("since")).otherwise(F.lit(-(1 << 63)))
    return turns.select("handle", since.alias("since"), F.lead("since").over(order).alias("until"), "holder")


def links_by_id(rows: DataFrame) -> DataFrame:
    """Posts of each account that mention each other account, by whoever held the handle when the post was made."""
    posts = rows.where("userid is not null and tweetid is not null and tweetcreatedts is not null and text is not null")
    mentions = posts.select("userid", "tweetid", F.unix_micros("tweetcreatedts").alias("t"), F.explode(mentioned_handles("text")).alias("handle"))
    held = (F.col("t") >= F.col("since")) & (F.isnull("until") | (F.col("t") < F.col("until")))
    links = mentions.join(handle_holders(rows), "handle").where(held & (F.col("holder") != F.col("userid")))
    return (links.select("userid", F.col("holder").alias("target_userid"), "tweetid").distinct()
            .groupBy("userid", "target_userid").agg(F.count("*").alias("posts")))


# Reference SQL (DuckDB, over views tweet_rows and lexicon).
COORDINATED_ACCOUNT_PAIRS_SQL = r"""
WITH posts AS (
  SELECT DISTINCT userid, tweet_creation_date AS t,
         trim(regexp_replace(lower(cleaned_text), '[^\p{L}\p{N}]+', ' ', 'g')) AS body
  FROM (""" + ENRICHED_SQL + r""")
  WHERE userid IS NOT NULL AND tweet_creation_date IS NOT NULL AND text IS NOT NULL)
SELECT a.userid AS userid_a, b.userid AS userid_b, count(DISTINCT a.body) AS shared_bodies
FROM posts a JOIN posts b ON a.body = b.body AND a.userid < b.userid AND abs(epoch_us(a.t) - epoch_us(b.t)) <= 86400000000
WHERE length(a.body) >= 20 GROUP BY 1, 2 HAVING count(DISTINCT a.body) >= 2
"""

ACCOUNT_LINKS_BY_ID_SQL = r"""
WITH seen AS (
  SELECT lower(username) AS handle, extractedts AS t, min(userid) AS holder FROM tweet_rows
  WHERE userid IS NOT NULL AND username IS NOT NULL AND extractedts IS NOT NULL GROUP BY 1, 2),
firsts AS (SELECT handle, arg_min(holder, t) AS holder FROM seen GROUP BY 1),
mentions AS (
  SELECT userid, tweetid, tweetcreatedts AS t, lower(unnest(regexp_extract_all(text, '@([A-Za-z0-9_]+)', 1))) AS handle
  FROM tweet_rows WHERE userid IS NOT NULL AND tweetid IS NOT NULL AND tweetcreatedts IS NOT NULL AND text IS NOT NULL),
links AS (
  SELECT m.userid, m.tweetid, coalesce(s.holder, f.holder) AS target_userid
  FROM mentions m JOIN firsts f ON m.handle = f.handle ASOF LEFT JOIN seen s ON m.handle = s.handle AND m.t >= s.t)
SELECT userid, target_userid, count(DISTINCT tweetid) AS posts FROM links WHERE userid <> target_userid GROUP BY 1, 2
"""
