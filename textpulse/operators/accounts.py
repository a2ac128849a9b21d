"""Account-level reports: activity, reach, growth, profiles and posting rhythm.

One automated account may write a large share of all rows, so nothing here
puts all of an account's posts into one task: per-account results come from
partial aggregations, and time-ordered work (bursts, sessions, profile
versions) is first done inside (account, time bucket) pieces and then merged
over the much smaller per-piece summaries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import mentioned_handles, message_body, repost_source, utc_day, week_start
from .enrich import ENRICHED_SQL
from .ranking import LATEST_PER_TWEET_SQL, latest_per_tweet, top_k

_HOUR_MICROS = 3_600_000_000
_DAY_MICROS = 86_400_000_000


def most_active_accounts(enriched: DataFrame, k: int = 20) -> DataFrame:
    """The k accounts with the most posts, with their number of posting days."""
    counts = (enriched.where(F.col("userid").isNotNull())
              .groupBy("userid").agg(F.count(F.lit(1)).alias("tweets"), F.countDistinct("date").alias("days")))
    return top_k(counts, k, [F.col("tweets").desc(), F.col("userid").asc()]).select("rank", "userid", "tweets", "days")


def most_mentioned_accounts(enriched: DataFrame, k: int = 20) -> DataFrame:
    """The k handles mentioned in the most posts (repost sources included)."""
    handles = enriched.select(F.explode(mentioned_handles("text")).alias("handle"))
    counts = handles.groupBy("handle").agg(F.count(F.lit(1)).alias("tweets"))
    return top_k(counts, k, [F.col("tweets").desc(), F.col("handle").asc()]).select("rank", "handle", "tweets")


def most_retweeted_tweets(enriched: DataFrame, k: int = 20) -> DataFrame:
    """The k original posts with the most reposts, by latest collected counters."""
    latest = latest_per_tweet(enriched)
    originals = latest.where(~F.coalesce(F.col("text").startswith("RT @"), F.lit(True))
                             & F.col("retweetcount").isNotNull())
    ranked = top_k(originals, k, [F.col("retweetcount").desc(), F.col("tweetid").asc()])
    return ranked.select("rank", "tweetid", "userid", "retweetcount", "text")


def follower_growth(rows: DataFrame) -> DataFrame:
    """Follower change of every account between its first and last collected row."""
    rows = rows.where(F.col("userid").isNotNull() & F.col("followers").isNotNull() & F.col("extractedts").isNotNull())
    agg = rows.groupBy("userid").agg(
        F.min(F.struct("extractedts", "followers")).alias("_first"),
        F.max(F.struct("extractedts", "followers")).alias("_last"),
        F.count(F.lit(1)).alias("rows"),
    )
    return agg.select(
        "userid",
        F.col("_first.extractedts").alias("first_seen"), F.col("_last.extractedts").alias("last_seen"),
        F.col("_first.followers").alias("first_followers"), F.col("_last.followers").alias("last_followers"),
        (F.col("_last.followers") - F.col("_first.followers")).alias("growth"), "rows",
    )


def new_accounts_per_week(rows: DataFrame) -> DataFrame:
    """Posting accounts created per week (Monday start, UTC) and their row count."""
    per_account = (rows.where(F.col("userid").isNotNull())
                   .groupBy("userid").agg(F.min("usercreatedts").alias("created"), F.count(F.lit(1)).alias("rows")))
    dated = per_account.where(F.col("created").isNotNull()).withColumn(
        "week_start", week_start(utc_day("created")).cast("string"))
    return dated.groupBy("week_start").agg(F.count(F.lit(1)).alias("accounts"), F.sum("rows").cast("long").alias("rows"))


def retweet_edges(enriched: DataFrame) -> DataFrame:
    """Reposts from each account of each source handle."""
    edges = enriched.where(F.col("userid").isNotNull()).select(repost_source("text").alias("source"), "userid")
    return edges.where(F.col("source").isNotNull()).groupBy("source", "userid").agg(F.count(F.lit(1)).alias("retweets"))


def copypasta_clusters(enriched: DataFrame, min_users: int = 3) -> DataFrame:
    """Identical message bodies posted by at least ``min_users`` distinct accounts."""
    bodies = enriched.where(F.col("text").isNotNull()).select(
        message_body("cleaned_text").alias("body"), "userid", "tweet_creation_date")
    agg = bodies.where(F.col("body") != "").groupBy("body").agg(
        F.countDistinct("userid").alias("users"), F.count(F.lit(1)).alias("tweets"),
        F.min("tweet_creation_date").alias("first_posted"))
    return agg.where(F.col("users") >= min_users)


def _posts(rows: DataFrame) -> DataFrame:
    """Distinct (userid, tweetid, tweetcreatedts), all three present."""
    return (rows.where(F.col("userid").isNotNull() & F.col("tweetid").isNotNull() & F.col("tweetcreatedts").isNotNull())
            .select("userid", "tweetid", F.col("tweetcreatedts").alias("t")).distinct())


def posting_bursts(rows: DataFrame, span_minutes: int = 60) -> DataFrame:
    """Per account, the most posts within [t, t + span) over its post times t,
    and the earliest t reaching it.

    A post at time s counts for the start t when t <= s < t + span. Posts are
    bucketed by span; each start t only sees its own bucket and the next one,
    so each post is copied into its own bucket and the previous one and the
    sliding count runs inside (account, bucket) pieces: a busy account is split
    over its active hours instead of landing in one task.
    """
    span = span_minutes * 60_000_000
    posts = _posts(rows).withColumn("_us", F.unix_micros("t")).withColumn("_b", F.floor(F.col("_us") / span))
    anchors = posts.select("userid", "_b", "_us", F.lit(True).alias("_anchor"))
    # each post also serves as a follower of starts in the previous bucket
    tails = posts.select("userid", (F.col("_b") - 1).alias("_b"), "_us", F.lit(False).alias("_anchor"))
    both = anchors.unionByName(tails)
    w = Window.partitionBy("userid", "_b").orderBy("_us").rangeBetween(0, span - 1)
    counted = both.withColumn("_n", F.count(F.lit(1)).over(w))
    # rows tied at the same instant share the frame, so counts are per start time
    starts = counted.where("_anchor").select("userid", "_us", "_n").distinct()
    best = starts.groupBy("userid").agg(
        F.max(F.struct(F.col("_n"), (-F.col("_us")).alias("_neg"))).alias("_m"))
    return best.select(
        "userid", F.col("_m._n").alias("max_in_hour"),
        F.timestamp_micros(-F.col("_m._neg")).alias("window_start"))


def posting_burst_accounts(rows: DataFrame, min_posts: int = 20, span_minutes: int = 60) -> DataFrame:
    """Accounts with at least ``min_posts`` distinct posts inside some span."""
    return posting_bursts(rows, span_minutes).where(F.col("max_in_hour") >= min_posts)


def activity_sessions(rows: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Posting sessions per account: maximal runs with gaps of at most ``gap``.

    Two levels keep a hot account spread out. First, sessions are found inside
    (account, UTC day) pieces with a window over that day's posts only. Second,
    the per-day sessions -- far fewer than posts -- are chained per account:
    a piece session joins the one before when it starts within the gap of its
    end. ``posts`` counts distinct (tweetid, time) pairs.
    """
    gap = gap_minutes * 60_000_000
    posts = _posts(rows).withColumn("_us", F.unix_micros("t")).withColumn("_d", F.floor(F.col("_us") / _DAY_MICROS))
    w1 = Window.partitionBy("userid", "_d").orderBy("_us", "tweetid")
    prev = F.lag("_us").over(w1)
    marked = posts.withColumn("_new", F.when(prev.isNull() | (F.col("_us") - prev > gap), 1).otherwise(0))
    marked = marked.withColumn("_sid", F.sum("_new").over(w1.rowsBetween(Window.unboundedPreceding, 0)))
    pieces = marked.groupBy("userid", "_d", "_sid").agg(
        F.min("_us").alias("_start"), F.max("_us").alias("_end"), F.count(F.lit(1)).alias("_posts"))
    return chain_sessions(pieces, gap_minutes)


def chain_sessions(pieces: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Merge per-account time intervals (``_start``, ``_end`` in epoch micros,
    ``_posts``) into sessions: an interval joins the session before it when it
    starts at most ``gap`` after the latest end seen so far, so overlapping
    intervals (a stored session and a late post inside it) merge as well.
    """
    gap = gap_minutes * 60_000_000
    w2 = Window.partitionBy("userid").orderBy("_start", "_end")
    prev_end = F.max("_end").over(w2.rowsBetween(Window.unboundedPreceding, -1))
    chained = pieces.withColumn("_new", F.when(prev_end.isNull() | (F.col("_start") - prev_end > gap), 1).otherwise(0))
    chained = chained.withColumn("_gid", F.sum("_new").over(w2.rowsBetween(Window.unboundedPreceding, 0)))
    sessions = chained.groupBy("userid", "_gid").agg(
        F.min("_start").alias("_s"), F.max("_end").alias("_e"), F.sum("_posts").alias("posts"))
    return sessions.select("userid", F.timestamp_micros("_s").alias("session_start"),
                           F.timestamp_micros("_e").alias("session_end"), F.col("posts").cast("long"))


def profile_history(rows: DataFrame) -> DataFrame:
    """Versioned history (slowly changing dimension) of handle, location and
    description per account, with validity intervals.

    Rows are ordered per account by extractedts, tweetcreatedts, username,
    location, acctdesc (NULLs first); a version starts where the profile differs
    from the previous row. Work happens first within (account, collection day),
    keeping only rows that start a change there; those few candidates are then
    compared across days per account.
    """
    rows = rows.where(F.col("userid").isNotNull() & F.col("extractedts").isNotNull())
    profile = ["username", "location", "acctdesc"]
    order = [F.col("extractedts").asc_nulls_first(), F.col("tweetcreatedts").asc_nulls_first(),
             *[F.col(c).asc_nulls_first() for c in profile]]
    keyed = rows.select("userid", "extractedts", "tweetcreatedts", *profile,
                        F.struct(*profile).alias("_p"),
                        F.floor(F.unix_micros("extractedts") / _DAY_MICROS).alias("_d"))
    w1 = Window.partitionBy("userid", "_d").orderBy(*order)
    keyed = keyed.withColumn("_prev", F.lag("_p").over(w1))
    candidates = keyed.where(F.col("_prev").isNull() | ~F.col("_prev").eqNullSafe(F.col("_p")))
    w2 = Window.partitionBy("userid").orderBy(*order)
    candidates = candidates.withColumn("_prev", F.lag("_p").over(w2))
    versions = candidates.where(F.col("_prev").isNull() | ~F.col("_prev").eqNullSafe(F.col("_p")))
    w3 = Window.partitionBy("userid").orderBy(*order)
    out = versions.select(
        "userid", F.row_number().over(w3).cast("int").alias("version"), *profile,
        F.col("extractedts").alias("valid_from"), F.lead("extractedts").over(w3).alias("valid_to"))
    return out.withColumn("is_current", F.col("valid_to").isNull())


def suspected_bot_accounts(rows: DataFrame, enriched: DataFrame, min_posts: int = 20,
                           volume_factor: float = 10.0) -> DataFrame:
    """Accounts whose posting looks automated, with the signals behind the flag.

    Signals per account (posts are enriched rows):

    * volume: posts per active day at least ``volume_factor`` times the
      median over all accounts (the median is one approximate scalar);
    * around the clock: posts in at least 20 of the 24 UTC hours;
    * bursts: 20 or more distinct posts within one hour;
    * reposts: more than 80% of posts are reposts;
    * repeats: more than half of the posts repeat one of the account's own
      message bodies.

    An account with at least ``min_posts`` posts and two or more signals is
    returned. Every figure is a per-account partial aggregation.
    """
    e = enriched.where(F.col("userid").isNotNull())
    body = message_body("cleaned_text")
    per_body = e.select("userid", body.alias("body")).groupBy("userid", "body").agg(F.count(F.lit(1)).alias("n"))
    repeated = per_body.groupBy("userid").agg(
        F.sum(F.when(F.col("n") > 1, F.col("n")).otherwise(0)).alias("repeated_posts"))
    activity = e.groupBy("userid").agg(
        F.count(F.lit(1)).alias("posts"),
        F.countDistinct("date").alias("active_days"),
        F.count_if(F.coalesce(F.col("text").startswith("RT @"), F.lit(False))).alias("reposts"),
        F.countDistinct(F.hour("tweet_creation_date")).alias("active_hours"),
    )
    per_day = F.col("posts") / F.greatest(F.col("active_days"), F.lit(1))
    activity = activity.withColumn("posts_per_day", per_day)
    median = activity.agg(F.percentile_approx("posts_per_day", 0.5, 10_000)).collect()[0][0] or 0.0
    bursts = posting_bursts(rows).select("userid", "max_in_hour")
    joined = activity.join(repeated, "userid", "left").join(bursts, "userid", "left").na.fill(0, ["max_in_hour"])
    signals = [
        (F.col("posts_per_day") >= F.lit(volume_factor * median)).cast("int"),
        (F.col("active_hours") >= 20).cast("int"),
        (F.col("max_in_hour") >= 20).cast("int"),
        (F.col("reposts") / F.col("posts") > 0.8).cast("int"),
        (F.col("repeated_posts") / F.col("posts") > 0.5).cast("int"),
    ]
    score: Column = signals[0]
    for sig in signals[1:]:
        score = score + sig
    out = joined.select(
        "userid", "posts", "active_days", "posts_per_day", "max_in_hour",
        (F.col("reposts") / F.col("posts")).alias("repost_share"),
        (F.col("repeated_posts") / F.col("posts")).alias("repeat_share"),
        "active_hours", score.alias("signals"))
    return out.where((F.col("posts") >= min_posts) & (F.col("signals") >= 2))


# Reference SQL (DuckDB, over a view named tweet_rows) of two account reports.
FOLLOWER_GROWTH_SQL = r"""
WITH r AS (SELECT * FROM tweet_rows
           WHERE userid IS NOT NULL AND followers IS NOT NULL AND extractedts IS NOT NULL),
a AS (SELECT userid, min(extractedts) AS f, max(extractedts) AS l, count(*) AS n FROM r GROUP BY userid),
b AS (SELECT a.userid, a.f, a.l, a.n,
             min(r.followers) FILTER (WHERE r.extractedts = a.f) AS ff,
             max(r.followers) FILTER (WHERE r.extractedts = a.l) AS lf
      FROM a JOIN r USING (userid) GROUP BY a.userid, a.f, a.l, a.n)
SELECT userid, f AS first_seen, l AS last_seen, ff AS first_followers, lf AS last_followers,
       lf - ff AS growth, n AS rows
FROM b
"""

NEW_ACCOUNTS_PER_WEEK_SQL = r"""
WITH a AS (SELECT userid, min(usercreatedts) AS created, count(*) AS n
           FROM tweet_rows WHERE userid IS NOT NULL GROUP BY userid)
SELECT strftime(date_trunc('week', timezone('UTC', created)), '%Y-%m-%d') AS week_start,
       count(*) AS accounts, CAST(sum(n) AS BIGINT) AS rows
FROM a WHERE created IS NOT NULL GROUP BY 1
"""

MOST_ACTIVE_ACCOUNTS_SQL = r"""
WITH enriched AS (""" + ENRICHED_SQL + r"""),
counts AS (SELECT userid, count(*) AS tweets, count(DISTINCT date) AS days FROM enriched
           WHERE userid IS NOT NULL GROUP BY userid)
SELECT CAST(row_number() OVER (ORDER BY tweets DESC, userid) AS INTEGER) AS rank, userid, tweets, days
FROM counts ORDER BY tweets DESC, userid LIMIT 20
"""

MOST_RETWEETED_TWEETS_SQL = r"""
WITH latest AS (""" + LATEST_PER_TWEET_SQL + r"""),
originals AS (SELECT * FROM latest WHERE text IS NOT NULL AND NOT starts_with(text, 'RT @')
              AND retweetcount IS NOT NULL)
SELECT CAST(row_number() OVER (ORDER BY retweetcount DESC, tweetid) AS INTEGER) AS rank, tweetid, userid,
       retweetcount, text
FROM originals ORDER BY retweetcount DESC, tweetid LIMIT 20
"""


MENTION_GRAPH_EDGES_SQL = r"""
WITH enriched AS (""" + ENRICHED_SQL + r"""),
m AS (SELECT DISTINCT rowid_key, src, dst FROM (
        SELECT row_number() OVER () AS rowid_key, lower(username) AS src,
               unnest(list_distinct(list_transform(regexp_extract_all(text, '@([A-Za-z0-9_]+)', 1), lambda x: lower(x)))) AS dst
        FROM enriched WHERE username IS NOT NULL))
SELECT src, dst, count(*) AS mentions FROM m WHERE src <> dst GROUP BY src, dst
"""

MOST_MENTIONED_ACCOUNTS_SQL = r"""
WITH enriched AS (""" + ENRICHED_SQL + r"""),
h AS (SELECT unnest(list_distinct(list_transform(regexp_extract_all(text, '@([A-Za-z0-9_]+)', 1), lambda x: lower(x)))) AS handle
      FROM enriched),
c AS (SELECT handle, count(*) AS tweets FROM h GROUP BY handle)
SELECT CAST(row_number() OVER (ORDER BY tweets DESC, handle) AS INTEGER) AS rank, handle, tweets
FROM c ORDER BY tweets DESC, handle LIMIT 20
"""

RETWEET_EDGES_SQL = r"""
WITH enriched AS (""" + ENRICHED_SQL + r"""),
e AS (SELECT lower(regexp_extract(text, '^RT @([A-Za-z0-9_]+):', 1)) AS source, userid FROM enriched
      WHERE userid IS NOT NULL)
SELECT source, userid, count(*) AS retweets FROM e WHERE source <> '' GROUP BY source, userid
"""

COPYPASTA_CLUSTERS_SQL = r"""
WITH enriched AS (""" + ENRICHED_SQL + r"""),
b AS (SELECT trim(regexp_replace(lower(regexp_replace(cleaned_text, '[^A-Za-z0-9\t-\r \x{1c}-\x{1f}\x{85}\p{Z}]', ' ', 'g')),
                                 '[\t-\r \x{1c}-\x{1f}\x{85}\p{Z}]+', ' ', 'g')) AS body, userid, tweet_creation_date
      FROM enriched WHERE text IS NOT NULL),
g AS (SELECT body, count(DISTINCT userid) AS users, count(*) AS tweets, min(tweet_creation_date) AS first_posted
      FROM b WHERE body <> '' GROUP BY body)
SELECT * FROM g WHERE users >= 3
"""

ACCOUNT_ACTIVITY_SESSIONS_SQL = r"""
WITH p AS (SELECT DISTINCT userid, tweetid, tweetcreatedts AS t FROM tweet_rows
           WHERE userid IS NOT NULL AND tweetid IS NOT NULL AND tweetcreatedts IS NOT NULL),
g AS (SELECT *, CASE WHEN lag(t) OVER w IS NULL OR epoch_us(t) - epoch_us(lag(t) OVER w) > 1800000000
                     THEN 1 ELSE 0 END AS new_session
      FROM p WINDOW w AS (PARTITION BY userid ORDER BY t, tweetid)),
s AS (SELECT *, sum(new_session) OVER (PARTITION BY userid ORDER BY t, tweetid ROWS UNBOUNDED PRECEDING) AS sid FROM g)
SELECT userid, min(t) AS session_start, max(t) AS session_end, count(*) AS posts FROM s GROUP BY userid, sid
"""

LATEST_ACCOUNT_PROFILES_SQL = r"""
WITH r AS (SELECT *, row_number() OVER (
             PARTITION BY userid ORDER BY extractedts DESC NULLS LAST, tweetcreatedts DESC NULLS LAST,
             username NULLS FIRST, acctdesc NULLS FIRST, location NULLS FIRST, followers NULLS FIRST,
             following NULLS FIRST, totaltweets NULLS FIRST, usercreatedts NULLS FIRST) AS rn,
             count(*) OVER (PARTITION BY userid) AS n
           FROM tweet_rows WHERE userid IS NOT NULL)
SELECT userid, username, acctdesc, location, followers, following, totaltweets, usercreatedts,
       extractedts AS last_seen, n AS rows
FROM r WHERE rn = 1
"""

POSTING_BURST_ACCOUNTS_SQL = r"""
WITH p AS (SELECT DISTINCT userid, tweetid, tweetcreatedts AS t FROM tweet_rows
           WHERE userid IS NOT NULL AND tweetid IS NOT NULL AND tweetcreatedts IS NOT NULL),
c AS (SELECT a.userid, a.t, count(*) AS n FROM (SELECT DISTINCT userid, t FROM p) a
      JOIN p b ON a.userid = b.userid AND b.t >= a.t AND b.t < a.t + INTERVAL 60 MINUTE
      GROUP BY a.userid, a.t),
m AS (SELECT userid, max(n) AS mx FROM c GROUP BY userid)
SELECT m.userid, m.mx AS max_in_hour, min(c.t) AS window_start
FROM m JOIN c ON c.userid = m.userid AND c.n = m.mx WHERE m.mx >= 20 GROUP BY m.userid, m.mx
"""

ACCOUNT_PROFILE_HISTORY_SQL = r"""
WITH r AS (
  SELECT userid, extractedts, tweetcreatedts, username, location, acctdesc,
         lag(username) OVER w AS pu, lag(location) OVER w AS pl, lag(acctdesc) OVER w AS pa,
         row_number() OVER w AS rn
  FROM tweet_rows WHERE userid IS NOT NULL AND extractedts IS NOT NULL
  WINDOW w AS (PARTITION BY userid ORDER BY extractedts, tweetcreatedts NULLS FIRST, username NULLS FIRST,
                                            location NULLS FIRST, acctdesc NULLS FIRST)),
v AS (SELECT * FROM r WHERE rn = 1 OR pu IS DISTINCT FROM username OR pl IS DISTINCT FROM location
                             OR pa IS DISTINCT FROM acctdesc),
o AS (SELECT userid, CAST(row_number() OVER w AS INTEGER) AS version, username, location, acctdesc,
             extractedts AS valid_from, lead(extractedts) OVER w AS valid_to
      FROM v WINDOW w AS (PARTITION BY userid ORDER BY extractedts, tweetcreatedts NULLS FIRST,
                          username NULLS FIRST, location NULLS FIRST, acctdesc NULLS FIRST))
SELECT *, valid_to IS NULL AS is_current FROM o
"""
