"""Data-quality monitoring of the collector's output."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import is_blank, seconds_between
from ..schema import RECORD_COLUMNS
from .enrich import ENRICHED_SQL

_LATE_SECONDS = 86_400

# The checks reported by data_quality_checks, in report order.
CHECKS = [
    "null_tweetid", "null_userid", "null_text", "blank_text", "null_tweetcreatedts", "null_extractedts",
    "created_after_extracted", "created_before_account", "negative_count", "unknown_language", "repeated_record",
]


def data_quality_checks(rows: DataFrame) -> DataFrame:
    """Rows failing each basic rule, with the total, one row per check.

    Rows are first grouped into distinct records with their multiplicity (one
    shuffle with a map-side partial count); every rule is a function of the
    record, so all counts, including repeats, come from one pass over the
    grouped records weighted by multiplicity. A comparison with a NULL side does
    not fail.
    """
    grouped = rows.groupBy(*RECORD_COLUMNS, "file_name").agg(F.count(F.lit(1)).alias("_n"))

    def fails(cond):
        return F.coalesce(F.sum(F.when(F.coalesce(cond, F.lit(False)), F.col("_n"))), F.lit(0)).cast("long")

    counters = ["following", "followers", "totaltweets", "retweetcount", "favorite_count"]
    negative = F.lit(False)
    for c in counters:
        negative = negative | F.coalesce(F.col(c) < 0, F.lit(False))
    lang = F.col("language")
    unknown_lang = lang.isNull() | (~F.regexp_like(lang, F.lit(r"^[a-z]{2}\z")) & (lang != "und"))
    totals = grouped.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("total"),
        fails(F.col("tweetid").isNull()).alias("null_tweetid"),
        fails(F.col("userid").isNull()).alias("null_userid"),
        fails(F.col("text").isNull()).alias("null_text"),
        fails(F.col("text").isNotNull() & is_blank("text")).alias("blank_text"),
        fails(F.col("tweetcreatedts").isNull()).alias("null_tweetcreatedts"),
        fails(F.col("extractedts").isNull()).alias("null_extractedts"),
        fails(F.col("tweetcreatedts") > F.col("extractedts")).alias("created_after_extracted"),
        fails(F.col("tweetcreatedts") < F.col("usercreatedts")).alias("created_before_account"),
        fails(negative).alias("negative_count"),
        fails(unknown_lang).alias("unknown_language"),
        F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("long").alias("repeated_record"),
    )
    entries = F.array(*[F.struct(F.lit(c).alias("check"), F.col(c).alias("failing")) for c in CHECKS])
    return totals.select(F.inline(entries), "total")


def file_quality_report(rows: DataFrame, file_column: str = "file_name") -> DataFrame:
    """Per delivered file: records, distinct records, missing values, late rows
    and the posting-time range.

    Distinct records (ignoring the record index) are grouped once with their
    multiplicity; the per-file figures are weighted sums over them, so the
    file report costs one record shuffle and one tiny per-file aggregation.
    """
    columns = [c for c in RECORD_COLUMNS if c != "file_name"] + [file_column]
    grouped = rows.groupBy(*columns).agg(F.count(F.lit(1)).alias("_n"))
    lag_micros = F.unix_micros("extractedts") - F.unix_micros("tweetcreatedts")

    def weighted(cond):
        return F.coalesce(F.sum(F.when(cond, F.col("_n"))), F.lit(0)).cast("long")

    return grouped.groupBy(file_column).agg(
        F.sum("_n").cast("long").alias("records"),
        F.count(F.lit(1)).alias("distinct_records"),
        weighted(F.col("text").isNull()).alias("null_text"),
        weighted(F.col("tweetid").isNull()).alias("null_tweetid"),
        weighted(F.coalesce(lag_micros > _LATE_SECONDS * 1_000_000, F.lit(False))).alias("late_rows"),
        F.min("tweetcreatedts").alias("min_created"), F.max("tweetcreatedts").alias("max_created"),
    )


def extraction_lag_report(enriched: DataFrame, bucket_seconds: int = 3600) -> DataFrame:
    """Per posting day: rows, late (> 1 day) and clock-skewed (< 0) rows, and
    the exact median and largest collection lag in seconds.

    The median is the ceil(rows / 2)-th smallest lag, found in two steps so
    that no day's lags are ever sorted in one task: a histogram of lags per
    (day, hour bucket) locates the bucket holding the median rank and the rank
    left to go inside it; then only that bucket's distinct lags are counted and
    ranked. Both windows run over aggregated rows -- buckets of a day, and
    distinct lags of one bucket.
    """
    rows = enriched.where(F.col("tweet_creation_date").isNotNull() & F.col("extractedts").isNotNull())
    lags = rows.select("date", seconds_between("extractedts", "tweet_creation_date").alias("lag"))
    lags = lags.withColumn("_b", F.floor(F.col("lag") / bucket_seconds))
    per_bucket = lags.groupBy("date", "_b").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("lag") > _LATE_SECONDS).cast("long").alias("late"),
        F.count_if(F.col("lag") < 0).cast("long").alias("neg"),
        F.max("lag").alias("mx"))
    day = Window.partitionBy("date")
    upto = Window.partitionBy("date").orderBy("_b").rowsBetween(Window.unboundedPreceding, 0)
    ranked = (per_bucket.withColumn("_rows", F.sum("n").over(day))
              .withColumn("_cum", F.sum("n").over(upto))
              .withColumn("_mid", F.ceil(F.col("_rows") / 2)))
    holder = ranked.where((F.col("_cum") >= F.col("_mid")) & (F.col("_cum") - F.col("n") < F.col("_mid"))).select(
        "date", "_b", (F.col("_mid") - (F.col("_cum") - F.col("n"))).alias("_need"))
    inside = lags.join(holder, ["date", "_b"]).groupBy("date", "lag", "_need").agg(F.count(F.lit(1)).alias("k"))
    inner = Window.partitionBy("date").orderBy("lag").rowsBetween(Window.unboundedPreceding, 0)
    inside = inside.withColumn("_c", F.sum("k").over(inner))
    median = inside.where(F.col("_c") >= F.col("_need")).groupBy("date").agg(
        F.min("lag").alias("median_lag_seconds"))
    totals = per_bucket.groupBy("date").agg(
        F.sum("n").alias("rows"), F.sum("late").cast("long").alias("late_rows"),
        F.sum("neg").cast("long").alias("negative_rows"), F.max("mx").alias("max_lag_seconds"))
    out = totals.join(median, "date", "left")
    return out.select("date", "rows", "late_rows", "negative_rows", "median_lag_seconds", "max_lag_seconds")


# Reference SQL (DuckDB, over a view named tweet_rows) of the quality reports.
DATA_QUALITY_CHECKS_SQL = r"""
WITH r AS (SELECT * FROM tweet_rows),
n AS (SELECT count(*) AS total FROM r),
d AS (SELECT count(*) AS distinct_rows FROM (SELECT DISTINCT * EXCLUDE (_c0) FROM r)),
c AS (
  SELECT count(*) FILTER (WHERE tweetid IS NULL) AS null_tweetid,
         count(*) FILTER (WHERE userid IS NULL) AS null_userid,
         count(*) FILTER (WHERE text IS NULL) AS null_text,
         count(*) FILTER (WHERE text IS NOT NULL AND regexp_full_match(text, '[\t-\r \x{1c}-\x{1f}\x{85}\p{Z}]*')) AS blank_text,
         count(*) FILTER (WHERE tweetcreatedts IS NULL) AS null_tweetcreatedts,
         count(*) FILTER (WHERE extractedts IS NULL) AS null_extractedts,
         count(*) FILTER (WHERE tweetcreatedts > extractedts) AS created_after_extracted,
         count(*) FILTER (WHERE tweetcreatedts < usercreatedts) AS created_before_account,
         count(*) FILTER (WHERE following < 0 OR followers < 0 OR totaltweets < 0 OR retweetcount < 0
                                OR favorite_count < 0) AS negative_count,
         count(*) FILTER (WHERE language IS NULL OR (NOT regexp_full_match(language, '[a-z]{2}')
                                AND language <> 'und')) AS unknown_language
  FROM r)
SELECT u.check, u.failing, n.total FROM (
  SELECT 'null_tweetid' AS check, null_tweetid AS failing FROM c UNION ALL
  SELECT 'null_userid', null_userid FROM c UNION ALL
  SELECT 'null_text', null_text FROM c UNION ALL
  SELECT 'blank_text', blank_text FROM c UNION ALL
  SELECT 'null_tweetcreatedts', null_tweetcreatedts FROM c UNION ALL
  SELECT 'null_extractedts', null_extractedts FROM c UNION ALL
  SELECT 'created_after_extracted', created_after_extracted FROM c UNION ALL
  SELECT 'created_before_account', created_before_account FROM c UNION ALL
  SELECT 'negative_count', negative_count FROM c UNION ALL
  SELECT 'unknown_language', unknown_language FROM c UNION ALL
  SELECT 'repeated_record', n.total - d.distinct_rows FROM n, d) u, n
"""

FILE_QUALITY_REPORT_SQL = r"""
WITH d AS (SELECT file_name, count(*) AS distinct_records
           FROM (SELECT DISTINCT * EXCLUDE (_c0) FROM tweet_rows) GROUP BY file_name)
SELECT r.file_name, count(*) AS records, any_value(d.distinct_records) AS distinct_records,
       count(*) FILTER (WHERE text IS NULL) AS null_text,
       count(*) FILTER (WHERE tweetid IS NULL) AS null_tweetid,
       count(*) FILTER (WHERE epoch_us(extractedts) - epoch_us(tweetcreatedts) > 86400000000) AS late_rows,
       min(tweetcreatedts) AS min_created, max(tweetcreatedts) AS max_created
FROM tweet_rows r JOIN d USING (file_name) GROUP BY r.file_name
"""

EXTRACTION_LAG_REPORT_SQL = r"""
WITH enriched AS (""" + ENRICHED_SQL + r"""),
l AS (SELECT date, CAST(trunc((epoch_us(extractedts) - epoch_us(tweet_creation_date)) / 1000000.0) AS BIGINT) AS lag
      FROM enriched WHERE tweet_creation_date IS NOT NULL AND extractedts IS NOT NULL),
o AS (SELECT date, lag, row_number() OVER (PARTITION BY date ORDER BY lag) AS rn, count(*) OVER (PARTITION BY date) AS n
      FROM l)
SELECT date, count(*) AS rows, count(*) FILTER (WHERE lag > 86400) AS late_rows,
       count(*) FILTER (WHERE lag < 0) AS negative_rows,
       max(lag) FILTER (WHERE rn = CAST(ceil(n / 2.0) AS BIGINT)) AS median_lag_seconds,
       max(lag) AS max_lag_seconds
FROM o GROUP BY date
"""
