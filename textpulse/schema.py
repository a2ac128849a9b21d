"""Fixed schemas of the collected rows and the enriched table."""

from __future__ import annotations

from pyspark.sql import types as T

# The 18 positional columns of the collector's daily CSV files, in file order.
RAW_SCHEMA = T.StructType([
    T.StructField("_c0", T.LongType()),
    T.StructField("userid", T.LongType()),
    T.StructField("username", T.StringType()),
    T.StructField("acctdesc", T.StringType()),
    T.StructField("location", T.StringType()),
    T.StructField("following", T.LongType()),
    T.StructField("followers", T.LongType()),
    T.StructField("totaltweets", T.LongType()),
    T.StructField("usercreatedts", T.TimestampType()),
    T.StructField("tweetid", T.LongType()),
    T.StructField("tweetcreatedts", T.TimestampType()),
    T.StructField("retweetcount", T.IntegerType()),
    T.StructField("text", T.StringType()),
    T.StructField("hashtags", T.StringType()),
    T.StructField("language", T.StringType()),
    T.StructField("coordinates", T.DoubleType()),
    T.StructField("favorite_count", T.LongType()),
    T.StructField("extractedts", T.TimestampType()),
])

RAW_COLUMNS = [f.name for f in RAW_SCHEMA.fields]

# Raw columns that identify a collected record, i.e. all but the record index.
RECORD_COLUMNS = RAW_COLUMNS[1:]

# Renames applied by the enrichment (raw name -> enriched name).
RENAMES = {
    "acctdesc": "account_description",
    "usercreatedts": "user_creation_date",
    "tweetcreatedts": "tweet_creation_date",
}

DERIVED_COLUMNS = ["filename", "date", "cleaned_text", "text_cleaned", "sentiment", "sentiment_analysis"]

ENRICHED_COLUMNS = [RENAMES.get(c, c) for c in RECORD_COLUMNS] + DERIVED_COLUMNS

ENRICHED_SCHEMA = T.StructType(
    [T.StructField(RENAMES.get(f.name, f.name), f.dataType) for f in RAW_SCHEMA.fields[1:]]
    + [
        T.StructField("filename", T.StringType()),
        T.StructField("date", T.StringType()),
        T.StructField("cleaned_text", T.StringType()),
        T.StructField("text_cleaned", T.StringType()),
        T.StructField("sentiment", T.FloatType()),
        T.StructField("sentiment_analysis", T.StringType()),
    ]
)

LABELS = ("positive", "neutral", "negative")
