"""Ready-made jobs over a folder of Parquet tables.

Each job takes ``(spark, folder)``, reads the tables it needs from ``folder``
(``tweet_rows``, ``lexicon``, ``lake_objects``, ``load_ledger``,
``feed_files``, ``tweet_labels``) and returns the result as a DataFrame
without collecting it. Jobs that write (loads, merges, streams) put their
tables in a fresh folder under the session's ``spark.checkpoint.dir`` and
return a DataFrame that reads the written result back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from .operators import accounts, enrich, labels, quality, reports, terms
from .tables import Tables


def _enriched(t: Tables) -> DataFrame:
    return enrich.enrich_tweets(t.tweet_rows, t.lexicon())


# --- enrichment -------------------------------------------------------------

def enrich_tweets(spark: SparkSession, folder: str) -> DataFrame:
    """The 23-column enriched table of all collected rows."""
    return _enriched(Tables(spark, folder))


def dedup_full_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Collected rows with repeated records (equal but for _c0) removed."""
    return enrich.dedup_full_rows(Tables(spark, folder).tweet_rows)


def clean_tweet_text(spark: SparkSession, folder: str) -> DataFrame:
    """Both cleaned texts of every distinct post body."""
    return enrich.clean_texts(Tables(spark, folder).tweet_rows)


def score_tweet_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Lexicon polarity and label of every distinct post body."""
    t = Tables(spark, folder)
    return enrich.score_texts(t.tweet_rows, t.lexicon())


def upsert_latest_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Latest collected version of every post, merged into a table keyed by tweetid."""
    from .plans import merge

    t = Tables(spark, folder)
    target = merge.new_keyed_table(spark, "tweets_by_id")
    merge.merge_latest_tweets(spark, target, _enriched(t))
    return merge.read_keyed_table(spark, target)


# --- reports over the enriched table ----------------------------------------

def sentiment_share(spark: SparkSession, folder: str) -> DataFrame:
    return reports.sentiment_share(_enriched(Tables(spark, folder)))


def tweets_per_day(spark: SparkSession, folder: str) -> DataFrame:
    return reports.tweets_per_day(_enriched(Tables(spark, folder)))


def sentiment_per_day(spark: SparkSession, folder: str) -> DataFrame:
    return reports.sentiment_per_day(_enriched(Tables(spark, folder)))


def tweets_by_location(spark: SparkSession, folder: str) -> DataFrame:
    return reports.tweets_by_location(_enriched(Tables(spark, folder)))


def top_languages(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_categories(_enriched(Tables(spark, folder)), "language", 10)


def hashtag_sentiment_counts(spark: SparkSession, folder: str) -> DataFrame:
    return reports.hashtag_sentiment_counts(_enriched(Tables(spark, folder)))


def normalized_location_counts(spark: SparkSession, folder: str) -> DataFrame:
    return reports.normalized_location_counts(_enriched(Tables(spark, folder)))


def sentiment_by_language(spark: SparkSession, folder: str) -> DataFrame:
    return reports.sentiment_by_language(_enriched(Tables(spark, folder)))


def language_mix_per_day(spark: SparkSession, folder: str) -> DataFrame:
    return reports.language_mix_per_day(_enriched(Tables(spark, folder)))


def retweet_share_per_day(spark: SparkSession, folder: str) -> DataFrame:
    return reports.retweet_share_per_day(_enriched(Tables(spark, folder)))


def daily_sentiment_moving_average(spark: SparkSession, folder: str) -> DataFrame:
    return reports.daily_sentiment_moving_average(_enriched(Tables(spark, folder)))


def week_over_week_sentiment_change(spark: SparkSession, folder: str) -> DataFrame:
    return reports.week_over_week_sentiment_change(_enriched(Tables(spark, folder)))


def top_hashtags_per_day(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_hashtags_per_day(_enriched(Tables(spark, folder)))


def trending_hashtags(spark: SparkSession, folder: str) -> DataFrame:
    return reports.trending_hashtags(_enriched(Tables(spark, folder)))


def sentiment_by_hashtag_per_week(spark: SparkSession, folder: str) -> DataFrame:
    return reports.sentiment_by_hashtag_per_week(_enriched(Tables(spark, folder)))


def hashtag_cooccurrence(spark: SparkSession, folder: str) -> DataFrame:
    return reports.hashtag_cooccurrence(_enriched(Tables(spark, folder)))


def daily_volume_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    return reports.daily_volume_anomalies(_enriched(Tables(spark, folder)))


def hourly_sentiment_heatmap(spark: SparkSession, folder: str) -> DataFrame:
    return reports.hourly_sentiment_heatmap(_enriched(Tables(spark, folder)))


def sentiment_rollup_cube(spark: SparkSession, folder: str) -> DataFrame:
    return reports.sentiment_rollup_cube(_enriched(Tables(spark, folder)))


def daily_engagement(spark: SparkSession, folder: str) -> DataFrame:
    return reports.daily_engagement(_enriched(Tables(spark, folder)))


def sentiment_by_follower_band(spark: SparkSession, folder: str) -> DataFrame:
    return reports.sentiment_by_follower_band(_enriched(Tables(spark, folder)))


def extraction_lag_report(spark: SparkSession, folder: str) -> DataFrame:
    return quality.extraction_lag_report(_enriched(Tables(spark, folder)))


# --- accounts ---------------------------------------------------------------

def most_active_accounts(spark: SparkSession, folder: str) -> DataFrame:
    return accounts.most_active_accounts(_enriched(Tables(spark, folder)))


def most_mentioned_accounts(spark: SparkSession, folder: str) -> DataFrame:
    return accounts.most_mentioned_accounts(_enriched(Tables(spark, folder)))


def most_retweeted_tweets(spark: SparkSession, folder: str) -> DataFrame:
    return accounts.most_retweeted_tweets(_enriched(Tables(spark, folder)))


def follower_growth(spark: SparkSession, folder: str) -> DataFrame:
    return accounts.follower_growth(Tables(spark, folder).tweet_rows)


def new_accounts_per_week(spark: SparkSession, folder: str) -> DataFrame:
    return accounts.new_accounts_per_week(Tables(spark, folder).tweet_rows)


def retweet_edges(spark: SparkSession, folder: str) -> DataFrame:
    return accounts.retweet_edges(_enriched(Tables(spark, folder)))


def copypasta_clusters(spark: SparkSession, folder: str) -> DataFrame:
    return accounts.copypasta_clusters(_enriched(Tables(spark, folder)))


def posting_burst_accounts(spark: SparkSession, folder: str) -> DataFrame:
    return accounts.posting_burst_accounts(Tables(spark, folder).tweet_rows)


def suspected_bot_accounts(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return accounts.suspected_bot_accounts(t.tweet_rows, _enriched(t))


def account_activity_sessions(spark: SparkSession, folder: str) -> DataFrame:
    return accounts.activity_sessions(Tables(spark, folder).tweet_rows)


def latest_account_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Current profile per account, merged into a table keyed by userid."""
    from .plans import merge

    t = Tables(spark, folder)
    target = merge.new_keyed_table(spark, "profiles_by_user")
    merge.merge_profiles(spark, target, t.tweet_rows)
    return merge.read_profiles(spark, target)


def account_profile_history(spark: SparkSession, folder: str) -> DataFrame:
    """Versioned profile history, written as a slowly changing dimension table."""
    from .plans import merge

    t = Tables(spark, folder)
    return merge.write_profile_history(spark, accounts.profile_history(t.tweet_rows))


# --- quality ----------------------------------------------------------------

def data_quality_checks(spark: SparkSession, folder: str) -> DataFrame:
    return quality.data_quality_checks(Tables(spark, folder).tweet_rows)


def file_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    return quality.file_quality_report(Tables(spark, folder).tweet_rows)


# --- words and labels -------------------------------------------------------

def top_terms_per_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    return terms.top_terms_per_sentiment(_enriched(Tables(spark, folder)))


def distinctive_terms_per_month(spark: SparkSession, folder: str) -> DataFrame:
    return terms.distinctive_terms_per_month(_enriched(Tables(spark, folder)))


def weekly_sentiment_drivers(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return terms.weekly_sentiment_drivers(_enriched(t), t.read("lexicon"))


def lexicon_coverage(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return terms.lexicon_coverage(_enriched(t), t.lexicon())


def annotator_agreement(spark: SparkSession, folder: str) -> DataFrame:
    return labels.annotator_agreement(Tables(spark, folder).tweet_labels)


def lexicon_annotator_agreement(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return labels.lexicon_annotator_agreement(t.tweet_labels, _enriched(t))



# --- landed files and the lake inventory ------------------------------------

def ingest_feed_files(spark: SparkSession, folder: str) -> DataFrame:
    """Typed rows of every record of the landed feed files."""
    from .sources import feed

    return feed.parse_feed_files(Tables(spark, folder).feed_files)


def quarantine_malformed_records(spark: SparkSession, folder: str) -> DataFrame:
    """Write well-formed landed records as typed rows and malformed ones to a
    quarantine table; return the quarantine table."""
    from .session import new_run_folder
    from .sources import feed

    good, bad = feed.quarantine(Tables(spark, folder).feed_files)
    run = new_run_folder(spark, "quarantine")
    good.write.mode("overwrite").parquet(f"{run}/records")
    bad.write.mode("overwrite").parquet(f"{run}/quarantine")
    return spark.read.parquet(f"{run}/quarantine").select("object_path", "record_number", "field_count", "bad_columns")


def file_manifest(spark: SparkSession, folder: str) -> DataFrame:
    from .sources import manifest

    return manifest.file_manifest(Tables(spark, folder).lake_objects)


def files_per_zone(spark: SparkSession, folder: str) -> DataFrame:
    from .sources import manifest

    return manifest.files_per_zone(Tables(spark, folder).lake_objects)


def file_name_collisions(spark: SparkSession, folder: str) -> DataFrame:
    from .sources import manifest

    return manifest.file_name_collisions(Tables(spark, folder).lake_objects)


def file_load_status(spark: SparkSession, folder: str) -> DataFrame:
    from .plans import ledger

    return ledger.file_load_status(Tables(spark, folder).load_ledger)


def reconcile_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every daily file in bucket, ledger and collected rows, with its state."""
    from .plans import audit

    t = Tables(spark, folder)
    return audit.reconcile_files(t.lake_objects, t.load_ledger, t.tweet_rows)


def load_run_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Files, records, rows and duration of every load run."""
    from .plans import audit

    t = Tables(spark, folder)
    return audit.load_run_summary(t.load_ledger, t.tweet_rows)


# --- loads ------------------------------------------------------------------

def initial_load(spark: SparkSession, folder: str) -> DataFrame:
    """Initial load of the data zone's files into a fresh target; returns the target."""
    from .plans import loads
    from .session import new_run_folder

    t = Tables(spark, folder)
    run = new_run_folder(spark, "initial_load")
    loads.initial_load(spark, t.tweet_rows, t.lake_objects, t.lexicon(), f"{run}/target", f"{run}/ledger")
    return loads.read_target(spark, f"{run}/target", f"{run}/ledger")


def delta_load(spark: SparkSession, folder: str) -> DataFrame:
    """Append run of the delta zone's files; returns the rows it appended."""
    from pyspark.sql import functions as F

    from .plans import loads
    from .session import new_run_folder
    from .sources.manifest import names_in_zone

    t = Tables(spark, folder)
    run = new_run_folder(spark, "delta_load")
    files = names_in_zone(t.lake_objects, "delta")
    result = loads.delta_load(spark, t.tweet_rows, files, t.lexicon(), f"{run}/target", f"{run}/ledger", run_id=2)
    appended = loads.read_target(spark, f"{run}/target", f"{run}/ledger", with_run=True).where(F.col(loads.RUN) == result.run_id)
    return appended.drop(loads.RUN)


# --- graphs -----------------------------------------------------------------

def mention_graph_edges(spark: SparkSession, folder: str) -> DataFrame:
    from .operators import graph

    return graph.mention_graph_edges(_enriched(Tables(spark, folder)))


def coordinated_account_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of accounts that repeatedly post the same messages within a day of each other."""
    from .operators import ties

    return ties.coordinated_pairs(_enriched(Tables(spark, folder)))


def account_links_by_id(spark: SparkSession, folder: str) -> DataFrame:
    """Who addresses whom, by account id, whatever handles the accounts had at the time."""
    from .operators import ties

    return ties.links_by_id(Tables(spark, folder).tweet_rows)


def mention_pagerank(spark: SparkSession, folder: str) -> DataFrame:
    from .operators import graph

    return graph.pagerank(graph.mention_graph_edges(_enriched(Tables(spark, folder))))


def retweet_components(spark: SparkSession, folder: str) -> DataFrame:
    from .operators import graph

    return graph.retweet_components(_enriched(Tables(spark, folder)))


def account_communities(spark: SparkSession, folder: str) -> DataFrame:
    from .operators import graph

    return graph.account_communities(_enriched(Tables(spark, folder)))


# --- approximate aggregates, sampling, similarity ---------------------------

def approx_distinct_users_per_day(spark: SparkSession, folder: str) -> DataFrame:
    from .operators import approx

    return approx.approx_distinct_users_per_day(_enriched(Tables(spark, folder)))


def approx_follower_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    from .operators import approx

    return approx.approx_follower_quantiles(Tables(spark, folder).tweet_rows)


def approx_top_hashtags(spark: SparkSession, folder: str) -> DataFrame:
    from .operators import approx

    return approx.approx_top_hashtags(_enriched(Tables(spark, folder)))


def sample_tweets_per_day(spark: SparkSession, folder: str, seed: int = 17) -> DataFrame:
    from .operators import approx

    return approx.sample_per_day(_enriched(Tables(spark, folder)), seed=seed)


def near_duplicate_tweets(spark: SparkSession, folder: str) -> DataFrame:
    from .operators import approx

    return approx.near_duplicate_texts(_enriched(Tables(spark, folder)))


# --- learned models ---------------------------------------------------------

def train_sentiment_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Sentiment labels for every post with text; the fitted model is saved
    under the work folder for later scoring."""
    from .operators import learn
    from .session import new_run_folder

    t = Tables(spark, folder)
    model_path = new_run_folder(spark, "sentiment_model")
    return learn.train_sentiment_classifier(t.tweet_labels, _enriched(t), model_path=model_path)


def language_identification(spark: SparkSession, folder: str) -> DataFrame:
    from .operators import learn

    return learn.language_identification(Tables(spark, folder).tweet_rows)


def topic_clusters(spark: SparkSession, folder: str) -> DataFrame:
    from .operators import learn

    return learn.topic_clusters(_enriched(Tables(spark, folder)))
