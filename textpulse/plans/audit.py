"""What became of every daily file and every load run."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.enrich import DISTINCT_RECORDS_SQL, dedup_full_rows
from ..sources.manifest import FILE_MANIFEST_SQL, file_manifest


def reconcile_files(listing: DataFrame, ledger: DataFrame, rows: DataFrame) -> DataFrame:
    """One row per daily file known to the bucket, the ledger or the collected rows.

    ``state`` tells what to do about it: a committed file is loaded, unarchived
    (still in the delta zone) or lost (its bytes are gone); any other is waiting
    for a load, unrecorded (archived without one), unstaged or missing.
    """
    zones, no = ("source", "delta", "data"), F.lit(False)
    objects = file_manifest(listing).where(F.col("is_feed") & F.col("zone").isin(*zones)).select(
        F.col("canonical_name").alias("file_name"), *[(F.col("zone") == z).alias("in_" + z) for z in zones],
        no.alias("committed"), F.lit(0).alias("records"))
    events = ledger.select("file_name", *[no.alias("in_" + z) for z in zones],
                           (F.col("status") == "committed").alias("committed"), F.lit(0).alias("records"))
    collected = rows.select("file_name", *[no.alias("in_" + z) for z in zones], no.alias("committed"),
                            F.lit(1).alias("records"))
    flags = ["in_source", "in_delta", "in_data", "committed"]
    files = objects.unionByName(events).unionByName(collected).groupBy("file_name").agg(
        *[F.max(c).alias(c) for c in flags], F.sum("records").alias("records"))
    loaded = F.when(F.col("in_delta"), "unarchived").when(F.col("in_data"), "loaded").otherwise("lost")
    other = (F.when(F.col("in_delta"), "waiting").when(F.col("in_data"), "unrecorded")
             .when(F.col("in_source"), "unstaged").otherwise("missing"))
    return files.withColumn("state", F.when(F.col("committed"), loaded).otherwise(other))


def load_run_summary(ledger: DataFrame, rows: DataFrame) -> DataFrame:
    """Per load run its files, records read, distinct rows written and seconds
    from first to last event. Only files with a 'written' event count as written."""
    files = ledger.groupBy("run_id", "run_mode", "file_name").agg(
        F.max(F.col("status") == "written").alias("written"),
        F.min("recorded_at").alias("first"), F.max("recorded_at").alias("last"))
    read = rows.groupBy("file_name").agg(F.count("*").alias("records"))
    distinct = dedup_full_rows(rows).groupBy("file_name").agg(F.count("*").alias("distinct_rows"))
    seconds = (F.unix_micros(F.max("last")) - F.unix_micros(F.min("first"))) / 1e6
    return (files.join(read, "file_name", "left").join(distinct, "file_name", "left").groupBy("run_id", "run_mode")
            .agg(F.count("*").alias("files"), F.coalesce(F.sum("records"), F.lit(0)).alias("records_read"),
                 F.coalesce(F.sum(F.when(F.col("written"), F.col("distinct_rows"))), F.lit(0)).alias("rows_written"),
                 seconds.alias("duration_seconds")))


# Reference SQL (DuckDB, over views lake_objects, load_ledger and tweet_rows).
RECONCILE_FILES_SQL = r"""
WITH m AS (SELECT * FROM (""" + FILE_MANIFEST_SQL + r""") WHERE is_feed AND zone IN ('source', 'delta', 'data')),
n AS (SELECT canonical_name AS file_name FROM m UNION SELECT file_name FROM load_ledger
      UNION SELECT file_name FROM tweet_rows),
f AS (SELECT file_name,
        file_name IN (SELECT canonical_name FROM m WHERE zone = 'source') AS in_source,
        file_name IN (SELECT canonical_name FROM m WHERE zone = 'delta') AS in_delta,
        file_name IN (SELECT canonical_name FROM m WHERE zone = 'data') AS in_data,
        file_name IN (SELECT file_name FROM load_ledger WHERE status = 'committed') AS committed
      FROM n),
r AS (SELECT file_name, count(*) AS records FROM tweet_rows GROUP BY file_name)
SELECT f.*, coalesce(r.records, 0) AS records,
  CASE WHEN committed AND in_delta THEN 'unarchived' WHEN committed AND in_data THEN 'loaded'
       WHEN committed THEN 'lost' WHEN in_delta THEN 'waiting' WHEN in_data THEN 'unrecorded'
       WHEN in_source THEN 'unstaged' ELSE 'missing' END AS state
FROM f LEFT JOIN r USING (file_name)
"""

LOAD_RUN_SUMMARY_SQL = r"""
WITH f AS (SELECT run_id, run_mode, file_name, bool_or(status = 'written') AS written
           FROM load_ledger GROUP BY ALL),
d AS (SELECT run_id, run_mode, (epoch_us(max(recorded_at)) - epoch_us(min(recorded_at))) / 1e6 AS duration_seconds
      FROM load_ledger GROUP BY ALL),
r AS (SELECT file_name, count(*) AS n FROM tweet_rows GROUP BY file_name),
e AS (SELECT file_name, count(*) AS n FROM (""" + DISTINCT_RECORDS_SQL + r""") GROUP BY file_name)
SELECT run_id, run_mode, count(*) AS files, CAST(coalesce(sum(r.n), 0) AS BIGINT) AS records_read,
       CAST(coalesce(sum(e.n) FILTER (WHERE f.written), 0) AS BIGINT) AS rows_written,
       any_value(d.duration_seconds) AS duration_seconds
FROM f JOIN d USING (run_id, run_mode) LEFT JOIN r USING (file_name) LEFT JOIN e USING (file_name)
GROUP BY run_id, run_mode
"""
