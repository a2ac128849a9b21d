"""A loaded table under a name of the catalog, and reports kept current with it.

The name is a view over the run-tagged table, so whoever reads it sees committed runs only. It is
replaced in one step after every run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.sentiment import Lexicon
from ..operators.reports import dashboard_charts
from ..schema import ENRICHED_COLUMNS, ENRICHED_SCHEMA
from ..session import path_exists
from ..sources.csv_scan import scan_tweet_csv
from ..sources.manifest import list_objects
from . import lake
from . import ledger as ledger_mod
from .loads import RUN, read_target, scheduled_load_run


def publish(spark: SparkSession, target: str, ledger_path: str, table: str) -> None:
    """Make ``table`` show the rows of the runs committed so far.

    A table that already has that name is renamed to ``<table>_replaced``, not dropped.
    """
    runs = f"{table}_runs"
    if spark.catalog.tableExists(table) and spark.catalog.getTable(table).tableType != "VIEW":
        spark.sql(f"ALTER TABLE {table} RENAME TO {table}_replaced")
    if not spark.catalog.tableExists(runs):
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in ENRICHED_SCHEMA.fields)
        spark.sql(f"CREATE TABLE {runs} ({columns}, {RUN} bigint) USING parquet PARTITIONED BY (date, {RUN}) LOCATION '{target}'")
    if spark.conf.get("spark.sql.hive.manageFilesourcePartitions") == "true":  # else folders are listed on each read
        spark.sql(f"MSCK REPAIR TABLE {runs}")
    spark.catalog.refreshTable(runs)
    seen = ledger_mod.visible_rows(ledger_mod.read(spark, ledger_path))
    spark.sql(f"CREATE OR REPLACE VIEW {table} AS SELECT {', '.join(ENRICHED_COLUMNS)} FROM {runs} WHERE {seen}")


def scheduled_table_load(spark: SparkSession, lake_root: str, lexicon: Lexicon | DataFrame, table: str, target: str,
                         ledger_path: str) -> DataFrame:
    """The daily job on a named table: load what is new in the lake's CSV folders ``data`` and ``delta``.

    Until an initial run has committed, all files in ``data`` replace the table; after it, files in ``delta`` are
    added unless a committed run has loaded their name. Loaded delta files are copied into ``data``, never over another file.
    A stopped run leaves no trace in the table, its files load with the next one, and a run without new files
    changes nothing. Returns one row for each loaded file, see ``loads.scheduled_load_run``.
    """
    listing = list_objects(spark, lake_root).withColumn("md5_hash", F.lit(None).cast("string"))
    zone = "delta" if ledger_mod.initial_done(ledger_mod.read(spark, ledger_path)) else "data"
    report = scheduled_load_run(spark, scan_tweet_csv(spark, f"{lake_root}/{zone}"), listing, lexicon, target, ledger_path,
                                archive=lambda events: lake.archive_loaded_files(listing, events, lake_root))
    publish(spark, target, ledger_path, table)
    return report


def refresh_charts(spark: SparkSession, target: str, ledger_path: str, charts_path: str) -> DataFrame:
    """The dashboard's charts (chart, category, tweets) from counts kept for every run.

    Only runs without counts are read. Counts are kept by day, so those of replaced runs and days drop out
    by the same rule as their rows.
    """
    schema = f"chart string, category string, date string, tweets bigint, {RUN} bigint"
    loaded = read_target(spark, target, ledger_path, with_run=True)
    if path_exists(spark, charts_path):
        counted = [r[0] for r in spark.read.schema(schema).parquet(charts_path).select(RUN).distinct().collect()]
        loaded = loaded.where(~F.col(RUN).isin(counted))
    counts = dashboard_charts(loaded, by=("date", RUN)).select("chart", "category", "date", "tweets", RUN)
    (counts.write.partitionBy(RUN).mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(charts_path))
    seen = ledger_mod.visible_rows(ledger_mod.read(spark, ledger_path))
    return (spark.read.schema(schema).parquet(charts_path).where(seen)
            .groupBy("chart", "category").agg(F.sum("tweets").alias("tweets")))
