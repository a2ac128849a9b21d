"""Access to a folder of Parquet tables, one file or folder per table.

Readers only declare scans; Spark prunes columns and pushes filters into them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from .functions.sentiment import Lexicon
from .session import use_utc


class Tables:
    """The tables of one folder: ``tweet_rows``, ``lexicon``, ``lake_objects``,
    ``load_ledger``, ``feed_files`` and ``tweet_labels``."""

    def __init__(self, spark: SparkSession, folder: str):
        use_utc(spark)
        self.spark = spark
        self.folder = folder.rstrip("/")

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/{name}.parquet")

    @property
    def tweet_rows(self) -> DataFrame:
        return self.read("tweet_rows")

    @property
    def lake_objects(self) -> DataFrame:
        return self.read("lake_objects")

    @property
    def load_ledger(self) -> DataFrame:
        return self.read("load_ledger")

    @property
    def feed_files(self) -> DataFrame:
        return self.read("feed_files")

    @property
    def tweet_labels(self) -> DataFrame:
        return self.read("tweet_labels")

    def lexicon(self) -> Lexicon | DataFrame:
        """The lexicon, embedded in query plans when small; a larger one stays a
        table, which scoring then joins."""
        table = self.read("lexicon")
        try:
            return Lexicon.from_dataframe(table)
        except ValueError:
            return table
