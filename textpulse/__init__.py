"""textpulse: social-media text analytics on Spark.

The library turns daily CSV exports of collected posts into an enriched,
date-partitioned table (cleaned text, lexicon sentiment, duplicates removed),
keeps that table current with replay-safe incremental loads, and reports on it:
sentiment over time, volume, languages, locations, hashtags, accounts, graphs,
approximate sketches, streaming aggregates and simple learned models.

Layout:

* ``functions``  -- ``Column -> Column`` building blocks (cleaning, scoring, parsing).
* ``operators``  -- ``DataFrame -> DataFrame`` operators (enrichment, reports, graphs).
* ``sources``    -- readers for CSV folders, landed feed files, bucket listings, archives.
* ``plans``      -- load plans that write tables: initial, delta, scheduled, resume, merge.
* ``streaming``  -- the same work as Structured Streaming queries.
* ``jobs``       -- ready-made jobs of ``(spark, folder)`` over a folder of Parquet tables.
"""

__version__ = "0.1.0"
