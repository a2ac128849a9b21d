"""Writing the enriched table to a named catalog or warehouse table."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_table(df: DataFrame, table: str, mode: str = "append", fmt: str = "parquet",
                partition_by: tuple[str, ...] = ("date",), options: dict | None = None) -> None:
    """Write ``df`` to the catalog table ``table`` through the given source format.

    ``mode`` is 'overwrite' for an initial load and 'append' for deltas. Any
    Spark data source with a table writer works (Parquet, ORC, or a warehouse
    connector on the classpath, whose options -- a staging bucket, say -- go in
    ``options``). Rows are rebalanced by the partition columns first so that
    each partition is written by few tasks in large files.
    """
    out = df.hint("rebalance", *partition_by) if partition_by else df
    writer = out.write.format(fmt).mode(mode).options(**(options or {}))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.saveAsTable(table)
