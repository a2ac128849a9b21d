"""Read daily CSV files whose column layout differs from file to file.

Each file's header says which field is which. Files with equal headers are scanned together, so
a folder of many files takes as many scans as it has layouts.
"""

from __future__ import annotations

import csv
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..schema import RAW_SCHEMA
from .csv_scan import CSV_OPTIONS, file_base_name


def _headers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The lower-cased column names of each file; of its content only the first block is read."""
    from pyarrow import fs

    for batch in batches:
        names = []
        for path in batch["path"].to_pylist():
            filesystem, inner = fs.FileSystem.from_uri(path)
            packed = "gzip" if path.endswith((".gz", ".gzip")) else None
            with filesystem.open_input_stream(inner, compression=packed) as stream:
                start = b""
                while b"\n" not in start and (more := stream.read(1 << 16)):
                    start += more
            line = next(csv.reader([start.split(b"\n")[0].decode("utf-8-sig").rstrip("\r")]), [])
            names.append([name.strip().lower() for name in line])
        yield pa.record_batch([batch["path"], pa.array(names, pa.list_(pa.string()))], ["path", "header"])


def file_layouts(spark: SparkSession, folder: str) -> DataFrame:
    """Per file: ``path``, its ``header``, and the ``unknown`` and ``missing`` columns against the collector's schema."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder).where("length > 0").select("path")
    known = F.array(*[F.lit(name) for name in RAW_SCHEMA.fieldNames()])
    found = files.mapInArrow(_headers, "path string, header array<string>")
    return found.select("path", "header", F.array_except("header", known).alias("unknown"), F.array_except(known, "header").alias("missing"))


def scan_changed_layouts(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """All records of a folder's files with each field in the column that its header names, and the files' layouts.

    Case doesn't matter. Unknown columns are dropped and missing ones are null; of a column named twice the first counts. Rows
    have the collector's 18 typed columns and ``filename``. The layouts are those of ``file_layouts``; one row per file is
    held on the driver to plan the scans.
    """
    layouts = file_layouts(spark, folder).checkpoint()
    paths: dict[tuple[str, ...], list[str]] = {}
    for r in layouts.select("path", "header").collect():
        paths.setdefault(tuple(r.header), []).append(r.path)
    kinds = {f.name: f.dataType for f in RAW_SCHEMA.fields}
    rows = spark.createDataFrame([], T.StructType(RAW_SCHEMA.fields + [T.StructField("filename", T.StringType())]))
    for header, files in sorted(paths.items()):
        places = {name: header.index(name) for name in kinds if name in header}
        # fields that aren't read get a name that can't clash
        schema = T.StructType([T.StructField(f"f{i}", kinds[name] if places.get(name) == i else T.StringType()) for i, name in enumerate(header)])
        columns = [F.col(f"f{places[name]}").alias(name) if name in places else F.lit(None).cast(kind).alias(name) for name, kind in kinds.items()]
        rows = rows.union(spark.read.schema(schema).options(**CSV_OPTIONS).csv(files).select(*columns, file_base_name().alias("filename")))
    return rows, layouts
