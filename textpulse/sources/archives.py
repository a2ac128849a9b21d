"""Delivered zip archives: unpack members into files before staging.

Archives are read with Spark's ``binaryFile`` source, one row per archive,
and unpacked on the executors with Python's ``zipfile`` inside
``mapInPandas``: archives are spread over tasks and no archive passes through
the driver. Each member is written under ``<output>/<member path>`` through a
temporary name and a rename, never over an existing file, so a re-run after
a failure completes the job without duplicating or overwriting files.
"""

from __future__ import annotations

import hashlib
import io
import os
import uuid
import zipfile

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MEMBERS_SCHEMA = "archive string, member string, bytes long, md5 string, status string"


def _unpack(prefix: str, output: str | None):
    def run(batches):
        for pdf in batches:
            out = {"archive": [], "member": [], "bytes": [], "md5": [], "status": []}
            for path, content in zip(pdf["path"], pdf["content"]):
                archive = path[len(prefix):] if path.startswith(prefix) else path
                try:
                    zf = zipfile.ZipFile(io.BytesIO(bytes(content)))
                except zipfile.BadZipFile:
                    for k, v in zip(out, [archive, None, 0, None, "bad_archive"]):
                        out[k].append(v)
                    continue
                for info in zf.infolist():
                    if info.is_dir():
                        continue
                    data = zf.read(info)
                    status = "listed"
                    if output is not None:
                        dest = os.path.normpath(os.path.join(output, info.filename))
                        if not dest.startswith(os.path.normpath(output) + os.sep):
                            status = "outside"
                        elif os.path.exists(dest):
                            status = "exists" if os.path.getsize(dest) != len(data) else "done"
                        else:
                            os.makedirs(os.path.dirname(dest), exist_ok=True)
                            tmp = f"{dest}.{uuid.uuid4().hex}.tmp"
                            with open(tmp, "wb") as fh:
                                fh.write(data)
                            os.replace(tmp, dest)
                            status = "done"
                    for k, v in zip(out, [archive, info.filename, len(data), hashlib.md5(data).hexdigest(), status]):
                        out[k].append(v)
            yield pd.DataFrame(out)
    return run


def extract_zip_archives(spark: SparkSession, root: str, output: str | None = None,
                         glob: str = "*.zip") -> DataFrame:
    """Unpack every zip archive under ``root`` (nested folders included).

    Returns one row per member: archive (path relative to ``root``), member
    name, uncompressed bytes, md5 and status ('done' when written to
    ``output``, 'listed' without an output folder, 'exists' when a different
    file already holds that name, 'outside' when its name leads out of
    ``output`` and it is not written, 'bad_archive' for unreadable archives).
    ``output`` must be a local or mounted shared path.
    """
    from .manifest import qualify

    prefix = qualify(spark, root) + "/"
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
             .option("pathGlobFilter", glob).load(root).select("path", "content"))
    out_dir = output[len("file:"):] if output and output.startswith("file:") else output
    return files.repartition(F.col("path")).mapInPandas(_unpack(prefix, out_dir), MEMBERS_SCHEMA)
