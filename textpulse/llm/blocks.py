"""Documents in blocks that ask the whole corpus about the keys they hold.

Several operators need a value for every word, n-gram or byte string of every
text: how often the corpus holds it, its token ids, its probability. A row for
each occurrence would be many times the input. Instead documents are dealt into
blocks of a bounded size. A block sends each of its distinct keys once, packed
into one row per key bucket; the task of a bucket sees a key from all blocks
together and answers with one packed row for each it got. The answers meet the
block's texts again by block number.

A key that fills a third of the corpus is sent once per block, so no bucket
grows with the number of its occurrences. The texts cross the network once: the
plans of one query share that exchange.
"""

from __future__ import annotations

import hashlib
import json
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASK = "block long, bucket int, keys binary"
#: Rows of a parcel, however short their texts.
MOST_ROWS = 1 << 16
ANSWER = "block long, bucket int, question int, answers binary"


def text_bytes(docs: DataFrame, text: str = "text") -> int:
    """Bytes of all texts, to size blocks and buckets by."""
    return docs.agg(F.sum(F.octet_length(text))).first()[0] or 0


def dealt(docs: DataFrame, blocks: int, text: Column, **columns: Column) -> DataFrame:
    """``block``, ``text`` (null as empty) and the named columns of every document.

    A row's block follows from its text and the named columns, so that a task that
    runs again deals alike. Copies of a text are spread only if a column tells them apart.
    """
    return docs.select(F.pmod(F.xxhash64(*columns.values(), F.length(text)), F.lit(blocks)).alias("block"),
                       F.coalesce(text, F.lit("")).alias("text"),
                       *[c.alias(name) for name, c in columns.items()])


def parcels(docs: DataFrame, text: str, most_bytes: int) -> DataFrame:
    """Documents in compressed parcels: ``block``, an id from the content and its place, and ``rows``.

    Parcels hold neighbouring rows of one input partition with up to ``most_bytes`` of text (a
    longer text has one for itself) and MOST_ROWS rows. They cross the network in about half the bytes of plain rows.
    """
    def parcel(rows: list[pa.RecordBatch], number: int) -> pa.RecordBatch:
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, rows[0].schema, options=pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", 3))) as out:
            for batch in rows:
                out.write_batch(batch)
        packed = sink.getvalue().to_pybytes()
        # equal parcels must not meet in one block
        place = b"%d %d" % (TaskContext.get().partitionId(), number)
        block = int.from_bytes(hashlib.blake2b(packed, digest_size=8, key=place).digest(), "little", signed=True)
        return pa.record_batch({"block": pa.array([block], pa.int64()), "rows": pa.array([packed], pa.binary())})

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size, rows, done = [], 0, 0, 0
        for batch in batches:
            sizes = pc.fill_null(pc.binary_length(batch[text]), 0).to_numpy()
            start = 0
            for i, more in enumerate(sizes):
                if size + more > most_bytes and size or rows == MOST_ROWS:
                    yield parcel([*held, batch[start:i]], done)
                    held, size, rows, start, done = [], 0, 0, i, done + 1
                size, rows = size + int(more), rows + 1
            held.append(batch[start:])
        if held:
            yield parcel(held, done)

    return docs.mapInArrow(packed, "block long, rows binary")


def unpacked(table: pa.Table) -> pa.Table:
    """The documents of a group of parcels."""
    return pa.concat_tables(pa.ipc.open_stream(p.as_buffer()).read_all() for p in table["rows"])


def ask(blocks: DataFrame, keys: Callable[..., dict[int, bytes]], earlier: DataFrame | None = None) -> DataFrame:
    """Packed keys of each block, one row for each bucket that it has keys for.

    ``keys`` gets the block's rows and, if there were ``earlier`` questions, their answers.
    """
    def asked(table: pa.Table, answers: pa.Table | None = None) -> pa.Table:
        packed = keys(table) if answers is None else keys(table, by_question(answers))
        block = table["block"][0].as_py() if len(table) else 0
        return pa.table({"block": pa.array([block] * len(packed), pa.int64()),
                         "bucket": pa.array(packed.keys(), pa.int32()),
                         "keys": pa.array(packed.values(), pa.binary())})

    if earlier is None:
        return blocks.groupBy("block").applyInArrow(lambda table: asked(table), ASK)
    return (blocks.groupBy("block").cogroup(earlier.groupBy("block"))
            .applyInArrow(lambda table, answers: asked(table, answers), ASK))


def answer(asked: DataFrame, answers: Callable[[list[bytes]], list[bytes]], question: int = 0) -> DataFrame:
    """For every packed row of a bucket, one packed row of answers in the same order.

    ``answers`` gets the rows by ascending block, whatever order they arrived in: several steps may each compute
    the answers, and must learn the same.
    """
    def answered(table: pa.Table) -> pa.Table:
        order, keys = np.argsort(table["block"].to_numpy(), kind="stable"), table["keys"].to_pylist()
        packed = answers([keys[i] for i in order])
        return pa.table({"block": table["block"].combine_chunks().take(pa.array(order)), "bucket": table["bucket"].combine_chunks(),
                         "question": pa.array([question] * len(table), pa.int32()),
                         "answers": pa.array(packed, pa.binary())})

    return asked.groupBy("bucket").applyInArrow(answered, ANSWER)


def by_question(answers: pa.Table) -> dict[int, dict[int, bytes]]:
    """A block's answers by question and bucket."""
    found: dict[int, dict[int, bytes]] = {}
    for row in answers.select(["question", "bucket", "answers"]).to_pylist():
        found.setdefault(row["question"], {})[row["bucket"]] = row["answers"]
    return found


def joined(texts: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in one array, and where each text starts and the last ends."""
    arrays = [c for c in texts.chunks if len(c)]
    parts, starts, at = [], [np.zeros(1, np.int64)], 0
    for array in arrays:
        wide = array.cast(pa.large_binary())
        offsets = np.frombuffer(wide.buffers()[1], np.int64)[wide.offset:wide.offset + len(wide) + 1]
        if wide.buffers()[2] is not None and offsets[-1] > offsets[0]:
            parts.append(np.frombuffer(wide.buffers()[2], np.uint8)[offsets[0]:offsets[-1]])
        starts.append(offsets[1:] - offsets[0] + at)
        at += int(offsets[-1] - offsets[0])
    return np.concatenate(parts) if parts else np.zeros(0, np.uint8), np.concatenate(starts)


def bucket_of(word: str, buckets: int) -> int:
    return zlib.crc32(word.encode()) % buckets


def pack_strings(parts: list[str]) -> bytes:
    return zstandard.compress(json.dumps(parts, ensure_ascii=False).encode())


def unpack_strings(packed: bytes) -> list[str]:
    return json.loads(zstandard.decompress(packed))
