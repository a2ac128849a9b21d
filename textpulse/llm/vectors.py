"""Exact top-k of inner products from sorted lists."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from textpulse.llm.integers import as_decimals, matrix, nearest_long, scaled

#: Vectors and queries that meet in one task of the exact search.
ROWS, QUERIES = 16_384, 8_192
RESULT = "query_id long, vec_id long, score {}"


def usable(vectors: DataFrame, row_id: str, vector: str, zero: bool) -> DataFrame:
    """``id`` and ``vector`` (double) of rows without null or non-finite parts; ``zero`` admits zero vectors.

    Vectors shorter than the longest are padded with zeros, which changes no inner product.
    """
    doubles = F.transform(vector, lambda x: x.cast("double"))
    good = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    rows = vectors.select(F.col(row_id).alias("id"), doubles.alias("vector")).where(F.col("id").isNotNull() & good)
    return rows if zero else rows.where(F.exists("vector", lambda x: x != 0))


def padded(lists: pa.Array | pa.ChunkedArray, size: int) -> np.ndarray:
    lists = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    lengths = lists.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(lists), size))
    out[np.arange(size) < lengths[:, None]] = lists.flatten().to_numpy()
    return out


def best(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def longest(rows: DataFrame) -> int:
    return rows.agg(F.max(F.size("vector"))).first()[0] or 0


def top(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores, ties by id."""
    least = np.partition(scores, -k)[-k] if len(scores) > k else min(scores, default=0)
    at = np.flatnonzero(scores >= least)
    return at[np.lexsort((ids[at], -scores[at]))[:k]]


def top_from_lists(data: np.ndarray, ids: np.ndarray, query: np.ndarray, query_ids: np.ndarray,
                   k: int, depths: tuple[float, ...] = (0.5,)) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Exact top-k of integer inner products without random access, for a batch of queries.

    Every dimension is a list sorted by value, read from the top for a positive weight and from the
    bottom for a negative one. After reading to a depth, a row's unread parts lie between the list's far
    end and the last value read. Rows whose upper bound is below the k-th best lower bound are out;
    the final scores of the others are resolved.
    """
    # doubles are exact for all sums below 2**53; beyond, whole numbers are slower but exact
    most = max(1, data.shape[1]) * (abs(int(data.min(initial=0))) + int(data.max(initial=0))) * (abs(int(query.min(initial=0))) + int(query.max(initial=0)))
    kind = np.float64 if most < 1 << 53 else np.int64 if most < 1 << 63 else object
    data, query = data.astype(kind), query.astype(kind)
    plus, minus = np.maximum(query, 0).T, np.minimum(query, 0).T
    alive = np.ones((len(query), len(data)), bool)
    own = query_ids[:, None] == ids
    if len(data) > 4 * k:
        order = np.sort(data, axis=0)
        for depth in depths:
            read = int(len(data) * depth)
            high, low = order[-read], order[read - 1]
            upper = (np.maximum(data, high) @ plus + np.minimum(data, low) @ minus).T
            lower = (np.where(data >= high, data, order[0]) @ plus + np.where(data <= low, data, order[-1]) @ minus).T
            lower[own] = lower.min() - 1
            alive &= upper >= np.partition(lower, -k, axis=1)[:, -k][:, None]
    alive &= ~own
    some = np.flatnonzero(alive.any(axis=0))
    scores = query @ data[some].T
    for i in range(len(query)):
        left = alive[i, some]
        values, names = scores[i, left], ids[some[left]]
        chosen = top(values, names, k)
        yield query_ids[i], names[chosen], values[chosen]


def exact_top(vectors: DataFrame, is_query: Column, k: int = 20, levels: int = 64, row_id: str = "vec_id",
              vector: str = "embedding") -> DataFrame:
    """The ``k`` rows with the highest integer inner product for each query row, itself left out.

    Parts become ``floor(levels * x)``. Queries and rows are packed into blocks; every block of queries
    meets every block of rows in one task and keeps the best ``k`` there. Ties go to the smaller id.
    ``is_query`` is a condition on the column ``id``. Rows with a null id, or a vector that is null or holds a null or
    non-finite part, take no part. Scores are exact; those beyond 64 bits are given as the nearest long.
    """
    rows = scaled(vectors, vector, levels, id=F.col(row_id)).where("id is not null")
    queries = rows.where(is_query)
    size, row_blocks, query_blocks = longest(rows), rows.count() // ROWS + 1, queries.count() // QUERIES + 1

    def packed(frame: DataFrame, blocks: int) -> DataFrame:
        def pack(table: pa.Table) -> pa.Table:
            return pa.table({"block": table["block"][:1], "ids": [table["id"].to_numpy().astype(np.int64).tobytes()],
                             "data": [matrix(table["vector"], size).tobytes()]})

        return (frame.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks))).groupBy("block")
                .applyInArrow(pack, "block long, ids binary, data binary"))

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        read = lambda x, kind: np.frombuffer(x.as_buffer(), kind)
        for batch in batches:
            for ids, data, query_ids, query in zip(*(batch[c] for c in ("ids", "data", "query_ids", "query")), strict=True):
                ids, data = read(ids, np.int64), read(data, np.int64).reshape(-1, size)
                query_ids, query = read(query_ids, np.int64), read(query, np.int64).reshape(-1, size)
                for at in range(0, len(query), 256):
                    for name, others, scores in top_from_lists(data, ids, query[at:at + 256], query_ids[at:at + 256], k):
                        yield pa.record_batch({"query_id": np.full(len(others), name), "vec_id": others, "score": as_decimals(scores)})

    def each(blocks: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)).cast("array<long>"))

    # dealt by both numbers, so that one block of queries doesn't make one task; neither side, with its blocks repeated, is small enough to broadcast
    asked = packed(queries, query_blocks).select(F.col("block").alias("query_block"), F.col("ids").alias("query_ids"), F.col("data").alias("query"))
    pairs = packed(rows, row_blocks).withColumn("query_block", each(query_blocks)).hint("merge").join(asked.withColumn("block", each(row_blocks)), ["block", "query_block"])
    return best(pairs.mapInArrow(meet, RESULT.format("decimal(38,0)")), k).withColumn("score", nearest_long("score"))
