"""Nearest neighbours by a forest of hash prefixes.

A tree cuts space by random planes; a vector's key is the string of sides it lies on. The rows of a
block are kept as one sorted array of keys per tree, so all rows that share a prefix are neighbours
there. A query descends to its longest matches in every tree and then ascends in all trees together,
one bit at a time, which adds the rows with ever shorter common prefixes.

It stops when its ``k`` best scores so far say that nothing better is likely to be left: two vectors at
an angle share one bit with a known chance, so a row as near as the ``k``-th best would have been met in
one of the trees by now with a chance of ``1 - miss``. How far a query ascends follows from its own
neighbours, not from the table's size; where there are no near ones, it meets every row.

Inner products follow lengths too, so a row gets one more part that brings all rows to the
length of the longest. The angles to a query then order rows as their inner products do.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textpulse.llm.vectors import RESULT, best, longest, padded, top, usable

TREES = 32
BITS = 32
#: Chance that a row as near as the last one reported is missed.
MISS = 0.05
#: Bytes of vectors in a block, and queries that visit it in one task.
BLOCK_BYTES, QUERIES = 16 << 20, 2_048


def keys_of(data: np.ndarray, extra: np.ndarray, planes: np.ndarray) -> np.ndarray:
    """One key of BITS bits for each tree and vector."""
    weights = 1 << np.arange(BITS - 1, -1, -1, dtype=np.int64)
    return np.stack([(data @ plane[:-1] + extra[:, None] * plane[-1] > 0) @ weights for plane in planes])


def one_per_id(ids: np.ndarray, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows by id; of those that share one, the row with the least vector."""
    order = np.argsort(ids, kind="stable")
    if (np.diff(ids[order]) == 0).any():
        order = np.lexsort((*data.T[::-1], ids))
    order = np.delete(order, 1 + np.flatnonzero(np.diff(ids[order]) == 0))
    return ids[order], data[order]


class Forest:
    """The rows of one block, searched by prefixes. ``most`` is the length of the longest vector of all blocks."""

    def __init__(self, ids: np.ndarray, data: np.ndarray, most: float, trees: int) -> None:
        self.ids, self.data, self.most = ids, data, most
        self.planes = np.random.default_rng(41).standard_normal((trees, data.shape[1] + 1, BITS))
        keys = keys_of(data, np.sqrt(np.maximum(0, most ** 2 - (data ** 2).sum(axis=1))), self.planes)
        self.order = np.argsort(keys, axis=1, kind="stable")
        self.keys = np.take_along_axis(keys, self.order, 1)

    def ranges(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the rows that share a query's first ``d`` bits begin and end, by query, ``d`` and tree."""
        keys = keys_of(queries, np.zeros(len(queries)), self.planes)
        rest = (1 << np.arange(BITS, -1, -1, dtype=np.int64)) - 1
        low = [np.searchsorted(own, key[:, None] & ~rest) for own, key in zip(self.keys, keys, strict=True)]
        high = [np.searchsorted(own, key[:, None] | rest, "right") for own, key in zip(self.keys, keys, strict=True)]
        return np.stack(low, 2), np.stack(high, 2)

    def nearest(self, queries: np.ndarray, names: np.ndarray, k: int, miss: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Ids and scores of the ``k`` best rows for each query but the row with its own name."""
        for query, name, low, high in zip(queries, names, *self.ranges(queries), strict=True):
            scores = np.full(len(self.ids), -np.inf)
            seen = self.ids == name
            length = self.most * np.sqrt(query @ query)
            # longer prefixes match fewer than k rows but the query's own, all trees together
            depth = int(np.flatnonzero((high - low).sum(axis=1) >= k + len(self.order)).max(initial=0))
            begin = end = low[depth]
            leading = np.zeros(0)
            while True:
                met = np.zeros(len(seen), bool)
                for order, a, b, c, d in zip(self.order, low[depth], begin, end, high[depth], strict=True):
                    met[order[a:b]] = True
                    met[order[c:d]] = True
                new = np.flatnonzero(met & ~seen)
                seen[new] = True
                scores[new] = self.data[new] @ query
                leading = np.concatenate([leading, scores[new]])
                if len(leading) > k:
                    leading = np.partition(leading, -k)[-k:]
                if depth == 0:
                    break
                if len(leading) == k:
                    bit = 1 - np.arccos(np.clip(leading.min() / length, -1, 1)) / np.pi
                    if (1 - bit ** depth) ** len(self.order) <= miss:
                        break
                begin, end, depth = low[depth], high[depth], depth - 1
            # the last digits of a product depend on a row's place, so ties are settled by plain sums
            least = leading.min(initial=np.inf)
            near = np.flatnonzero(scores >= least - 1e-12 * max(length, abs(least))) if len(leading) else np.zeros(0, np.int64)
            exact = (self.data[near] * query).sum(axis=1)
            chosen = top(exact, self.ids[near], k)
            yield self.ids[near[chosen]], exact[chosen]


def nearest(vectors: DataFrame, is_query: Column, k: int = 20, row_id: str = "vec_id", vector: str = "embedding",
            trees: int = TREES, miss: float = MISS) -> DataFrame:
    """The ``k`` rows with the largest inner product found for each query row, itself left out.

    ``is_query`` is a condition on the column ``id``. Ties go to the smaller id. Rows with a null id, or a vector that is
    null, zero or holds a null or non-finite part, take no part; of rows that share an id one does. Returns ``query_id``,
    ``rank`` (from 1), ``vec_id`` and ``score``.
    """
    rows = usable(vectors, row_id, vector, zero=False)
    size = longest(rows)
    most, count, asked = rows.agg(
        F.max(F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))), F.count("*"), F.count_if(is_query)).first()
    row_blocks, query_blocks = count * 8 * size // BLOCK_BYTES + 1, asked // QUERIES + 1

    def packed(frame: DataFrame, blocks: int, prefix: str) -> DataFrame:
        def pack(table: pa.Table) -> pa.Table:
            ids, data = one_per_id(table["id"].to_numpy().astype(np.int64), padded(table["vector"], size))
            return pa.table([table["block"][:1], [ids.tobytes()], [data.tobytes()]], ["block", "ids", "data"])

        return (frame.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks))).groupBy("block")
                .applyInArrow(pack, "block long, ids binary, data binary")
                .toDF(f"{prefix}_block", f"{prefix}_ids", f"{prefix}_data"))

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def read(ids: pa.Scalar, data: pa.Scalar) -> tuple[np.ndarray, np.ndarray]:
            return np.frombuffer(ids.as_buffer(), np.int64), np.frombuffer(data.as_buffer()).reshape(-1, size)

        for batch in batches:
            for row in range(len(batch)):
                forest = Forest(*read(batch["row_ids"][row], batch["row_data"][row]), most, trees)
                names, queries = read(batch["query_ids"][row], batch["query_data"][row])
                for start in range(0, len(names), 256):
                    some = names[start:start + 256]
                    found = list(forest.nearest(queries[start:start + 256], some, k, miss))
                    yield pa.record_batch({"query_id": np.repeat(some, [len(ids) for ids, _ in found]),
                                           "vec_id": np.concatenate([ids for ids, _ in found]),
                                           "score": np.concatenate([scores for _, scores in found])})

    def each(blocks: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)).cast("array<long>"))

    # every query visits every block; pairs of blocks are dealt by both numbers. Neither side, with its blocks repeated, is small enough to broadcast
    pairs = (packed(rows, row_blocks, "row").withColumn("query_block", each(query_blocks)).hint("merge")
             .join(packed(rows.where(is_query), query_blocks, "query").withColumn("row_block", each(row_blocks)), ["row_block", "query_block"]))
    return best(pairs.mapInArrow(searched, RESULT.format("double")), k)
