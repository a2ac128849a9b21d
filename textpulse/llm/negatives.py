"""Mine hard negatives: rows of another label that score close to an anchor's own label.

All rows are packed into blocks, and every block of anchors meets every block of rows in one
task. A first pass finds each anchor's positives; it multiplies only rows of the anchors' labels. A
second pass keeps, for every positive, the best rows of other labels in its band of scores.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from textpulse.llm.integers import Fields, as_decimals, matrix, nearest_long, scaled
from textpulse.llm.store import stored

#: Anchors of a block, and rows of a block at least and at most. A large table has large blocks, for each row is sent to every block of anchors.
ANCHORS, ROWS, MOST_ROWS = 16_384, 8192, 65_536
#: Blocks that a table is cut into before they grow.
BLOCKS = 64
#: Anchors whose scores are held at once, and rows that a task hands on at once.
HELD, FOUND_AT_ONCE = 64, 1 << 17
FOUND = "anchor_id long, positive_id long, vec_id long, positive_score decimal(38,0), score decimal(38,0)"


def _packed(frame: DataFrame, columns: list[str], most: int, name: str) -> DataFrame:
    """Rows packed into one row for up to ``most`` of them, with a list for each column and a number for the block.

    They are written first, so that a task that runs again meets the same blocks.
    """
    kinds = [f"{c} array<{frame.schema[c].dataType.simpleString()}>" for c in columns]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []

        def block(table: pa.Table) -> pa.RecordBatch:
            lists = [pa.ListArray.from_arrays(pa.array([0, len(table)], pa.int32()), c.combine_chunks()) for c in table.columns]
            return pa.record_batch([pa.array([hash(tuple(table["id"].to_pylist()))], pa.int64()), *lists], ["block", *table.column_names])

        for batch in batches:
            held.append(batch)
            while sum(map(len, held)) >= most:
                table = pa.Table.from_batches(held)
                yield block(table[:most])
                held = table[most:].to_batches()
        if sum(map(len, held)):
            yield block(pa.Table.from_batches(held))

    return stored(frame.select(*columns).mapInArrow(pack, ", ".join(["block long", *kinds])), name)


def _meetings(rows: DataFrame, anchors: DataFrame) -> DataFrame:
    """Every block of rows with every block of anchors, dealt by both.

    Both sides repeat their blocks, so however small their files are, neither is small enough to be sent whole to all tasks.
    """
    many, few = rows.count(), anchors.count()

    def numbered(frame: DataFrame, own: str, own_blocks: int, other: str, other_blocks: int, prefix: str) -> DataFrame:
        names = [F.col(c).alias(prefix + c) for c in frame.columns if c != "block"]
        others = F.sequence(F.lit(0), F.lit(max(other_blocks, 1) - 1))
        return frame.select(F.pmod("block", F.lit(max(own_blocks, 1))).cast("int").alias(own), F.explode(others).alias(other), *names)

    return numbered(rows, "r", many, "a", few, "").hint("merge").join(numbered(anchors, "a", few, "r", many, "anchor_"), ["r", "a"])


def _best(scores: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores, the first ones among equals."""
    if len(scores) > k:
        some = np.flatnonzero(scores >= np.partition(scores, -k)[-k])
        return some[np.argsort(-scores[some], kind="stable")[:k]]
    return np.argsort(-scores, kind="stable")


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10, low: int = 30, high: int = 90,
                   levels: int = 256, row_id: str = "vec_id", vector: str = "embedding", label: str = "label") -> DataFrame:
    """The best-scoring rows of other labels near each of an anchor's positives.

    Parts become ``floor(levels * x)``; a row's score is its inner product with the anchor, computed exactly. An
    anchor's ``positives`` are the best other rows of its label. The negatives of a positive score from ``low`` to
    ``high`` percent of it, so a positive below zero has none. Ties go to the smaller id. ``is_anchor`` is a condition
    on the column ``id``.

    Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``, ``positive_score`` and
    ``negative_score``. Rows with a null id or label, or a vector that is null or holds a null or non-finite part, take no
    part; equal rows count once, and rows that share an id never serve each other. Shorter vectors are padded with zeros.
    Scores beyond 64 bits are given as the nearest long.
    """
    rows = scaled(vectors, vector, levels, id=F.col(row_id).cast("long"), label=F.col(label)).where("id is not null and label is not null").distinct()
    rows = stored(rows, "scaled")
    widest = lambda x: x.cast("decimal(38,0)")
    count, size, least, most, reach = rows.agg(
        F.count("*"), F.max(F.size("vector")), F.min(F.array_min("vector")), F.max(F.array_max("vector")),
        F.max(F.when(is_anchor, F.aggregate("vector", widest(F.lit(0)), lambda n, x: (n + F.abs(widest(x))).cast("decimal(38,0)"))))).first()
    fields = Fields(min(int(least or 0), 0), max(int(most or 0), 0), int(reach or 0))
    blocks = _packed(rows, ["id", "label", "vector"], min(MOST_ROWS, max(ROWS, count // BLOCKS)), "rows")

    def search(choose: Callable[..., Iterator[tuple]]) -> Callable:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for i in range(len(batch)):
                    listed = lambda name: batch[name][i].values
                    ids, anchor_ids = listed("id").to_numpy(), listed("anchor_id").to_numpy()
                    labels = pa.concat_arrays([listed("label"), listed("anchor_label")]).dictionary_encode().indices.to_numpy()
                    order = np.argsort(ids, kind="stable")
                    data, of = matrix(listed("vector"), size)[order], labels[:len(ids)][order]
                    found = choose(data, ids[order], of, matrix(listed("anchor_vector"), size), anchor_ids, labels[len(ids):], batch, i)
                    for out in batched(found, FOUND_AT_ONCE):
                        columns = [*zip(*out, strict=True)]
                        yield pa.record_batch([*[pa.array(map(int, c), pa.int64()) for c in columns[:3]], *map(as_decimals, columns[3:])],
                                              ["anchor_id", "positive_id", "vec_id", "positive_score", "score"])
        return run

    def same_label(data, ids, of, anchors, anchor_ids, anchor_of, *_) -> Iterator[tuple]:
        for name in np.unique(anchor_of):
            some, asked = np.flatnonzero(of == name), np.flatnonzero(anchor_of == name)
            packed = fields.pack(data[some])
            for at in range(0, len(asked), HELD) if len(some) else ():
                for a, scores in zip(asked[at:at + HELD], fields.products(anchors[asked[at:at + HELD]], packed, len(some)), strict=True):
                    other = ids[some] != anchor_ids[a]
                    for j in _best(scores[other], positives):
                        yield anchor_ids[a], 0, ids[some][other][j], 0, scores[other][j]

    def other_labels(data, ids, of, anchors, anchor_ids, anchor_of, batch, i) -> Iterator[tuple]:
        packed, wanted = fields.pack(data), batch["anchor_positives"][i].as_py()
        for at in range(0, len(anchors), HELD):
            for a, scores in enumerate(fields.products(anchors[at:at + HELD], packed, len(ids)), at):
                other = np.flatnonzero((of != anchor_of[a]) & (ids != anchor_ids[a]))
                scores = scores[other]
                for positive in wanted[a]:
                    score = int(positive["score"])
                    near = np.flatnonzero((scores >= -(-low * score // 100)) & (scores <= high * score // 100))
                    for j in _best(scores[near], negatives):
                        yield anchor_ids[a], positive["vec_id"], ids[other[near[j]]], score, scores[near[j]]

    def ranked(found: DataFrame, k: int, *keys: str) -> DataFrame:
        order = Window.partitionBy(*keys).orderBy(F.desc("score"), "vec_id")
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)

    anchors = rows.where(is_anchor)
    met = _meetings(blocks, _packed(anchors, ["id", "label", "vector"], ANCHORS, "anchors"))
    own = ranked(met.mapInArrow(search(same_label), FOUND), positives, "anchor_id")
    own = own.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list(F.struct("vec_id", "score")).alias("positives"))
    asked = _packed(anchors.join(own, "id"), ["id", "label", "vector", "positives"], ANCHORS, "positives")
    best = ranked(_meetings(blocks, asked).mapInArrow(search(other_labels), FOUND), negatives, "anchor_id", "positive_id")
    return best.select("anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), nearest_long("positive_score").alias("positive_score"),
                       nearest_long("score").alias("negative_score"))
