"""Compress vectors to short codes, one byte for each part of a vector.

Every part position has a codebook of typical parts, learned in a few passes over all vectors.
Space is cut into a grid of coarse cells. The first part that falls into a cell finds out which
codebook entries can be nearest anywhere in it: those that no other entry beats even where the difference of both
distances is greatest. The task remembers them, and only they are compared exactly for this part and all that follow.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textpulse.llm.integers import as_decimals, matrix, nearest_long, scaled
from textpulse.llm.store import stored

#: Side of a cell as a power of two.
CELL = 9
#: Cells that a task remembers for each part position before it starts anew.
CELLS = 1 << 16
#: Vectors coded at once.
CHUNK = 8192


class Codebook:
    """Finds the nearest entry for parts of one position."""

    def __init__(self, entries: np.ndarray, cell: int = CELL):
        self.entries, self.cell = entries, cell
        self.forget()

    def forget(self) -> None:
        self.known: dict[bytes, int] = {}
        self.open = np.zeros((0, len(self.entries)), bool)

    def _possible(self, cells: np.ndarray) -> np.ndarray:
        """Of each cell, the entries that no other one beats everywhere in it.

        How much farther one entry is than another changes evenly along each axis, so it is greatest in a corner.
        """
        low, n = cells << self.cell, len(self.entries)
        high = low + ((1 << self.cell) - 1)
        apart = (self.entries[:, None] - self.entries).reshape(n * n, -1)
        size = (self.entries * self.entries).sum(axis=1)
        most = 2 * (high @ np.maximum(apart, 0).T + low @ np.minimum(apart, 0).T) + (size - size[:, None]).ravel()
        return ~(most < 0).reshape(-1, n, n).any(axis=2)

    def nearest(self, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest entry (the first one among equals) of each part and its squared distance."""
        cells = np.ascontiguousarray(parts >> self.cell)
        if len(self.known) > CELLS:
            self.forget()
        names = [tuple(c) for c in cells.tolist()] if cells.dtype == object else cells.view(f"V{cells.itemsize * cells.shape[1]}").ravel().tolist()
        new = {name: i for i, name in enumerate(names) if name not in self.known}
        if new:
            self.known.update(zip(new, range(len(self.open), len(self.open) + len(new)), strict=True))
            self.open = np.concatenate([self.open, self._possible(cells[[*new.values()]])])
        part, entry = np.nonzero(self.open[[*map(self.known.__getitem__, names)]])
        away = parts[part] - self.entries[entry]
        distance = (away * away).sum(axis=1)
        starts = np.searchsorted(part, np.arange(len(parts)))
        least = np.minimum.reduceat(distance, starts) if len(parts) else distance
        hits = np.flatnonzero(distance == least[part])
        return entry[hits[np.searchsorted(part[hits], np.arange(len(parts)))]], least


def compress(vectors: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6, levels: int = 4096, row_id: str = "vec_id",
             vector: str = "embedding", keep: dict[str, Column] | None = None) -> tuple[DataFrame, list[np.ndarray]]:
    """Codes of all vectors, and the codebooks to read them with, one matrix for each part position.

    Vector parts become ``floor(levels * x)`` and are cut into ``parts`` equal runs. Codebooks start as the vectors of the
    smallest ids. In every round each entry moves to the mean (rounded down) of the parts nearest to it, ties going to
    the lower index; entries without parts stay.

    The codes have ``id``, the columns ``keep``, ``code`` (two hex digits for each part) and ``error``, the squared distance
    between the vector and what its code stands for. Rows whose vector is null or holds a null or non-finite part are left out. Vectors
    that are too short are padded with zeros, and of an empty table the codebooks are empty. Errors beyond 64 bits are given as the greatest long.
    """
    if not 0 < entries <= 256:
        raise ValueError("a code has one byte for each part, so 1 to 256 entries")
    kept = {"id": F.col(row_id)} | (keep or {})
    names = [*kept]
    rows = stored(scaled(vectors, vector, levels, **kept), "scaled")
    longest, least, most = rows.agg(F.max(F.size("vector")), F.min(F.array_min("vector")), F.max(F.array_max("vector"))).first()
    width = -(-(longest or 0) // parts) or 1
    reach = 2 * max(abs(least or 0), abs(most or 0)) + (2 << CELL)
    kind = np.int64 if parts * width * reach * reach < 1 << 63 else object

    def cut(lists: pa.Array) -> np.ndarray:
        """Parts by position, row and place."""
        return matrix(lists, parts * width).astype(kind).reshape(-1, parts, width).transpose(1, 0, 2)

    first = rows.orderBy("id", "vector").select("vector").limit(entries).toArrow()["vector"]
    books = [*cut(first)]

    def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[tuple[np.ndarray, np.ndarray, np.ndarray]]]]:
        finders = [Codebook(book) for book in books]
        for batch in batches:
            for at in range(0, len(batch), CHUNK):
                some = batch[at:at + CHUNK]
                yield some, [(data, *finder.nearest(data)) for finder, data in zip(finders, cut(some["vector"]), strict=True)]

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros((parts, entries, width), object), np.zeros((parts, entries), np.int64)
        for _, found in chunks(batches):
            for part, (data, entry, _) in enumerate(found):
                counts[part] += np.bincount(entry, minlength=entries)
                for e in np.unique(entry):
                    sums[part, e] += data[entry == e].sum(axis=0, dtype=kind)
        part, entry, place = np.indices(sums.shape).reshape(3, -1)
        yield pa.record_batch({"part": part, "entry": entry, "place": place, "n": counts[part, entry],
                               "total": as_decimals(sums.ravel())})

    for _ in range(rounds):
        moved = (rows.select("vector").mapInArrow(summed, "part long, entry long, place long, n long, total decimal(38,0)")
                 .groupBy("part", "entry", "place").agg(F.sum("n").alias("n"), F.sum(F.col("total")).alias("total")))
        books = [book.copy() for book in books]
        for r in moved.where("n > 0").collect():
            books[r.part][r.entry, r.place] = int(r.total) // r.n

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, found in chunks(batches):
            codes = np.stack([entry for _, entry, _ in found], axis=1).astype(np.uint8)
            errors = sum(distance for _, _, distance in found)
            yield pa.record_batch([*[batch[c] for c in names], pa.array([c.tobytes().hex() for c in codes], pa.string()), as_decimals(errors)],
                                  [*names, "code", "error"])

    schema = ", ".join(f"`{c}` {rows.schema[c].dataType.simpleString()}" for c in names)
    return stored(rows.mapInArrow(coded, f"{schema}, code string, error decimal(38,0)").withColumn("error", nearest_long("error")), "codes"), books


def fingerprint(books: list[np.ndarray]) -> str:
    """SHA-256 of all entries' numbers in turn, in hex."""
    return hashlib.sha256(",".join(str(int(x)) for book in books for x in book.ravel()).encode()).hexdigest()


def with_group_error(codes: DataFrame, group: str) -> DataFrame:
    """Adds ``{group}_error``, the errors of all rows with an equal ``group`` (nulls together) summed."""
    sums = codes.groupBy(F.col(group).alias("of")).agg(nearest_long(F.sum(F.col("error").cast("decimal(28,0)"))).alias(f"{group}_error"))
    return codes.join(sums, F.col(group).eqNullSafe(F.col("of"))).drop("of")
