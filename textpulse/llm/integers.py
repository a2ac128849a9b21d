"""Vectors of whole numbers, and their exact inner products in bulk."""

from __future__ import annotations

from collections.abc import Iterable
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Doubles hold whole numbers of up to so many bits exactly.
EXACT = 53


def scaled(vectors: DataFrame, vector: str, levels: int, **columns: Column) -> DataFrame:
    """The named columns and ``vector`` with parts ``floor(levels * x)``, x as double, as longs.

    Rows whose vector is null or holds a null or non-finite part are left out. Parts beyond a long become its limit.
    """
    doubles = vectors.select(*[c.alias(name) for name, c in columns.items()], F.transform(vector, lambda x: x.cast("double")).alias("vector"))
    good = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return doubles.where(good).withColumn("vector", F.transform("vector", lambda x: F.floor(x * levels)))


def matrix(lists: pa.Array | pa.ChunkedArray, size: int) -> np.ndarray:
    """Lists of longs as rows, shorter ones padded with zeros."""
    lists = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    lengths = lists.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(lists), size), np.int64)
    out[np.arange(size) < lengths[:, None]] = lists.flatten().to_numpy()
    return out


class Fields:
    """Products with several rows at once, each in a field of its own of one wide integer.

    Rows get ``-least`` added to their parts, so that none is negative, and are packed into the fields of one
    number for each position. One multiplication by a part of the other vector then serves them all. A field is wide
    enough for every sum, so the sums don't run into each other and are read off exactly. The wide integers are
    held in doubles as long as those are exact, so that the fast matrix product applies; else in Python's own.
    """

    def __init__(self, least: int, most: int, reach: int):
        """``least`` and ``most`` bound the parts of packed rows, ``reach`` the sum of a vector's absolute parts."""
        self.least = least
        self.width = (reach * (most - least)).bit_length() + 1
        self.kind = np.float64 if self.width < EXACT else object
        self.count = max(1, (EXACT - 1) // self.width) if self.kind is np.float64 else 4

    def pack(self, rows: np.ndarray) -> np.ndarray:
        runs = -(-len(rows) // self.count)
        padded = np.zeros((self.count * runs, rows.shape[1]), object if self.kind is object else np.int64)
        padded[:len(rows)] = rows
        padded -= self.least
        fields = padded.reshape(self.count, runs, rows.shape[1])
        return sum(field << self.width * i for i, field in enumerate(fields)).astype(self.kind)

    def products(self, vectors: np.ndarray, packed: np.ndarray, rows: int) -> np.ndarray:
        """Inner products of all ``vectors`` with each of the packed ``rows``."""
        wide = vectors.astype(self.kind) @ packed.T
        wide = wide.astype(np.int64) if self.kind is np.float64 else wide
        half, mask = 1 << self.width - 1, (1 << self.width) - 1
        wide = wide + sum(half << self.width * i for i in range(self.count))  # no field stays negative
        parts = [(wide >> self.width * i & mask) - half for i in range(self.count)]
        bias = vectors.astype(wide.dtype).sum(axis=1, keepdims=True) * self.least
        return np.concatenate(parts, axis=1)[:, :rows] + bias


def as_decimals(values: Iterable[int]) -> pa.Array:
    """Whole numbers of any size as decimals of 38 digits, those beyond as the nearest one."""
    limit = 10**38 - 1
    return pa.array([Decimal(max(-limit, min(limit, int(v)))) for v in values], pa.decimal128(38, 0))


def nearest_long(column: str | Column) -> Column:
    """A decimal as a long, or the nearest one."""
    most, least = ((F.lit(Decimal(x)).cast("decimal(38,0)")) for x in ((1 << 63) - 1, -(1 << 63)))
    return F.least(F.greatest(column, least), most).cast("long")
