"""Tell the language of texts with bit-sliced Bloom filters over n-grams.

Every slot of the filter holds a bit mask of languages. The masks of an n-gram's slots,
and-ed, name all languages whose common n-grams include it. A text goes to the language
that knows the most of its n-grams, after taking off the hits that the filter's load makes
by chance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textpulse.llm.blocks import joined

#: Bytes of an n-gram.
GRAM = 4
#: An n-gram is common in a language if it makes up this share of it, so no language has more than 50,000.
COMMON = 1 / 50_000
SLOTS = 1 << 20
HASHES = (0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D)
CHUNK = 4 << 20

#: ASCII letters in lower case, other ASCII as a space, bytes of longer characters as they are.
LETTERS = np.array([b + 32 if 65 <= b <= 90 else b if b >= 128 or 97 <= b <= 122 else 32 for b in range(256)], np.uint8)


def _grams(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """N-grams that lie within one text and don't start with two spaces, and the text of each."""
    data = LETTERS[data]
    grams = np.zeros(max(0, len(data) - GRAM + 1), np.uint32)
    for i in range(GRAM):
        grams = grams << np.uint32(8) | data[i:i + len(grams)]
    inside = grams >> np.uint32(16) != 0x2020
    for end in starts[1:-1]:
        inside[max(0, end - GRAM + 1):end] = False
    text = np.repeat(np.arange(len(starts) - 1, dtype=np.int32), np.diff(starts))[:len(grams)]
    return grams[inside], text[inside]


def _slices(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Runs of rows with a bounded number of bytes (a longer text by itself)."""
    data, starts = joined(pa.chunked_array([texts]))
    at = 0
    while at < len(texts):
        end = max(at + 1, int(np.searchsorted(starts, starts[at] + CHUNK, "right")) - 1)
        yield at, end, data[starts[at]:starts[end]], starts[at:end + 1] - starts[at]
        at = end


def common_grams(docs: DataFrame, text: str, lang: str) -> DataFrame:
    """The common n-grams of every language, as (lang, gram)."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name in batch["lang"].unique():
                for _, _, data, starts in _slices(batch.filter(pa.compute.equal(batch["lang"], name))["text"]):
                    grams, n = np.unique(_grams(data, starts)[0], return_counts=True)
                    yield pa.record_batch({"lang": pa.array([name.as_py()] * len(n), pa.string()),
                                           "gram": grams.astype(np.int64), "n": n.astype(np.int64)})

    counts = (docs.select(F.col(lang).alias("lang"), F.col(text).alias("text")).dropna()
              .mapInArrow(counted, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n")))
    whole = counts.groupBy("lang").agg(F.sum("n").alias("all"))
    return counts.join(whole, "lang").where(F.col("n") >= F.col("all") * COMMON).select("lang", "gram")


class Filter:
    """One Bloom filter for all languages, a bit of each slot's mask for each."""

    def __init__(self, rows: list[tuple[str, int]]):
        self.langs = sorted({lang for lang, _ in rows})
        self.slots = np.zeros((-(-len(self.langs) // 64), SLOTS), np.uint64)
        grams = np.array([gram for _, gram in rows], np.uint32)
        number = np.array([self.langs.index(lang) for lang, _ in rows], np.int64)
        for i in range(len(self.langs)):
            for at in self._places(grams[number == i]):
                self.slots[i // 64, at] |= np.uint64(1 << i % 64)
        load = [np.count_nonzero(self.slots[i // 64] >> np.uint64(i % 64) & np.uint64(1)) / SLOTS for i in range(len(self.langs))]
        self.chance = np.array(load) ** len(HASHES)

    @staticmethod
    def _places(grams: np.ndarray) -> list[np.ndarray]:
        return [(grams * np.uint32(h)) >> np.uint32(12) for h in HASHES]

    def shares(self, data: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Share of each text's n-grams that each language knows."""
        grams, text = _grams(data, starts)
        size, places, out = len(starts) - 1, self._places(grams), []
        n = np.maximum(np.bincount(text, minlength=size), 1)
        for word, slots in enumerate(self.slots):
            masks = slots[places[0]] & slots[places[1]] & slots[places[2]]
            for bit in range(min(64, len(self.langs) - 64 * word)):
                hits = np.bincount(text[(masks >> np.uint64(bit) & np.uint64(1)).astype(bool)], minlength=size) / n
                chance = self.chance[64 * word + bit]
                out.append(np.clip((hits - chance) / (1 - chance), 0, 1))
        return np.stack(out, axis=1)


def identify(docs: DataFrame, learn: Column, row_id: str = "doc_id", text: str = "text", lang: str = "lang") -> DataFrame:
    """The language of every text, learned from the rows for which ``learn`` holds.

    Returns one row for each row of ``docs``: ``row_id``, ``lang_pred`` and ``score`` (share of the text's
    n-grams that the language knows). Texts that are null or have no letter are ``und`` with score 0,
    as are all if nothing was learned. Equal shares go to the first language by name.
    """
    known = Filter([(r.lang, r.gram) for r in common_grams(docs.where(learn), text, lang).collect()])

    def named(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end, data, starts in _slices(batch["text"]):
                letters = batch["letters"][start:end].to_numpy(zero_copy_only=False)
                shares = known.shares(data, starts) if known.langs else np.zeros((end - start, 1))
                best = shares.argmax(axis=1)
                yield pa.record_batch({
                    "id": batch["id"][start:end],
                    "lang_pred": pa.array([known.langs[b] if k and known.langs else "und" for b, k in zip(best, letters, strict=True)], pa.string()),
                    "score": np.where(letters, shares.max(axis=1), 0.0)})

    rows = docs.select(F.col(row_id).alias("id"), F.coalesce(text, F.lit("")).alias("text"),
                       F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False)).alias("letters"))
    kind = docs.schema[row_id].dataType.simpleString()
    return rows.mapInArrow(named, f"id {kind}, lang_pred string, score double").withColumnRenamed("id", row_id)
