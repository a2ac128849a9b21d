"""Remove every byte string of a given length that occurs more than once.

A full suffix array of the corpus would take many times its size. A difference cover
keeps most suffixes out of the sort: offsets modulo 133 such that any two positions
are, less than 133 bytes on, both in the cover. If a string of 200 bytes repeats, two
cover suffixes in its first 133 positions share a prefix of 68 bytes, so only positions
with such a suffix ahead are sorted. Of a text's exact copies one stands for all.

Suffixes are compared by 64-bit ranks of fixed-length prefixes (a polynomial hash with
random byte values), one bucket of ranks at a time, so neither a bucket's memory nor
the depth of a tie depends on how long repeats are.
"""

from __future__ import annotations

import hashlib
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textpulse.llm import blocks

#: A perfect difference cover: every residue modulo PERIOD is a difference of two of these.
PERIOD = 133
COVER = (0, 1, 3, 12, 20, 34, 38, 81, 88, 94, 104, 109)
BLOCK_BYTES = 4 << 20
BUCKET_BYTES = 16 << 20
BASE = 0x9E3779B97F4A7C15
PRIME = (1 << 31) - 1
#: Entries of a short table of powers.
SIDE = 1 << 12


@lru_cache(maxsize=64)
def _powers(base: int, modulus: int, count: int) -> np.ndarray:
    out = [1 % modulus]
    while len(out) < count:
        out.append(out[-1] * base % modulus)
    return np.array(out, np.uint64)


class Powers:
    """Powers of a base modulo 2**64 or PRIME, each the product of an entry of two short tables.

    One table of all of them would take several times the memory of a block's texts, for as long as the Python worker lives.
    """

    def __init__(self, base: int, modulus: int, count: int):
        self.modulus = modulus
        self.low = _powers(base % modulus, modulus, SIDE)
        self.high = _powers(pow(base, SIDE, modulus), modulus, 1 << (count // SIDE).bit_length())

    def __call__(self, at: np.ndarray) -> np.ndarray:
        out = self.high[at // SIDE]
        out *= self.low[at % SIDE]
        return self._reduced(out)

    def multiply(self, terms: np.ndarray) -> None:
        """Multiplies every term by the power of its place."""
        for i, high in enumerate(self.high[:-(-len(terms) // SIDE)]):
            part = terms[i * SIDE:(i + 1) * SIDE]
            part *= self._reduced(self.low[:len(part)] * high)
            self._reduced(part)

    def _reduced(self, x: np.ndarray) -> np.ndarray:
        if self.modulus < 1 << 64:
            x %= np.uint64(self.modulus)
        return x


class Ranks:
    """Ranks of the fixed-length prefixes of a block's suffixes; equal strings have equal ranks.

    Modulo a power of two, some regular differences between strings cancel out for every base. A second
    hash, modulo a prime, tells those strings apart.
    """

    def __init__(self, data: np.ndarray):
        self.inverse = Powers(pow(BASE, -1, 1 << 64), 1 << 64, len(data))
        terms = np.random.default_rng(7).integers(0, 1 << 64, 256, np.uint64)[data]
        Powers(BASE, 1 << 64, len(data)).multiply(terms)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(terms, out=self.sums[1:])
        self.prime_inverse = Powers(pow(BASE % PRIME, -1, PRIME), PRIME, len(data))
        np.take(np.random.default_rng(8).integers(0, PRIME, 256, np.uint64), data, out=terms, mode="clip")
        Powers(BASE, PRIME, len(data)).multiply(terms)
        np.cumsum(terms, out=terms)
        terms %= np.uint64(PRIME)
        self.prime_sums = np.zeros(len(data) + 1, np.uint32)
        self.prime_sums[1:] = terms

    def __call__(self, at: np.ndarray, length: int | np.ndarray) -> np.ndarray:
        rank = self.sums[at + length]
        rank -= self.sums[at]
        rank *= self.inverse(at)
        other = self.prime_sums[at + length].astype(np.uint64)
        other += np.uint64(PRIME)
        other -= self.prime_sums[at]
        other %= np.uint64(PRIME)
        other *= self.prime_inverse(at)
        other %= np.uint64(PRIME)
        other *= np.uint64(BASE)
        rank += other
        rank ^= rank >> np.uint64(32)
        rank *= np.uint64(0xD6E8FEB86659FD93)
        rank ^= rank >> np.uint64(29)
        return rank


def _buckets(unique: np.ndarray, buckets: int) -> list[tuple[int, int, int]]:
    """Each bucket of sorted ranks, and where its ranks begin and end."""
    bucket = (unique >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)
    found, starts = np.unique(bucket, return_index=True)
    return [*zip(found.tolist(), starts.tolist(), np.append(starts[1:], len(unique)).tolist(), strict=True)] if len(unique) else []


def _packed(ranks: np.ndarray, many: np.ndarray) -> bytes:
    """Sorted ranks as steps, highest bytes together (mostly zero, so the shuffle shrinks them), then flags."""
    steps = np.diff(ranks, prepend=np.uint64(0))
    return steps.view(np.uint8).reshape(-1, 8).T.tobytes() + np.packbits(many).tobytes()


def _unpacked(packed: bytes) -> tuple[np.ndarray, np.ndarray]:
    n = len(packed) * 8 // 65
    steps = np.ascontiguousarray(np.frombuffer(packed, np.uint8, 8 * n).reshape(8, n).T).view(np.uint64).ravel()
    return np.cumsum(steps), _flags(packed[8 * n:], n)


def _flags(packed: bytes, n: int) -> np.ndarray:
    return np.unpackbits(np.frombuffer(packed, np.uint8), count=n).astype(bool)


def ask_ranks(ranks: np.ndarray, buckets: int) -> dict[int, bytes]:
    """Distinct ranks by bucket, and of each whether the block has it more than once."""
    unique, counts = np.unique(ranks, return_counts=True)
    return {b: _packed(unique[i:j], counts[i:j] > 1) for b, i, j in _buckets(unique, buckets)}


def answer_ranks(packed: list[bytes]) -> list[bytes]:
    """Of all ranks of a bucket: has the corpus more than one, and is this block the first to have it?"""
    parts = [_unpacked(p) for p in packed]
    _, first, which, counts = np.unique(np.concatenate([r for r, _ in parts]), return_index=True,
                                        return_inverse=True, return_counts=True)
    many, leads = counts > 1, np.zeros(len(which), bool)
    many[which[np.concatenate([m for _, m in parts])]] = True
    leads[first] = True
    ends = np.cumsum([len(r) for r, _ in parts])[:-1]
    return [np.packbits(m).tobytes() + np.packbits(f).tobytes()
            for m, f in zip(np.split(many[which], ends), np.split(leads, ends), strict=True)]


def known_ranks(ranks: np.ndarray, buckets: int, answers: dict[int, bytes]) -> tuple[np.ndarray, np.ndarray]:
    """For each of the ranks that were asked about: is it repeated, and is it the one that leads its copies?"""
    unique, first, which = np.unique(ranks, return_index=True, return_inverse=True)
    many, leads = np.zeros(len(unique), bool), np.zeros(len(ranks), bool)
    for b, i, j in _buckets(unique, buckets):
        half = len(answers[b]) // 2
        many[i:j] = _flags(answers[b][:half], j - i)
        leads[first[i:j]] = _flags(answers[b][half:], j - i)
    return many[which], leads


def _marked(size: int, starts: np.ndarray, length: int) -> np.ndarray:
    """Places within ``length`` from any of the sorted starts on."""
    marks = np.zeros(size, bool)
    if len(starts):
        last = np.flatnonzero(np.diff(starts) > length)
        for i, j in zip([starts[0], *starts[last + 1]], [*starts[last], starts[-1]], strict=True):
            marks[max(i, 0):j + length] = True
    return marks


class Block:
    """The suffixes of a block's texts, and what is asked about them: first about whole texts
    and the short prefixes of cover suffixes, then about all positions near repeated ones."""

    def __init__(self, texts: pa.ChunkedArray, length: int, buckets: int):
        self.data, self.starts = blocks.joined(texts)
        self.length, self.buckets = length, buckets
        self.ranks = Ranks(self.data)
        sizes = np.diff(self.starts)
        self.long = np.flatnonzero(sizes >= length)
        tile = np.add.outer(np.arange(0, sizes.max(initial=0), PERIOD), COVER).ravel()
        ends = np.searchsorted(tile, sizes - (length - PERIOD), "left")
        self.cover = np.concatenate([np.zeros(0, np.int64), *(
            tile[:end] + start for end, start in zip(ends[self.long], self.starts[self.long], strict=True))])

    def samples(self) -> np.ndarray:
        """Ranks of all texts that are long enough, then of the short prefixes of cover suffixes."""
        texts = self.ranks(self.starts[self.long], np.diff(self.starts)[self.long])
        return np.concatenate([~texts, self.ranks(self.cover, self.length - PERIOD + 1)])

    def open(self, answers: dict) -> tuple[np.ndarray, np.ndarray]:
        """Positions that may start a repeated string, and the texts that are copies.

        Of a text's copies only the leading one stands for its strings.
        """
        many, leads = known_ranks(self.samples(), self.buckets, answers.get(0, {}))
        n = len(self.long)
        near = _marked(len(self.data), self.cover[many[n:]] - PERIOD + 1, PERIOD)
        for text, stands in zip(self.long, leads[:n], strict=True):
            start, end = self.starts[text], self.starts[text + 1]
            near[end - self.length + 1 if stands else start:end] = False
        for text in np.flatnonzero(np.diff(self.starts) < self.length):
            near[self.starts[text]:self.starts[text + 1]] = False
        return np.flatnonzero(near), self.long[many[:n]]

    def removed(self, answers: dict) -> np.ndarray:
        """Marks every byte that a repeated string covers."""
        at, copies = self.open(answers)
        many, _ = known_ranks(self.ranks(at, self.length), self.buckets, answers.get(1, {}))
        gone = _marked(len(self.data), at[many], self.length)
        for text in copies:
            gone[self.starts[text]:self.starts[text + 1]] = True
        return gone


def remove_repeats(docs: DataFrame, length: int = 200, row_id: str = "doc_id", text: str = "text",
                   keep: list[str] | None = None) -> DataFrame:
    """Removes each byte covered by a string of ``length`` bytes that starts anywhere else too.

    Texts count as UTF-8 bytes, null as empty; strings don't cross texts, may overlap, and are
    judged on the input. All occurrences go, the first one too. ``row_id`` spreads the copies
    of a text over blocks.

    Returns for every row the columns ``keep`` (default ``row_id``), ``n_bytes``, ``n_removed``, ``n_spans`` (runs of
    removed bytes), ``kept`` (the other bytes joined, binary) and ``kept_sha256``. Shorter texts
    than ``length`` stay whole.
    """
    if length < 2 * PERIOD - 66:
        raise ValueError(f"strings of under {2 * PERIOD - 66} bytes are too short for the cover")
    size = blocks.text_bytes(docs, text)
    buckets = size // BUCKET_BYTES + 1
    texts = blocks.dealt(docs, size // BLOCK_BYTES + 1, F.col(text), row_id=F.col(row_id),
                         row=F.struct(*(keep or [row_id])))

    def suffixes(table: pa.Table) -> Block:
        return Block(table["text"], length, buckets)

    def use(table: pa.Table, answered: pa.Table) -> pa.Table:
        block = suffixes(table)
        gone = block.removed(blocks.by_question(answered))
        removed, spans, kept = [], [], []
        for start, end in zip(block.starts[:-1], block.starts[1:], strict=True):
            data, marks = block.data[start:end], gone[start:end]
            removed.append(int(np.count_nonzero(marks)))
            spans.append(int(marks[0]) + int(np.count_nonzero(marks[1:] > marks[:-1])) if removed[-1] else 0)
            kept.append((data[~marks] if removed[-1] else data).tobytes())
        return pa.table({"row": table["row"].combine_chunks(), "n_bytes": np.diff(block.starts),
                         "n_removed": pa.array(removed, pa.int64()), "n_spans": pa.array(spans, pa.int64()),
                         "kept": pa.array(kept, pa.binary()),
                         "kept_sha256": pa.array([hashlib.sha256(k).hexdigest() for k in kept], pa.string())})

    def near(table: pa.Table, answers: dict) -> dict[int, bytes]:
        block = suffixes(table)
        return ask_ranks(block.ranks(block.open(answers)[0], length), buckets)

    first = blocks.answer(blocks.ask(texts, lambda table: ask_ranks(suffixes(table).samples(), buckets)), answer_ranks)
    both = first.union(blocks.answer(blocks.ask(texts, near, first), answer_ranks, 1))
    row = texts.schema["row"].dataType.simpleString()
    out = (texts.groupBy("block").cogroup(both.groupBy("block"))
           .applyInArrow(use, f"row {row}, n_bytes long, n_removed long, n_spans long, kept binary, kept_sha256 string"))
    return out.select("row.*", "n_bytes", "n_removed", "n_spans", "kept", "kept_sha256")
