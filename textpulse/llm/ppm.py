"""Score texts with a byte model: prediction by partial matching, trained on the corpus.

The model is a trie of byte contexts, the last byte first. A byte is predicted from the
longest context; where the context was never followed by it, the model escapes to the next
shorter one, with a chance that grows with the number of different followers, and leaves
out the bytes that the longer context would have predicted (symbol exclusion).

The trie is never in one place. Contexts that end in the same two bytes form a subtree,
and a bucket holds whole subtrees; only the two lowest orders, at most 65,536 counts, are
everywhere. Blocks of documents ask the buckets for the probability of each different
byte string they hold.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textpulse.llm import blocks
from textpulse.llm.store import stored

#: Bytes of the longest context.
ORDER = 5
#: Bits that a sorted byte string leaves for the number of its text; a parcel has no more texts.
TEXT_BITS = 64 - 8 * (ORDER + 1)
#: Every follower of a context gives this much of its count to the escape.
DISCOUNT = 0.5
#: Neither byte occurs in UTF-8: one stands before a text, one after it.
BEFORE, AFTER = 0xFE, 0xFF
#: What a packed question is about.
STRINGS, WORDS = b"s", b"w"
BLOCK_BYTES = 4 << 20
BUCKET_BYTES = 12 << 20
LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


def _codes(texts: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Every byte (and end) of the texts with its context, as one number each, and where texts start.

    The nearest context byte is the highest, the predicted byte the lowest.
    """
    data, starts = blocks.joined(texts)
    size = np.diff(starts) + 1
    begins = np.concatenate([[0], np.cumsum(size)])
    padded = np.full(begins[-1] + ORDER * len(size), BEFORE, np.uint8)
    out = np.zeros(len(padded), bool)
    for i, (start, begin) in enumerate(zip(starts[:-1], begins[:-1], strict=True)):
        at = begin + ORDER * (i + 1)
        padded[at:at + size[i] - 1] = data[start:start + size[i] - 1]
        padded[at + size[i] - 1] = AFTER
        out[at:at + size[i]] = True
    padded = np.frombuffer(LOWER, np.uint8)[padded]
    codes = np.zeros((begins[-1], 8), np.uint8)
    for back in range(ORDER + 1):
        codes[:, (ORDER + 1 - back) % (ORDER + 1)] = padded[:len(padded) - back][out[back:]]
    return codes.view("<u8").ravel(), begins


def _buckets(codes: np.ndarray, buckets: int) -> np.ndarray:
    """The bucket of each code's two nearest context bytes."""
    near = (codes >> np.uint64(8 * (ORDER - 1))) * np.uint64(0x9E3779B97F4A7C15)
    return (near >> np.uint64(33)) % np.uint64(buckets)


class Level:
    """Counts of one order of the trie: for each code its own, its context's sum and number of followers."""

    def __init__(self, codes: np.ndarray, counts: np.ndarray, order: int):
        byte = codes & np.uint64(255)
        context = codes >> np.uint64(8 * (ORDER - order) + 8) if order else np.zeros_like(codes)
        pairs, self.first, which = np.unique(context << np.uint64(8) | byte, return_index=True, return_inverse=True)
        own = np.bincount(which, counts, len(pairs))
        parents = pairs >> np.uint64(8)  # in order already
        node = np.concatenate([[0], np.cumsum(parents[1:] != parents[:-1])])[:len(pairs)]
        self.pair_counts, self.pair_node, self.node = own, node, node[which]
        self.own = own[which]
        self.total = np.bincount(node, own)[self.node]
        self.kinds = np.bincount(node, own > 0)[self.node]


def log_probabilities(codes: np.ndarray, counts: np.ndarray, low: np.ndarray) -> np.ndarray:
    """Log10 probability of each distinct code given how often training texts hold it.

    ``codes`` hold whole subtrees of contexts of two bytes. ``low`` are the counts of
    all pairs of neighbouring bytes in training texts.
    """
    out, open_ = np.zeros(len(codes)), np.ones(len(codes), bool)
    byte, last = (codes & np.uint64(255)).astype(int), (codes >> np.uint64(8 * ORDER)).astype(int)
    single = low.sum(axis=0)
    above = None
    for order in range(ORDER, -1, -1):
        if order >= 2:
            level = Level(codes, counts, order)
            own, total, kinds = level.own, level.total, level.kinds
        elif order == 1:
            own, total, kinds = low[last, byte], low.sum(axis=1)[last], (low > 0).sum(axis=1)[last]
        else:
            own, total, kinds = single[byte], np.full(len(codes), single.sum()), np.full(len(codes), (single > 0).sum())
        if order:
            here = own
        if above is not None:
            if order:
                # what this order counts for the followers that the longer context has
                first = above.first[above.pair_counts > 0]
                seen = np.bincount(above.pair_node[above.pair_counts > 0], here[first], above.node.max(initial=0) + 1)[above.node]
                longer = above.kinds
            else:
                seen, longer = ((low > 0) @ single)[last], (low > 0).sum(axis=1)[last]
            total, kinds = total - seen, kinds - longer
        hit = open_ & (own > 0)
        out[hit] += np.log10((own[hit] - DISCOUNT) / total[hit])
        escape = open_ & ~hit & (total > 0)
        out[escape] += np.log10(DISCOUNT * kinds[escape] / total[escape])
        open_ &= ~hit
        above = level if order >= 2 else above
    out[open_] -= np.log10(max(1, 256 - np.count_nonzero(single)))
    return out


def _packed(codes: np.ndarray, counts: np.ndarray) -> bytes:
    """Sorted codes, as steps from one to the next, and their counts; bytes of one weight lie together, most of them zero."""
    rows = np.concatenate([np.diff(codes, prepend=np.uint64(0)), counts.astype(np.uint64)])
    return zstandard.compress(rows.view(np.uint8).reshape(-1, 8).T.tobytes(), 1)


def _unpacked(packed: bytes) -> np.ndarray:
    """A row of codes and one of their counts."""
    rows = np.ascontiguousarray(np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(8, -1).T).view(np.uint64).reshape(2, -1)
    np.cumsum(rows[0], out=rows[0])
    return rows


def _parts(bucket: np.ndarray) -> list[tuple[int, int, int]]:
    """Each bucket with the start and end of its run in sorted bucket numbers."""
    found, starts = np.unique(bucket, return_index=True)
    return [*zip(found.tolist(), starts.tolist(), np.append(starts, len(bucket))[1:].tolist(), strict=True)]


class Strings:
    """The byte strings of a block's texts, sorted, so that each text's are found from the distinct ones."""

    def __init__(self, table: pa.Table, buckets: int):
        codes, begins = _codes(table["text"])
        codes <<= np.uint64(TEXT_BITS)  # in place: a block's codes are eight times its texts
        codes |= np.repeat(np.arange(len(table), dtype=np.uint16), np.diff(begins))
        codes.sort()
        self.text = codes.astype(np.uint16)
        codes >>= np.uint64(TEXT_BITS)
        new = np.concatenate([[True], codes[1:] != codes[:-1]])[:len(codes)]
        self.codes, starts = codes[new], np.flatnonzero(new)
        del codes
        self.which = np.repeat(np.arange(len(starts), dtype=np.int32), np.diff(starts, append=len(new)))
        self.counts = np.add.reduceat(table["learn"].to_numpy()[self.text], starts, dtype=np.int64)
        bucket = _buckets(self.codes, buckets)
        self.order = np.argsort(bucket, kind="stable")
        self.parts = _parts(bucket[self.order])

    def asked(self) -> dict[int, bytes]:
        codes, counts = self.codes[self.order], self.counts[self.order]
        return {b: _packed(codes[i:j], counts[i:j]) for b, i, j in self.parts}

    def scores(self, answers: dict[int, bytes], size: int) -> np.ndarray:
        """Sum of the log probabilities in each text."""
        logs = np.zeros(len(self.codes))
        for b, i, j in self.parts:
            logs[self.order[i:j]] = np.frombuffer(zstandard.decompress(answers[b]))
        sums = np.zeros(size)
        for at in range(0, len(self.text), 1 << 19):  # the values of all strings at once would take eight times the texts
            some = slice(at, at + (1 << 19))
            sums += np.bincount(self.text[some], logs[self.which[some]], size)
        return sums


def _string_answers(packed: list[bytes], low: np.ndarray) -> list[bytes]:
    """Log probabilities for the strings of every block, in their order, worked out for one nearest byte after another.

    Each block's strings are sorted, so those with one nearest context byte lie together and hold whole subtrees.
    """
    parts = [_unpacked(p) for p in packed]
    out = [np.empty(p.shape[1]) for p in parts]
    cuts = np.stack([np.searchsorted(p[0], np.arange(1, 256, dtype=np.uint64) << np.uint64(8 * ORDER)) for p in parts], 1)
    start = np.zeros(len(parts), np.int64)
    for end in [*cuts, np.array([p.shape[1] for p in parts])]:
        some = np.flatnonzero(end > start)
        if len(some):
            codes, which = np.unique(np.concatenate([parts[i][0, start[i]:end[i]] for i in some]), return_inverse=True)
            counts = np.bincount(which, np.concatenate([parts[i][1, start[i]:end[i]] for i in some]), len(codes))
            logs = log_probabilities(codes, counts, low)[which]
            for i, own in zip(some, np.split(logs, np.cumsum((end - start)[some])[:-1]), strict=True):
                out[i][start[i]:end[i]] = own
        start = end
    return [zstandard.compress(x, 1) for x in out]


class Words:
    """The words of a block's texts in lower case (A-Z only), split at ASCII white space, and the distinct ones by bucket."""

    def __init__(self, table: pa.Table, buckets: int):
        lists = pc.ascii_split_whitespace(pc.ascii_lower(table["text"].combine_chunks()))
        words, text = lists.flatten(), pc.list_parent_indices(lists).to_numpy()
        some = pc.greater(pc.binary_length(words), 0)  # white space at an end leaves an empty word
        found, text = words.filter(some).dictionary_encode(), text[some.to_numpy(zero_copy_only=False)]
        distinct = found.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        bucket = np.array([*map(zlib.crc32, distinct)], np.int64) % buckets
        order = pc.sort_indices(found.dictionary).to_numpy().astype(np.int64)
        order = order[np.argsort(bucket[order], kind="stable")]
        place = np.empty_like(order)
        place[order] = np.arange(len(order))
        self.distinct, self.which = distinct[order].tolist(), place[found.indices.to_numpy()]
        self.counts = np.bincount(self.which, table["learn"].to_numpy()[text], len(order)).astype(np.int64)
        self.starts = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=len(table)))])
        self.parts = _parts(bucket[order])

    def asked(self) -> dict[int, bytes]:
        """By bucket, how often training texts of the block hold each word; zero for words of other texts only."""
        return {b: zstandard.compress(np.array([j - i, *self.counts[i:j]]).tobytes() + b" ".join(self.distinct[i:j]), 1)
                for b, i, j in self.parts}

    def totals(self, answers: dict[int, bytes]) -> np.ndarray:
        """How often all training texts hold each distinct word."""
        found = [np.frombuffer(zstandard.decompress(answers[b][16:]), np.int64) for b, _, _ in self.parts]
        return np.concatenate([np.zeros(0, np.int64), *found])


def _word_answers(packed: list[bytes]) -> list[bytes]:
    """Counts of the words in all training texts, after the bucket's known words and their sum."""
    words, counts = [], []
    for p in map(zstandard.decompress, packed):
        n = int(np.frombuffer(p, np.int64, 1)[0])
        counts.append(np.frombuffer(p, np.int64, n, 8))
        words.append(pa.array(p[8 + 8 * n:].split(b" "), pa.binary()))
    which = pa.chunked_array(words).combine_chunks().dictionary_encode().indices.to_numpy()
    totals = np.bincount(which, np.concatenate(counts)).astype(np.int64)
    head = np.array([np.count_nonzero(totals), totals.sum()], ">i8").tobytes()
    return [head + zstandard.compress(x.tobytes(), 1) for x in np.split(totals[which], np.cumsum([*map(len, counts)])[:-1])]


def score(docs: DataFrame, learn: Column, row_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Log10 probability of every whole text under a model of the rows for which ``learn`` holds.

    Texts count in lower case (A-Z only), null as empty; the end of a text is predicted too. Beside
    ``score`` there is ``base_score``, that of a word model with add-one smoothing over the same training
    texts, in which the end counts as a word.

    Returns one row for each row of ``docs``: ``row_id``, ``n_tokens`` (words and the end), ``n_known`` (those in
    training texts), ``train_tokens``, ``base_score`` and ``score``.
    """
    buckets = blocks.text_bytes(docs, text) // BUCKET_BYTES + 1
    rows = docs.select(F.col(row_id).alias("row_id"), F.coalesce(text, F.lit("")).alias("text"),
                       F.coalesce(learn, F.lit(False)).alias("learn"))

    def paired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        low = np.zeros(1 << 16, np.int64)
        for batch in batches:
            for at in range(0, len(batch), 500):
                codes, _ = _codes(pa.chunked_array([batch["text"][at:at + 500]]))
                low += np.bincount((codes >> np.uint64(8 * ORDER) << np.uint64(8) | codes & np.uint64(255)).astype(np.int64), minlength=1 << 16)
        found = np.flatnonzero(low)
        yield pa.record_batch([found, low[found]], ["pair", "n"])

    low = np.zeros(1 << 16)
    for r in rows.where("learn").select("text").mapInArrow(paired, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).collect():
        low[r.pair] = r.n
    low = low.reshape(256, 256)
    ends = int(low[:, AFTER].sum())
    texts = blocks.parcels(rows, "text", BLOCK_BYTES)

    def asked(parcels: pa.Table) -> dict[int, bytes]:
        table = blocks.unpacked(parcels)
        return ({b: STRINGS + part for b, part in Strings(table, buckets).asked().items()}
                | {buckets + b: WORDS + part for b, part in Words(table, buckets).asked().items()})

    def answered(packed: list[bytes]) -> list[bytes]:
        about, packed = packed[0][:1], [p[1:] for p in packed]
        return _word_answers(packed) if about == WORDS else _string_answers(packed, low)

    answers = stored(blocks.answer(blocks.ask(texts, asked), answered), "answers")
    head = [F.conv(F.hex(F.substring("answers", at, 8)), 16, 10).cast("long").alias(name) for at, name in ((1, "known"), (9, "n"))]
    known, n = (answers.where(F.col("bucket") >= buckets).select("bucket", *head).groupBy("bucket").agg(F.max("known").alias("known"), F.max("n").alias("n"))
                .agg(F.sum("known"), F.sum("n")).first())
    train, known = (n or 0) + ends, (known or 0) + (ends > 0)

    def scored(parcels: pa.Table, answered: pa.Table) -> pa.Table:
        table, found = blocks.unpacked(parcels), blocks.by_question(answered).get(0, {})
        scores = Strings(table, buckets).scores(found, len(table))
        words = Words(table, buckets)
        counts = words.totals({b - buckets: answer for b, answer in found.items() if b >= buckets})
        logs = np.array([math.log10(c + 1) for c in counts.tolist()])[words.which].tolist() if len(counts) else []
        tokens = np.diff(words.starts) + 1
        familiar = np.diff(np.concatenate([[0], np.cumsum(counts[words.which] > 0)])[words.starts]) + (ends > 0)
        base = [math.fsum(logs[i:j]) + math.log10(ends + 1) - (j - i + 1) * math.log10(train + known + 1)
                for i, j in pairwise(words.starts.tolist())]
        return pa.table({row_id: table["row_id"], "n_tokens": pa.array(tokens, pa.int64()), "n_known": pa.array(familiar, pa.int64()),
                         "train_tokens": pa.array([train] * len(table), pa.int64()), "base_score": pa.array(base, pa.float64()),
                         "score": scores})

    kind = docs.schema[row_id].dataType.simpleString()
    return (texts.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        scored, f"`{row_id}` {kind}, n_tokens long, n_known long, train_tokens long, base_score double, score double"))
