"""Near-duplicate documents by order min-hash, verified by banded alignment.

A text is the sequence of its five-word shingles, each labelled with how often it
occurred before, so all are distinct. For each of several hash functions a sketch
takes the shingles with the smallest hashes and keeps them in text order: two texts
share it if they have the same shingles in the same order, which edits leave mostly
untouched and rearranged text does not. Texts that share a sketch are first compared
with one text of their bucket: with the one that shares most sketches with others, since
that is the original rather than one of its edited copies. Where it does not match them
all, the others may still be linked to each other, so their common shingles are counted for
all pairs at once, and pairs that have enough and are not linked yet are compared.
Comparisons align both sequences within the band that the threshold allows. Links join
texts to classes.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textpulse.llm.store import stored
from textpulse.operators.graph import connected_components

SHINGLE = 5
SKETCHES = 24
#: Shingles in a sketch.
MINIMA = 5
#: Texts of up to so many shingles have sketches of fewer ones: they would share too few of the long ones.
SHORT, SHORT_MINIMA = 100, 3
#: Texts, and shingles, of a bucket that are held at once to count what they have in common.
PACK, PACK_SHINGLES = 256, 500_000
#: White space, the same as that of Python's ``str.split``.
SPACE = r"\t-\r\x1c-\x20\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: Shingles hashed at once; longer texts are hashed whole.
CHUNK = 400_000


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ x >> np.uint64(31)) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ x >> np.uint64(29)


def plain_shingles(words: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of five words within a text, and where each text's begin."""
    if len(words) < SHINGLE:
        return np.zeros(0, np.uint64), np.zeros(len(starts), np.int64)
    shingles = np.zeros(len(words) - SHINGLE + 1, np.uint64)
    for i in range(SHINGLE):
        shingles = mixed(shingles + words[i:i + len(shingles)])
    counts = np.maximum(np.diff(starts) - SHINGLE + 1, 0)
    begins = np.concatenate([[0], np.cumsum(counts)])
    return shingles[np.arange(begins[-1]) + np.repeat(starts[:-1] - begins[:-1], counts)], begins


def labelled_shingles(words: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all texts' shingles, labelled by occurrence, and where each text's begin.

    ``words`` are word hashes of all texts in turn. A text of fewer words than a shingle
    has one shingle of all its words.
    """
    sizes = np.diff(starts)
    counts = np.maximum(sizes - SHINGLE + 1, 1)
    begins = np.concatenate([[0], np.cumsum(counts)])
    at = np.arange(begins[-1]) + np.repeat(starts[:-1] - begins[:-1], counts)
    left = np.repeat(starts[1:], counts) - at
    padded = np.concatenate([words, np.zeros(SHINGLE, np.uint64)])
    shingles = np.zeros(len(at), np.uint64)
    for i in range(SHINGLE):
        shingles = mixed(shingles + np.where(left > i, padded[at + i], np.uint64(i)))
    text = np.repeat(np.arange(len(sizes), dtype=np.uint64), counts)
    own = mixed(shingles ^ text * np.uint64(0x9E3779B97F4A7C15))
    order = np.argsort(own, kind="stable")
    new = np.concatenate([[True], own[order][1:] != own[order][:-1]])[:len(own)]
    place = np.arange(len(own))
    label = np.empty(len(own), np.uint64)
    label[order] = place - np.maximum.accumulate(np.where(new, place, 0))
    return mixed(shingles + label * np.uint64(0xD6E8FEB86659FD93)), begins


def sketches(shingles: np.ndarray, begins: np.ndarray, minima: int = MINIMA) -> np.ndarray:
    """Order min-hash sketches, one row for each text."""
    counts, out = np.diff(begins), []
    # nearly always the smallest hashes are among those below this limit, so only those are sorted
    limits = np.where(counts > 8 * minima, 8 * minima / counts * 2.0**64, 0).astype(np.uint64) - np.uint64(1)
    limit = np.repeat(limits, counts)
    for seed in np.random.default_rng(23).integers(0, 1 << 64, SKETCHES, np.uint64):
        hashes = mixed(shingles ^ seed)
        some = np.flatnonzero(hashes <= limit)
        first = np.searchsorted(some, begins)
        if (np.diff(first) < np.minimum(counts, minima)).any():
            some, first = np.arange(len(hashes)), begins
        text = np.repeat(np.arange(len(counts)), np.diff(first))
        order = np.lexsort((hashes[some], text))
        least = order[np.arange(len(some)) - first[text] < minima]
        least.sort()
        key, at = np.full(len(counts), seed + np.uint64(minima), np.uint64), np.searchsorted(text[least], np.arange(len(counts) + 1))
        for i in range(minima):
            more = at[:-1] + i < at[1:]
            key[more] = mixed(key[more] + shingles[some[least[at[:-1][more] + i]]])
        out.append(key)
    return np.stack(out, axis=1)


def all_sketches(shingles: np.ndarray, begins: np.ndarray, threshold: float) -> pa.Array:
    """Long sketches, short ones, or both, so that two texts whose sizes the threshold allows have a kind in common."""
    counts = np.diff(begins)
    keys, known = np.zeros((2, len(counts), SKETCHES), np.uint64), np.stack([counts >= threshold * SHORT, counts <= SHORT])
    for kind, minima in enumerate((MINIMA, SHORT_MINIMA)):
        some = known[kind]
        if some.any():
            keys[kind, some] = sketches(shingles[np.repeat(some, counts)], np.concatenate([[0], np.cumsum(counts[some])]), minima)
    held = known.sum(axis=0) * SKETCHES
    flat = keys.transpose(1, 0, 2)[known.T].ravel().view(np.int64)
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(held)]), pa.int32()), flat)


def _signed(batches: Iterator[pa.RecordBatch], threshold: float) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lists = batch["words"]
        ends = np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy())])
        words = lists.flatten().to_numpy().view(np.uint64)
        start = 0
        while start < len(batch):
            end = max(start + 1, int(np.searchsorted(ends, ends[start] + CHUNK, "right")) - 1)
            shingles, begins = labelled_shingles(words[ends[start]:ends[end]], ends[start:end + 1] - ends[start])
            yield pa.record_batch({"node": batch["node"][start:end], "size": np.diff(begins),
                                   "sketches": all_sketches(shingles, begins, threshold)})
            start = end


@lru_cache(maxsize=64)
def _sequence(text: str) -> np.ndarray:
    words = np.fromiter((hash_word(w) for w in text.lower().split()), np.uint64)
    return labelled_shingles(words, np.array([0, len(words)]))[0]


@lru_cache(maxsize=1 << 17)
def hash_word(word: str) -> int:
    import xxhash

    return xxhash.xxh3_64_intdigest(word)


def alignment_similarity(a: str, b: str, threshold: float) -> float:
    """Shared shingles in equal order as a share of all shingles of both texts."""
    return aligned_share(_sequence(a), _sequence(b), threshold)


def aligned_share(one: np.ndarray, two: np.ndarray, threshold: float) -> float:
    """Shared members in equal order as a share of all members of two sequences.

    Only members whose places differ by no more than the threshold lets them are aligned;
    a result below the threshold may be too small.
    """
    if min(len(one), len(two)) < threshold * max(len(one), len(two)):
        return 0.0
    band = (len(one) + len(two)) * (1 - threshold) / (1 + threshold) + 1
    _, at, to = np.intersect1d(one, two, assume_unique=True, return_indices=True)
    near = np.abs(at - to) <= band
    to = to[near][np.argsort(at[near])]
    if len(to) and (np.diff(to) < 0).any():
        ends: list[int] = []
        for place in to.tolist():
            i = bisect_left(ends, place)
            ends[i:i + 1] = [place]
        aligned = len(ends)
    else:
        aligned = len(to)
    return aligned / (len(one) + len(two) - aligned)


def common_members(sets: list[np.ndarray], width: int = 4096) -> np.ndarray:
    """How many members every two sets have in common."""
    owner = np.repeat(np.arange(len(sets)), [len(x) for x in sets])
    _, member, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = counts[member] > 1
    column = (np.cumsum(counts > 1) - 1)[member[shared]]
    order = np.argsort(column)
    owner, column = owner[shared][order], column[order]
    common = np.zeros((len(sets), len(sets)))
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        low, high = np.searchsorted(column, (start, start + width))
        has = np.zeros((len(sets), int(column[high - 1]) + 1 - start), np.float32)
        has[owner[low:high], column[low:high] - start] = 1
        common += has @ has.T
    return common


def missing_links(texts: list[np.ndarray], group: np.ndarray, pack: np.ndarray, threshold: float) -> Iterator[tuple[int, int]]:
    """Similar pairs that link all texts which any similar pair links, besides those already in one ``group``.

    Of two packs only pairs across them are looked at.
    """
    sizes, group = np.array([len(x) for x in texts]), group.copy()
    common = common_members(texts)
    open_ = np.triu(common / (sizes[:, None] + sizes - common) >= threshold, 1)
    if pack.min() != pack.max():
        open_ &= pack[:, None] != pack
    while True:
        open_ &= group[:, None] != group
        i = int(open_.any(axis=1).argmax())
        j = int(open_[i].argmax())
        if not open_[i, j]:
            return
        open_[i, j] = False
        if aligned_share(texts[i], texts[j], threshold) >= threshold:
            yield i, j
            group[group == group[j]] = group[i]


def near_duplicates(docs: DataFrame, threshold: float = 0.8, row_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The class of near-duplicates that each document belongs to.

    Texts belong together if a chain of texts links them in which neighbours have at least
    ``threshold`` of their five-word shingles in common and in order, ignoring case and white
    space. A pair at 0.8 shares no sketch, and may be missed, about once in 10,000.

    Returns one row for each row of ``docs``: ``row_id``, ``class_id`` (the smallest id of the class,
    its own for a document that stands alone) and ``class_size``. Null, empty and blank texts each stand
    alone. Rows that share an id count one by one and share a class if their texts do.
    """
    blank = ~F.coalesce(F.col(text).rlike(f"[^{SPACE}]"), F.lit(False))
    named = docs.select(F.col(row_id).alias("id"), F.col(text).alias("text"),
                        F.when(~blank, F.unhex(F.md5(text))).alias("node"))
    words = F.transform(F.filter(F.split(F.lower("text"), f"[{SPACE}]+"), lambda w: w != ""), lambda w: F.xxhash64(w))
    signed = stored(named.where("node is not null").select("node", words.alias("words"))
                    .mapInArrow(lambda batches: _signed(batches, threshold), "node binary, size long, sketches array<long>")
                    .dropDuplicates(["node"]), "sketches")

    def compared(pairs: DataFrame, bodies: DataFrame) -> DataFrame:
        """``similar`` for each pair (node, hub) of texts."""
        def similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for b in batches:
                texts = zip(b["text"], b["hub_text"], strict=True)
                yield pa.record_batch({"node": b["node"], "hub": b["hub"], "similar": pa.array(
                    [alignment_similarity(x.as_py(), y.as_py(), threshold) >= threshold for x, y in texts], pa.bool_())})

        return (pairs.join(bodies, "node").join(bodies.select(F.col("node").alias("hub"), F.col("text").alias("hub_text")), "hub")
                .select("node", "text", "hub", "hub_text").mapInArrow(similar, "node binary, hub binary, similar boolean"))

    dealt = signed.select("node", "size", F.explode("sketches").alias("key"))
    met = stored(dealt.join(dealt.groupBy("key").agg(F.count("*").alias("n")).where("n > 1"), "key"), "met")
    weights = met.groupBy("node").agg(F.sum("n").alias("weight"))
    hubs = met.join(weights, "node").groupBy("key").agg(F.max(F.struct("weight", "node")).alias("hub"))
    rows = stored(met.join(hubs.select("key", F.col("hub.node").alias("hub")), "key").where("node != hub"), "rows")
    wanted = rows.select("node").union(rows.select("hub")).distinct()
    # all texts move to find these, so it is done once
    bodies = stored(named.join(wanted, "node", "left_semi").dropDuplicates(["node"]).select("node", "text"), "bodies")
    links = stored(compared(rows.select("node", "hub").distinct(), bodies).where("similar").select("node", "hub"), "links")

    # texts that the hub of their bucket matches are linked; the others are compared with them and each other
    others = rows.where("n > 2").join(links.withColumn("linked", F.lit(True)), ["node", "hub"], "left")
    packs = F.ceil(F.greatest(F.count("*") / PACK, F.sum("size") / PACK_SHINGLES))
    unsettled = others.groupBy("key").agg(packs.alias("packs"), F.count_if(F.isnull("linked")).alias("apart")).where("apart > 0")
    packed = others.join(unsettled, "key").withColumn("pack", F.pmod(F.xxhash64("node"), "packs")).withColumn(
        "other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("packs") - 1)))
    packed = stored(packed.select("node", "size", F.coalesce("linked", F.lit(False)).alias("linked"), "pack",
                                  F.xxhash64("key", F.least("pack", "other"), F.greatest("pack", "other")).alias("meeting")), "packed")
    tasks = (packed.agg(F.sum("size")).first()[0] or 0) // PACK_SHINGLES + 1

    def sequences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            yield pa.record_batch({"node": b["node"], "shingles": pa.array([_sequence(x.as_py()).tobytes() for x in b["text"]], pa.binary())})

    def settled(table: pa.Table) -> pa.Table:
        table = table.sort_by("meeting").combine_chunks()
        meeting, out = table["meeting"].to_numpy(), []
        cuts = [0, *np.flatnonzero(np.diff(meeting)) + 1, len(table)]
        linked, pack = table["linked"].to_numpy(), table["pack"].to_numpy()
        for start, end in zip(cuts[:-1], cuts[1:], strict=True):
            texts = [np.frombuffer(x.as_buffer(), np.uint64) for x in table["shingles"][start:end]]
            group = np.where(linked[start:end], -1, np.arange(end - start))
            out += [(start + i, start + j) for i, j in missing_links(texts, group, pack[start:end], threshold)]
        one, two = np.array(out, np.int64).reshape(-1, 2).T
        return pa.table({"node": table["node"].take(pa.array(one)), "hub": table["node"].take(pa.array(two))})

    unlinked = bodies.join(packed.select("node").distinct(), "node", "left_semi").select("node", "text")
    more = (packed.join(unlinked.mapInArrow(sequences, "node binary, shingles binary"), "node")
            .groupBy(F.pmod("meeting", F.lit(tasks))).applyInArrow(settled, "node binary, hub binary"))
    links = links.union(stored(more, "more"))
    classes = connected_components(links, "node", "hub")
    grouped = named.select("id", "node").join(classes, "node", "left").withColumn("component", F.coalesce("component", "node"))
    sizes = grouped.where("component is not null").groupBy("component").agg(
        F.min("id").alias("class_id"), F.count("*").alias("class_size"))
    return grouped.join(sizes, "component", "left").select(
        F.col("id").alias(row_id), F.coalesce("class_id", "id").alias("class_id"),
        F.coalesce("class_size", F.lit(1)).alias("class_size"))
