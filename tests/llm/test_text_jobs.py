"""Corpus jobs against brute force over small rows, odd ones included."""

import hashlib
import os
import re
import tracemalloc
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from textpulse.llm import blocks, bpe, jobs, mixing, substrings

DOCS = "doc_id long, text string, source string"


def test_cover_has_every_difference():
    cover = substrings.COVER
    assert {(a - b) % substrings.PERIOD for a in cover for b in cover} == set(range(substrings.PERIOD))


def removed_by_brute_force(texts, length):
    """Bytes, removed bytes, runs and rest of each text, from a table of all substrings."""
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i:i + length] for d in data for i in range(len(d) - length + 1))
    for d in data:
        gone = np.zeros(len(d) + 1, bool)
        for i in range(len(d) - length + 1):
            if seen[d[i:i + length]] > 1:
                gone[i:i + length] = True
        runs = int((np.diff(np.concatenate([[0], gone[:-1].astype(int)])) == 1).sum())
        yield len(d), int(gone.sum()), runs, bytes(b for b, g in zip(d, gone, strict=False) if not g)


def odd_texts():
    """Made-up texts: passages shared at odd offsets, copies, loops, empty and null ones."""
    draw = np.random.default_rng(3)
    word = lambda: "".join(draw.choice(list("abcdeé "), draw.integers(2, 9)))
    prose = lambda n: " ".join(word() for _ in range(n))
    shared = [prose(n) for n in (30, 45, 60, 200)]
    texts = [prose(draw.integers(1, 80)) + shared[i % 4][draw.integers(0, 9):] + prose(draw.integers(1, 80))
             for i in range(40)]
    return [*texts, texts[0], texts[0], None, "", " ", "x" * 199, "y" * 200, "z" * 201, "ab" * 300, shared[3][:200]]


def test_repeated_strings_go(spark):
    texts = odd_texts()
    docs = spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)], DOCS)
    got = {r.doc_id: r for r in substrings.remove_repeats(docs).collect()}
    assert len(got) == len(texts)
    for i, want in enumerate(removed_by_brute_force(texts, 200)):
        assert (got[i].n_bytes, got[i].n_removed, got[i].n_spans, bytes(got[i].kept)) == want, i
        assert got[i].kept_sha256 == hashlib.sha256(want[3]).hexdigest()


def test_repeated_strings_of_no_documents(spark):
    assert substrings.remove_repeats(spark.createDataFrame([], DOCS)).count() == 0


def test_encoding_equals_the_tokenizer(spark):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")))
    texts = [*odd_texts(), "a  b\n\n c\t d  e    f", "it's <|endoftext|> x<|endoftext|>", "!\x1c ?\x1d\x1e  x \x85 y",
             "  lead", "trail  \n", "日本語 テキスト　、🙂🙂 12345 ½", "\r\n\r\n a", "x" * 5000]
    docs = spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)], DOCS)
    ids = bpe.encode(docs, jobs.tokenizer_model())
    got = {r.doc_id: r for r in bpe.decode(ids, jobs.tokenizer_model()).collect()}
    small = {r.doc_id: r for r in bpe.encode(docs, jobs.tokenizer_model(), digests=True).collect()}
    for i, t in enumerate(texts):
        want = tokenizer.encode(t or "", add_special_tokens=False).ids
        back = tokenizer.decode(want, skip_special_tokens=False)
        assert got[i].ids == want, (i, t)
        assert got[i].text == back
        assert (small[i].n_tokens, small[i].ids_sha256, small[i].decoded_sha256) == (
            len(want), hashlib.sha256(",".join(map(str, want)).encode()).hexdigest(), hashlib.sha256(back.encode()).hexdigest())


def plain_targets(sizes, weights, share, most):
    """Targets by handing the excess out again until none is above its limit."""
    left, targets, open_ = share * sum(sizes), [0.0] * len(sizes), set(range(len(sizes)))
    while open_ and left > 1e-9:
        total = sum(weights[i] for i in open_)
        for i in open_:
            targets[i] += left * weights[i] / total
        left = sum(max(0.0, t - most * s) for t, s in zip(targets, sizes, strict=True))
        targets = [min(t, most * s) for t, s in zip(targets, sizes, strict=True)]
        open_ = {i for i in open_ if targets[i] < most * sizes[i]}
    return targets


def test_mix_meets_targets(spark):
    draw = np.random.default_rng(5)
    rows = [(i, "w " * int(draw.integers(0, 60)), ["b", "a", "Z", "é", None][min(4, int(draw.integers(0, 9)))])
            for i in range(900)] + [(900, None, "a"), (901, "", None), (901, "one two", None)]
    docs = spark.createDataFrame(rows, DOCS).withColumn("size", F.lit("clash"))
    got = mixing.mix_sources(docs, [3, 1, 2], 1.5).collect()
    assert len(got) == len(rows)
    words = Counter()
    for _, text, source in rows:
        words[source] += len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))
    order = ["Z", "a", "b", "é", None]
    want = plain_targets([words[s] for s in order], [3, 1, 2, 3, 1], 1.5, 2)
    for source, target in zip(order, want, strict=True):
        own = [r for r in got if r.source == source]
        assert all(r.source_size == words[source] and r.target == pytest.approx(target) for r in own)
        assert all(r.taken <= 2 * r.size and r.taken % max(r.size, 1) == 0 for r in own)
        assert abs(sum(r.taken for r in own) - target) <= 2
    again = mixing.mix_sources(docs.repartition(7), [3, 1, 2], 1.5).collect()
    assert sorted(map(str, got)) == sorted(map(str, again))


def test_knapsack_fills_the_budget():
    draw = np.random.default_rng(11)
    for _ in range(30):
        sizes = np.unique(draw.integers(1, 30_000, draw.integers(1, 300)))
        counts = draw.integers(1, 50, len(sizes))
        budget = int(draw.integers(0, sizes @ counts + 1))
        taken = mixing.fill_budget(sizes, counts, budget)
        assert (taken >= 0).all() and (taken <= counts).all() and sizes @ taken <= budget
        if len(sizes) > 100 and budget > 1_000_000:
            assert sizes @ taken == budget


def test_regular_differences_are_no_repeats(spark):
    # made up for the test: two random texts that differ at every eighth byte, by a pattern that hashes modulo 2**64 can't see
    fill = np.random.default_rng(6).choice(list("abcdefghijklmnopqrstuvw"), 1 << 14)
    flip = np.array([i.bit_count() % 2 for i in range(1 << 11)])
    texts = []
    for own in (flip, 1 - flip):
        fill[::8] = np.where(own, "x", "y")
        texts.append("".join(fill))
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    assert [r.n_removed for r in substrings.remove_repeats(docs).collect()] == [0, 0]
    short = docs.limit(1).select("doc_id", F.lit("short").alias("text"))
    assert [r.n_removed for r in substrings.remove_repeats(short).collect()] == [0]


def test_answers_do_not_depend_on_the_order_of_questions(spark):
    """The copy of a text that stands for the others is the same whenever the answers are computed."""
    packed = substrings.ask_ranks(np.arange(5, dtype=np.uint64), 1)[0]
    answers = []
    for order in ([1, 2, 3], [3, 1, 2]):
        asked = spark.createDataFrame([(b, 0, packed) for b in order], blocks.ASK).coalesce(1)
        answers.append({r.block: bytes(r.answers) for r in blocks.answer(asked, substrings.answer_ranks).collect()})
    assert answers[0] == answers[1]
    assert len(set(answers[0].values())) == 2


def test_ranks_leave_no_large_tables_behind():
    substrings.Ranks(np.zeros(10, np.uint8))
    tracemalloc.start()
    ranks = substrings.Ranks(np.zeros(1 << 20, np.uint8))
    assert len(ranks(np.arange(100), 200)) == 100
    del ranks
    kept, _ = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert kept < 1 << 20
