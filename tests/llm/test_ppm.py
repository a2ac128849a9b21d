"""The byte model against a plain recursive one, and the word model by hand."""

import math
import os
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from textpulse.llm import jobs, ppm

DOCS = "doc_id long, text string"


def plain_scores(train, texts):
    """Prediction by partial matching straight from its definition."""
    lower = lambda t: bytes(b + 32 if 65 <= b <= 90 else b for b in (t or "").encode())
    followers = {}
    for t in train:
        data = b"\xfe" * 5 + lower(t) + b"\xff"
        for i in range(5, len(data)):
            for order in range(6):
                followers.setdefault(data[i - order:i], Counter())[data[i]] += 1
    for t in texts:
        data, total = b"\xfe" * 5 + lower(t) + b"\xff", 0.0
        for i in range(5, len(data)):
            seen = set()
            for order in range(5, -1, -1):
                left = {b: n for b, n in followers.get(data[i - order:i], {}).items() if b not in seen}
                whole = sum(left.values())
                if data[i] in left:
                    total += math.log10((left[data[i]] - 0.5) / whole)
                    break
                total += math.log10(len(left) / 2 / whole) if left else 0
                seen |= left.keys()
            else:
                total -= math.log10(256 - len(seen))
        yield total


def test_scores(spark):
    texts = ["The cat sat on the mat", "the cat  sat\non a hat", "", None, "A dog", "été déjà vu", "the mat sat", "zebra QUIZ", "x" * 3000]
    docs = spark.createDataFrame(list(enumerate(texts)), DOCS)
    got = {r.doc_id: r for r in ppm.score(docs, F.col("doc_id") % 3 != 2).collect()}
    train = [t for i, t in enumerate(texts) if i % 3 != 2]
    counts = Counter(w for t in train for w in [*(t or "").lower().split(), "<end>"])
    for (i, text), want in zip(enumerate(texts), plain_scores(train, texts), strict=True):
        words = [*(text or "").lower().split(), "<end>"]
        base = sum(math.log10((counts[w] + 1) / (counts.total() + len(counts) + 1)) for w in words)
        assert got[i].score == pytest.approx(want), i
        assert got[i].base_score == pytest.approx(base)
        assert (got[i].n_tokens, got[i].n_known, got[i].train_tokens) == (
            len(words), sum(counts[w] > 0 for w in words), counts.total())


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "ab")], DOCS)
    row = ppm.score(docs, F.lit(False)).first()
    assert row.score == pytest.approx(-3 * math.log10(256)) and row.base_score == 0 and row.n_known == 0
    assert ppm.score(docs.limit(0), F.lit(True)).count() == 0


def test_held_out_documents_score_better_than_by_words(spark, data_dir):
    got = jobs.score_documents(spark, os.path.join(data_dir, "sf0.1")).where("held_out")
    better = got.agg(F.sum("score"), F.sum("base_score")).first()
    assert better[0] > better[1]


def test_words_of_a_block_are_split_like_ascii_text_and_sent_small():
    texts = ["  A\x0bb\x1cc\r\n", "", " ", "\u00a0 \u00c9 a", " ".join(f"w{i}" for i in range(5000))]
    table = pa.table({"text": texts, "learn": [True, True, True, False, True]})
    words, other = ppm.Words(table, 3), ppm.Words(table.slice(0, 1), 3)
    want = [t.encode().lower().split() for t in texts]
    assert [[words.distinct[i] for i in words.which[a:b]] for a, b in zip(words.starts[:-1], words.starts[1:], strict=True)] == want
    asked, more, answers = words.asked(), other.asked(), {}
    for b, part in asked.items():
        answers[b] = ppm._word_answers([part, *([more[b]] if b in more else [])])[0]
    counts = Counter(w for t in (0, 4, 0) for w in want[t])
    assert dict(zip(words.distinct, words.totals(answers).tolist(), strict=True)) == {w: counts[w] for t in want for w in t}
    assert sum(map(len, answers.values())) < len(words.distinct)  # eight bytes a word if counts were sent as they are
