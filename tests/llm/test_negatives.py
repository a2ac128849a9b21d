"""Hard negatives, vector codes and benchmark passages against brute force, on rows made up for the tests."""

import hashlib
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from textpulse.llm import codebooks, contamination, integers, negatives

ROWS = "vec_id long, embedding array<double>, label int, id string, vector int"


def odd_rows(n, scale=1.0):
    """Random vectors with ties, repeated and unusable ones; the last two columns have names that clash."""
    draw = np.random.default_rng(5)
    rows = [(i, (draw.standard_normal(10) * scale).tolist(), int(draw.integers(0, 4)), "x", i) for i in range(n)]
    rows += [(n + i, rows[0][1], i % 3, "x", None) for i in range(40)] + rows[3:5]
    bad = [None, [float("nan")] * 10, [None] + [1.0] * 9, [float("inf")] * 10]
    return rows + [(n + 50 + i, v, 1, None, 0) for i, v in enumerate(bad)] + [(n + 60, rows[1][1], None, None, 0), (n + 61, [1.0, 2.0], 2, None, 0)]


def usable(rows, levels, labelled):
    out = {}
    for i, v, label, *_ in rows:
        if v is not None and None not in v and np.isfinite(v).all() and (label is not None or not labelled):
            out[i] = ([int(np.floor(x * levels)) for x in v] + [0] * (10 - len(v)), label)
    return out


@pytest.mark.parametrize("scale", [1.0, 1e6, 1e9])
def test_hard_negatives(spark, monkeypatch, scale):
    monkeypatch.setattr(negatives, "ROWS", 70)
    rows = odd_rows(300, scale)
    good, want = usable(rows, 256, True), []
    for a, (anchor, label) in good.items():
        if a % 20:
            continue
        scores = sorted((-sum(x * y for x, y in zip(anchor, v, strict=True)), i) for i, (v, _) in good.items() if i != a)
        for minus, p in [s for s in scores if good[s[1]][1] == label][:5]:
            near = [(i, -n) for n, i in scores if good[i][1] != label and 30 * -minus <= 100 * -n <= 90 * -minus][:10]
            want += [(a, p, rank, i, -minus, n) for rank, (i, n) in enumerate(near, 1)]
    limit = (1 << 63) - 1
    want = [(*w[:4], *[max(-limit - 1, min(limit, s)) for s in w[4:]]) for w in want]
    got = negatives.hard_negatives(spark.createDataFrame(rows, ROWS), F.col("id") % 20 == 0)
    assert sorted(map(tuple, got.collect())) == sorted(want) and want


def test_hard_negatives_of_few_rows(spark, monkeypatch):
    monkeypatch.setattr(negatives, "ROWS", 1)  # most blocks lack the anchor's label
    assert negatives.hard_negatives(spark.createDataFrame([], ROWS), F.lit(True)).count() == 0
    one = [(0, [1.0], 1, "", 0), (1, [1.0], 1, "", 0), (2, [0.5], 2, "", 0), (3, None, 2, "", 0)]
    got = negatives.hard_negatives(spark.createDataFrame(one, ROWS), F.col("id") == 0).collect()
    assert [tuple(r) for r in got] == [(0, 1, 1, 2, 65536, 32768)]


def test_packed_products_are_exact():
    draw = np.random.default_rng(2)
    for most in (3, 300, 1 << 20, 1 << 40):
        rows, some = draw.integers(-most, most + 1, (23, 9)), draw.integers(-most, most + 1, (5, 9))
        fields = integers.Fields(int(rows.min()), int(rows.max()), int(abs(some.astype(object)).sum(axis=1).max()))
        got = fields.products(some, fields.pack(rows), len(rows))
        assert (got == some.astype(object) @ rows.astype(object).T).all()


def plain_codes(rows, parts=5, entries=4, rounds=3):
    good = {i: v for i, (v, _) in usable(rows, 4096, False).items()}
    cut = {i: [v[p * 2:p * 2 + 2] for p in range(parts)] for i, v in good.items()}
    books = [[cut[i][p] for i in sorted(cut)[:entries]] for p in range(parts)]
    away = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b, strict=True))
    nearest = lambda p, v: min(range(len(books[p])), key=lambda e: (away(v, books[p][e]), e))
    for _ in range(rounds):
        for p in range(parts):
            groups = {}
            for v in cut.values():
                groups.setdefault(nearest(p, v[p]), []).append(v[p])
            for e, members in groups.items():
                books[p][e] = [sum(c) // len(members) for c in zip(*members, strict=True)]
    codes = {}
    for i, v in cut.items():
        code = [nearest(p, v[p]) for p in range(parts)]
        codes[i] = (bytes(code).hex(), min((1 << 63) - 1, sum(away(v[p], books[p][e]) for p, e in enumerate(code))))
    return codes, ",".join(str(x) for book in books for entry in book for x in entry)


@pytest.mark.parametrize("scale", [1.0, 1e9])
def test_codes(spark, monkeypatch, scale):
    monkeypatch.setattr(codebooks, "CELLS", 50)
    rows = [r for r in odd_rows(200, scale)]
    rows = [*{r[0]: r for r in rows}.values()]
    frame = spark.createDataFrame(rows, ROWS).repartition(3)
    codes, books = codebooks.compress(frame, parts=5, entries=4, rounds=3, keep={"label": F.col("label")})
    want, numbers = plain_codes(rows)
    assert {r.id: (r.code, r.error) for r in codes.collect()} == want
    assert codebooks.fingerprint(books) == hashlib.sha256(numbers.encode()).hexdigest()
    labels, sums = {r[0]: r[2] for r in rows}, {}
    for i, (_, error) in want.items():
        sums[labels[i]] = sums.get(labels[i], 0) + error
    got = codebooks.with_group_error(codes, "label").collect()
    assert len(got) == len(want) and all(r.label_error == min((1 << 63) - 1, sums[r.label]) for r in got)


def test_codes_of_few_rows(spark):
    codes, books = codebooks.compress(spark.createDataFrame([], ROWS))
    assert codes.count() == 0 and codebooks.fingerprint(books) == hashlib.sha256(b"").hexdigest()
    codes, _ = codebooks.compress(spark.createDataFrame([(1, [0.5, 1.0], 1, "", 0)] * 2, ROWS))
    assert [(r.id, r.code, r.error) for r in codes.collect()] == [(1, "00" * 8, 0)] * 2


def plain_hits(docs, items, window):
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    lower = {c: c + 32 for c in range(65, 91)}
    words = lambda text: word.findall((text or "").translate(lower))
    windows = {}
    for name, text in items:
        own = words(text)
        size = min(window, len(own))
        for i in range(len(own) - size + 1) if own else ():
            windows.setdefault(tuple(own[i:i + size]), set()).add(name)
    for name, text in docs:
        own, hit, found = words(text), set(), set()
        for size in {len(w) for w in windows}:
            for i in range(len(own) - size + 1):
                if tuple(own[i:i + size]) in windows:
                    hit.update(range(i, i + size))
                    found |= windows[tuple(own[i:i + size])]
        yield name, len(own), len(hit), sorted(str(f) for f in found if f is not None)


def test_benchmark_passages(spark):
    draw = np.random.default_rng(4)
    texts = [" ".join(draw.choice(["a", "b", "Cé", "d7"], n)) for n in draw.integers(1, 60, 80)]
    items = [(i, t) for i, t in enumerate(texts[:12])] + [(20, "b"), (21, "Zz zz"), (22, None), (23, " .,"), (None, texts[30][:30]), (3, "d7 d7 d7 d7")]
    docs = [(i, t.replace(" ", ", ")) for i, t in enumerate(texts)] + [(90, None), (91, ""), (92, "Ünder-ünder?"), (93, "x" * 99_999)]
    docs += [(94, texts[0] + " q" * 30_000 + " " + texts[1]), (5, "another text, b"), (None, "b"), docs[0], docs[0]]
    frame = spark.createDataFrame([(*d, 1, "k") for d in docs], "doc_id long, text string, item int, key string")
    for chosen in (items, items[:12]):
        bench = spark.createDataFrame([(*i, 0) for i in chosen], "item_id long, text string, doc_id int")
        got = contamination.contaminated(frame, bench)
        order = lambda rows: sorted(rows, key=repr)
        assert order((r.doc_id, r.n_words, r.n_hit, r["items"]) for r in got.collect()) == order(plain_hits(docs, chosen, 10))


def test_benchmark_passages_of_empty_tables(spark):
    docs, items = (spark.createDataFrame([(1, "one two")], f"{c} long, text string") for c in ("doc_id", "item_id"))
    assert contamination.contaminated(docs.limit(0), items).count() == 0
    assert [(r.n_words, r.n_hit, r.n_items) for r in contamination.contaminated(docs, items.limit(0)).collect()] == [(2, 0, 0)]
    assert [(r.n_words, r.n_hit, r.n_items) for r in contamination.contaminated(docs, items).collect()] == [(2, 2, 1)]


def test_repeated_blocks_are_not_broadcast(spark):
    """Small files that become large by repeating each block for all others pass through a shuffle."""
    rows = negatives._packed(spark.range(40).select("id"), ["id"], 2, "rows")
    met = negatives._meetings(rows, rows)
    assert "Broadcast" not in met._jdf.queryExecution().executedPlan().toString()
    assert met.count() >= 400
