"""Vector searches against brute force, and held-out accuracy of language identification."""

import os

import numpy as np
from pyspark.sql import functions as F

from textpulse.llm import forest, jobs, langid, vectors

ROWS = "vec_id long, embedding array<float>"


def brute_force(rows, score, k=20, zero=False):
    good = {i: np.array(v, np.float32).astype(float) for i, v in rows
            if v is not None and None not in v and np.isfinite(v).all() and (zero or np.any(v))}
    return {q: sorted((-score(good[q], v), i) for i, v in good.items() if i != q)[:k] for q in good if q % 20 == 0}


def found(frame):
    out = {}
    for r in frame.orderBy("query_id", "rank").collect():
        out.setdefault(r.query_id, []).append((-r.score, r.vec_id))
        assert r["rank"] == len(out[r.query_id])
    return out


def odd_vectors(n):
    draw = np.random.default_rng(1)
    rows = [(i, draw.standard_normal(8).tolist()) for i in range(n)]
    same = rows[0][1]
    return rows + [(n + i, same) for i in range(50)] + [(n + 50, None), (n + 60, [0.0] * 8), (n + 61, [float("nan")] * 8),
                                                      (n + 62, [None] + [1.0] * 7), (n + 63, [float("inf")] * 8)]


def test_exact_top(spark):
    rows = odd_vectors(700)
    got = found(vectors.exact_top(spark.createDataFrame(rows, ROWS), F.col("id") % 20 == 0))
    assert got == brute_force(rows, lambda a, b: int(np.floor(64 * a) @ np.floor(64 * b)), zero=True)
    few = rows[:5]
    assert len(found(vectors.exact_top(spark.createDataFrame(few, ROWS), F.col("id") % 20 == 0))[0]) == 4
    assert vectors.exact_top(spark.createDataFrame([], ROWS), F.col("id") % 20 == 0).count() == 0


def test_exact_top_of_large_values(spark):
    for scale in (1e6, 1e9):
        rows = [(i, [x * scale for x in v] if v and None not in v else v) for i, v in odd_vectors(300)]
        rows = [(i, np.float32(v).tolist() if v and None not in v else v) for i, v in rows]
        want = brute_force(rows, lambda a, b: sum(int(x) * int(y) for x, y in zip(np.floor(64 * a), np.floor(64 * b), strict=True)), zero=True)
        limit = (1 << 63) - 1
        got = found(vectors.exact_top(spark.createDataFrame(rows, ROWS), F.col("id") % 20 == 0))
        assert got == {q: [(max(-limit, min(limit + 1, s)), i) for s, i in v] for q, v in want.items()}


def test_nearest_on_odd_rows(spark):
    rows = odd_vectors(700)
    rows += rows[:40]
    is_query = F.col("id") % 20 == 0
    got, want = (found(forest.nearest(spark.createDataFrame(rows, ROWS), is_query, miss=0)), brute_force(rows, lambda a, b: (a * b).sum()))
    assert got == want
    assert len(found(forest.nearest(spark.createDataFrame(rows[:5], ROWS), is_query))[0]) == 4
    assert forest.nearest(spark.createDataFrame([], ROWS), is_query).count() == 0


def test_ties_of_many_equal_vectors(spark):
    rows = [(i, [1.0, 2.0, 0.1]) for i in range(1, 6000)] + [(0, [0.0, 1.0, 0.3])]
    got = found(forest.nearest(spark.createDataFrame(rows, ROWS), F.col("id") == 5980))
    assert [i for _, i in got[5980]] == [*range(1, 21)]


def recall(data, names, queries):
    """Share of the 20 nearest rows that one forest finds."""
    trees = forest.Forest(names, data, np.sqrt((data ** 2).sum(axis=1)).max(), forest.TREES)
    hits = []
    for at, (ids, _) in zip(queries, trees.nearest(data[queries], names[queries], 20, forest.MISS), strict=True):
        scores = data @ data[at]
        scores[at] = -np.inf
        hits.append(len({*names[np.argsort(-scores)[:20]]} & {*ids}) / 20)
    return np.mean(hits)


def test_recall_does_not_fall_with_size():
    draw = np.random.default_rng(8)
    for rows in (50_000, 300_000):
        data = draw.standard_normal((rows, 64))
        names = np.arange(rows)
        # no near neighbours at all, rows of different lengths, and groups of near ones
        unit = data / np.sqrt((data ** 2).sum(axis=1))[:, None]
        groups = unit[names % (rows // 50)] + 0.08 * data
        for some in (unit, data, groups):
            assert recall(some, names, draw.choice(rows, 60, replace=False)) >= 0.9


def test_recall_on_a_table(spark, data_dir):
    table = spark.read.parquet(os.path.join(data_dir, "sf0.1", "embeddings.parquet"))
    want = brute_force([tuple(r) for r in table.select("vec_id", "embedding").collect()], lambda a, b: a @ b)
    got = found(forest.nearest(table, F.col("id") % 20 == 0))
    hits = [len({i for _, i in got[q]} & {i for _, i in want[q]}) for q in want]
    assert np.mean(hits) / 20 > 0.9


def test_language_of_held_out_documents(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    got = jobs.identify_languages(spark, folder).join(spark.read.parquet(f"{folder}/documents.parquet"), "doc_id")
    assert got.count() == 1000
    right = got.where("held_out and lang is not null").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.95


def test_texts_without_letters(spark):
    docs = spark.createDataFrame([(1, None, "en"), (2, "", "en"), (3, "12 !?", None), (4, "the cat", "en"), (5, "a", None)],
                                 "doc_id long, text string, lang string")
    got = {r.doc_id: r.lang_pred for r in langid.identify(docs, F.lit(True)).collect()}
    assert got == {1: "und", 2: "und", 3: "und", 4: "en", 5: "en"}
    assert {r.lang_pred for r in langid.identify(docs, F.lit(False)).collect()} == {"und"}
