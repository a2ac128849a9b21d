"""Operators checked against brute-force Python on small rows built here."""

import datetime as dt
import random

import numpy as np

from textpulse.operators import accounts, graph

T0 = dt.datetime(2022, 6, 1, 12, 0, 0)
POSTS_SCHEMA = "userid long, tweetid long, tweetcreatedts timestamp"


def _posts(n_users=3, n_posts=200, seed=5):
    rnd = random.Random(seed)
    rows = []
    for _ in range(n_posts):
        u = rnd.choice([1, 2, 3][:n_users])
        t = T0 + dt.timedelta(minutes=rnd.randint(0, 60 * 30))
        rows.append((u, rnd.randint(1, 10 ** 6), t))
    rows += rows[:10]  # exact repeats
    rows.append((None, 5, T0))  # odd rows: missing keys
    rows.append((1, None, T0))
    rows.append((1, 6, None))
    return rows


def _clean(rows):
    return sorted({r for r in rows if None not in r})


def test_sessions_match_brute_force(spark):
    rows = _posts()
    got = accounts.activity_sessions(spark.createDataFrame(rows, POSTS_SCHEMA)).collect()
    want = []
    by_user = {}
    for u, tid, t in _clean(rows):
        by_user.setdefault(u, []).append((t, tid))
    for u, items in by_user.items():
        items.sort()
        start, end, n = items[0][0], items[0][0], 1
        for t, _ in items[1:]:
            if (t - end).total_seconds() > 1800:
                want.append((u, start, end, n))
                start, n = t, 0
            end = t
            n += 1
        want.append((u, start, end, n))
    assert sorted((r.userid, r.session_start, r.session_end, r.posts) for r in got) == sorted(want)


def test_bursts_match_brute_force(spark):
    rows = _posts(n_posts=400)
    got = {r.userid: (r.max_in_hour, r.window_start)
           for r in accounts.posting_bursts(spark.createDataFrame(rows, POSTS_SCHEMA)).collect()}
    by_user = {}
    for u, tid, t in _clean(rows):
        by_user.setdefault(u, []).append(t)
    for u, times in by_user.items():
        best = max((sum(1 for s in times if t <= s < t + dt.timedelta(hours=1)), -t.timestamp(), t) for t in times)
        assert got[u] == (best[0], best[2])


def test_pagerank_matches_power_iteration(spark):
    rnd = random.Random(3)
    nodes = [f"h{i}" for i in range(12)]
    edges = {}
    for _ in range(30):
        a, b = rnd.sample(nodes, 2)
        edges[(a, b)] = edges.get((a, b), 0) + rnd.randint(1, 4)
    df = spark.createDataFrame([(a, b, w) for (a, b), w in edges.items()], "src string, dst string, mentions long")
    got = {r.handle: r.score for r in graph.pagerank(df, tol=1e-7).collect()}
    present = sorted({a for a, _ in edges} | {b for _, b in edges})
    idx = {h: i for i, h in enumerate(present)}
    n = len(present)
    m = np.zeros((n, n))
    for (a, b), w in edges.items():
        m[idx[b], idx[a]] += w
    out = m.sum(axis=0)
    pr = np.full(n, 1.0 / n)
    for _ in range(500):
        dangling = pr[out == 0].sum()
        pr = 0.15 / n + 0.85 * (m @ np.divide(pr, out, out=np.zeros(n), where=out > 0) + dangling / n)
    for h in present:
        assert abs(got[h] - pr[idx[h]]) / pr[idx[h]] < 1e-4
    assert abs(sum(got.values()) - 1.0) < 1e-6


def test_components_match_union_find(spark):
    rnd = random.Random(9)
    links = [(f"n{rnd.randint(0, 30)}", f"n{rnd.randint(0, 30)}") for _ in range(25)]
    got = {r.node: r.component for r in graph.connected_components(
        spark.createDataFrame(links, "a string, b string")).collect()}
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x
    for a, b in links:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    members = {}
    for x in {v for link in links for v in link}:
        members.setdefault(find(x), []).append(x)
    for root, xs in members.items():
        for x in xs:
            if len(xs) > 1 or any(a == b == x for a, b in links):
                assert got[x] == min(xs)


def test_lag_median_independent_of_bucket_size(spark, small):
    from textpulse.operators.enrich import enrich_tweets
    from textpulse.operators.quality import extraction_lag_report
    from textpulse.tables import Tables

    t = Tables(spark, small)
    enriched = enrich_tweets(t.tweet_rows, t.lexicon()).cache()
    results = [sorted(map(tuple, extraction_lag_report(enriched, bucket_seconds=b).collect()))
               for b in (1, 97, 3600, 10 ** 9)]
    enriched.unpersist()
    assert all(r == results[0] for r in results[1:])
