"""Reject bad documents by their own signs and by the record of their site.

The document classifier learns from labelled documents how strongly a sign (a word, a
run of symbols, capitals) speaks for a bad one. A sign counts once for each
surrounding it is found in, so a passage that thousands of copies repeat counts once. Every rate is
an empirical Bayes estimate: few observations leave it near the rate one level up. The
same shrinkage gives each host a rate of bad documents near the global one, and each path
of a host a rate near the host's; a document's odds are its own times its site's.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textpulse.llm.store import stored

#: Labelled documents that the classifier learns from, chosen by a hash of their id.
LABELLED = 20_000
#: Surroundings of a sign, and documents of a site, that weigh as much as the level above.
PRIOR = 10
#: Chance that a document without any bad sign is bad, and the most that a sign can say.
FLOOR, CEILING = 0.02, 0.995
#: Signs at or below this rate say nothing.
TELLING = 0.6

#: A mark has to be on this share of a text's words to be a sign.
OFTEN = 0.1
STEM = 4

TOKEN = re.compile(r"([^\W\d_]*)[.,;:]*(\S?)")


def signs(text: str) -> dict[str, str]:
    """Signs of a text, each with one of its surroundings: words, their first letters (with
    the rest as surroundings), and what marks many words: a symbol, capitals or repetition."""
    found: dict[str, str] = {}
    marks: dict[str, list[str]] = {}
    last, before, tokens = "", "", text.split()
    for token in tokens:
        word, mark = TOKEN.match(token).groups()
        if mark and not mark.isalnum():
            marks.setdefault("often " + mark, []).append(last)
        if len(word) > 3 and word.isupper():
            marks.setdefault("often capitals", []).append(last)
        lower = word.lower()
        if lower and lower == last:
            marks.setdefault("often repeated", []).append(last)
        near = before + " " + lower
        found[last] = min(found.get(last, near), near)
        if len(last) > STEM:
            found[last[:STEM] + "-"] = last[STEM:]
        before, last = last, lower
    found[last] = min(found.get(last, before), before)
    found.pop("", None)
    return found | {m: min(near) for m, near in marks.items() if len(near) >= OFTEN * len(tokens)}


def learn_signs(docs: DataFrame, bad: DataFrame, row_id: str, text: str, labelled: int = LABELLED) -> dict[str, float]:
    """Rate of bad documents for every telling sign, from (``row_id``, ``bad``) labels."""
    chosen = bad.dropna().orderBy(F.xxhash64(row_id), row_id).limit(labelled)

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, bad in zip(batch["text"], batch["bad"], strict=True):
                rows = signs(text.as_py())
                yield pa.record_batch({"sign": pa.array(rows.keys(), pa.string()),
                                       "near": pa.array(rows.values(), pa.string()),
                                       "bad": pa.array([bad.as_py()] * len(rows), pa.bool_())})

    # the number of chosen labels is bounded, so they travel to the texts and no text is shuffled
    texts = docs.select(F.col(row_id).alias("id"), F.col(text).alias("text"))
    seen = (texts.join(F.broadcast(chosen.select(F.col(row_id).alias("id"), "bad")), "id").select("text", "bad").dropna()
            .mapInArrow(found, "sign string, near string, bad boolean")
            .groupBy("sign", F.xxhash64("near").alias("near")).agg(F.min("bad").alias("bad"))
            .groupBy("sign").agg(F.count_if("bad").alias("bad"), F.count("*").alias("all")))
    seen = stored(seen, "signs")
    whole = seen.agg(F.sum("bad") / F.sum("all")).first()[0] or 0.0
    rate = (F.col("bad") + PRIOR * whole) / (F.col("all") + PRIOR)
    return {r.sign: min(r.rate, CEILING) for r in seen.select("sign", rate.alias("rate")).where(F.col("rate") > TELLING).collect()}


def _odds(rate: Column) -> Column:
    return rate / (1 - rate)


def classify_quality(docs: DataFrame, bad: DataFrame, host: str = "source", path: str = "lang",
                     row_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Chance that each document is bad, and whether to keep it.

    ``bad`` holds labels (``row_id``, ``bad`` boolean); rows with a null are ignored. Without any
    labels all documents are kept. Null hosts and paths are sites of their own.

    Returns one row for each row of ``docs``: ``row_id``, ``own`` (chance by its text alone), ``site``
    (rate of bad documents on its path), ``bad_score`` and ``keep``. A null or empty text has no signs.
    """
    rates = learn_signs(docs, bad.select(row_id, "bad"), row_id, text)

    def own(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            worst = [max((rates.get(s, FLOOR) for s in signs(t.as_py() or "")), default=FLOOR) for t in batch["text"]]
            yield pa.record_batch({"id": batch["id"], "host": batch["host"], "path": batch["path"],
                                   "own": pa.array(worst, pa.float64())})

    kind = {c: docs.schema[c].dataType.simpleString() for c in (row_id, host, path)}
    scored = stored(docs.select(F.col(row_id).alias("id"), F.col(host).alias("host"), F.col(path).alias("path"),
                                F.col(text).alias("text"))
                    .mapInArrow(own, f"id {kind[row_id]}, host {kind[host]}, path {kind[path]}, own double"), "quality")
    paths = scored.groupBy("host", "path").agg(F.sum("own").alias("bad"), F.count("*").alias("all"))
    hosts = paths.groupBy(F.col("host").alias("of")).agg(F.sum("bad").alias("host_bad"), F.sum("all").alias("host_all"))
    whole = scored.agg(F.avg("own")).first()[0] or FLOOR
    of_host = (F.col("host_bad") + PRIOR * whole) / (F.col("host_all") + PRIOR)
    sites = paths.join(hosts, F.col("host").eqNullSafe(F.col("of"))).select(
        F.col("host").alias("of"), F.col("path").alias("at"), ((F.col("bad") + PRIOR * of_host) / (F.col("all") + PRIOR)).alias("site"))
    odds = _odds(F.col("own")) * _odds(F.col("site")) / _odds(F.lit(whole))
    return (scored.join(sites, F.col("host").eqNullSafe(F.col("of")) & F.col("path").eqNullSafe(F.col("at")))
            .select(F.col("id").alias(row_id), "own", "site", (odds / (1 + odds)).alias("bad_score"))
            .withColumn("keep", F.col("bad_score") < 0.5))
