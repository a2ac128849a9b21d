"""Find passages of benchmark items in documents by winnowing, in built-in Spark expressions only.

Every run of GRAM words has a hash. Of each window of neighbouring runs that make up a whole
benchmark window, only the smallest hash is kept, about two for seven words. Two texts that share
that many words in a row keep the same hash for it, so joining the kept hashes misses none.
Each match is extended word by word; it counts if it reaches the window's length.

Items shorter than a window are looked up whole, at every place of a document.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textpulse.llm.store import stored

#: What stands between words: ASCII but for letters and digits. Capitals are lower-cased before.
GAP = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Words of a hashed run.
GRAM = 5
#: Low bits of a kept hash that hold its place in the text; the higher ones are compared.
PLACE = 31
#: Keys of rows that stand for a document itself lie from here on, above those of all passages.
NO_KEY = 1 << 50


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is evaluated once: in a lambda it would be for every element."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def word_hashes(text: Column) -> Column:
    """Hashes of a text's words, in lower case (A-Z only)."""
    def hashed(words: Column) -> Column:
        # only the first and the last part can be empty
        first = F.when(F.get(words, F.lit(0)) == "", 1).otherwise(0)
        last = F.when((F.size(words) > 1) & (F.element_at(words, -1) == ""), 1).otherwise(0)
        return F.transform(F.slice(words, first + 1, F.size(words) - first - last), lambda w: F.xxhash64(w))

    return _let(F.split(F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER), GAP), hashed)


def _passage(key: Column, place: Column, size: Column, around: Column) -> Column:
    return F.struct(key.alias("key"), place.cast("int").alias("place"), size.cast("int").alias("size"), around.alias("around"))


def _head(values: Column, without: int) -> Column:
    return F.slice(values, 1, F.greatest(F.size(values) - without, F.lit(0)))


def kept_hashes(hashes: Column, window: int) -> Column:
    """The smallest run hash of every window, each once, with the words around it that a window can hold."""
    more = window - GRAM

    def smallest(runs: Column) -> Column:
        return F.array_distinct(F.transform(_head(runs, more), lambda run, i: F.least(run, *[F.get(runs, i + j) for j in range(1, more + 1)])))

    def passages(around: Column) -> Column:
        def passage(kept: Column) -> Column:
            place = kept.bitwiseAND(F.lit((1 << PLACE) - 1)).cast("int")
            return _passage(F.shiftright(kept, PLACE), place, F.lit(0), F.slice(around, place + 1, GRAM + 2 * more))

        return F.transform(_let(runs, smallest), passage)

    runs = F.transform(_head(hashes, GRAM - 1), lambda word, i: F.shiftleft(F.shiftright(
        F.xxhash64(word, *[F.get(hashes, i + j) for j in range(1, GRAM)]), PLACE), PLACE).bitwiseOR(i.cast("long")))
    edge = F.array_repeat(F.lit(None).cast("bigint"), more)
    return _let(F.concat(edge, hashes, edge), passages)


def _whole(hashes: Column, place: Column, size: int) -> Column:
    """A passage of fewer words than a window, compared as one."""
    key = F.shiftright(F.xxhash64(F.lit(size), F.slice(hashes, place + 1, size)), 20)
    return _passage(key, place, F.lit(size), F.lit(None).cast("array<bigint>"))


def _all_whole(hashes: Column, size: int) -> Column:
    return F.transform(_head(hashes, size - 1), lambda _, i: _whole(hashes, i, size))


def _reach(step: int, window: int) -> Column:
    """Words that agree next to a matching run, before it (``step`` -1) or after it (1)."""
    edge = window - GRAM + (GRAM - 1 if step > 0 else 0)
    return F.aggregate(F.sequence(F.lit(1), F.lit(window - GRAM)), F.lit(0), lambda n, i: F.when(
        (n == i - 1) & (F.get("own.around", i * step + edge) == F.get("other.around", i * step + edge)), i).otherwise(n))


def _covered(spans: Column) -> Column:
    """Words within any of the (first, end) spans."""
    start = F.struct(F.lit(0).alias("n"), F.lit(0).alias("end"))
    return F.aggregate(F.sort_array(spans), start, lambda done, s: F.struct(
        (done["n"] + F.greatest(s["end"] - F.greatest(s["first"], done["end"]), F.lit(0))).alias("n"),
        F.greatest(done["end"], s["end"]).alias("end")), lambda done: done["n"])


def contaminated(docs: DataFrame, items: DataFrame, window: int = 10, row_id: str = "doc_id", text: str = "text",
                 item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """How many words of each document lie in passages of benchmark items, and in which items.

    A passage is ``window`` consecutive words of an item, or all words of a shorter one. Words are compared in
    lower case (A-Z only); what stands between them doesn't matter.

    Returns one row for each row of ``docs``: ``row_id``, ``n_words``, ``n_hit``, ``n_items``, ``items`` (ids as
    sorted strings) and ``spans`` (``first`` word from 0, ``end``, of each match; they may overlap). Null and empty
    texts have no words and no hits. An item without an id hits words but isn't listed.
    """
    least = F.size("hashes")
    asked = stored(items.select(F.col(item_id).cast("string").alias("item"), word_hashes(F.col(item_text)).alias("hashes")).where(least > 0), "items")
    short = sorted(r[0] for r in asked.where(least < window).select(least).distinct().collect())
    known = asked.where(least >= window).select("item", F.explode(kept_hashes(F.col("hashes"), window)).alias("other"))
    for size in short:
        known = known.union(asked.where(least == size).select("item", _whole(F.col("hashes"), F.lit(0), size)))
    known = stored(known.select("item", "other", "other.key"), "passages")

    def passages(hashes: Column) -> Column:
        itself = _passage(F.pmod(F.xxhash64("id", "version"), F.lit(1 << 30)) + F.lit(NO_KEY), F.size(hashes), F.lit(-1),
                          F.lit(None).cast("array<bigint>"))
        return F.concat(F.array(itself), kept_hashes(hashes, window), *[_all_whole(hashes, size) for size in short])

    # computed before the explode, not for each passage
    rows = docs.select(F.col(row_id).alias("id"), F.xxhash64(text).alias("version"), F.col(text).alias("text"))
    own = rows.select("id", "version", F.explode(_let(word_hashes(F.col("text")), passages)).alias("own"))
    met = own.join(known, F.col("own.key") == F.col("key"), "left")
    itself = F.col("own.size") < 0
    before, after = _reach(-1, window), _reach(1, window)
    run = [F.slice(f"{side}.around", window - GRAM + 1, GRAM) for side in ("own", "other")]
    span = F.when(F.isnull("key") | (F.col("own.size") != F.col("other.size")), None).when(F.col("own.size") > 0, F.struct(F.col("own.place").alias("first"), (F.col("own.place") + F.col("own.size")).alias("end"))).when(
        (run[0] == run[1]) & (before + after + GRAM >= window),
        F.struct((F.col("own.place") - before).alias("first"), (F.col("own.place") + GRAM + after).alias("end")))
    # unmatched rows end at isNotNull; a null would have the spans computed for each of them
    hits = (met.where(itself | F.col("key").isNotNull())
            .select("id", "version", "item", F.when(itself, F.col("own.place")).alias("n_words"), F.when(~itself, span).alias("span"))
            .where("n_words is not null or span is not null"))
    found = hits.groupBy("id", "version").agg(
        F.max("n_words").cast("long").alias("n_words"), F.count("n_words").cast("int").alias("rows"),
        F.collect_set("span").alias("spans"), F.sort_array(F.collect_set("item")).alias("items"))
    return (found.withColumn("row", F.explode(F.array_repeat(F.lit(0), F.col("rows"))))
            .select(F.col("id").alias(row_id), "n_words", _covered(F.col("spans")).cast("long").alias("n_hit"),
                    F.size("items").cast("long").alias("n_items"), "items", F.sort_array("spans").alias("spans")))
