"""Lexicon sentiment scoring as native Spark expressions.

Rule, over the tokens of a scrubbed text (see ``text.tokens``):

* a hit is a token that is a polarity word of weight ``w`` (hundredths);
* ``m`` is the weight of the token just before the hit when that token is a
  modifier (hundredths, 150 = 1.5x), else 100;
* value = ``w * m`` clamped to [-10000, 10000], times -1 when the token just
  before the hit, or the one before its modifier, is a negator, else times 2;
* polarity = sum of values / (20000 * hits), 0.0 without hits, as float.

Integer sums keep the sign exact, which matters because the label splits at
exactly zero. The lexicon is small and bounded, so it travels inside the plan
as a literal; its size is checked before that happens.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .text import tokens

POLARITY = "polarity"
MODIFIER = "modifier"
NEGATOR = "negator"

# Largest lexicon that is embedded in the plan as a literal. Larger word
# lists are scored through a join instead (see operators.enrich.score_texts_by_join).
MAX_INLINE_WORDS = 5000


@dataclass(frozen=True)
class Lexicon:
    """Sentiment word list: word -> (kind, weight in hundredths)."""

    entries: tuple  # of (word, kind, weight)

    @staticmethod
    def from_dataframe(df: DataFrame, limit: int = MAX_INLINE_WORDS) -> "Lexicon":
        """Read a (word, kind, weight) table after checking that it is small.

        Raises ``ValueError`` if it holds more than ``limit`` rows; use the join
        based scorer for such lists.
        """
        rows = df.select("word", "kind", "weight").limit(limit + 1).collect()
        if len(rows) > limit:
            raise ValueError(f"lexicon has more than {limit} words; score it with a join")
        return Lexicon(tuple(sorted((r.word, r.kind, int(r.weight)) for r in rows if r.word is not None)))

    @staticmethod
    def from_dict(polarity: dict, modifier: dict | None = None, negator=()) -> "Lexicon":
        entries = [(w, POLARITY, int(v)) for w, v in polarity.items()]
        entries += [(w, MODIFIER, int(v)) for w, v in (modifier or {}).items()]
        entries += [(w, NEGATOR, -100) for w in negator]
        return Lexicon(tuple(sorted(entries)))

    def words(self, kind: str) -> dict:
        return {w: v for w, k, v in self.entries if k == kind}

    def changed_from(self, before: "Lexicon") -> "Lexicon":
        """Words that were added, dropped or weighted anew; only texts that hold one can score differently."""
        words = {entry[0]: entry for entry in {*self.entries} ^ {*before.entries}}
        return Lexicon(tuple(sorted(words.values())))

    def _finder(self) -> Callable[[Column], Column]:
        """Looks up a word's entry, struct(kind, weight), NULL for words not listed.

        Spark searches a map from its start, so one map of all words would cost more for each token
        the longer the list is. The words lie in many small maps instead, and a word's hash names its map.
        """
        maps: list[dict] = [{} for _ in range(len(self.entries) // 2 + 1)]
        for word, kind, weight in self.entries:
            maps[zlib.crc32(word.encode()) % len(maps)][word] = {"kind": kind, "weight": int(weight)}
        # one literal once the plan is optimized
        table = F.from_json(F.lit(json.dumps(maps)), "array<map<string,struct<kind:string,weight:int>>>")
        return lambda word: F.try_element_at(F.get(table, F.crc32(word) % len(maps)), word)


def _bind(value: Column, body) -> Column:
    """Evaluate ``value`` once and pass it to ``body`` as a lambda variable.

    Expressions referenced inside a higher-order function's lambda are
    re-evaluated per element, so arrays used by a lambda are bound first.
    """
    return F.get(F.transform(F.array(value), body), 0)


def _score(codes: Column) -> Column:
    """Polarity from the per-token lexicon entries (NULL for words not listed)."""
    def value(c, i):
        prev = F.get(codes, i - 1)
        prev2 = F.get(codes, i - 2)
        w = c["weight"].cast("long")
        modified = F.coalesce(prev["kind"] == MODIFIER, F.lit(False))
        m = F.when(modified, prev["weight"].cast("long")).otherwise(F.lit(100).cast("long"))
        raw = F.least(F.greatest(w * m, F.lit(-10000)), F.lit(10000))
        negated = F.coalesce(prev["kind"] == NEGATOR, F.lit(False)) | (
            modified & F.coalesce(prev2["kind"] == NEGATOR, F.lit(False)))
        return F.when(F.coalesce(c["kind"] == POLARITY, F.lit(False)),
                      F.when(negated, -raw).otherwise(raw * 2))

    def from_values(values):
        hits = F.size(values)
        total = F.aggregate(values, F.lit(0).cast("long"), lambda acc, v: acc + v)
        return F.when(hits > 0, total / (F.lit(20000) * hits)).otherwise(F.lit(0.0))

    return _bind(F.filter(F.transform(codes, value), lambda v: v.isNotNull()), from_values)


def polarity(text_cleaned, lexicon: Lexicon) -> Column:
    """Polarity in [-1, 1] of a scrubbed text, as float."""
    col = F.col(text_cleaned) if isinstance(text_cleaned, str) else text_cleaned
    codes = F.transform(tokens(col), lexicon._finder())
    return _bind(codes, _score).cast("float")


def label(sentiment) -> Column:
    """'positive' above zero, 'negative' below, 'neutral' otherwise (NULL included)."""
    col = F.col(sentiment) if isinstance(sentiment, str) else sentiment
    return F.when(col > 0, "positive").when(col < 0, "negative").otherwise("neutral")


def has_hit(text_cleaned, lexicon: Lexicon) -> Column:
    """True when at least one token of the text is a polarity word."""
    col = F.col(text_cleaned) if isinstance(text_cleaned, str) else text_cleaned
    find = lexicon._finder()
    return F.exists(tokens(col), lambda t: F.coalesce(find(t)["kind"] == POLARITY, F.lit(False)))


def has_word(text_cleaned, lexicon: Lexicon) -> Column:
    """True when at least one token of the text is listed, of whatever kind."""
    find = lexicon._finder()
    return F.exists(tokens(F.col(text_cleaned) if isinstance(text_cleaned, str) else text_cleaned), lambda t: find(t).isNotNull())
