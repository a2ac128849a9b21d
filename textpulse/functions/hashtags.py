"""Parsing of the hashtags column.

The collector stores a post's hashtags as a list of objects, quoted with ' or ",
each holding a 'text' entry: ``[{'text': 'Peace', 'indices': [0, 6]}]``.
Spark's JSON parser accepts single quotes, so this stays a native expression.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

def hashtag_list(hashtags) -> Column:
    """Distinct lower-cased hashtags of a post; empty for NULL or unparsable input.

    Spark's parser stops after the first whole value. Inside an outer list, anything that
    follows it is either a syntax error or a second member, and both make the input unparsable.
    """
    col = F.col(hashtags) if isinstance(hashtags, str) else hashtags
    outer = F.when(col.rlike(r"(?s)\A\s*\[.*\]\s*\z"), F.concat(F.lit("["), col, F.lit("]")))
    parsed = F.from_json(outer, "array<array<struct<text:string>>>", {"allowSingleQuotes": "true", "mode": "PERMISSIVE"})
    lowered = F.transform(F.when(F.size(parsed) == 1, F.get(parsed, F.lit(0))), lambda h: F.lower(h["text"]))
    return F.coalesce(F.array_distinct(F.filter(lowered, lambda t: t.isNotNull())), F.array().cast("array<string>"))
