"""Text cleaning, tokens, mentions and other string columns.

Every function here returns a built-in Spark expression, so it runs inside the
JVM under whole-stage code generation and never ships rows to Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text that stands in for a missing post body in both cleaned texts.
NULL_TEXT = "invalid text"

# 'RT @' + one or more Unicode letters, digits or underscores + ': ' (a repost marker).
RETWEET_MARKER = r"RT @[\p{L}\p{N}_]+: "

# One pass over three alternatives, the earlier winning at a position: a mention
# of ASCII letters and digits, any character outside [0-9A-Za-z space tab], or a
# URL (a word, '://', then a run of characters that are not Unicode white space).
# Java's own \S only knows ASCII white space, so the Unicode class is spelled out.
# The word run before '://' is possessive: a shorter run is always followed by
# another word character, never by ':', so giving characters back cannot match.
NON_SPACE = r"[^\t-\r\x1c-\x1f\x85\p{Z}]"
SCRUB = r"@[A-Za-z0-9]+|[^0-9A-Za-z \t]|[\p{L}\p{N}_]++://" + NON_SPACE + "+"

# Tokens: maximal runs of two or more lower-case ASCII letters or digits.
TOKEN = r"[a-z0-9]{2,}"

# Mentions: '@' and a maximal run of ASCII letters, digits and underscores.
MENTION = r"@([A-Za-z0-9_]+)"

# A repost names its source right at the start: 'RT @handle:'.
REPOST_SOURCE = r"^RT @([A-Za-z0-9_]+):"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_retweet_marker(text) -> Column:
    """Replace each 'RT @name: ' with one space; NULL becomes 'invalid text'."""
    return F.coalesce(F.regexp_replace(_col(text), RETWEET_MARKER, " "), F.lit(NULL_TEXT))


def scrub_text(text) -> Column:
    """Blank mentions, URLs and disallowed characters, then lower-case.

    Nothing is trimmed or collapsed, so the result keeps the input's length in
    characters minus what the wider matches swallow. NULL becomes 'invalid text'.
    """
    return F.coalesce(F.lower(F.regexp_replace(_col(text), SCRUB, " ")), F.lit(NULL_TEXT))


def tokens(text_cleaned) -> Column:
    """Array of tokens of a scrubbed text, in order."""
    return F.regexp_extract_all(_col(text_cleaned), F.lit(TOKEN), 0)


def distinct_tokens(text_cleaned) -> Column:
    return F.array_distinct(tokens(text_cleaned))


def mentioned_handles(text) -> Column:
    """Distinct lower-cased handles mentioned anywhere in the raw text."""
    return F.array_distinct(
        F.transform(F.regexp_extract_all(_col(text), F.lit(MENTION), 1), lambda h: F.lower(h))
    )


def repost_source(text) -> Column:
    """Lower-cased source handle of a repost, NULL for other posts."""
    src = F.regexp_extract(_col(text), REPOST_SOURCE, 1)
    return F.when(src != "", F.lower(src))


def is_repost(text) -> Column:
    """True when the text starts with 'RT @' (case-sensitive); NULL text is not a repost."""
    return F.coalesce(_col(text).startswith("RT @"), F.lit(False))


def normalize_place(location) -> Column:
    """Trim Unicode white space, collapse inner runs to one space, lower-case.

    An empty result becomes NULL, so blank locations join the missing ones.
    """
    collapsed = F.regexp_replace(_col(location), r"[\s\p{Z}\x85\x1c-\x1f]+", " ")
    trimmed = F.regexp_replace(collapsed, r"^ | $", "")
    lowered = F.lower(trimmed)
    return F.when(lowered != "", lowered)


def message_body(cleaned_text) -> Column:
    """Canonical message body for spotting copies posted by many accounts.

    Characters outside ASCII letters, digits and white space become spaces;
    the result is lower-cased, white-space runs collapse and ends are trimmed.
    """
    spaced = F.regexp_replace(_col(cleaned_text), r"[^A-Za-z0-9\s\p{Z}\x85\x1c-\x1f]", " ")
    collapsed = F.regexp_replace(F.lower(spaced), r"[\s\p{Z}\x85\x1c-\x1f]+", " ")
    return F.regexp_replace(collapsed, r"^ | $", "")


def is_blank(text) -> Column:
    """True for an empty text or one made only of Unicode white space."""
    return F.regexp_like(_col(text), F.lit(r"^[\s\p{Z}\x85\x1c-\x1f]*$"))
