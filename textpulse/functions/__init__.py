"""Column functions: each takes and returns Spark ``Column`` expressions."""
from .hashtags import hashtag_list
from .sentiment import Lexicon, has_hit, label, polarity
from .text import (
    NULL_TEXT,
    distinct_tokens,
    is_blank,
    is_repost,
    mentioned_handles,
    message_body,
    normalize_place,
    repost_source,
    scrub_text,
    strip_retweet_marker,
    tokens,
)
from .timekeys import day_key, iso_weekday, seconds_between, utc_day, utc_hour, week_start

__all__ = [
    "Lexicon", "NULL_TEXT", "day_key", "distinct_tokens", "has_hit",
    "hashtag_list", "is_blank", "is_repost", "iso_weekday", "label", "mentioned_handles",
    "message_body", "normalize_place", "polarity", "repost_source", "scrub_text", "seconds_between",
    "strip_retweet_marker", "tokens", "utc_day", "utc_hour", "week_start",
]
