"""Column-level functions: text tokens, word counts and review time."""

from revlens.functions.text import (
    WORD_PATTERN,
    flag_to_string,
    join_tokens,
    lowercase_words,
    plain_words,
    sentiment_label,
    strip_punctuation,
    trim_token,
    word_count,
)
from revlens.functions.time import review_year

__all__ = [
    "WORD_PATTERN",
    "flag_to_string",
    "join_tokens",
    "lowercase_words",
    "plain_words",
    "review_year",
    "sentiment_label",
    "strip_punctuation",
    "trim_token",
    "word_count",
]
