"""Text functions on review columns, all JVM-side regular expressions.

Words are counted the way Python's ``str.split()`` splits: a word is a
maximal run of characters outside the 29 Unicode white-space code points
that Python treats as separators.  Java's ``\\s`` knows only six of them,
so the set is spelled out here as a character class.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word: a maximal run of characters outside the white-space set
# U+0009-000D, U+001C-0020, U+0085, U+00A0, U+1680, U+2000-200A,
# U+2028, U+2029, U+202F, U+205F and U+3000.
WORD_PATTERN = (
    r"[^\t-\r\x1c-\x20\x85\xa0\x{1680}\x{2000}-\x{200a}"
    r"\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+"
)

# The same 29 white-space code points as a plain list, for ``translate``.
WHITESPACE_CHARACTERS = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)

# Characters trimmed from both ends of a saved word-count word:
# single quote, double quote, comma and space.
TRIM_CHARACTERS = "'\", "


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _split_words(text: Column) -> Column:
    # Every white-space code point becomes a plain space (a per-character
    # mapping, no regular expression), the text is split at single spaces
    # (a literal split) and the empty pieces between adjacent spaces are
    # dropped.  Same words as matching WORD_PATTERN, about twice as fast.
    spaced = F.translate(text, WHITESPACE_CHARACTERS, " " * len(WHITESPACE_CHARACTERS))
    return F.filter(F.split(spaced, " ", -1), lambda w: w != F.lit(""))


def is_blank(text: Column | str) -> Column:
    """Whether ``text`` holds no word; only the white space at its start is read."""
    return F.ltrim(_col(text), F.lit(WHITESPACE_CHARACTERS)) == F.lit("")


def word_count(text: Column | str) -> Column:
    """Number of words in ``text``; 0 for NULL, empty or blank text."""
    return F.coalesce(F.array_size(_split_words(_col(text))), F.lit(0)).cast("bigint")


def lowercase_words(text: Column | str) -> Column:
    """Array of the lower-cased words of ``text`` (punctuation kept, no empty words)."""
    return _split_words(F.lower(_col(text)))


def plain_words(text: Column | str) -> Column:
    """Array of the lower-cased words of ``text`` without the marks around them.

    HTML line breaks part words.  Of each run of characters between white space
    the part from its first to its last letter, mark or number is kept.
    """
    broken = F.regexp_replace(F.lower(_col(text)), "<br>|<br/>|<br />", " ")
    spaced = F.translate(broken, WHITESPACE_CHARACTERS, " " * len(WHITESPACE_CHARACTERS))
    return F.regexp_extract_all(spaced, F.lit(r"[\p{L}\p{M}\p{N}](?:[^ ]*[\p{L}\p{M}\p{N}])?"), F.lit(0))


def strip_punctuation(text: Column | str) -> Column:
    """Delete every character that is not an ASCII letter, digit, underscore or
    ASCII white space (space, tab, LF, VT, FF, CR); nothing is inserted."""
    return F.regexp_replace(_col(text), r"[^A-Za-z0-9_ \t\n\x0B\f\r]", "")


def trim_token(word: Column | str) -> Column:
    """Trim quotes, commas and spaces from both ends of a word."""
    return F.btrim(_col(word), F.lit(TRIM_CHARACTERS))


def flag_to_string(flag: Column | str) -> Column:
    """Boolean flag as the text 'true' or 'false'."""
    return _col(flag).cast("string")


def sentiment_label(rating: Column | str, threshold: float = 4.0) -> Column:
    """1 for ratings at or above the threshold (NaN included), else 0."""
    return F.when(_col(rating) >= F.lit(threshold), F.lit(1)).otherwise(F.lit(0)).cast("int")


def join_tokens(words: Column | str) -> Column:
    """Join a token array with single spaces."""
    return F.concat_ws(" ", _col(words))
