"""Text expressions over message columns.

All of them are built-in Spark SQL expressions, so they run inside whole-stage
code generation and need no Python worker.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that count as white space when a message is checked for being blank
# or trimmed for a vocabulary match: space, tab, carriage return, line feed.
BLANK_CHARS = " \t\r\n"

# Maximal runs of these ASCII characters are the normalized tokens.
WORD_PATTERN = "[a-z0-9_]+"


# Multi-byte UTF-8 sequences by length, each byte written as the Latin-1 character of its value.
_UTF8 = {
    2: r"[\xC2-\xDF][\x80-\xBF]",
    3: r"(?:\xE0[\xA0-\xBF]|[\xE1-\xEC\xEE\xEF][\x80-\xBF]|\xED[\x80-\x9F])[\x80-\xBF]",
    4: r"(?:\xF0[\x90-\xBF]|[\xF1-\xF3][\x80-\xBF]|\xF4[\x80-\x8F])[\x80-\xBF]{2}",
}
# A byte above 0x7F at which no valid sequence starts and that isn't inside one.
STRAY_BYTE = (
    "(?!" + "|".join(_UTF8.values()) + ")"
    + "".join(rf"(?<!(?={seq})[\xC2-\xF4][\x80-\xBF]{{0,{n - 2}}})" for n, seq in _UTF8.items())
    + r"[\x80-\xFF]"
)
# The three bytes of U+FFFD in the same writing.
REPLACEMENT = "\xEF\xBF\xBD"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decode_utf8(c: Column | str) -> Column:
    """Binary to text as UTF-8; each byte outside a valid sequence becomes U+FFFD.

    Null stays null and empty bytes give the empty string. Only values with such a byte
    are repaired: read as Latin-1, every byte is one character, and a pattern finds those
    that belong to no valid sequence.
    """
    text = _col(c).cast("string")
    latin = F.decode(_col(c).cast("binary"), "ISO-8859-1")
    repaired = F.encode(F.regexp_replace(latin, STRAY_BYTE, REPLACEMENT), "ISO-8859-1").cast("string")
    return F.when(F.is_valid_utf8(text), text).otherwise(repaired)


def is_valid_utf8(c: Column | str) -> Column:
    """True when the bytes are valid UTF-8 (null for null)."""
    return F.is_valid_utf8(_col(c).cast("string"))


def space_tokens(c: Column | str) -> Column:
    """Split on the space character only, as Java's ``String.split(" ")`` does.

    Leading and inner empty tokens are kept and trailing ones dropped; the empty
    message gives one empty token and a message of only spaces gives none. Tabs,
    newlines, case and punctuation stay inside tokens.
    """
    v = _col(c)
    trimmed = F.rtrim(v)  # Spark's rtrim removes trailing spaces (0x20) only.
    return (
        F.when(v == "", F.array(F.lit("")))
        .when(trimmed == "", F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, " ", -1))
    )


def word_tokens(c: Column | str) -> Column:
    """Lower-case by Unicode rules, then take maximal runs of ASCII a-z, 0-9 and _.

    Every other character separates, so 'café' gives 'caf' and fullwidth or CJK
    text gives nothing. Empty tokens never occur.
    """
    return F.regexp_extract_all(F.lower(_col(c)), F.lit(WORD_PATTERN), 0)


def is_blank(c: Column | str) -> Column:
    """Empty, or only spaces, tabs, carriage returns and line feeds."""
    return F.btrim(_col(c), F.lit(BLANK_CHARS)) == ""


def trim_blank_lower_ascii(c: Column | str) -> Column:
    """Strip leading and trailing blank characters and lower-case ASCII letters only."""
    stripped = F.btrim(_col(c), F.lit(BLANK_CHARS))
    return F.translate(stripped, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def count_line(word: Column | str, cnt: Column | str) -> Column:
    """The counter's change-log line '(word, cnt)', one space after the comma."""
    return F.concat(F.lit("("), _col(word), F.lit(", "), _col(cnt).cast("string"), F.lit(")"))


def pair_line(word: Column | str, cnt: Column | str) -> Column:
    """The batch printout line '(word,cnt)', no space."""
    return F.concat(F.lit("("), _col(word), F.lit(","), _col(cnt).cast("string"), F.lit(")"))


def receipt_line(key: Column | str, value: Column | str, topic: Column | str, ms: Column | str) -> Column:
    """The producer's receipt 'Sent (key, value) to topic T @ ms.'; nulls print as 'null'."""
    return F.concat(
        F.lit("Sent ("),
        F.coalesce(_col(key), F.lit("null")),
        F.lit(", "),
        F.coalesce(_col(value), F.lit("null")),
        F.lit(") to topic "),
        _col(topic),
        F.lit(" @ "),
        _col(ms).cast("string"),
        F.lit("."),
    )
