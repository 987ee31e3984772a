"""Column functions for decoding, measuring and tokenizing text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    encode,
    lit,
    lower,
    make_valid_utf8,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    shiftright,
    trim,
)


def utf8_text(raw: Column) -> Column:
    """Decode bytes as UTF-8, replacing each invalid sequence with U+FFFD."""
    return make_valid_utf8(raw.cast("string"))


def utf16_length(text: Column) -> Column:
    """Return the length in UTF-16 code units, as in Java: characters above U+FFFF count twice."""
    return shiftright(octet_length(encode(text, "UTF-16BE")), 1)


def is_blank(line: Column) -> Column:
    """Check whether a line is empty or contains only spaces."""
    return trim(line) == ""


def filled_lines(text: Column) -> Column:
    """Split text into non-blank lines. Both CR and LF are line terminators."""
    return regexp_extract_all(text, lit(r"(?<![^\r\n]) *+[^\r\n]++"), 0)


def words(text: Column) -> Column:
    """Tokenize text into lowercase words containing only the letters a-z.

    Words are split on ASCII whitespace only. All other characters outside a-z are removed, so
    ``Don't`` becomes the single token ``dont``.
    """
    letters_and_spaces = regexp_replace(lower(text), r"[^a-z\s]+", "")
    return regexp_extract_all(letters_and_spaces, lit("[a-z]+"), 0)
