"""Column expressions for line splitting, tokenization, keyword matching and UTF-8 decoding."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    collate,
    is_valid_utf8,
    lit,
    lower,
    make_valid_utf8,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    replace,
    rtrim,
    split,
    substring,
    try_validate_utf8,
    when,
)

DEFAULT_KEYWORD = "error"

# Words are never empty, so per-word tables can use this sentinel key for a total over all texts.
ANY_WORD = ""

# The JVM's Alnum class is exactly [a-zA-Z0-9], and is matched by one table lookup.
_WORD_PATTERN = r"\p{Alnum}+"
_NOT_ALNUM = r"\P{Alnum}"
_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"


def words(text: Column) -> Column:
    """Extract the maximal runs of ASCII letters and digits, preserving order and case.

    `text` may be binary: invalid UTF-8 bytes are delimiters, like any other non-alphanumeric character.
    """
    return regexp_extract_all(text.cast("string"), lit(_WORD_PATTERN), 0)


def lines(text: Column) -> Column:
    """Split a file's text on LF, CR and CRLF, stripping any leading byte order mark.

    A trailing line terminator does not add a line, and empty text yields an empty array.
    """
    bom_len = when(
        text.startswith(_BYTE_ORDER_MARK), len(_BYTE_ORDER_MARK.encode())
    ).otherwise(0)
    eol_len = (
        when(text.endswith("\r\n"), 2)
        .when(text.endswith("\n") | text.endswith("\r"), 1)
        .otherwise(0)
    )
    # Byte slicing, literal replacement and single-character splits all avoid the regex engine.
    body = substring(
        text.cast("binary"), bom_len + 1, octet_length(text) - bom_len - eol_len
    ).cast("string")
    for line_ending in ("\r\n", "\r"):
        body = replace(body, lit(line_ending), lit("\n"))
    return when(text.isin("", _BYTE_ORDER_MARK), array()).otherwise(split(body, "\n"))


def tokens(line: Column) -> Column:
    """Split a line on every space, keeping leading and inner empty tokens but not trailing ones.

    An empty line yields one empty token; a line of only spaces yields no tokens.
    """
    trimmed = rtrim(line)
    return when((trimmed == "") & (line != ""), array()).otherwise(split(trimmed, " "))


def blank_non_alnum(text: Column) -> Column:
    """Replace each code point other than an ASCII letter or digit with one space."""
    return regexp_replace(text, _NOT_ALNUM, " ")


def contains_ignoring_case(text: Column, keyword: str) -> Column:
    """Return whether `text` contains `keyword` after Unicode lowercasing of both."""
    return _lower(text).contains(_lower(lit(keyword)))


def contains_ignoring_ascii_case(value: Column, keyword: str) -> Column:
    """Return whether a string or binary value contains `keyword`, ignoring case for ASCII letters only."""
    return value.cast("string").rlike(f"(?i){re.escape(keyword)}")


def is_utf8(value: Column) -> Column:
    """Return whether the bytes are valid UTF-8."""
    return is_valid_utf8(value.cast("string"))


def decode_utf8(value: Column) -> Column:
    """Decode bytes as UTF-8, replacing each invalid sequence with U+FFFD."""
    return make_valid_utf8(value.cast("string"))


def try_decode_utf8(value: Column) -> Column:
    """Decode bytes as UTF-8, returning null if they are invalid."""
    return try_validate_utf8(value.cast("string"))


def _lower(text: Column) -> Column:
    # Without a collation, lower() follows the JVM's locale, in which I may become a dotless i.
    return collate(lower(collate(text, "UNICODE")), "UTF8_BINARY")
