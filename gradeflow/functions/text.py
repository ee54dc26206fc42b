"""Text Column expressions with the same meaning as the rules they implement.

Spark's ``trim`` removes only spaces and Java's ``\\s`` and ``\\w`` are ASCII by
default, so the classes below spell out the whitespace and word characters the
rules mean (all Unicode whitespace; Unicode letters, numbers and underscore).
Everything here is a built-in JVM expression and stays inside whole-stage
codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode whitespace: tab, line feed, vertical tab, form feed, carriage
# return, the four information separators, space, next line, no-break space,
# ogham space mark, the general-punctuation spaces and separators, and the
# ideographic space.
WS_CHARS = r"\t\n\x0B\f\r\x1C-\x1F \x85\xA0\u1680\u2000-\u200A\u2028\u2029\u202F\u205F\u3000"
WS = f"[{WS_CHARS}]"
# The same characters as plain text.
WS_TEXT = "".join(map(chr, (*range(0x09, 0x0E), *range(0x1C, 0x21), 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000)))
NON_WS = f"[^{WS_CHARS}]"

# Word characters: Unicode letters and numbers, and underscore.
WORD = r"[\p{L}\p{N}_]"

# Line breaks that end a line of a document: CR LF, then each single break
# character (line feed, carriage return, vertical tab, form feed, the file,
# group and record separators, next line, line and paragraph separators).
LINE_BREAK = r"\r\n|[\n\r\x0B\f\x1C\x1D\x1E\x85\u2028\u2029]"

ISO_DATE = r"[0-9]{4}-[0-9]{2}-[0-9]{2}"


def strip(col: Column) -> Column:
    """Remove leading and trailing whitespace of any kind."""
    return F.regexp_replace(col, rf"\A{WS}++|(?<!{WS}){WS}++\z", "")


def norm_code(col: Column) -> Column:
    """Subject code as compared across tables: stripped and upper-cased.

    Codes are compared on every marks row, so they are trimmed by character,
    which takes a fraction of the time of the expression in ``strip``.
    """
    return F.upper(F.trim(col, F.lit(WS_TEXT)))


def leading_int(col: Column) -> Column:
    """The leading decimal digits of a string as an INT; NULL when there are none."""
    return F.regexp_extract(col, r"^[0-9]+", 0).try_cast("int")


def delete_chars(col: Column, chars: str) -> Column:
    """Delete every occurrence of the given characters."""
    return F.translate(col, chars, "")


def ends_with_ci(col: Column, suffix: str) -> Column:
    """True when the string ends with ``suffix``, ignoring letter case."""
    return F.lower(col).endswith(suffix.lower())


def clean_name(col: Column, max_length: int = 100) -> Column:
    """Normalise a subject name to plain ASCII words.

    In order: strip edge whitespace; newlines become spaces; every character
    other than an ASCII letter, ASCII digit or whitespace is deleted; each run
    of whitespace becomes one space; the first ``max_length`` characters are
    kept. There is deliberately no second strip.
    """
    stripped = strip(col)
    no_newlines = F.regexp_replace(stripped, r"[\n\r]", " ")
    ascii_only = F.regexp_replace(no_newlines, rf"[^A-Za-z0-9{WS_CHARS}]", "")
    collapsed = F.regexp_replace(ascii_only, f"{WS}+", " ")
    return F.substring(collapsed, 1, max_length)


def utc_date(ts: Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))
