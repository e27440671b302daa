"""Column expressions shared by the text operators that run inside Spark's own engine."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
BLANK_CHARS = " \t\n\x0b\f\r"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row.

    An expression that a lambda refers to is otherwise computed again on every call.
    """
    return F.get(F.transform(F.array(value), body), F.lit(0))


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z, and nothing else, in lower case."""
    return F.translate(text, UPPER, UPPER.lower())


def blank_words(text: Column) -> Column:
    """The words of a text between blanks and line breaks, as an array; none for a null or blank text."""
    trimmed = F.btrim(text, F.lit(BLANK_CHARS))
    return F.when(trimmed != "", F.split(trimmed, "[ \\t\\n\\x0B\\f\\r]+")).otherwise(F.array().cast("array<string>"))


def word_count(text: Column) -> Column:
    """Number of words between blanks and line breaks (long); 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit("[^ \\t\\n\\x0B\\f\\r]+")), F.lit(0)).cast("long")


def remainder(key: Column, divisor: int) -> Column:
    """CRC-32 of the key's text modulo ``divisor``: a fixed, even split of rows; null for a null key."""
    return F.crc32(key.cast("string").cast("binary")) % divisor
