"""Strict conversion of exported text to numbers.

A value converts only when the whole text, surrounding white space aside, is a
number of the target type; anything else becomes null instead of raising, so a
malformed export never stops the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space allowed around a number: space, tab, newline, vertical tab,
# form feed, carriage return.
_WS = r"[ \t\n\x0B\f\r]*"
_WS_CHARS = " \t\n\x0b\f\r"

# An optional sign and digits only.
INTEGER_PATTERN = rf"^{_WS}([+-]?[0-9]+){_WS}$"

# Decimal or exponent notation, or the literal NaN.
DOUBLE_PATTERN = rf"^{_WS}([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|NaN){_WS}$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _strict(c: str | Column, pattern: str, kind: str) -> Column:
    text = _col(c)
    return F.when(text.rlike(pattern), F.trim(text, F.lit(_WS_CHARS)).try_cast(kind))


def to_long(c: str | Column) -> Column:
    """Text to a 64-bit integer; null unless it is a signed run of digits (or out of range)."""
    return _strict(c, INTEGER_PATTERN, "bigint")


def to_double(c: str | Column) -> Column:
    """Text to a double; decimal or exponent notation, or NaN, else null."""
    return _strict(c, DOUBLE_PATTERN, "double")


def is_unparsed(raw: str | Column, converted: str | Column) -> Column:
    """True for a raw value that is present (not blank) but did not convert."""
    raw = _col(raw)
    return raw.isNotNull() & (F.trim(raw) != "") & _col(converted).isNull()
