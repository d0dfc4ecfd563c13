"""Casts that never fail a job.

Spark 4 runs with ANSI semantics, where a plain ``cast`` of a bad value raises.
Warehouse jobs must instead keep going and turn an unconvertible value into
null, so every cast here is a ``try_cast`` and, for text, a strict grammar is
checked first (``try_cast`` alone accepts 'NaN', 'Infinity' and '1d').
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_int(c: Column | str) -> Column:
    """Number to int: truncate toward zero; NaN, infinities and overflow give null."""
    return _col(c).try_cast("int")


def to_long(c: Column | str) -> Column:
    """Number to bigint: truncate toward zero; NaN, infinities and overflow give null."""
    return _col(c).try_cast("long")


def to_double(c: Column | str) -> Column:
    """Number to double, values unchanged (NaN stays NaN)."""
    return _col(c).try_cast("double")


# Optional sign, ASCII digits with an optional decimal point, optional exponent,
# surrounded by optional ASCII white space. Java's \s is ASCII-only by default.
_NUMBER_TEXT = r"^\s*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)\s*\z"
_INTEGER_TEXT = r"^[+-]?[0-9]+\z"


def clean_number_text(c: Column | str) -> Column:
    """The numeric part of well-formed number text, or null for anything else."""
    text = _col(c)
    return F.when(text.rlike(_NUMBER_TEXT), F.regexp_extract(text, _NUMBER_TEXT, 1))


def text_to_double(c: Column | str) -> Column:
    """Strictly parsed text to double; '', 'x', 'NaN', 'n/a' and non-ASCII digits give null.

    Text too large for a double (it would parse as infinity) gives null too.
    """
    value = clean_number_text(c).try_cast("double")
    return F.when(F.abs(value) != F.lit(float("inf")), value)


def text_to_long(c: Column | str) -> Column:
    """Strictly parsed text to bigint, truncating toward zero, null if out of range.

    Plain integers are parsed exactly (so 19-digit values keep every digit);
    decimals and exponents go through double and are truncated.
    """
    clean = clean_number_text(c)
    exact = F.when(clean.rlike(_INTEGER_TEXT), clean.try_cast("long"))
    via_double = F.when(~clean.rlike(_INTEGER_TEXT), clean.try_cast("double").try_cast("long"))
    return F.coalesce(exact, via_double)


def text_to_int(c: Column | str) -> Column:
    """Strictly parsed text to int, truncating toward zero, null if out of range."""
    return text_to_long(c).try_cast("int")
