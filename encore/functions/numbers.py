"""Strict number parsing for delivered text fields.

An integer is an optional sign and ASCII digits within the type's range; a
double is a decimal number with optional fraction and exponent. ASCII white
space around the number (including a trailing carriage return) is ignored.
Anything else, such as '1_000', '123.0' for an integer, 'NaN' or '1d', is
rejected. Spark's own cast is more lenient, so a pattern check comes first
and the cast only enforces the range.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII white space: tab, line feed, vertical tab, form feed, carriage return, space.
ASCII_WHITESPACE = "\t\n\x0b\x0c\r "

INTEGER_PATTERN = r"^[+-]?[0-9]+$"
DOUBLE_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _trimmed(field: Column) -> Column:
    return F.btrim(field, F.lit(ASCII_WHITESPACE))


def parse_integer(field: Column, dtype: str = "bigint") -> tuple[Column, Column]:
    """Return ``(value, bad)`` for an integer field.

    ``value`` is null for an empty (or blank) field and for a bad one; ``bad``
    is true when the field holds something that is not a valid integer.
    """
    t = _trimmed(field)
    value = F.when(t.rlike(INTEGER_PATTERN), t.try_cast(dtype))
    bad = (t != F.lit("")) & value.isNull()
    return value, bad


def parse_double(field: Column) -> tuple[Column, Column]:
    """Return ``(value, bad)`` for a double field, as :func:`parse_integer`."""
    t = _trimmed(field)
    value = F.when(t.rlike(DOUBLE_PATTERN), t.try_cast("double"))
    bad = (t != F.lit("")) & value.isNull()
    return value, bad
