"""Strict number parsing for export fields.

Export fields arrive as text. A field is accepted only in plain decimal
notation, after trimming spaces at both ends; anything Spark would parse
leniently (``NaN``, ``Infinity``, ``1,250.00``, ``1e400``) is refused.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whole number: optional sign and digits. The patterns end with \z, since $
# would let a trailing line break pass.
INT_PATTERN = r"\A[+-]?[0-9]+\z"
# Decimal number: optional sign, digits, optional fraction and exponent.
DECIMAL_PATTERN = r"\A[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"

_INF = float("inf")


def trimmed(col: Column) -> Column:
    return F.trim(col)


def parse_int(col: Column) -> Column:
    """The field as an int, or null when it is not a whole number in range."""
    text = trimmed(col)
    return F.when(text.rlike(INT_PATTERN), text.try_cast("int"))


def parse_double(col: Column) -> Column:
    """The field as a finite double, or null when it is not a decimal number."""
    text = trimmed(col)
    value = text.try_cast("double")
    finite = (value < F.lit(_INF)) & (value > F.lit(-_INF))
    return F.when(text.rlike(DECIMAL_PATTERN) & finite, value)


def field_failure(col: Column, kind: str) -> Column:
    """'missing' for a null field, 'bad' for one that does not parse, else null."""
    parsed = parse_int(col) if kind == "int" else parse_double(col)
    return F.when(col.isNull(), F.lit("missing")).when(parsed.isNull(), F.lit("bad"))
