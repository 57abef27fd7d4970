"""Strict text-to-number parsing and NULL-safe arithmetic, all JVM-side."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# A plain decimal number: optional sign, digits with an optional fraction (or a
# bare fraction), optional exponent.  NaN, Infinity and empty text do not match.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# An integer: optional sign and digits only.
INTEGER_PATTERN = r"^[+-]?[0-9]+$"

_INF = float("inf")


def _only(cell: Column, characters: str) -> Column:
    """True when ``cell`` is non-empty and made of ``characters`` only."""
    return (F.translate(cell, characters, "") == F.lit("")) & (cell != F.lit(""))


def is_integer_text(cell: Column) -> Column:
    """True when the text is an integer that fits a 64-bit long."""
    return _only(cell, "0123456789+-") & cell.try_cast("bigint").isNotNull()


def integer_cell(cell: Column) -> Column:
    """The text as a long, or NULL when it is not an integer.

    Restricted to digits and signs, Spark's cast accepts exactly the integer
    grammar, so no regular expression is needed on this per-line path.
    """
    return F.when(_only(cell, "0123456789+-"), cell.try_cast("bigint"))


def is_decimal_text(cell: Column) -> Column:
    """True when the text is a finite decimal number."""
    return decimal_cell(cell).isNotNull()


def decimal_cell(cell: Column) -> Column:
    """The text as a double, or NULL when it is not a finite decimal number.

    Spark's cast also accepts NaN, Infinity, padding spaces, type suffixes
    (``1.5d``) and hex floats.  Requiring the first character to be a digit,
    sign or point, the last a digit or point, and no ``x`` rules all of those
    out, which leaves exactly the decimal grammar; the check uses cheap
    substring tests rather than a regular expression on this per-line path.
    """
    first = F.substring(cell, 1, 1)
    last = F.substring(cell, -1, 1)
    plain = (first.isin(*"0123456789+-.") & last.isin(*"0123456789.")
             & ~cell.contains("x") & ~cell.contains("X"))
    value = F.when(plain, cell.try_cast("double"))
    return F.nullif(F.nullif(value, F.lit(_INF)), F.lit(-_INF))


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator``; NULL on a NULL operand or a zero divisor."""
    return F.try_divide(numerator, denominator)


def simple_return(later: Column, earlier: Column) -> Column:
    """``later / earlier - 1``; NULL on a NULL operand or a zero divisor."""
    return safe_ratio(later, earlier) - F.lit(1.0)
