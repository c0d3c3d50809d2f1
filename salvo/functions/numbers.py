"""Numeric coercion of count cells that were landed as text.

The parsers take text that is already cleaned (white space collapsed and
trimmed, see :func:`salvo.functions.text.clean`). A number is plain decimal
text with an optional sign, fraction and exponent (``3``, ``-1``, ``12.0``,
``1e1``, ``.5``); it is parsed as an exact decimal, so integral values
convert to bigint without floating-point rounding and words such as
``NaN`` or ``Infinity`` are not numbers.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exact decimal used for parsing: 20 integer digits cover the bigint range.
PARSE_TYPE = "decimal(38,18)"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def number_value(text: Column | str) -> Column:
    """Exact decimal value of clean number text, null when the text is not a number."""
    return _c(text).try_cast(PARSE_TYPE)


def to_count(text: Column | str) -> Column:
    """Clean count text to bigint when it is a number of integral value, else null.

    ``'3'`` -> 3, ``'1e1'`` -> 10, ``'12.0'`` -> 12; ``'2.5'``, ``'1,000'``,
    ``'x'`` and blanks -> null; values outside the bigint range -> null. Blanks are not
    parsed at all, since a failed cast is far slower than one that succeeds.
    """
    value = number_value(text)
    return F.when((_c(text) != "") & (value == F.floor(value)) & ~has_tiny_fraction(text), value).try_cast("bigint")


def has_tiny_fraction(text: Column | str) -> Column:
    """Whether a number has a fraction that its exact decimal value may have rounded away."""
    approximate = _c(text).try_cast("double")
    return _c(text).rlike(r"^[+-]?[0-9]*[.][0-9]*[1-9]0*$") | (approximate % 1 != 0)


def count_reject_reason(text: Column | str, parsed: Column | str) -> Column:
    """Why clean count text was not accepted: 'fraction', 'not_a_number', or null (accepted or blank).

    ``parsed`` is the result of :func:`to_count` on the same text.
    """
    t, p = _c(text), _c(parsed)
    value = number_value(t)
    return (
        F.when((t == "") | p.isNotNull(), F.lit(None).cast("string"))
        .when(value.isNotNull() & ((value % 1 != 0) | has_tiny_fraction(t)), F.lit("fraction"))
        .otherwise(F.lit("not_a_number"))
    )
