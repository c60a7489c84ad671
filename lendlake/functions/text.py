"""Text expressions: request operations and normal forms for fuzzy matching."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def normal_op(op: Column | str) -> Column:
    """A desk request's operation trimmed and lower-cased; null stays null."""
    col = F.col(op) if isinstance(op, str) else op
    return F.lower(F.trim(col))


def normal_text(value: Column | str) -> Column:
    """Trimmed, inner white space collapsed to one space, lower-cased.

    Accents and other letters are kept, so ``Łukasz`` and ``Lukasz`` differ.
    """
    col = F.col(value) if isinstance(value, str) else value
    return F.lower(F.trim(F.regexp_replace(col, r"(?U)\s+", " ")))


def too_long(value: Column | str, max_len: int) -> Column:
    """True when a text value has more than ``max_len`` characters."""
    col = F.col(value) if isinstance(value, str) else value
    return F.char_length(col) > F.lit(max_len)
