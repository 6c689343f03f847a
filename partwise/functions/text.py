"""Text rules: case folding, canonical forms and landing dates in file names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space at either end of a value; (?U) makes \s Unicode-aware.
_EDGE_SPACE = r"(?U)^\s+|\s+$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def upper_full(c: str | Column) -> Column:
    """Upper-case by full Unicode rules (ß becomes SS); null stays null, no trimming."""
    return F.upper(_col(c))


def trimmed(c: str | Column) -> Column:
    """Text without Unicode white space at both ends."""
    return F.regexp_replace(_col(c), _EDGE_SPACE, "")


def canonical_text(c: str | Column) -> Column:
    """Trim Unicode white space at both ends, then lower-case by full Unicode rules."""
    return F.lower(trimmed(c))


def landing_date(c: str | Column) -> Column:
    """The date ``YYYYMMDD`` that follows ``batch-`` in a landing file name.

    Null when the name holds no such eight digits or they are not a valid
    calendar date.
    """
    digits = F.regexp_extract(_col(c), r"batch-(\d{8})", 1)
    return F.when(digits != "", F.try_to_date(digits, "yyyyMMdd"))
