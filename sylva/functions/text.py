"""Text cleaning expressions: strict number parsing and label trimming."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits, optional fraction, optional exponent.
PLAIN_DECIMAL = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces_tabs(c: Column | str) -> Column:
    """Remove surrounding ASCII spaces and tabs (and nothing else)."""
    return F.regexp_replace(_col(c), r"^[ \t]+|[ \t]+\z", "")


def parse_decimal(c: Column | str) -> Column:
    """Text to double when it is a plain decimal number after trimming spaces and tabs, else null.

    Unlike a cast, this rejects NaN, Infinity, comma decimals, unit suffixes and
    type suffixes such as ``1.5d``; it never fails the job.
    """
    t = trim_spaces_tabs(c)
    return F.when(t.rlike(PLAIN_DECIMAL), t.try_cast("double"))


def trim_unicode(c: Column | str) -> Column:
    """Remove surrounding Unicode white space, including no-break spaces."""
    return F.regexp_replace(_col(c), r"(?U)^\s+|\s+$", "")


def label_text(c: Column | str) -> Column:
    """A class label as training uses it: trimmed of Unicode white space; empty becomes null.

    Case and inner spaces are kept, so each spelling is its own class.
    """
    t = trim_unicode(c)
    return F.when(F.length(t) > 0, t)


def normal_form(c: Column | str) -> Column:
    """Lower case, every run of white space (no-break spaces included) as one space, trimmed."""
    collapsed = F.regexp_replace(F.lower(_col(c)), r"(?U)\s+", " ")
    return F.btrim(collapsed, F.lit(" "))
