"""Column expressions: calendar rule, display labels and text padding.

All of these are native Spark expressions, so they stay inside whole-stage
code generation and run on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def leap_year(year: Column | str) -> Column:
    """Gregorian leap-year flag: divisible by 4 and not by 100, or by 400.

    Null in, null out.  Uses ``pmod``-free ``%`` semantics, which give the same
    answer for negative years because only equality with zero is tested.
    """
    y = _col(year)
    return ((y % 4 == 0) & (y % 100 != 0)) | (y % 400 == 0)


def decode_gender(gender: Column | str) -> Column:
    """Display label of a gender code: 'Female' for exactly 'F', else 'Male'."""
    g = _col(gender)
    return F.when(g == F.lit("F"), F.lit("Female")).otherwise(F.lit("Male"))


def as_text(value: Column | str) -> Column:
    """Value as text with null shown as the empty string."""
    return F.coalesce(_col(value).cast("string"), F.lit(""))


def left_justify(value: Column | str, width: int) -> Column:
    """Right-pad a value with spaces to at least ``width`` characters; never cut."""
    s = as_text(value)
    return F.rpad(s, F.greatest(F.length(s), F.lit(width)), F.lit(" "))


def format_label(prefix: str, value: Column | str) -> Column:
    """A category label such as ``State: Texas``; null prints as empty."""
    return F.concat(F.lit(prefix), as_text(value))


def code_text(code: Column | str) -> Column:
    """A dimension code as text (numbers in decimal)."""
    return _col(code).cast("string")


def rtrim_spaces(value: Column | str) -> Column:
    """Remove trailing spaces only (not tabs or other blanks)."""
    return F.regexp_replace(_col(value), r" +\z", "")


def over_length(value: Column | str, limit: int) -> Column:
    """True when the text, after trailing spaces are removed, exceeds ``limit``."""
    return F.length(rtrim_spaces(value)) > F.lit(limit)
