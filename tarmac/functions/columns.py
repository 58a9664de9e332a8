"""Column expressions.

All are built-in Spark expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Reference year that splits the traffic history into two eras.
ERA_SPLIT_YEAR = 1998
ERA_BEFORE = "before"
ERA_AFTER = "on_or_after"

# An optional sign and decimal digits, with blanks around them; a carriage return at the end is no blank.
_INT_PATTERN = r"^ *[+-]?[0-9]+ *\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def departure_hour(clock: Column | str) -> Column:
    """Hour of an unpadded ``hhmm`` clock reading: 5 -> 0, 930 -> 9, 2400 -> 0, 2530 -> 1."""
    return F.pmod((_col(clock) / 100).cast("int"), F.lit(24))


def era(year: Column | str, split_year: int = ERA_SPLIT_YEAR) -> Column:
    """'before' for years before ``split_year``, 'on_or_after' from it on; null year stays null."""
    y = _col(year)
    return F.when(y < split_year, F.lit(ERA_BEFORE)).when(y >= split_year, F.lit(ERA_AFTER))


def sentinel_to_null(field: Column | str, sentinels: tuple[str, ...] = ("NA", "")) -> Column:
    """Null when the text is one of the missing-value sentinels."""
    c = _col(field)
    return F.when(c.isin(*sentinels), F.lit(None).cast("string")).otherwise(c)


def parse_int(field: Column | str) -> Column:
    """Integer when the text is an optional sign and digits (blanks around ignored), else null.

    Out-of-range values are null as well.
    """
    c = _col(field)
    return F.when(c.rlike(_INT_PATTERN), F.trim(c).try_cast("int"))


def is_known_tail(tail: Column | str) -> Column:
    """A tail number identifies an aircraft when it is neither null nor empty."""
    t = _col(tail)
    return t.isNotNull() & (t != "")


def label_order(label: Column | str) -> Column:
    """Tie-break key: labels compare as decimal strings, so 9 sorts above 12."""
    return _col(label).cast("string")
