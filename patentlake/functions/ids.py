"""Patent-number expressions.

Bulk tables carry patent numbers as text.  Utility patents are plain digits; other
document types carry a letter prefix.  Some exports render a number as a float
(``10000000.0``); normalising removes that suffix and leaves everything else alone.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# A number written float-style: digits, a dot, then one or more zeros.
FLOAT_STYLE_NUMBER = r"^([0-9]+)\.0+\z"

# Letters that mark non-utility documents: design, plant, statutory invention
# registration and defensive publication.  Reissues ("RE...") are kept.
NON_UTILITY_LETTERS = "[DPTH]"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_number(c: Column | str) -> Column:
    """``10000000.0`` -> ``10000000``; any other value (and null) unchanged."""
    # Few numbers have a dot, and looking for one is much cheaper than matching the pattern.
    c = _col(c)
    return F.when(c.contains("."), F.regexp_replace(c, FLOAT_STYLE_NUMBER, "$1")).otherwise(c)


def is_float_style_number(c: Column | str) -> Column:
    """True where normalising changes the value."""
    return _col(c).rlike(FLOAT_STYLE_NUMBER)


def excludes_all(c: Column | str, fragments: list[str]) -> Column:
    """Non-null and containing none of the literal ``fragments`` anywhere (case-sensitive)."""
    c = _col(c)
    if not fragments:
        return c.isNotNull()
    return c.isNotNull() & ~c.rlike("|".join(re.escape(f) for f in fragments))


def is_utility_id(c: Column | str) -> Column:
    """Non-null and free of the letters D, P, T and H anywhere (case-sensitive)."""
    c = _col(c)
    return c.isNotNull() & ~c.rlike(NON_UTILITY_LETTERS)


def has_non_utility_letter(c: Column | str) -> Column:
    """Non-null and containing one of D, P, T or H."""
    c = _col(c)
    return c.isNotNull() & c.rlike(NON_UTILITY_LETTERS)


def grant_year(c: Column | str) -> Column:
    """The leading four characters of a ``yyyy-mm-dd`` text date as an integer, or null."""
    return F.substring(_col(c), 1, 4).try_cast("int")
