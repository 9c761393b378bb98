"""Text expressions for data-quality checks and organisation-name matching."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters counted as white space by the quality reports: space, tab, newline, return.
BLANK_TEXT = r"^[ \t\n\r]+\z"

# Legal-form words dropped when matching organisation names, in plain order.  They are
# matched as whole words at the end of the name, after punctuation is removed.
LEGAL_FORM_WORDS = [
    "inc", "incorporated", "corp", "corporation", "co", "company", "ltd", "limited",
    "llc", "llp", "lp", "plc", "gmbh", "ag", "kg", "sa", "nv", "bv", "spa", "srl",
    "ab", "as", "oy", "kk", "kabushiki kaisha", "sas", "pty", "ltda",
]


def is_blank_text(c: Column | str) -> Column:
    """Non-empty text made only of white space."""
    c = F.col(c) if isinstance(c, str) else c
    return c.rlike(BLANK_TEXT)


def organisation_key(c: Column | str) -> Column:
    """A matching key for organisation names.

    Case is folded, dots are dropped (``S.A.`` is ``sa``), other punctuation becomes
    space, runs of white space collapse, and trailing
    legal-form words ("Inc", "Corp.", "GmbH", ...) are removed.  Accents are handled by
    grouping on the key under the accent- and case-insensitive ``UNICODE_CI_AI``
    collation, so ``Société`` and a decomposed ``Société`` fall together.
    """
    c = F.col(c) if isinstance(c, str) else c
    words = "|".join(LEGAL_FORM_WORDS)
    key = F.regexp_replace(F.lower(c), r"\.", "")
    key = F.regexp_replace(key, r"[\p{Punct}]+", " ")
    key = F.regexp_replace(key, r"\s+", " ")
    key = F.trim(key)
    # Strip legal-form words at the end, repeatedly ("foo co ltd" -> "foo").
    key = F.regexp_replace(key, rf"(\s+({words}))+$", "")
    return F.collate(key, "UNICODE_CI_AI")
