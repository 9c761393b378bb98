"""Column expressions shared by the builders; all are built-in Spark expressions."""

from patentlake.functions.ids import (
    grant_year,
    is_float_style_number,
    is_utility_id,
    normalize_number,
)
from patentlake.functions.text import is_blank_text, organisation_key

__all__ = [
    "grant_year",
    "is_blank_text",
    "is_float_style_number",
    "is_utility_id",
    "normalize_number",
    "organisation_key",
]
