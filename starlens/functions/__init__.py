"""Column expressions shared by the operators."""

from starlens.functions.columns import (
    WHITESPACE_RUN,
    char_count,
    is_all_digits,
    md5_hex,
    normalize_text,
    rating_group,
    sample_bucket_below,
    utc_date,
    utc_month,
    utc_year,
    valid_stars,
)

__all__ = [
    "WHITESPACE_RUN",
    "char_count",
    "is_all_digits",
    "md5_hex",
    "normalize_text",
    "rating_group",
    "sample_bucket_below",
    "utc_date",
    "utc_month",
    "utc_year",
    "valid_stars",
]
