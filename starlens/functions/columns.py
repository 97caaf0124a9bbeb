"""Column expressions for review text, ratings and time.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# The white-space characters that normalisation collapses: space, tab, line
# feed, vertical tab, form feed and carriage return.  No-break and other
# Unicode spaces are deliberately not included.
WHITESPACE_RUN = r"[ \t\n\x0B\f\r]+"

# Star values of the two polar rating groups, and the whole-star ratings that
# count as valid.
LOW_STARS = (1.0, 2.0)
HIGH_STARS = (4.0, 5.0)
VALID_STARS = (1.0, 2.0, 3.0, 4.0, 5.0)

_MICROS_PER_DAY = 86_400_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_text(text: Column | str) -> Column:
    """Collapse every white-space run to one space and trim both ends.

    Null stays null; white-space-only text becomes the empty string.  Applying
    it twice changes nothing.
    """
    return F.trim(F.regexp_replace(_col(text), WHITESPACE_RUN, " "))


def has_text(text: Column | str) -> Column:
    """True for a text that isn't null or empty once normalised; it stops at the first character that counts."""
    return F.coalesce(_col(text).rlike(r"[^ \t\n\x0B\f\r]"), F.lit(False))


def text_key(text: Column | str) -> Column:
    """MD5 of the normalised text, by which equal texts are found; null for null and empty ones."""
    return F.when(has_text(text), F.md5(normalize_text(text)))


def char_count(text: Column | str) -> Column:
    """Number of Unicode code points of the normalised text (null for null)."""
    return F.length(normalize_text(text))


def rating_group(stars: Column | str, low=LOW_STARS, high=HIGH_STARS) -> Column:
    """'low' for the low star values, 'high' for the high ones, else 'mid'.

    Membership, not ranges: null, NaN, half stars and out-of-range values are
    all 'mid', so the result is never null.
    """
    s = _col(stars)
    return (
        F.when(s.isin(*low), F.lit("low"))
        .when(s.isin(*high), F.lit("high"))
        .otherwise(F.lit("mid"))
    )


def valid_stars(stars: Column | str) -> Column:
    """True for a whole-star rating from 1 to 5; false for null, NaN and the rest."""
    return F.coalesce(_col(stars).isin(*VALID_STARS), F.lit(False))


def is_all_digits(token: Column | str) -> Column:
    """True when the token is made only of the ASCII digits 0 to 9."""
    return _col(token).rlike(r"^[0-9]+\z")


def md5_hex(text: Column | str) -> Column:
    """Lower-case hexadecimal MD5 of the UTF-8 bytes of a string."""
    return F.md5(_col(text))


def sample_bucket_below(key: Column | str, fraction: float) -> Column:
    """True when the key's hash falls in the first ``fraction`` of the hash space.

    The first 8 hex digits of the key's MD5, read as an unsigned 32-bit
    integer, must be below ``ceil(fraction * 2**32)``.  Fixed-width lower-case
    hex strings sort like the numbers they encode, so the test is a string
    comparison.
    """
    bound = math.ceil(fraction * 2**32)
    if bound >= 2**32:
        return F.lit(True)
    return F.substring(md5_hex(key), 1, 8) < F.lit(f"{bound:08x}")


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp, independent of the session time zone."""
    return F.date_from_unix_date(
        F.floor(F.unix_micros(_col(ts)) / F.lit(_MICROS_PER_DAY)).cast("int")
    )


def utc_month(ts: Column | str) -> Column:
    """UTC calendar month of a timestamp as 'YYYY-MM'."""
    d = utc_date(ts)
    return F.format_string("%04d-%02d", F.year(d), F.month(d))


def utc_year(ts: Column | str) -> Column:
    """UTC calendar year of a timestamp."""
    return F.year(utc_date(ts))
