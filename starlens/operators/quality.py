"""Data-quality profiles and validations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlens.functions.columns import valid_stars
from starlens.session import shared_dir


def _profile_struct(df: DataFrame, n_rows: str, extra: dict | None = None) -> list:
    extra = extra or {}
    return [
        F.struct(
            F.lit(f.name).alias("column"),
            F.lit(f.dataType.simpleString()).alias("type"),
            F.col(n_rows).alias("n_rows"),
            *[v(f.name).alias(k) for k, v in extra.items()],
        )
        for f in df.schema.fields
    ]


def table_profile(df: DataFrame) -> DataFrame:
    """One row per column: ``column, type, n_rows`` (SQL type name, total row count).

    The schema comes from metadata; the count is one aggregation whose single
    row is spread over the columns with ``inline``.
    """
    counted = df.agg(F.count(F.lit(1)).alias("_n"))
    return counted.select(F.inline(F.array(*_profile_struct(df, "_n"))))


def null_profile(df: DataFrame) -> DataFrame:
    """One row holding, per column under its own name, the number of SQL nulls.

    NaN, empty and white-space strings are not null.  One pass.
    """
    return df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in df.columns])


def duplicate_keys(df: DataFrame, key: str = "review_id") -> DataFrame:
    """Keys found on two or more rows: ``key, count``."""
    return df.groupBy(key).count().filter(F.col("count") > 1)


def duplicate_key_count(df: DataFrame, key: str = "review_id") -> DataFrame:
    """One row: ``n_duplicate_keys``, the number of keys on two or more rows."""
    return df.groupBy(key).count().agg(F.count_if(F.col("count") > 1).alias("n_duplicate_keys"))


def quality_check(df: DataFrame, key: str = "review_id") -> DataFrame:
    """Per column: ``column_name, data_type, n_rows, n_nulls, n_duplicate_keys``.

    Everything comes from one shuffle: rows are first aggregated per key
    (row count and per-column null counts, partially aggregated map-side), and
    a second, global aggregation sums those and counts keys seen more than
    once.
    """
    cols = df.columns
    per_key = df.groupBy(key).agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(F.col(c).isNull()).alias(f"_null_{i}") for i, c in enumerate(cols)],
    )
    totals = per_key.agg(
        F.coalesce(F.sum("_rows"), F.lit(0)).alias("_n"),
        F.count_if(F.col("_rows") > 1).alias("_dup"),
        *[F.coalesce(F.sum(f"_null_{i}"), F.lit(0)).alias(f"_null_{i}") for i in range(len(cols))],
    )
    rows = [
        F.struct(
            F.lit(f.name).alias("column_name"),
            F.lit(f.dataType.simpleString()).alias("data_type"),
            F.col("_n").alias("n_rows"),
            F.col(f"_null_{i}").alias("n_nulls"),
            F.col("_dup").alias("n_duplicate_keys"),
        )
        for i, f in enumerate(df.schema.fields)
    ]
    return totals.select(F.inline(F.array(*rows)))


def duplicate_variants(df: DataFrame, key: str = "business_id") -> DataFrame:
    """Keys on two or more rows with ``count`` and ``n_variants`` (distinct whole rows).

    Rows are compared on every column (nulls equal, arrays element-wise).
    Rows are first made distinct (partial aggregation collapses exact repeats
    map-side), then counted per key.
    """
    others = [c for c in df.columns if c != key]
    per_row = df.groupBy(key, *others).agg(F.count(F.lit(1)).alias("_c"))
    return (
        per_row.groupBy(key)
        .agg(F.sum("_c").alias("count"), F.count(F.lit(1)).alias("n_variants"))
        .filter(F.col("count") > 1)
    )


def exact_repeat_rows(reviews: DataFrame) -> DataFrame:
    """Rows delivered more than once, identical in every column.

    Returns ``review_id, date, stars, n_copies``; NaN equals NaN and null
    equals null, as in Spark's grouping.
    """
    return (
        reviews.groupBy(*reviews.columns)
        .agg(F.count(F.lit(1)).alias("n_copies"))
        .filter(F.col("n_copies") > 1)
        .select("review_id", "date", "stars", "n_copies")
    )


def invalid_star_reviews(reviews: DataFrame) -> DataFrame:
    """Rows whose stars is not a whole number from 1 to 5, with the problem.

    ``problem``: 'missing' (null), 'nan', 'not_whole' (within 1 to 5) or
    'out_of_range'.  A map-only filter; repeated rows stay repeated.
    """
    s = F.col("stars")
    problem = (
        F.when(s.isNull(), "missing")
        .when(F.isnan(s), "nan")
        .when((s >= 1) & (s <= 5), "not_whole")
        .otherwise("out_of_range")
    )
    return reviews.filter(~valid_stars(s)).select("review_id", "date", "stars", problem.alias("problem"))


def unknown_business_rows(reviews: DataFrame, businesses: DataFrame) -> DataFrame:
    """Review rows whose business id is null or matches no listing row (anti join)."""
    known = businesses.select("business_id").filter(F.col("business_id").isNotNull()).distinct()
    return reviews.join(known, "business_id", "left_anti")


def unknown_business_reviews(reviews: DataFrame, businesses: DataFrame) -> DataFrame:
    """Per unmatched business id (null is one row): ``business_id, n_reviews, n_review_ids``."""
    return (
        unknown_business_rows(reviews, businesses)
        .groupBy("business_id")
        .agg(F.count(F.lit(1)).alias("n_reviews"), F.count_distinct("review_id").alias("n_review_ids"))
    )


def reconcile_listing(businesses: DataFrame, parsed_lines: DataFrame) -> DataFrame:
    """Entries that only one of the typed listing and its raw lines has.

    An entry is a combination of ``business_id, name, city, stars``, nulls being
    equal.  ``parsed_lines`` is the output of
    :func:`starlens.sources.listing.parse_listing_lines`; malformed lines and
    those without an id take no part.  Returns the entry with ``source``
    ('table' or 'lines'), ``n_rows``, how often that source repeats it, and
    ``id_in_both``, whether the other source has the id with other values.
    """
    entry = ("business_id", "name", "city", "stars")
    lines = parsed_lines.filter("not malformed and business_id is not null")
    both = businesses.select(*entry, F.lit("table").alias("source")).unionByName(lines.select(*entry, F.lit("lines").alias("source")))
    sides = (F.count_if(F.col("source") == s).alias(f"_{s}") for s in ("table", "lines"))
    shared_dir(businesses.sparkSession)
    entries = both.groupBy(*entry).agg(*sides).checkpoint()
    ids = entries.groupBy("business_id").agg(((F.max("_table") > 0) & (F.max("_lines") > 0)).alias("id_in_both"))
    return (
        entries.filter("_table = 0 or _lines = 0")
        .join(ids.filter("id_in_both"), "business_id", "left")
        .select(
            *entry,
            F.when(F.col("_lines") == 0, "table").otherwise("lines").alias("source"),
            (F.col("_table") + F.col("_lines")).alias("n_rows"),
            F.coalesce("id_in_both", F.lit(False)).alias("id_in_both"),
        )
    )
