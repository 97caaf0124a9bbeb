"""The business listing: typed Parquet, JSON Lines files or raw JSON text lines.

A listing line is well-formed when it is one JSON object whose
``business_id``, ``name`` and ``city`` are strings (or null, or missing) and
whose ``stars`` is a JSON number (or null, or missing).  Anything else - a cut
off line, a trailing comma, an array, ``null``, HTML, a byte-order mark, stars
given as a quoted string or as words - is kept as a *malformed* row with null
fields, so bad input stays visible instead of failing the job.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The typed listing table.
BUSINESS_SCHEMA = T.StructType(
    [
        T.StructField("business_id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("stars", T.DoubleType()),
        T.StructField("review_count", T.LongType()),
        T.StructField("is_open", T.IntegerType()),
        T.StructField("categories", T.ArrayType(T.StringType())),
    ]
)

# The four fields the analyses take from a JSON listing line.
LISTING_FIELDS = T.StructType(
    [
        T.StructField("business_id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("stars", T.DoubleType()),
    ]
)
# What Spark calls the types of JSON strings and numbers; VOID is a JSON null.
_TEXT, _NUMBER = r"STRING|VOID", r"BIGINT|DOUBLE|DECIMAL.*|VOID"


def read_businesses(spark: SparkSession, path: str) -> DataFrame:
    """Read the typed business listing from Parquet."""
    return spark.read.schema(BUSINESS_SCHEMA).parquet(path)


def _parsed(raw: Column) -> Column:
    """The line as the only item of a JSON array, so that nothing may follow its object."""
    return F.try_parse_json(F.concat(F.lit("["), raw, F.lit("]")))


def _well_formed(parsed: Column) -> Column:
    """True for exactly one JSON object whose listing fields have their declared types, or are null or missing."""

    def kind(path: str, allowed: str) -> Column:
        found = F.schema_of_variant(F.try_variant_get(parsed, path, "variant"))
        return F.coalesce(found.rlike(f"^({allowed})\\z"), F.lit(path != "$[0]"))

    fields = [kind(f"$[0].{f.name}", _NUMBER if f.name == "stars" else _TEXT) for f in LISTING_FIELDS.fields]
    one = kind("$[0]", r"(?s)OBJECT.*") & F.try_variant_get(parsed, "$[1]", "variant").isNull()
    return F.coalesce(reduce(Column.__and__, fields, one), F.lit(False))


def _fields(parsed: Column, ok: Column) -> list[Column]:
    return [
        F.when(ok, F.try_variant_get(parsed, f"$[0].{f.name}", f.dataType.simpleString())).alias(f.name)
        for f in LISTING_FIELDS.fields
    ]


def _is_blank(raw: Column) -> Column:
    return F.trim(F.regexp_replace(raw, r"[ \t\n\x0B\f\r]+", " ")) == ""


def parse_listing_lines(lines: DataFrame, line_col: str = "line", line_no_col: str = "line_no") -> DataFrame:
    """Parse raw JSON listing lines into typed rows with a declared schema.

    Returns ``line_no, business_id, name, city, stars, malformed`` with one row
    per line that is not empty or white space only.  Malformed lines keep
    their line number and get null fields.  Repeated business ids stay
    separate rows.  A map-only step: it never shuffles.
    """
    lines = lines.filter(~_is_blank(F.col(line_col)))
    lines = lines.select(F.col(line_no_col).alias("line_no"), _parsed(F.col(line_col)).alias("_p"))
    ok = _well_formed(F.col("_p"))
    return lines.select("line_no", *_fields(F.col("_p"), ok), (~ok).alias("malformed"))


def malformed_lines(lines: DataFrame, line_col: str = "line", line_no_col: str = "line_no") -> DataFrame:
    """The quarantine of a raw listing: ``line_no, line`` of every malformed line.

    The same test as :func:`parse_listing_lines`, applied as a filter in one
    map-only pass, so the raw text travels with its line number and no join
    back to the input is needed.  Empty and white-space-only lines are
    skipped here as they are by the parser.
    """
    raw = F.col(line_col)
    bad = ~_is_blank(raw) & ~_well_formed(_parsed(raw))
    return lines.filter(bad).select(F.col(line_no_col).alias("line_no"), raw.alias("line"))


def read_listing_json(spark: SparkSession, path: str) -> DataFrame:
    """Read JSON Lines listing files: the four listing fields and ``malformed`` for every line that isn't blank.

    Lines are judged as by :func:`parse_listing_lines`; a malformed one has null fields.
    """
    lines = spark.read.text(path).withColumn("line_no", F.lit(None).cast("long"))
    return parse_listing_lines(lines, "value").drop("line_no")


def current_listing(parsed: DataFrame) -> DataFrame:
    """One row per business id from its last well-formed line in file order.

    Input is :func:`parse_listing_lines` output.  A later line replaces an
    earlier one entirely, even where its fields are null.  Returns
    ``business_id, name, city, stars, line_no, n_versions``.  The arg-max is a
    single aggregation with map-side partial aggregation, so a business id
    repeated on many lines does not land whole in one task.
    """
    good = parsed.filter(~F.col("malformed") & F.col("business_id").isNotNull())
    latest = F.max(F.struct("line_no", "name", "city", "stars")).alias("_last")
    return good.groupBy("business_id").agg(latest, F.count(F.lit(1)).alias("n_versions")).select(
        "business_id",
        "_last.name",
        "_last.city",
        "_last.stars",
        "_last.line_no",
        "n_versions",
    )


def merge_listing(parsed: DataFrame, table: str) -> DataFrame:
    """Merge parsed listing lines into a listing table; return the current listing.

    The table keeps every distinct well-formed line (a snapshot table keyed by
    ``line_no``), so merging the same lines again changes nothing and a later
    line always wins over an earlier one.
    """
    from starlens.sources.tables import read_snapshot, write_snapshot

    spark = parsed.sparkSession
    good = parsed.filter(~F.col("malformed") & F.col("business_id").isNotNull())
    stored = read_snapshot(spark, table)
    merged = good if stored is None else stored.unionByName(good)
    write_snapshot(merged.dropDuplicates(["line_no"]), table)
    return current_listing(read_snapshot(spark, table))
