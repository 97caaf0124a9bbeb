"""The results report: saved datasets read back as a table.

Each section loads one saved result, sorts it, keeps a few rows and turns
every row into JSON.  A section that cannot be loaded or computed yields one
row carrying its error (cut to 300 characters) and the other sections go on.
Each section is materialised inside its own guard, so one corrupt folder
fails only its section; at most ``n`` rows per section reach the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starlens.sources.results import read_result

REPORT_SCHEMA = T.StructType(
    [
        T.StructField("section", T.StringType()),
        T.StructField("position", T.IntegerType()),
        T.StructField("row_json", T.StringType()),
        T.StructField("error", T.StringType()),
    ]
)


@dataclass(frozen=True)
class Section:
    title: str
    name: str
    order_by: str | None = None
    desc: bool = False
    n: int = 50


# The eight sections of the standard report: title, saved name, sort column,
# descending, rows shown.
DEFAULT_SECTIONS = (
    Section("Star Distribution", "stars_distribution", "stars"),
    Section("Character Count - Low vs High", "charcount_low_high", "rating_group"),
    Section("Character Count - By Star", "charcount_by_star", "stars"),
    Section("Top 10 Businesses by Review Count", "top_10_businesses_named", "count", True, 10),
    Section("Top 10 Users by Review Count", "top_10_users", "count", True, 10),
    Section("Top 30 Words - LOW Rated Reviews (Sample)", "top_words_low_sample", "count", True, 30),
    Section("Top 30 Words - HIGH Rated Reviews (Sample)", "top_words_high_sample", "count", True, 30),
    Section("Lexicon Summary - Complaint vs Positive Words", "lexicon_summary_sample", "rating_group"),
)


def report(spark: SparkSession, base: str, sections=DEFAULT_SECTIONS) -> DataFrame:
    """Read back saved results: ``section, position, row_json, error``."""
    rows = []
    for s in sections:
        try:
            df = read_result(spark, base, s.name, s.order_by, s.desc, s.n)
            got = df.select(F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"}).alias("j")).collect()
            rows.extend((s.title, i + 1, r["j"], None) for i, r in enumerate(got))
        except Exception as e:  # a broken section must not stop the report
            rows.append((s.title, None, None, str(e)[:300]))
    return spark.createDataFrame(rows, REPORT_SCHEMA)
