"""Streaming jobs: running aggregates, routing and upserts over arriving reviews.

Every job is a Structured Streaming query with a checkpoint folder.  The
checkpoint records which input files were read and the aggregation state, so
a stopped query resumes where it left off: no row is lost or counted twice.
Results go to Parquet tables through ``foreachBatch`` writes that are
idempotent per batch id (a batch replayed after a failure rewrites the same
folder or the same complete state), which makes the sinks exactly-once.

Each ``run_*`` function takes a streaming ``DataFrame`` of reviews (see
:func:`starlens.sources.reviews.read_review_stream`), the result table folder
and the checkpoint folder, and returns the started query; ``trigger`` is
passed to ``DataStreamWriter.trigger`` (default: process what is available,
then stop).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from starlens.functions.columns import rating_group, utc_date, utc_month, valid_stars
from starlens.operators import current as cur
from starlens.operators import lexicon as lex
from starlens.operators import text
from starlens.sources.tables import exists, read_snapshot, write_snapshot

_AVAILABLE_NOW = {"availableNow": True}

QUARANTINE_SCHEMA = T.StructType(
    [
        T.StructField("review_id", T.StringType()),
        T.StructField("date", T.TimestampType()),
        T.StructField("reason", T.StringType()),
    ]
)
DAILY_SCHEMA = T.StructType([T.StructField("day", T.DateType()), T.StructField("n_reviews", T.LongType())])


def _start(df: DataFrame, mode: str, sink, checkpoint: str, trigger: dict | None) -> StreamingQuery:
    w = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).foreachBatch(sink)
    return w.trigger(**(trigger or _AVAILABLE_NOW)).start()


def _overwrite_table(table: str):
    """Sink for complete-mode state: each batch writes the whole state as a new snapshot."""

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_snapshot(batch, table)

    return sink


def _batch_folders(table: str):
    """Sink for appended rows: batch ``n`` goes to ``table/batch_id=n``, replaced on replay."""

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{table.rstrip('/')}/batch_id={batch_id}")

    return sink


def read_table(spark: SparkSession, table: str) -> DataFrame:
    """The current content of a snapshot result table."""
    df = read_snapshot(spark, table)
    if df is None:
        raise FileNotFoundError(f"no complete snapshot in {table}")
    return df


def read_appended(spark: SparkSession, table: str, schema) -> DataFrame:
    """All rows appended to a batch-folder table (empty if it has no folder yet)."""
    if not exists(spark, table):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(table).select(*schema.fieldNames())


# ---------------------------------------------------------------- running counts
def run_stars_distribution(reviews: DataFrame, table: str, checkpoint: str, trigger=None) -> StreamingQuery:
    """Running count of reviews per stars value (null and NaN one group each)."""
    counts = reviews.groupBy("stars").count()
    return _start(counts, "complete", _overwrite_table(table), checkpoint, trigger)


def run_monthly_volume(reviews: DataFrame, table: str, checkpoint: str, trigger=None) -> StreamingQuery:
    """Running count per UTC month of writing and rating group.

    No watermark: a late row, however old, still updates its month.  The
    state has one row per month and group, so it grows by 36 rows a year.
    """
    counts = reviews.groupBy(utc_month("date").alias("month"), rating_group("stars").alias("rating_group")).agg(
        F.count(F.lit(1)).alias("n_reviews")
    )
    return _start(counts, "complete", _overwrite_table(table), checkpoint, trigger)


def run_lexicon_hits(
    reviews: DataFrame, lexicons: DataFrame, table: str, checkpoint: str, trigger=None
) -> StreamingQuery:
    """Running complaint and positive word hits per rating group over all polar reviews.

    The word list is a static, size-checked broadcast side of a stream-static
    join; the aggregation state holds one row per rating group.
    """
    summary = lex.lexicon_summary(text.polar_reviews(reviews), lexicons, sort=False)
    return _start(summary, "complete", _overwrite_table(table), checkpoint, trigger)


def run_business_counts(reviews: DataFrame, table: str, checkpoint: str, trigger=None) -> StreamingQuery:
    """Running row count of every business id, for leaderboards.

    Update mode emits only the businesses a batch changed, with their new
    totals; the sink merges them into a counts table.  Totals are absolute,
    so replaying a batch gives the same table.
    """
    counts = reviews.groupBy("business_id").agg(F.count(F.lit(1)).alias("count"))

    def sink(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        old = read_snapshot(spark, table)
        if old is None:
            write_snapshot(batch, table)
            return
        changed = batch.select(F.col("business_id").alias("_b"))
        kept = old.join(changed, old["business_id"].eqNullSafe(changed["_b"]), "left_anti")
        write_snapshot(kept.unionByName(batch), table)

    return _start(counts, "update", sink, checkpoint, trigger)


# ---------------------------------------------------------------- routing
def classify_reviews(reviews: DataFrame, businesses: DataFrame) -> DataFrame:
    """Add ``reason``: 'bad_stars' (checked first), 'unknown_business' or null for a good row.

    The listing's distinct ids are the static side of a stream-static left
    join, so every arriving row is routed in its own batch.
    """
    known = businesses.select("business_id").filter(F.col("business_id").isNotNull()).distinct()
    known = known.withColumn("_known", F.lit(True))
    j = reviews.join(known, "business_id", "left")
    reason = (
        F.when(~valid_stars("stars"), F.lit("bad_stars"))
        .when(F.col("_known").isNull(), F.lit("unknown_business"))
    )
    return j.withColumn("reason", reason).drop("_known")


def run_quarantine(
    reviews: DataFrame, businesses: DataFrame, clean_table: str, quarantine_table: str, checkpoint: str, trigger=None
) -> StreamingQuery:
    """Route each arriving review to the clean table or, with its reason, to the quarantine table."""
    routed = classify_reviews(reviews, businesses)
    clean_sink = _batch_folders(clean_table)
    bad_sink = _batch_folders(quarantine_table)

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            clean_sink(batch.filter(F.col("reason").isNull()).drop("reason"), batch_id)
            bad_sink(batch.filter(F.col("reason").isNotNull()).select("review_id", "date", "reason"), batch_id)
        finally:
            batch.unpersist()

    return _start(routed, "append", sink, checkpoint, trigger)


# ---------------------------------------------------------------- event-time windows
def run_watermarked_daily_volume(
    reviews: DataFrame, table: str, checkpoint: str, lateness: str = "2 days", trigger=None
) -> StreamingQuery:
    """Daily review counts that are final once event time passes the day's end plus ``lateness``.

    Rows that arrive after their day was closed are dropped, which bounds the
    state to the open days.  Days are UTC days of ``date``.
    """
    counts = (
        reviews.withWatermark("date", lateness)
        .groupBy(F.window("date", "1 day").alias("w"))
        .agg(F.count(F.lit(1)).alias("n_reviews"))
        .select(utc_date(F.col("w.start")).alias("day"), "n_reviews")
    )
    return _start(counts, "append", _batch_folders(table), checkpoint, trigger)


# ---------------------------------------------------------------- upsert
def run_review_upsert(reviews: DataFrame, versions_table: str, checkpoint: str, trigger=None) -> StreamingQuery:
    """Merge each batch of arriving reviews into the versions table of current reviews.

    The merge keeps distinct versions, so a replayed batch changes nothing,
    and the current version of an id is chosen over all versions seen, so a
    late row never replaces a newer one.
    """

    def sink(batch: DataFrame, batch_id: int) -> None:
        cur.merge_reviews(batch, versions_table)

    return _start(reviews, "append", sink, checkpoint, trigger)


def current_from_versions(spark: SparkSession, versions_table: str) -> DataFrame:
    """Current reviews from a versions table written by :func:`run_review_upsert`."""
    from starlens.sources.reviews import REVIEW_SCHEMA

    return cur.latest_versions(read_snapshot(spark, versions_table, REVIEW_SCHEMA))
