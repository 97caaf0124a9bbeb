"""The review fact table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# The six columns of the review table, declared rather than inferred.
REVIEW_SCHEMA = T.StructType(
    [
        T.StructField("review_id", T.StringType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("business_id", T.StringType()),
        T.StructField("stars", T.DoubleType()),
        T.StructField("clean_text", T.StringType()),
        T.StructField("date", T.TimestampType()),
    ]
)
REVIEW_COLUMNS = tuple(f.name for f in REVIEW_SCHEMA.fields)


def read_reviews(spark: SparkSession, path: str) -> DataFrame:
    """Read the review table from Parquet with its declared schema, whole.

    No row is filtered, deduplicated or reordered; column pruning and filters
    of later steps are pushed into the scan by the optimizer.
    """
    return spark.read.schema(REVIEW_SCHEMA).parquet(path)


def read_review_stream(
    spark: SparkSession,
    path: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read review Parquet files arriving under ``path`` as a stream, with the declared schema.

    ``path`` is a folder or a pattern.  Each new file is one unit of arrival;
    ``max_files_per_trigger`` bounds the size of a micro-batch.  The source
    records which files it has read in the query's checkpoint, so a restart
    neither re-reads nor skips a file.
    """
    reader = spark.readStream.schema(REVIEW_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)
