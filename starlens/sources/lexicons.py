"""Word lists for the text analyses.

A lexicon table has one row per ``lexicon, word``.  The analyses use three
lists: ``stop`` (words too common to carry meaning), ``complaint`` and
``positive``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LEXICON_SCHEMA = T.StructType(
    [T.StructField("lexicon", T.StringType()), T.StructField("word", T.StringType())]
)

# Default complaint and positive words, all lower case, as used by the
# original analysis when no lexicon table is given.
COMPLAINT_WORDS = (
    "refund", "rude", "dirty", "worst", "disappointed", "terrible", "horrible",
    "never", "cold", "slow", "manager", "waste", "overpriced", "sick", "awful",
    "poor", "bland", "burnt", "waited", "broken",
)
POSITIVE_WORDS = (
    "amazing", "great", "love", "perfect", "friendly", "awesome", "excellent",
    "best", "recommend", "delicious", "fresh", "happy", "fast", "clean", "nice",
    "wonderful",
)
# The default stop list is the first 127 words of Spark's English stop-word
# list (it ends at "now"); the rest of Spark's list, such as "would" and
# "could", stays in the text.
DEFAULT_STOP_WORD_COUNT = 127


def read_lexicons(spark: SparkSession, path: str) -> DataFrame:
    """Read a lexicon table (``lexicon, word``) from Parquet."""
    return spark.read.schema(LEXICON_SCHEMA).parquet(path)


def default_lexicons(spark: SparkSession) -> DataFrame:
    """The default stop, complaint and positive lists as a lexicon table."""
    from pyspark.ml.feature import StopWordsRemover

    stop = StopWordsRemover.loadDefaultStopWords("english")[:DEFAULT_STOP_WORD_COUNT]
    rows = (
        [("stop", w) for w in stop]
        + [("complaint", w) for w in COMPLAINT_WORDS]
        + [("positive", w) for w in POSITIVE_WORDS]
    )
    return spark.createDataFrame(rows, LEXICON_SCHEMA)


def lexicon_from_words(spark: SparkSession, lists: dict[str, list[str]]) -> DataFrame:
    """Build a lexicon table from a mapping of list name to words.

    Null words are rejected: a null in a membership test would silently drop
    every row.
    """
    rows = []
    for name, words in lists.items():
        for w in words:
            if w is None:
                raise ValueError(f"lexicon {name!r} holds a null word")
            rows.append((name, w))
    return spark.createDataFrame(rows, LEXICON_SCHEMA)


def word_flags(lexicons: DataFrame) -> DataFrame:
    """One row per word with a boolean flag per list: ``word, is_stop,
    is_complaint, is_positive``.

    Repeated rows collapse, and a word listed in several lists keeps every
    flag, so joining tokens to this table never multiplies them.
    """
    lex = lexicons.filter(F.col("word").isNotNull())
    return lex.groupBy("word").agg(
        F.max(F.col("lexicon") == "stop").alias("is_stop"),
        F.max(F.col("lexicon") == "complaint").alias("is_complaint"),
        F.max(F.col("lexicon") == "positive").alias("is_positive"),
    )
