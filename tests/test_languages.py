"""Languages of texts that the samples used for learning don't hold."""

import unicodedata

from pyspark.sql import functions as F

from starlens.operators import languages


def _right(spark, texts, samples):
    found = languages.text_languages(texts.select("id", "text"), samples, "id").join(texts.select("id", "language").withColumnRenamed("language", "want"), "id")
    return found.agg(F.avg((F.col("language") == F.col("want")).cast("int"))).first()[0]


def test_unseen_texts_however_they_are_written(spark, data_root):
    samples = spark.read.parquet(f"{data_root}/sf0.01/language_samples.parquet").withColumn("id", F.md5("text"))
    learned, others = samples.filter("id < '8'"), samples.filter("id >= '8'")
    assert _right(spark, others, learned) > 0.98
    rows = [(r.id, unicodedata.normalize("NFD", r.text.upper()), r.language) for r in others.collect()]
    assert _right(spark, spark.createDataFrame(rows, "id string, text string, language string"), learned) > 0.98


def test_mix_counts_every_review_once(spark):
    samples = spark.createDataFrame([("en", "the room was great"), ("de", "das Zimmer war schön")], "language string, text string")
    # Made-up reviews, one delivered twice, some without letters, one in letters that no sample has.
    rows = [
        (1, "a", "The ROOM"), (1, "a", "The ROOM"), (2, "a", "Zimmer schon"), (3, "a", None), (4, "a", "5 !!"), (5, "a", ""),
        (6, "b", "ж"), (7, None, "the room"), (8, "a", "the great room (das)"),
    ]
    found = languages.language_mix(spark.createDataFrame(rows, "guest_review_id long, business_id string, text string"), samples)
    assert {tuple(r) for r in found.collect()} == {
        ("a", "en", 2, 6, 2 / 6), ("a", "de", 1, 6, 1 / 6), ("a", None, 3, 6, 0.5), ("b", "de", 1, 1, 1.0),
    }
