"""Cleans and packs the documents of a training corpus, stage by stage.

Each stage reads what the one before it kept, from a written table.  All but the
last return documents: ``doc_id, text, lang, source, n_chars``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlens.llm import language_id, packing, quality_rules, simhash, suffix_dedup, tokens
from starlens.session import scratch_path


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are mostly in one language that the corpus knows."""
    return language_id.keep_identified(docs)


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules, calibrated on ``labels``."""
    return quality_rules.keep_good(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the least id of each group of near copies."""
    groups = simhash.near_copies(docs).filter("doc_id = component_id").select("doc_id").distinct()
    return docs.join(groups, "doc_id", "left_semi").dropDuplicates(["doc_id"]).select(docs.columns)


def without_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages of 100 bytes or more that an earlier one, or an earlier part, already has."""
    kept = suffix_dedup.remove_repeated_strings(docs).filter("n_removed < n_bytes")
    # A cut inside a character leaves bytes that are no text.
    text = F.col("kept").cast("string")
    valid = F.replace(F.make_valid_utf8(text), F.lit("\ufffd"), F.lit(""))
    kept = kept.select("doc_id", F.when(F.col("n_removed") > 0, valid).otherwise(text).alias("text"))
    length = F.length("text").cast(docs.schema["n_chars"].dataType)
    return docs.drop("text").join(kept, "doc_id").withColumn("n_chars", length).select(docs.columns)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Training sequences of 4096 tokens: the pieces of all documents, with their ids."""
    definition = tokens.read_definition(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return packing.pack(docs, definition)


STAGES = [
    ("language_id", known_language),
    ("quality_rules", good_quality),
    ("near_copies", one_of_each),
    ("repeated_passages", without_repeats),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to ``documents`` and returns what the last one makes."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        path = scratch_path(spark, name)
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
