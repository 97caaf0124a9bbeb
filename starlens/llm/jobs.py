"""Ready-to-run corpus jobs.  Each takes ``(spark, tables_dir)`` and covers the whole table."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starlens.llm import (
    bpe,
    embedding_join,
    language_id,
    licenses,
    lm_scoring,
    nearest,
    packing,
    quality_rules,
    simhash,
    substring_dedup,
    suffix_dedup,
    token_alignment,
    tokens,
)


def _documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def _tokenizer(name: str) -> str:
    return tokens.read_definition(os.path.join(os.environ["TOKENIZER_DIR"], name))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of each document, how many repeat a passage of an earlier document, and a digest of the rest."""
    kept = substring_dedup.remove_repeated_passages(_documents(spark, tables_dir))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def token_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of each document's token ids and of the text decoded from them."""
    return bpe.round_trip(_documents(spark, tables_dir), _tokenizer("byte_bpe_50k.json"))


def _fold(of: int) -> Column:
    """The fold of a document among ``of``, fixed by its id."""
    return F.crc32(F.col("doc_id").cast("string")) % of


def text_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log-probability of each document under a language model learned from six sevenths of them."""
    return lm_scoring.score_texts(_documents(spark, tables_dir), _fold(7) == 2)


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint of each document and the least id of its group of near copies."""
    return simhash.near_copies(_documents(spark, tables_dir))


def repeated_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes of each document, how many repeat an earlier string of 100 bytes, and a digest of the rest."""
    kept = suffix_dedup.remove_repeated_strings(_documents(spark, tables_dir))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def rule_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule statistics of each document, and whether the rules and a forest calibrated on ``labels`` keep it."""
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    return quality_rules.rule_verdicts(_documents(spark, tables_dir), labels)


def languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of each document, by a field learned from four fifths of those with a known one."""
    docs = _documents(spark, tables_dir).withColumn("_held_out", _fold(5) == 0)
    field = language_id.learn(docs.filter("not _held_out"))
    found = language_id.identify(docs.select("doc_id", "text", "_held_out"), field, keep_text=False)
    return found.select("doc_id", F.col("_held_out").alias("held_out"), "_result.*")


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pieces of all documents in training sequences of 4096 tokens."""
    return packing.pack(_documents(spark, tables_dir), _tokenizer("word_bpe_49k.json"), with_ids=False)


def similar_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near copies of each embedding, and the group that they form."""
    return embedding_join.similar_vectors(spark.read.parquet(f"{tables_dir}/embeddings.parquet"), 0.95)


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Places where documents hold the notice of a common license."""
    return licenses.scan(_documents(spark, tables_dir))


def aligned_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of two tokenizers match in each document, and a digest of the matching groups."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        model = f.read()
    found = token_alignment.align(_documents(spark, tables_dir), _tokenizer("byte_bpe_50k.json"), model)
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2(F.col("groups").cast("binary"), 256))
    return found.withColumn("groups_sha256", digest).drop("groups")


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding, by inner product."""
    return nearest.search(spark.read.parquet(f"{tables_dir}/embeddings.parquet"), F.col("vec_id") % 20 == 0)
