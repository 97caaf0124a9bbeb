"""Locating the input tables of a job.

A table folder holds one Parquet dataset per table, named ``<table>.parquet``:
``reviews``, ``businesses``, ``business_lines``, ``lexicons``, ``guest_reviews``
and ``language_samples``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starlens.sources.lexicons import read_lexicons
from starlens.sources.listing import read_businesses
from starlens.sources.reviews import read_reviews


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_reviews(spark, table_path(tables_dir, "reviews"))


def businesses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_businesses(spark, table_path(tables_dir, "businesses"))


def business_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, "business_lines"))


def lexicons(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_lexicons(spark, table_path(tables_dir, "lexicons"))


def guest_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, "guest_reviews"))


def language_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, "language_samples"))
