"""Readers of the landed ("bronze") feeds and the raw CSV file tables."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_parquet_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A Parquet table stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def movie_feed(spark: SparkSession, folder: str) -> DataFrame:
    return read_parquet_table(spark, folder, "movie_feed")


def credit_feed(spark: SparkSession, folder: str) -> DataFrame:
    return read_parquet_table(spark, folder, "credit_feed")


def movie_csv_files(spark: SparkSession, folder: str) -> DataFrame:
    return read_parquet_table(spark, folder, "movie_csv_files")


def credit_csv_files(spark: SparkSession, folder: str) -> DataFrame:
    return read_parquet_table(spark, folder, "credit_csv_files")


def batches(feed: DataFrame, batch_ids: Iterable[int]) -> DataFrame:
    """The feed rows of the chosen batches, every column and repeat unchanged.

    The predicate is an ``IN`` list on ``batch_id``, which reaches the Parquet scan as a
    pushed filter (and prunes whole partitions when the feed is partitioned by batch).
    """
    ids = sorted({int(b) for b in batch_ids})
    if not ids:
        return feed.where(F.lit(False))
    return feed.where(F.col("batch_id").isin(ids))
