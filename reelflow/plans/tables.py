"""The eight silver table builders.

Each builder reads only the feed columns it needs (Catalyst prunes the Parquet scan to
them), picks each movie's latest record in delivery order, and types or explodes it.
With ``per_batch=True`` the latest record is taken per movie *and batch*, and the result
keeps ``batch_id``: that is the table a single batch contributes to a keyed load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelflow.functions.parse import read_date, read_decimal, read_float, read_int
from reelflow.operators.children import explode_child
from reelflow.operators.survivors import latest_per_key
from reelflow.specs import (
    CHILDREN,
    FEED_KEYS,
    MERGE_KEYS,
    MOVIES_SCHEMA,
    feed_of,
)

def typed_movie_columns():
    """The movies table's columns computed from a movie_feed record's text."""
    return [
        F.col("id").alias("movie_id"),
        F.col("title"),
        read_decimal("budget").alias("budget"),
        F.col("homepage"),
        F.col("original_language"),
        F.col("original_title"),
        F.col("overview"),
        read_float("popularity").alias("popularity"),
        read_date("release_date").alias("release_date"),
        read_decimal("revenue").alias("revenue"),
        read_int("runtime").alias("runtime"),
        F.col("status"),
        F.col("tagline"),
        read_float("vote_average").alias("vote_average"),
        read_int("vote_count").alias("vote_count"),
    ]


def _extra(per_batch: bool) -> list[str]:
    return ["batch_id"] if per_batch else []


def latest_records(feed: DataFrame, name: str, per_batch: bool = False) -> DataFrame:
    """Each movie's latest delivered record in a feed (``"movies"`` or ``"credits"``), untyped.

    With ``per_batch`` each movie has its latest record of every batch.  All tables of the
    feed can be derived from these records with :func:`table_of`.
    """
    return latest_per_key(feed, [FEED_KEYS[name], *_extra(per_batch)])


def table_of(name: str, latest: DataFrame, per_batch: bool = False) -> DataFrame:
    """A table's rows from records that hold each movie once (or once per batch)."""
    extra = _extra(per_batch)
    if name == "movies":
        return latest.select(*typed_movie_columns(), *extra)
    spec = CHILDREN[name]
    carried = ["title"] if spec.carries_title else []
    records = latest.select(F.col(FEED_KEYS[spec.feed]).alias("movie_id"), *carried, spec.json_column, *extra)
    return explode_child(records, spec, ["movie_id", *carried, *extra])


def build_movies(movie_feed: DataFrame, per_batch: bool = False) -> DataFrame:
    """One typed row per movie id from its latest delivered record."""
    return table_of("movies", latest_records(movie_feed, "movies", per_batch), per_batch)


def build_table(name: str, movie_feed: DataFrame | None, credit_feed: DataFrame | None,
                per_batch: bool = False) -> DataFrame:
    """Any of the eight tables by name, from the feed it derives from."""
    source = feed_of(name)
    feed = movie_feed if source == "movies" else credit_feed
    return table_of(name, latest_records(feed, source, per_batch), per_batch)


def state_after_batches(per_batch_table: DataFrame, name: str) -> DataFrame:
    """A table as it stands after loading its per-batch tables one at a time, in order.

    A keyed load replaces all rows of every merge key present in the batch and keeps the
    others, so after any sequence of loads each key holds exactly the rows of the last
    batch that contained it.  This computes that state in one pass (a window over the
    merge key) instead of one table rewrite per batch; a key delivered in many batches is
    reduced to one row per batch before the window, so its group stays small.
    """
    keys = MERGE_KEYS[name]
    w = Window.partitionBy(*keys)
    return (
        per_batch_table.withColumn("_last_batch", F.max("batch_id").over(w))
        .where(F.col("batch_id") == F.col("_last_batch"))
        .drop("_last_batch", "batch_id")
    )


def empty_like(spark, name: str) -> DataFrame:
    from reelflow.specs import SCHEMAS

    return spark.createDataFrame([], SCHEMAS[name])


__all__ = [
    "MOVIES_SCHEMA",
    "build_movies",
    "build_table",
    "empty_like",
    "latest_records",
    "state_after_batches",
    "table_of",
    "typed_movie_columns",
]
