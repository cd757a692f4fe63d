"""Movie history across batches: the table as of a batch, versions, and per-batch changes.

All three start from the per-batch movies table (each movie's latest record within each
batch, typed).  A movie re-sent in every file is reduced to one row per batch before any
window runs, so the windows over a movie's history stay small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelflow.plans.tables import build_movies
from reelflow.session import fresh_folder
from reelflow.sources.feeds import movie_feed
from reelflow.specs import MOVIE_ATTRIBUTES

DEFAULT_AS_OF_BATCH = 45


def movies_as_of(feed: DataFrame, batch_id: int) -> DataFrame:
    """The movies table after loading every batch up to ``batch_id``.

    Later batches are ignored even when their files landed earlier; the batch filter is
    pushed into the feed scan.
    """
    return build_movies(feed.where(F.col("batch_id") <= batch_id))


def movies_as_of_batch(spark, folder, batch_id: int = DEFAULT_AS_OF_BATCH):
    """The movies table as it stood after the given batch."""
    return movies_as_of(movie_feed(spark, folder), batch_id)


def _state():
    return F.struct(*[F.col(c) for c in MOVIE_ATTRIBUTES])


def change_history(feed: DataFrame) -> DataFrame:
    """One row per distinct consecutive state of each movie, with its batch range."""
    per_batch = build_movies(feed, per_batch=True)
    w = Window.partitionBy("movie_id").orderBy("batch_id")
    flagged = per_batch.withColumn(
        "_new", (~_state().eqNullSafe(F.lag(_state()).over(w))).cast("int")
    ).withColumn("version", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)).cast("int"))
    versions = flagged.where(F.col("_new") == 1).drop("_new")
    vw = Window.partitionBy("movie_id").orderBy("version")
    nxt = F.lead("batch_id").over(vw)
    return versions.select(
        "movie_id", "version",
        F.col("batch_id").alias("valid_from_batch"),
        (nxt - 1).alias("valid_to_batch"),
        nxt.isNull().alias("is_current"),
        *MOVIE_ATTRIBUTES,
    )


def movie_change_history(spark, folder):
    """Write and return every distinct typed state of each movie with its batch range."""
    path = fresh_folder(spark, "movie-history")
    change_history(movie_feed(spark, folder)).write.parquet(path)
    return spark.read.parquet(path)


def batch_changes(feed: DataFrame) -> DataFrame:
    """Per batch and kind ('new', 'changed', 'unchanged'): the movies delivered."""
    per_batch = build_movies(feed, per_batch=True)
    w = Window.partitionBy("movie_id").orderBy("batch_id")
    before = F.lag(_state()).over(w)
    kind = F.when(before.isNull(), "new").when(~_state().eqNullSafe(before), "changed").otherwise("unchanged")
    return per_batch.select("batch_id", kind.alias("kind")).groupBy("batch_id", "kind").agg(
        F.count(F.lit(1)).alias("movies")
    )


def batch_change_summary(spark, folder):
    """Per batch: movies new to the catalogue, changed, or re-sent unchanged."""
    return batch_changes(movie_feed(spark, folder))


