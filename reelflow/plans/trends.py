"""Revenue over time: gains from week to week, and the films a movie opened against."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelflow.functions.parse import read_decimal
from reelflow.operators.ranking import place_by_range, rank_in_groups
from reelflow.operators.survivors import latest_per_key
from reelflow.plans.silver import built_tables
from reelflow.session import fresh_folder
from reelflow.sources.feeds import movie_feed
from reelflow.specs import ID_SENTINEL

BATCHES_A_WEEK = 7


# -- weekly gains ----------------------------------------------------------------------
def revenue_gains(feed: DataFrame) -> DataFrame:
    """``(week, movie_id, title, gain)`` wherever a movie's recorded revenue grew in a week.

    A movie's state at the end of a week is its latest record up to then.  Without a
    record in a week it stays as it was, so only weeks with one can bring a gain, and the
    state before is that of the movie's previous week with a record.  Each movie is cut
    down to one record a week before its weeks are compared.
    """
    week = F.ceil(F.col("batch_id") / BATCHES_A_WEEK).alias("week")
    states = latest_per_key(feed.select("*", week), ["id", "week"])
    states = states.select("week", F.col("id").alias("movie_id"), "title", read_decimal("revenue").alias("revenue"))
    before = F.lag("revenue").over(Window.partitionBy("movie_id").orderBy("week"))
    return states.withColumn("gain", F.col("revenue") - before).where("gain > 0").drop("revenue")


def weekly_revenue_gains(spark, folder):
    """Rank the movies whose recorded revenue grew in each week of batches, highest gain first."""
    path = fresh_folder(spark, "gains")
    place_by_range(revenue_gains(movie_feed(spark, folder)), "week", "gain").write.parquet(path)
    return rank_in_groups(spark.read.parquet(path), "week", "gain")


# -- competition -----------------------------------------------------------------------
def _subsets(values):
    """All subsets of an array, the empty one included, each in the array's order."""
    none = F.array(F.slice(values, 1, 0))
    return F.aggregate(values, none, lambda found, x: F.concat(found, F.transform(found, lambda subset: F.concat(subset, F.array(x)))))


def competition(movies: DataFrame, genres: DataFrame, days: int = 7) -> DataFrame:
    """For every movie with a release date, its rivals and what they earned.

    Rivals are the other movies released at most ``days`` before or after it that share a
    genre with it.  A rival that shares several must count once: of the movies around a
    date, those with any of some genres are those with each one, less those with each
    two, plus those with each three, and so on.  So no pair of movies is formed.  Movies
    are first counted by date and set of genres, and then summed up over the days around
    for every part of such a set.  That doubles with each further genre of a movie, but
    does not depend on how many movies share a date or a genre.
    """
    sets = genres.where(F.col("id") != ID_SENTINEL).groupBy("movie_id").agg(F.array_sort(F.collect_set("id")).alias("_set"))
    dated = movies.where("release_date IS NOT NULL").select("movie_id", "release_date", "revenue", F.unix_date("release_date").alias("_day"))
    dated = dated.join(sets, "movie_id", "left")

    earned = F.sum(F.coalesce("revenue", F.lit(0.0))).alias("earned")
    cells = dated.where("_set IS NOT NULL").groupBy("_set", "_day").agg(F.count(F.lit(1)).alias("n"), earned)
    parts = cells.withColumn("_part", F.explode(_subsets(F.col("_set")))).where(F.size("_part") > 0)
    around = Window.partitionBy("_part").orderBy("_day").rangeBetween(-days, days)
    by_day = parts.groupBy("_part", "_day").agg(F.sum("n").alias("n"), F.sum("earned").alias("earned"))
    near = by_day.select("_part", "_day", F.sum("n").over(around).alias("_n"), F.sum("earned").over(around).alias("_earned"))
    sign = F.when(F.size("_part") % 2 == 1, 1).otherwise(-1)
    totals = parts.select("_set", "_day", "_part").join(near, ["_part", "_day"]).groupBy("_set", "_day")
    totals = totals.agg(F.sum(sign * F.col("_n")).alias("_n"), F.sum(sign * F.col("_earned")).alias("_earned"))

    own = F.coalesce("revenue", F.lit(0.0))
    return dated.join(totals, ["_set", "_day"], "left").select(
        "movie_id", "release_date", "revenue",
        F.coalesce(F.col("_n") - 1, F.lit(0)).cast("bigint").alias("rivals"),
        F.coalesce(F.col("_earned") - own, F.lit(0.0)).alias("rivals_revenue"),
    )


def release_competition(spark, folder, days: int = 7):
    """Relate each movie's revenue to the movies of its genres that opened around the same date."""
    tables = built_tables(spark, folder, ["movies", "genres"])
    return competition(tables["movies"], tables["genres"], days)
