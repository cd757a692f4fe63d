"""People who are listed under two ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelflow.functions.text import name_key
from reelflow.plans.tables import build_table
from reelflow.session import fresh_folder
from reelflow.sources.feeds import credit_feed, read_parquet_table


def shared_names(people: DataFrame) -> DataFrame:
    """``(name, person_id)`` for every normalized name that two people or more go by.

    ``people`` has ``person_id, name``.  A person with several spellings has several
    names; null and blank names are none.
    """
    spellings = people.select("name").where("name IS NOT NULL").distinct().select("name", name_key("name").alias("_key"))
    known = people.distinct().join(spellings.where("_key <> ''"), "name").select(F.col("_key").alias("name"), "person_id").distinct()
    several = known.groupBy("name").agg(F.count(F.lit(1)).alias("_people")).where("_people > 1")
    return known.join(several.select("name"), "name")


def merge_candidates(cast: DataFrame, crew: DataFrame, min_shared: int = 2) -> DataFrame:
    """``(person_a, person_b, shared_collaborators)`` for namesakes who worked with the same people.

    Two ids are listed if they have a name in common and at least ``min_shared`` (one or
    more) other people were credited on a movie of each.  Only people who share their name
    are followed to their collaborators, and two of them meet only at a collaborator they
    have in common, so namesakes from different circles never form a pair.
    """
    rows = cast.select(F.col("id").alias("person_id"), "name", "movie_id").unionByName(crew.select(F.col("id").alias("person_id"), "name", "movie_id"))
    folder = fresh_folder(cast.sparkSession, "namesakes")
    rows.where("person_id IS NOT NULL").distinct().write.parquet(f"{folder}/credits")
    rows = cast.sparkSession.read.parquet(f"{folder}/credits")

    names = shared_names(rows.select("person_id", "name"))
    credits = rows.where("movie_id IS NOT NULL").select("movie_id", "person_id").distinct()
    followed = credits.join(names.select("person_id").distinct(), "person_id")
    others = credits.withColumnRenamed("person_id", "collaborator")
    circles = followed.join(others, "movie_id").where("person_id <> collaborator").select("person_id", "collaborator").distinct()
    circles.join(names, "person_id").write.parquet(f"{folder}/circles")

    one = cast.sparkSession.read.parquet(f"{folder}/circles")
    other = one.select("name", "collaborator", F.col("person_id").alias("person_b"))
    met = one.withColumnRenamed("person_id", "person_a").join(other, ["name", "collaborator"]).where("person_a < person_b")
    # People with several names in common meet at a collaborator once for each.
    counted = met.select("person_a", "person_b", "collaborator").distinct().groupBy("person_a", "person_b")
    return counted.agg(F.count(F.lit(1)).alias("shared_collaborators")).where(F.col("shared_collaborators") >= min_shared)


def person_merge_candidates(spark, folder, k: int = 2):
    """Pairs of person ids that may be one person listed twice, over current and archived credits."""
    feed = credit_feed(spark, folder)
    feed = feed.unionByName(read_parquet_table(spark, folder, "archive_credit_feed").select(*feed.columns))
    return merge_candidates(build_table("cast", None, feed), build_table("crew", None, feed), k)
