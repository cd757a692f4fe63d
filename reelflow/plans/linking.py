"""Queries across the two feeds and over people: gaps, mismatches, variants, directories."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelflow.functions.parse import json_elements
from reelflow.functions.text import name_key
from reelflow.operators.survivors import latest_per_key
from reelflow.plans.analytics import _tables, most_frequent, real_genres
from reelflow.plans.tables import build_movies
from reelflow.session import fresh_folder, written
from reelflow.sources.feeds import credit_feed, movie_feed
from reelflow.specs import CAST, CREW, DELIVERY_ORDER


def movies_missing_credits_of(movies: DataFrame, movie_rows: DataFrame, credit_rows: DataFrame) -> DataFrame:
    credited = credit_rows.where(F.col("movie_id").isNotNull()).select("movie_id").distinct()
    first = movie_rows.where(F.col("id").isNotNull()).groupBy(F.col("id").alias("movie_id")).agg(
        F.min("batch_id").alias("first_batch")
    )
    return (
        movies.select("movie_id", "title").join(credited, "movie_id", "left_anti").join(first, "movie_id", "left")
    )


def movies_missing_credits(spark, folder):
    """Catalogue movies for which no credit record was ever delivered."""
    mf, cf = movie_feed(spark, folder), credit_feed(spark, folder)
    return movies_missing_credits_of(build_movies(mf), mf, cf)


def credits_without_movie_of(movie_rows: DataFrame, credit_rows: DataFrame) -> DataFrame:
    known = movie_rows.where(F.col("id").isNotNull()).select(F.col("id").alias("movie_id")).distinct()
    orphans = credit_rows.where(F.col("movie_id").isNotNull()).join(known, "movie_id", "left_anti")
    stats = orphans.groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("rows"), F.min("batch_id").alias("first_batch"), F.max("batch_id").alias("last_batch")
    )
    titles = latest_per_key(orphans.select("movie_id", "title", *DELIVERY_ORDER), ["movie_id"]).select("movie_id", "title")
    return stats.join(titles, "movie_id").select("movie_id", "title", "rows", "first_batch", "last_batch")


def credits_without_movie(spark, folder):
    """Credit records whose movie never arrived in the movie feed."""
    return credits_without_movie_of(movie_feed(spark, folder), credit_feed(spark, folder))


def title_mismatch_of(movies: DataFrame, credit_rows: DataFrame) -> DataFrame:
    latest = latest_per_key(credit_rows.select("movie_id", "title", *DELIVERY_ORDER), ["movie_id"]).select(
        "movie_id", F.col("title").alias("credit_title")
    )
    j = movies.select("movie_id", F.col("title").alias("movie_title")).join(latest, "movie_id")
    j = j.where(F.col("movie_title").isNotNull() & F.col("credit_title").isNotNull() & (F.col("movie_title") != F.col("credit_title")))
    kind = F.when(name_key("movie_title") == name_key("credit_title"), "cosmetic").otherwise("different")
    return j.select("movie_id", "movie_title", "credit_title", kind.alias("kind"))


def title_mismatch_between_feeds(spark, folder):
    """Movies whose latest credit record spells the title differently from the movies table."""
    mf, cf = movie_feed(spark, folder), credit_feed(spark, folder)
    return title_mismatch_of(build_movies(mf), cf)


def person_name_variants_of(credit_rows: DataFrame) -> DataFrame:
    """People whose name is spelled in several ways over every credit element delivered."""
    parts = []
    for spec in (CAST, CREW):
        els = credit_rows.select(F.explode(json_elements(spec.json_column, spec.element)).alias("e"))
        parts.append(els.select(F.col("e.id").alias("person_id"), F.col("e.name").alias("name")))
    names = parts[0].unionByName(parts[1]).where(F.col("person_id").isNotNull() & F.col("name").isNotNull()).distinct()
    keyed = names.withColumn("_key", name_key("name"))
    out = keyed.groupBy("person_id").agg(
        F.array_sort(F.collect_list("name")).alias("spellings"),
        F.count(F.lit(1)).alias("n_spellings"),
        F.countDistinct("_key").alias("n_normalized"),
    )
    return out.where(F.col("n_spellings") >= 2)


def person_name_variants(spark, folder):
    """Person ids credited under two or more exact spellings, with the normalized count."""
    return person_name_variants_of(credit_feed(spark, folder))


def duplicate_titles_of(movies: DataFrame) -> DataFrame:
    m = movies.where(F.col("title").isNotNull() & F.col("release_date").isNotNull()).select(
        name_key("title").alias("norm_title"), F.year("release_date").alias("year"), "movie_id"
    )
    g = m.groupBy("norm_title", "year").agg(
        F.countDistinct("movie_id").alias("n_movies"), F.array_sort(F.collect_set("movie_id")).alias("movie_ids")
    )
    return g.where(F.col("n_movies") >= 2)


def duplicate_titles(spark, folder):
    """Groups of different movies sharing a normalized title and release year."""
    return duplicate_titles_of(build_movies(movie_feed(spark, folder)))


def movie_detail_of(movies, genres, cast, crew) -> DataFrame:
    g = real_genres(genres).groupBy("movie_id").agg(F.array_sort(F.collect_set("genre")).alias("genres"))
    d = crew.where((F.col("job") == "Director") & F.col("name").isNotNull()).groupBy("movie_id").agg(
        F.array_sort(F.collect_set("name")).alias("directors")
    )
    cc = cast.where(F.col("id").isNotNull()).groupBy("movie_id").agg(F.count(F.lit(1)).alias("cast_count"))
    kc = crew.where(F.col("id").isNotNull()).groupBy("movie_id").agg(F.count(F.lit(1)).alias("crew_count"))
    empty = F.array().cast("array<string>")
    out = (
        movies.select("movie_id", "title", "release_date", "revenue")
        .join(g, "movie_id", "left").join(d, "movie_id", "left")
        .join(cc, "movie_id", "left").join(kc, "movie_id", "left")
    )
    return out.select(
        "movie_id", "title", "release_date", "revenue",
        F.coalesce("genres", empty).alias("genres"), F.coalesce("directors", empty).alias("directors"),
        F.coalesce("cast_count", F.lit(0)).cast("bigint").alias("cast_count"),
        F.coalesce("crew_count", F.lit(0)).cast("bigint").alias("crew_count"),
    )


def movie_detail_view(spark, folder):
    """Write and return one wide row per movie: genres, directors and credit counts."""
    path = fresh_folder(spark, "movie-detail")
    movie_detail_of(*_tables(spark, folder, "movies", "genres", "cast", "crew")).write.parquet(path)
    return spark.read.parquet(path)


def person_directory_of(cast, crew) -> DataFrame:
    c = cast.where(F.col("id").isNotNull()).select(F.col("id").alias("person_id"), "name", "gender", "movie_id", F.lit(1).alias("is_cast"))
    k = crew.where(F.col("id").isNotNull()).select(F.col("id").alias("person_id"), "name", "gender", "movie_id", F.lit(0).alias("is_cast"))
    rows = written(c.unionByName(k), "person-credits")
    counts = rows.groupBy("person_id").agg(
        F.sum("is_cast").cast("bigint").alias("n_cast_credits"),
        F.sum(1 - F.col("is_cast")).cast("bigint").alias("n_crew_credits"),
        F.countDistinct("movie_id").alias("n_movies"),
    )
    names = most_frequent(rows, ["person_id"], "name")
    genders = most_frequent(rows, ["person_id"], "gender")
    return counts.join(names, "person_id", "left").join(genders, "person_id", "left").select(
        "person_id", "name", "gender", "n_cast_credits", "n_crew_credits", "n_movies"
    )


def person_directory(spark, folder):
    """Write and return one row per credited person with canonical name, gender, counts."""
    path = fresh_folder(spark, "person-directory")
    person_directory_of(*_tables(spark, folder, "cast", "crew")).write.parquet(path)
    return spark.read.parquet(path)
