"""Analyst queries over the silver tables.

Each query has two forms: a function of the tables it uses (``*_of``), and a job of
``(spark, folder)`` that builds those tables from the feeds in ``folder`` and calls it.
All work is built-in aggregates, joins and windows; groupings are partial-aggregated
before their shuffle, and rank filters use ``rank``/``row_number`` so that Spark limits
each partition to the top rows before the exchange.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelflow.functions.text import name_key
from reelflow.operators.medians import group_medians
from reelflow.plans.silver import built_tables
from reelflow.session import written
from reelflow.specs import CODE_SENTINEL, ID_SENTINEL

DEFAULT_ACTOR = "Islin Garistor"
DEFAULT_CREW_MEMBER = "Honwen Ankaquida"
DEFAULT_FIRST_NAME = "Honwen"
DEFAULT_PERSON = 145


# -- shared pieces -------------------------------------------------------------------
def most_frequent(df: DataFrame, keys: list[str], value: str, alias: str | None = None) -> DataFrame:
    """Per key, the most frequent non-null ``value``; ties go to the smallest value.

    Counts per (key, value) first (partial-aggregated), then keeps the best value per
    key with a ``min`` over ``(-count, value)``, which also aggregates partially.
    """
    counts = df.where(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_n"))
    best = counts.groupBy(*keys).agg(F.min(F.struct((-F.col("_n")).alias("_neg"), F.col(value).alias("_v"))).alias("_b"))
    return best.select(*keys, F.col("_b._v").alias(alias or value))


def real_genres(genres: DataFrame) -> DataFrame:
    """Distinct (movie_id, genre) pairs, placeholders left out."""
    return genres.where(F.col("id") != ID_SENTINEL).select("movie_id", F.col("name").alias("genre")).distinct()


def _revenue_figures():
    return [
        F.sum("revenue").alias("total_revenue"),
        F.avg("revenue").alias("avg_revenue"),
    ]


def top_k(df: DataFrame, k: int, *order) -> DataFrame:
    """The first ``k`` rows in ``order``, numbered 1..k in column ``rank``.

    ``orderBy().limit()`` is planned as a per-partition top-k merged at the end, so only
    ``k`` rows per partition ever leave their task; the numbering then runs over k rows.
    """
    return df.orderBy(*order).limit(k).withColumn("rank", F.row_number().over(Window.orderBy(*order)))


def _tables(spark: SparkSession, folder: str, *names: str):
    t = built_tables(spark, folder, names)
    return [t[n] for n in names]


def name_matches(col: str, name: str):
    """Names equal after NFC normalization, trimming, white-space collapse and case-folding."""
    from reelflow.functions.text import normalize_name

    return name_key(col) == F.lit(normalize_name(name))


# -- revenue -------------------------------------------------------------------------
def _with_medians(figures: DataFrame, rows: DataFrame, value: Column, name: str) -> DataFrame:
    """Add each genre's median; a genre without a name is one, too."""
    medians = group_medians(rows.withColumnRenamed("genre", "_genre"), "_genre", value, name)
    return figures.join(medians, F.col("genre").eqNullSafe(F.col("_genre")), "left").drop("_genre")


def revenue_by_genre_of(movies: DataFrame, genres: DataFrame) -> DataFrame:
    g = real_genres(genres).join(movies.select("movie_id", "revenue"), "movie_id")
    figures = g.groupBy("genre").agg(F.count(F.lit(1)).alias("n_movies"), *_revenue_figures())
    return _with_medians(figures, g, F.col("revenue"), "median_revenue")


def revenue_by_genre(spark, folder):
    """Per genre: distinct movies and total, mean and median revenue."""
    return revenue_by_genre_of(*_tables(spark, folder, "movies", "genres"))


def release_period(grain: str):
    d = F.col("release_date")
    periods = {
        "year": F.date_format(d, "yyyy"),
        "quarter": F.concat(F.date_format(d, "yyyy"), F.lit("-Q"), F.quarter(d).cast("string")),
        "month": F.date_format(d, "yyyy-MM"),
        "weekday": F.date_format(d, "EEEE"),
    }
    if grain not in periods:
        raise ValueError(f"grain must be one of {sorted(periods)}")
    return periods[grain]


def revenue_by_release_period_of(movies: DataFrame, grain: str = "year") -> DataFrame:
    m = movies.where(F.col("release_date").isNotNull())
    return m.groupBy(release_period(grain).alias("period")).agg(
        F.count(F.lit(1)).alias("n_movies"), *_revenue_figures()
    )


def revenue_by_release_period(spark, folder, grain: str = "year"):
    """Per release year, quarter, month or weekday: movies, total and mean revenue."""
    return revenue_by_release_period_of(*_tables(spark, folder, "movies"), grain=grain)


def _revenue_by_code_of(movies: DataFrame, codes: DataFrame, code: str) -> DataFrame:
    rows = codes.where(F.col(code) != CODE_SENTINEL).join(movies.select("movie_id", "revenue"), "movie_id")
    names = most_frequent(rows.withColumnRenamed(code, "code"), ["code"], "name")
    figures = rows.groupBy(F.col(code).alias("code")).agg(
        F.countDistinct("movie_id").alias("n_movies"), *_revenue_figures()
    )
    return figures.join(names, "code", "left").select("code", "name", "n_movies", "total_revenue", "avg_revenue")


def revenue_by_country_of(movies, production_countries):
    return _revenue_by_code_of(movies, production_countries, "iso_3166_1")


def revenue_by_spoken_language_of(movies, spoken_languages):
    return _revenue_by_code_of(movies, spoken_languages, "iso_639_1")


def revenue_by_country(spark, folder):
    """Per production country code: name, movies, total and mean revenue."""
    return revenue_by_country_of(*_tables(spark, folder, "movies", "production_countries"))


def revenue_by_spoken_language(spark, folder):
    """Per spoken language code: name, movies, total and mean revenue."""
    return revenue_by_spoken_language_of(*_tables(spark, folder, "movies", "spoken_languages"))


def budget_return_by_genre_of(movies, genres):
    m = movies.where((F.col("budget") > 0) & (F.col("revenue") > 0)).select("movie_id", "budget", "revenue")
    g = real_genres(genres).join(m, "movie_id")
    figures = g.groupBy("genre").agg(
        F.count(F.lit(1)).alias("n_movies"), F.sum(F.col("revenue") - F.col("budget")).alias("total_profit")
    )
    figures = _with_medians(figures, g, F.col("revenue") / F.col("budget"), "median_roi")
    return figures.select("genre", "n_movies", "median_roi", "total_profit")


def budget_return_by_genre(spark, folder):
    """Per genre: median revenue/budget and total profit of movies with both positive."""
    return budget_return_by_genre_of(*_tables(spark, folder, "movies", "genres"))


def yearly_genre_revenue_growth_of(movies, genres):
    m = movies.where(F.col("release_date").isNotNull()).select(
        "movie_id", F.year("release_date").alias("year"), "revenue"
    )
    per = real_genres(genres).join(m, "movie_id").groupBy("genre", "year").agg(
        F.count(F.lit(1)).alias("n_movies"),
        F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("total_revenue"),
    )
    prev = per.select("genre", (F.col("year") + 1).alias("year"), F.col("total_revenue").alias("prev_year_revenue"))
    out = per.join(prev, ["genre", "year"], "left")
    growth = F.when(
        F.col("prev_year_revenue").isNotNull() & (F.col("prev_year_revenue") != 0),
        (F.col("total_revenue") - F.col("prev_year_revenue")) / F.col("prev_year_revenue"),
    )
    return out.select("genre", "year", "n_movies", "total_revenue", "prev_year_revenue", growth.alias("growth"))


def yearly_genre_revenue_growth(spark, folder):
    """Per genre and year: total revenue and growth over the previous calendar year."""
    return yearly_genre_revenue_growth_of(*_tables(spark, folder, "movies", "genres"))


def top_companies_by_revenue_of(movies, production_companies, k: int = 10):
    pc = production_companies.where(F.col("id") != ID_SENTINEL).withColumnRenamed("id", "company_id")
    names = most_frequent(pc, ["company_id"], "name")
    per = (
        pc.select("company_id", "movie_id").distinct()
        .join(movies.select("movie_id", "revenue"), "movie_id", "left")
        .groupBy("company_id")
        .agg(F.count(F.lit(1)).alias("n_movies"), F.sum("revenue").alias("total_revenue"))
    )
    top = top_k(per, k, F.col("total_revenue").desc_nulls_last(), F.col("company_id"))
    return top.join(names, "company_id", "left").select(
        F.col("rank").cast("int"), "company_id", "name", "n_movies", "total_revenue"
    )


def top_companies_by_revenue(spark, folder, k: int = 10):
    """The k production companies with the highest total revenue of their movies."""
    return top_companies_by_revenue_of(*_tables(spark, folder, "movies", "production_companies"), k=k)


# -- ratings and ranks ---------------------------------------------------------------
def weighted_rating_top_movies_of(movies, k: int = 20, q: float = 0.9):
    rated = movies.where(F.col("vote_average").isNotNull() & F.col("vote_count").isNotNull())
    # Two scalars over all rated movies: the mean rating and the vote-count quantile.
    stats = rated.agg(
        F.avg("vote_average").alias("C"),
        F.expr(f"percentile_disc({float(q)}) WITHIN GROUP (ORDER BY vote_count)").alias("m"),
    ).first()
    if stats["m"] is None:
        return rated.select(
            F.lit(None).cast("int").alias("rank"), "movie_id", "title", "vote_count", "vote_average",
            F.lit(None).cast("double").alias("score"),
        ).where(F.lit(False))
    v, r = F.col("vote_count").cast("double"), F.col("vote_average").cast("double")
    m, c = F.lit(float(stats["m"])), F.lit(float(stats["C"]))
    score = F.when(v + m == 0, c).otherwise(v / (v + m) * r + m / (v + m) * c)
    scored = rated.where(F.col("vote_count") >= F.lit(int(stats["m"]))).withColumn("score", score)
    return top_k(scored, k, F.col("score").desc(), F.col("movie_id")).select(
        F.col("rank").cast("int"), "movie_id", "title", "vote_count", "vote_average", "score"
    )


def weighted_rating_top_movies(spark, folder, k: int = 20, q: float = 0.9):
    """Top k movies by vote-count-shrunk rating (scarce votes pulled to the mean)."""
    return weighted_rating_top_movies_of(*_tables(spark, folder, "movies"), k=k, q=q)


def popularity_rank_within_year_of(movies, k: int = 10):
    m = movies.where(F.col("release_date").isNotNull() & F.col("popularity").isNotNull()).withColumn(
        "year", F.year("release_date")
    )
    w = Window.partitionBy("year").orderBy(F.col("popularity").desc())
    return m.withColumn("rank", F.rank().over(w)).where(F.col("rank") <= k).select(
        "year", F.col("rank").cast("int"), "movie_id", "title", "popularity"
    )


def popularity_rank_within_year(spark, folder, k: int = 10):
    """Per release year, the movies ranked at most k by popularity (ties kept)."""
    return popularity_rank_within_year_of(*_tables(spark, folder, "movies"), k=k)


def runtime_histogram_of(movies, width: int = 10):
    m = movies.where(F.col("runtime").isNotNull() & (F.col("runtime") != 0))
    bucket = (F.floor(F.col("runtime") / F.lit(width)) * F.lit(width)).cast("int")
    return m.groupBy(bucket.alias("bucket_start")).agg(
        F.count(F.lit(1)).alias("n_movies"), F.avg("vote_average").alias("avg_vote_average")
    )


def runtime_histogram(spark, folder, width: int = 10):
    """Movies per runtime bucket of ``width`` minutes, with the mean rating."""
    return runtime_histogram_of(*_tables(spark, folder, "movies"), width=width)


# -- genres and keywords ---------------------------------------------------------------
def genre_pair_cooccurrence_of(genres):
    g = real_genres(genres)
    n_total = g.select("movie_id").distinct().count()
    per_genre = g.groupBy("genre").agg(F.count(F.lit(1)).alias("n"))
    a, b = g.alias("a"), g.alias("b")
    pairs = (
        a.join(b, (F.col("a.movie_id") == F.col("b.movie_id")) & (F.col("a.genre") < F.col("b.genre")))
        .groupBy(F.col("a.genre").alias("genre_a"), F.col("b.genre").alias("genre_b"))
        .agg(F.count(F.lit(1)).alias("n_movies"))
    )
    na = per_genre.select(F.col("genre").alias("genre_a"), F.col("n").alias("na"))
    nb = per_genre.select(F.col("genre").alias("genre_b"), F.col("n").alias("nb"))
    lift = F.col("n_movies") * F.lit(float(n_total)) / (F.col("na") * F.col("nb"))
    return pairs.join(na, "genre_a").join(nb, "genre_b").select(
        "genre_a", "genre_b", "n_movies", lift.cast("double").alias("lift")
    )


def genre_pair_cooccurrence(spark, folder):
    """Pairs of genres given to the same movies, with counts and lift over chance."""
    return genre_pair_cooccurrence_of(*_tables(spark, folder, "genres"))


def top_keywords_per_genre_of(genres, keywords, k: int = 5):
    kw = keywords.where(F.col("id") != ID_SENTINEL)
    names = most_frequent(kw.withColumnRenamed("id", "keyword_id"), ["keyword_id"], "name", "keyword")
    mk = kw.select("movie_id", F.col("id").alias("keyword_id")).distinct()
    counts = real_genres(genres).join(mk, "movie_id").groupBy("genre", "keyword_id").agg(
        F.count(F.lit(1)).alias("n_movies")
    )
    w = Window.partitionBy("genre").orderBy(F.col("n_movies").desc())
    top = counts.withColumn("rank", F.rank().over(w)).where(F.col("rank") <= k)
    return top.join(names, "keyword_id", "left").select(
        "genre", F.col("rank").cast("int"), "keyword_id", "keyword", "n_movies"
    )


def top_keywords_per_genre(spark, folder, k: int = 5):
    """Per genre, the keywords found in the most of its movies (ties kept)."""
    return top_keywords_per_genre_of(*_tables(spark, folder, "genres", "keywords"), k=k)


# -- credits ---------------------------------------------------------------------------
def credits_by_department(cast: DataFrame, crew: DataFrame) -> DataFrame:
    """Cast rows as department 'Acting' plus crew rows: (department, id, gender, movie_id)."""
    c = cast.select(F.lit("Acting").alias("department"), "id", "gender", "movie_id")
    k = crew.select("department", "id", "gender", "movie_id")
    return c.unionByName(k).where(F.col("id").isNotNull() & F.col("department").isNotNull())


def gender_share_by_department_of(cast, crew):
    rows = credits_by_department(cast, crew)
    people = rows.select("department", "id").distinct().groupBy("department").agg(
        F.count(F.lit(1)).alias("_dept_people")
    )
    per = rows.select("department", "gender", "id").distinct().groupBy("department", "gender").agg(
        F.count(F.lit(1)).alias("persons")
    )
    return per.join(people, "department").select(
        "department", "gender", "persons", (F.col("persons") / F.col("_dept_people")).alias("share")
    )


def gender_share_by_department(spark, folder):
    """Per department and gender value: distinct people and their share of the department."""
    return gender_share_by_department_of(*_tables(spark, folder, "cast", "crew"))


def most_prolific_people_by_department_of(cast, crew, k: int = 10):
    per = credits_by_department(cast, crew).select("department", "id", "movie_id").distinct().groupBy(
        "department", F.col("id").alias("person_id")
    ).agg(F.count(F.lit(1)).alias("n_movies"))
    w = Window.partitionBy("department").orderBy(F.col("n_movies").desc())
    return per.withColumn("rank", F.rank().over(w)).where(F.col("rank") <= k).select(
        "department", F.col("rank").cast("int"), "person_id", "n_movies"
    )


def most_prolific_people_by_department(spark, folder, k: int = 10):
    """Per department, the people credited on the most distinct movies (ties kept)."""
    return most_prolific_people_by_department_of(*_tables(spark, folder, "cast", "crew"), k=k)


def director_crew_overlap_of(crew, min_movies: int = 2, job: str = "Director"):
    directed = crew.where((F.col("job") == job) & F.col("id").isNotNull()).select(
        "movie_id", F.col("id").alias("director_id")
    ).distinct()
    counts = directed.groupBy("director_id").agg(F.count(F.lit(1)).alias("director_movies")).where(
        F.col("director_movies") >= min_movies
    )
    present = crew.where(F.col("id").isNotNull()).select("movie_id", F.col("id").alias("person_id")).distinct()
    pairs = (
        directed.join(counts, "director_id")
        .join(present, "movie_id")
        .where(F.col("person_id") != F.col("director_id"))
        .groupBy("director_id", "person_id")
        .agg(F.count(F.lit(1)).alias("shared_movies"), F.first("director_movies").alias("director_movies"))
    )
    return pairs.select(
        "director_id", "person_id", "shared_movies", "director_movies",
        (F.col("shared_movies") / F.col("director_movies")).alias("share"),
    )


def director_crew_overlap(spark, folder, min_movies: int = 2, job: str = "Director"):
    """Per director and crew collaborator: the share of the director's movies shared."""
    return director_crew_overlap_of(*_tables(spark, folder, "crew"), min_movies=min_movies, job=job)


def director_average_rating_of(crew, movies, min_movies: int = 3):
    directed = crew.where((F.col("job") == "Director") & F.col("id").isNotNull()).select(
        "movie_id", F.col("id").alias("director_id")
    ).distinct()
    m = movies.select("movie_id", "vote_count", "vote_average", "revenue")
    j = directed.join(m, "movie_id")
    both = F.col("vote_average").isNotNull() & F.col("vote_count").isNotNull()
    weighted_sum = F.sum(F.when(both, F.col("vote_average").cast("double") * F.col("vote_count")))
    weight = F.sum(F.when(both, F.col("vote_count")))
    per = j.groupBy("director_id").agg(
        F.count(F.lit(1)).alias("n_movies"),
        F.coalesce(F.sum("vote_count"), F.lit(0)).cast("bigint").alias("total_votes"),
        weighted_sum.alias("_ws"), weight.alias("_w"),
        F.sum("revenue").alias("total_revenue"),
    )
    return per.where(F.col("n_movies") >= min_movies).select(
        "director_id", "n_movies", "total_votes",
        F.when(F.col("_w") != 0, F.col("_ws") / F.col("_w")).alias("weighted_rating"),
        "total_revenue",
    )


def director_average_rating(spark, folder, min_movies: int = 3):
    """Per director with enough movies: vote-weighted mean rating and total revenue."""
    return director_average_rating_of(*_tables(spark, folder, "crew", "movies"), min_movies=min_movies)


def top_grossing_by_actor_of(movies, cast, name: str = DEFAULT_ACTOR, k: int = 1):
    acted = cast.where(name_matches("name", name)).select("movie_id").distinct()
    cands = movies.where(F.col("revenue").isNotNull()).join(acted, "movie_id", "left_semi")
    return top_k(cands, k, F.col("revenue").desc(), F.col("movie_id")).select("movie_id", "title", "revenue")


def top_grossing_by_actor(spark, folder, name: str = DEFAULT_ACTOR, k: int = 1):
    """The k highest-grossing movies with a cast credit for the named actor."""
    return top_grossing_by_actor_of(*_tables(spark, folder, "movies", "cast"), name=name, k=k)


def crew_career_of(crew, movies, name: str = DEFAULT_CREW_MEMBER):
    rows = crew.where(name_matches("name", name)).select("id", "name", "movie_id", "credit_id", "department", "job")
    out = rows.join(movies.select("movie_id", "title", "release_date"), "movie_id", "left")
    return out.select("id", "name", "movie_id", "credit_id", "title", "release_date", "department", "job").orderBy(
        F.col("release_date").asc_nulls_last(), F.col("movie_id").asc_nulls_last(), F.col("job").asc_nulls_last()
    )


def crew_career(spark, folder, name: str = DEFAULT_CREW_MEMBER):
    """Movies and crew roles of a named crew member, by release date."""
    return crew_career_of(*_tables(spark, folder, "crew", "movies"), name=name)


def find_crew_by_first_name_of(crew, movies, first: str = DEFAULT_FIRST_NAME):
    """Crew members with a name that is ``first`` or starts with it and a space.

    Each distinct name is normalized once.  A person found by one spelling comes with all
    their names, jobs and movies.  A blank ``first`` finds nobody.
    """
    from reelflow.functions.text import normalize_name

    wanted = normalize_name(first) or ""
    rows = crew.where(F.col("id").isNotNull()).select("id", "name", "job", "movie_id")
    key = F.col("_key")
    matches = (key == wanted) | key.startswith(wanted + " ") if wanted else F.lit(False)
    spelled = rows.select("name").distinct().withColumn("_key", name_key("name")).where(matches)
    people = rows.join(spelled, "name", "left_semi").select("id").distinct()
    credits = rows.join(people, "id", "left_semi").join(movies.select("movie_id", "release_date"), "movie_id", "left")
    return credits.groupBy(F.col("id").alias("person_id")).agg(
        F.sort_array(F.collect_set("name")).alias("names"),
        F.sort_array(F.collect_set("job")).alias("jobs"),
        F.countDistinct("movie_id").alias("n_movies"),
        F.min("release_date").alias("first_release"),
        F.max("release_date").alias("last_release"),
    )


def find_crew_by_first_name(spark, folder, first: str = DEFAULT_FIRST_NAME):
    """Crew members found by first name, with the jobs, movies and years that tell them apart."""
    return find_crew_by_first_name_of(*_tables(spark, folder, "crew", "movies"), first=first)


def person_filmography_of(cast, crew, movies, person_id: int = DEFAULT_PERSON):
    c = cast.where(F.col("id") == person_id).select(
        "movie_id", "credit_id", F.lit("cast").alias("role_kind"), F.col("character").alias("role"),
        F.lit("Acting").alias("department"),
    )
    k = crew.where(F.col("id") == person_id).select(
        "movie_id", "credit_id", F.lit("crew").alias("role_kind"), F.col("job").alias("role"), "department"
    )
    m = movies.select("movie_id", "title", "release_date", "revenue")
    return c.unionByName(k).join(m, "movie_id", "left").select(
        "movie_id", "credit_id", "role_kind", "role", "department", "title", "release_date", "revenue"
    ).distinct()


def person_filmography(spark, folder, person_id: int = DEFAULT_PERSON):
    """Every movie a person worked on, in cast or crew, with role and movie facts."""
    return person_filmography_of(*_tables(spark, folder, "cast", "crew", "movies"), person_id=person_id)


def person_credits(cast: DataFrame, crew: DataFrame) -> DataFrame:
    """(person_id, name, movie_id, kind) of every cast and crew row with a person id."""
    c = cast.select(F.col("id").alias("person_id"), "name", "movie_id", F.lit("cast").alias("kind"))
    k = crew.select(F.col("id").alias("person_id"), "name", "movie_id", F.lit("crew").alias("kind"))
    return c.unionByName(k).where(F.col("person_id").isNotNull())


def career_span_by_person_of(cast, crew, movies):
    credits = written(person_credits(cast, crew), "person-credits")
    names = most_frequent(credits, ["person_id"], "name")
    pm = credits.select("person_id", "movie_id", "kind").distinct()
    counts = pm.groupBy("person_id").agg(
        F.countDistinct("movie_id").alias("n_movies"),
        F.count_if(F.col("kind") == "cast").alias("n_cast_movies"),
        F.count_if(F.col("kind") == "crew").alias("n_crew_movies"),
    )
    years = (
        pm.select("person_id", "movie_id").distinct()
        .join(movies.where(F.col("release_date").isNotNull()).select("movie_id", F.year("release_date").alias("y")), "movie_id")
        .groupBy("person_id").agg(F.min("y").alias("first_year"), F.max("y").alias("last_year"))
    )
    out = counts.join(names, "person_id", "left").join(years, "person_id", "left")
    return out.select(
        "person_id", "name", "n_movies", "n_cast_movies", "n_crew_movies", "first_year", "last_year",
        (F.col("last_year") - F.col("first_year")).alias("span_years"),
    )


def career_span_by_person(spark, folder):
    """Per person: movies in cast and crew and the first and last release year."""
    return career_span_by_person_of(*_tables(spark, folder, "cast", "crew", "movies"))


def credit_size_by_genre_of(genres, cast, crew):
    cs = cast.where(F.col("id").isNotNull()).groupBy("movie_id").agg(F.count(F.lit(1)).alias("cast_size"))
    ks = crew.where(F.col("id").isNotNull()).groupBy("movie_id").agg(F.count(F.lit(1)).alias("crew_size"))
    g = real_genres(genres).join(cs, "movie_id", "left").join(ks, "movie_id", "left").fillna(0, ["cast_size", "crew_size"])
    return g.groupBy("genre").agg(
        F.count(F.lit(1)).alias("n_movies"),
        F.avg("cast_size").alias("avg_cast_size"),
        F.avg("crew_size").alias("avg_crew_size"),
        F.max("crew_size").cast("bigint").alias("max_crew_size"),
    )


def credit_size_by_genre(spark, folder):
    """Per genre: mean cast and crew sizes and the largest crew of its movies."""
    return credit_size_by_genre_of(*_tables(spark, folder, "genres", "cast", "crew"))


def costar_pairs_of(cast, min_shared: int = 3):
    pm = cast.where(F.col("id").isNotNull()).select("movie_id", F.col("id").alias("p")).distinct()
    a, b = pm.alias("a"), pm.alias("b")
    pairs = a.join(b, (F.col("a.movie_id") == F.col("b.movie_id")) & (F.col("a.p") < F.col("b.p")))
    return (
        pairs.groupBy(F.col("a.p").alias("person_a"), F.col("b.p").alias("person_b"))
        .agg(F.count(F.lit(1)).alias("shared_movies"))
        .where(F.col("shared_movies") >= min_shared)
    )


def costar_pairs(spark, folder, min_shared: int = 3):
    """Pairs of actors who shared the cast of at least ``min_shared`` movies."""
    return costar_pairs_of(*_tables(spark, folder, "cast"), min_shared=min_shared)
