"""Models over the catalogue, built with Spark MLlib pipelines.

Features come from built-in column expressions; fitting and scoring run distributed in
MLlib.  Held-out sets are chosen by a rule on the movie id, never by position, so a
result does not depend on how the data is split into partitions.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import LDA, KMeans
from pyspark.ml.feature import (
    CountVectorizer,
    HashingTF,
    IDF,
    RegexTokenizer,
    StandardScaler,
    StopWordsRemover,
    VectorAssembler,
)
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelflow.plans.analytics import _tables, real_genres
from reelflow.specs import ID_SENTINEL


def genre_indicators(genres: DataFrame) -> tuple[DataFrame, list[str]]:
    """One 0/1 column per genre, keyed by movie_id; the catalogue's genres are a fixed list."""
    g = real_genres(genres)
    names = [r[0] for r in g.groupBy("genre").count().orderBy(F.desc("count"), "genre").collect()]
    cols = [f"g_{i}" for i in range(len(names))]
    wide = g.groupBy("movie_id").agg(
        *[F.max(F.when(F.col("genre") == n, 1.0).otherwise(0.0)).alias(c) for n, c in zip(names, cols)]
    ) if names else g.select("movie_id").distinct()
    return wide, cols


def movie_features(movies: DataFrame, genres: DataFrame) -> tuple[DataFrame, list[str]]:
    """Numeric features per movie (log budget, runtime, popularity, ratings, votes,
    release year and month, genre indicators), nulls as 0 with a 'known' flag."""
    wide, gcols = genre_indicators(genres)
    m = movies.join(wide, "movie_id", "left")
    base = {
        "log_budget": F.log1p(F.greatest(F.coalesce("budget", F.lit(0.0)), F.lit(0.0))),
        "budget_known": (F.coalesce("budget", F.lit(0.0)) > 0).cast("double"),
        "runtime_f": F.coalesce(F.col("runtime").cast("double"), F.lit(0.0)),
        "popularity_f": F.log1p(F.greatest(F.coalesce(F.col("popularity").cast("double"), F.lit(0.0)), F.lit(0.0))),
        "vote_average_f": F.coalesce(F.col("vote_average").cast("double"), F.lit(0.0)),
        "log_votes": F.log1p(F.greatest(F.coalesce(F.col("vote_count").cast("double"), F.lit(0.0)), F.lit(0.0))),
        "year_f": F.coalesce(F.year("release_date").cast("double"), F.lit(0.0)),
        "month_f": F.coalesce(F.month("release_date").cast("double"), F.lit(0.0)),
    }
    out = m.select("*", *[e.alias(n) for n, e in base.items()]).fillna(0.0, gcols)
    return out, list(base) + gcols


def predict_revenue_of(movies: DataFrame, genres: DataFrame) -> DataFrame:
    """A random forest on ln(1 + revenue); held-out movies have ids divisible by 5.

    A forest of shallow-ish trees averages out the noise of small training sets better
    than boosting, which overfit them in our trials.

    Labelled movies have revenue > 0.  The model never sees held-out labels.  Returns
    ``(movie_id, predicted_revenue)`` for the held-out labelled movies.
    """
    feats, cols = movie_features(movies, genres)
    labelled = feats.where(F.col("revenue") > 0).withColumn("label", F.log1p("revenue"))
    held_out = F.col("movie_id").try_cast("long") % 5 == 0
    train = labelled.where(~F.coalesce(held_out, F.lit(False)))
    test = labelled.where(F.coalesce(held_out, F.lit(False)))
    if train.isEmpty():
        return movies.sparkSession.createDataFrame([], "movie_id string, predicted_revenue double")
    model = Pipeline(stages=[
        VectorAssembler(inputCols=cols, outputCol="features"),
        RandomForestRegressor(featuresCol="features", labelCol="label", numTrees=100, maxDepth=6, seed=7),
    ]).fit(train)
    pred = model.transform(test)
    return pred.select("movie_id", F.greatest(F.expm1("prediction"), F.lit(0.0)).alias("predicted_revenue"))


def predict_revenue(spark, folder):
    """Predicted revenue of held-out movies from their other attributes and genres."""
    return predict_revenue_of(*_tables(spark, folder, "movies", "genres"))


def movie_kmeans_clusters_of(movies: DataFrame, genres: DataFrame, k: int = 8, seed: int = 7) -> DataFrame:
    """K-means over standardized budget, revenue, runtime, popularity, ratings and genres.

    Returns ``(movie_id, cluster, distance)`` with the distance to the cluster centre in
    standardized units.
    """
    feats, cols = movie_features(movies, genres)
    feats = feats.withColumn("log_revenue", F.log1p(F.greatest(F.coalesce("revenue", F.lit(0.0)), F.lit(0.0))))
    cols = cols + ["log_revenue"]
    if feats.isEmpty():
        return movies.sparkSession.createDataFrame([], "movie_id string, cluster int, distance double")
    model = Pipeline(stages=[
        VectorAssembler(inputCols=cols, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        KMeans(featuresCol="features", predictionCol="cluster", k=k, seed=seed),
    ]).fit(feats)
    out = model.transform(feats)
    centres = model.stages[-1].clusterCenters()
    spark = movies.sparkSession
    c = spark.createDataFrame([(i, [float(x) for x in v]) for i, v in enumerate(centres)], "cluster int, centre array<double>")
    arr = vector_to_array("features")
    dist = F.sqrt(F.aggregate(F.zip_with(arr, F.col("centre"), lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda s, x: s + x))
    return out.join(F.broadcast(c), "cluster").select("movie_id", F.col("cluster").cast("int"), dist.alias("distance"))


def movie_kmeans_clusters(spark, folder, k: int = 8):
    """Cluster movies into k groups by money, runtime, popularity, ratings and genres."""
    return movie_kmeans_clusters_of(*_tables(spark, folder, "movies", "genres"), k=k)


def classify_genres_of(movies: DataFrame, genres: DataFrame, threshold: float = 0.35) -> DataFrame:
    """One-vs-rest logistic regressions from overview and tagline TF-IDF to genres.

    Movies whose id is divisible by 5 are held out: they are not trained on and get
    predictions, alongside their true genres, for evaluation.  Without genres there are
    no rows.  Returns ``(movie_id,
    genre, probability, predicted, actual)`` for every held-out movie and genre.
    """
    g = real_genres(genres)
    names = [r[0] for r in g.groupBy("genre").count().orderBy(F.desc("count"), "genre").collect()]
    if not names:
        return movies.sparkSession.createDataFrame([], "movie_id string, genre string, probability double, predicted boolean, actual boolean")
    text = F.concat_ws(" ", F.coalesce("overview", F.lit("")), F.coalesce("tagline", F.lit("")))
    docs = movies.select("movie_id", text.alias("text"))
    featurize = Pipeline(stages=[
        RegexTokenizer(inputCol="text", outputCol="tokens", pattern=r"[^\p{L}\p{N}]+", toLowercase=True),
        StopWordsRemover(inputCol="tokens", outputCol="words"),
        HashingTF(inputCol="words", outputCol="tf", numFeatures=1 << 16),
        IDF(inputCol="tf", outputCol="features"),
    ])
    held_out = F.coalesce(F.col("movie_id").try_cast("long") % 5 == 0, F.lit(False))
    fmodel = featurize.fit(docs.where(~held_out))
    feats = fmodel.transform(docs).select("movie_id", "features", held_out.alias("held_out")).checkpoint()  # every genre reads it
    labels = g.where(F.col("genre").isin(names)).select("movie_id", "genre", F.lit(1.0).alias("y"))
    results = []
    for name in names:
        data = feats.join(labels.where(F.col("genre") == name).select("movie_id", "y"), "movie_id", "left").fillna(0.0, ["y"])
        lr = LogisticRegression(featuresCol="features", labelCol="y", maxIter=50, regParam=0.01)
        model = lr.fit(data.where(~F.col("held_out")))
        scored = model.transform(data.where(F.col("held_out")))
        p = vector_to_array("probability")[1]
        results.append(scored.select(
            "movie_id", F.lit(name).alias("genre"), p.alias("probability"),
            (p >= threshold).alias("predicted"), (F.col("y") == 1.0).alias("actual"),
        ))
    out = results[0]
    for r in results[1:]:
        out = out.unionByName(r)
    return out


def classify_genres_from_overview(spark, folder):
    """Genre probabilities for held-out movies from their overview and tagline."""
    return classify_genres_of(*_tables(spark, folder, "movies", "genres"))


def keyword_topics_of(keywords: DataFrame, k: int = 8, seed: int = 7) -> DataFrame:
    """LDA topics over movies' keyword sets; each movie's topic mixture.

    Returns ``(movie_id, topic, weight)`` for every movie with keywords and topic, and
    the topics' top keywords can be read from the fitted model.
    """
    kw = keywords.where((F.col("id") != ID_SENTINEL) & F.col("name").isNotNull())
    docs = kw.groupBy("movie_id").agg(F.collect_list(F.col("id").cast("string")).alias("terms"))
    n_keywords = kw.select("id").distinct().count()
    if not n_keywords:
        return keywords.sparkSession.createDataFrame([], "movie_id string, topic int, weight double")
    model = Pipeline(stages=[
        CountVectorizer(inputCol="terms", outputCol="features", vocabSize=n_keywords),
        LDA(k=k, maxIter=30, seed=seed, featuresCol="features", topicDistributionCol="mixture"),
    ]).fit(docs)
    mix = model.transform(docs).select("movie_id", F.posexplode(vector_to_array("mixture")).alias("topic", "weight"))
    return mix.select("movie_id", F.col("topic").cast("int"), "weight")


def keyword_topics(spark, folder, k: int = 8):
    """Latent topics of movie keywords and each movie's topic mixture."""
    return keyword_topics_of(*_tables(spark, folder, "keywords"), k=k)


