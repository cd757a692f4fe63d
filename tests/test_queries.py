"""Queries without reference SQL, checked against brute force or their accuracy bars."""

import math
import os
from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest
from reelflow.plans import analytics, models
from reelflow.plans.silver import built_tables


@pytest.fixture(scope="module")
def tables(spark, data_dir):
    return built_tables(spark, os.path.join(data_dir, "sf0.001"))


@pytest.fixture(scope="module")
def person_movie(tables):
    from pyspark.sql import functions as F

    parts = [t.where(F.col("id").isNotNull()).select(F.col("id").alias("person_id"), "movie_id") for t in (tables["cast"], tables["crew"])]
    return parts[0].unionByName(parts[1]).distinct()


def _graph(pm_rows):
    by_movie = defaultdict(set)
    for p, m in pm_rows:
        by_movie[m].add(p)
    adj = defaultdict(set)
    for people in by_movie.values():
        for a, b in combinations(sorted(people), 2):
            adj[a].add(b)
            adj[b].add(a)
    return by_movie, adj


def test_revenue_by_genre_against_pandas(tables):
    movies = tables["movies"].toPandas()
    genres = tables["genres"].toPandas()
    g = genres[genres.id != -9999][["movie_id", "name"]].drop_duplicates().merge(movies[["movie_id", "revenue"]], on="movie_id")
    exp = {}
    for name, grp in g.groupby("name"):
        rev = grp.revenue.dropna()
        exp[name] = (len(grp), rev.sum() if len(rev) else None, rev.median() if len(rev) else None)
    got = {r.genre: (r.n_movies, r.total_revenue, r.median_revenue) for r in analytics.revenue_by_genre_of(tables["movies"], tables["genres"]).collect()}
    assert got.keys() == exp.keys()
    for k in exp:
        assert got[k][0] == exp[k][0]
        assert got[k][1] == pytest.approx(exp[k][1]) and got[k][2] == pytest.approx(exp[k][2])


def test_predict_revenue_beats_mean_baseline(spark, data_dir):
    tables = built_tables(spark, os.path.join(data_dir, "sf0.01"), ["movies", "genres"])
    pred = models.predict_revenue_of(tables["movies"], tables["genres"]).toPandas()
    movies = tables["movies"].toPandas()
    lab = movies[movies.revenue > 0].copy()
    ids = lab.movie_id.astype(str)
    numeric = ids.str.fullmatch(r"[0-9]+")
    test_mask = numeric & (ids.where(numeric, "1").astype("int64") % 5 == 0)
    test, train = lab[test_mask], lab[~test_mask]
    assert len(test) >= 30
    merged = test.merge(pred, on="movie_id")
    assert len(merged) == len(test) and (merged.predicted_revenue >= 0).all()
    y = np.log1p(merged.revenue)
    rmse = np.sqrt(np.mean((np.log1p(merged.predicted_revenue) - y) ** 2))
    base = np.sqrt(np.mean((np.log1p(train.revenue).mean() - y) ** 2))
    assert rmse <= 0.85 * base
