"""The models over catalogues that have nothing to learn from, and topics that keywords tell apart."""

import pytest

from reelflow.plans.models import classify_genres_of, keyword_topics_of, movie_kmeans_clusters_of, predict_revenue_of
from reelflow.plans.tables import empty_like


@pytest.mark.parametrize("model", [classify_genres_of, movie_kmeans_clusters_of, predict_revenue_of])
def test_empty_catalogue_gives_no_rows(spark, model):
    assert model(empty_like(spark, "movies"), empty_like(spark, "genres")).count() == 0


def test_topics_follow_keywords(spark):
    """Keywords made up for the test: two groups of movies that share none."""
    assert keyword_topics_of(empty_like(spark, "keywords")).count() == 0
    rows = [(str(movie), 10 * (movie % 2) + n, f"k{n}") for movie in range(60) for n in range(6)]
    found = keyword_topics_of(spark.createDataFrame(rows, "movie_id string, id int, name string"), k=2).collect()
    main = {movie: max((r.weight, r.topic) for r in found if r.movie_id == movie)[1] for movie in {r.movie_id for r in found}}
    assert len(main) == 60 and len({(int(movie) % 2, topic) for movie, topic in main.items()}) == 2
