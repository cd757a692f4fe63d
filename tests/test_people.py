"""Person ids that may stand for one person, against a count over all pairs."""

from itertools import combinations

from pyspark.sql import functions as F

from reelflow.functions.text import normalize_name
from reelflow.plans.people import merge_candidates, person_merge_candidates
from reelflow.plans.tables import build_table
from reelflow.sources.feeds import credit_feed, read_parquet_table

CREDITS = "movie_id string, id int, name string"


def all_pairs(credits, k):
    names, movies, crews = {}, {}, {}
    for movie, person, name in credits:
        if person is not None:
            names.setdefault(person, set()).add(normalize_name(name) or None)
            if movie is not None:
                movies.setdefault(person, set()).add(movie)
                crews.setdefault(movie, set()).add(person)
    circle = {person: set().union(*(crews[m] for m in movies.get(person, ()))) for person in names}
    pairs = {}
    for a, b in combinations(sorted(names), 2):
        shared = (circle[a] & circle[b]) - {a, b}
        if (names[a] & names[b]) - {None} and len(shared) >= k:
            pairs[a, b] = len(shared)
    return pairs


def found(df):
    rows = df.collect()
    pairs = {(r.person_a, r.person_b): r.shared_collaborators for r in rows}
    assert len(pairs) == len(rows)
    return pairs


def test_namesakes_with_common_collaborators(spark):
    # People made up for the test: 1, 2 and 3 share a name in several spellings, 3 works with others.
    cast = [("m1", 1, "José  Roe"), ("m1", 1, "J. Roe"), ("m1", 8, "A"), ("m1", 9, "B"), ("m2", 2, " josé ROE"), ("m2", 2, "j. roe"), ("m2", 9, "B"),
            ("m3", 3, "José Roe"), ("m3", 7, "C"), ("m4", 5, " "), ("m4", 9, None), ("m1", 6, ""), (None, 3, "José Roe"), (None, 9, "B"), ("m2", None, "José Roe")]
    crew = [("m2", 8, "A"), ("m2", 8, "A"), ("m3", 9, "B"), ("m1", 2, "José Roe")]
    tables = [spark.createDataFrame(rows, CREDITS) for rows in (cast, crew)]
    for k in (1, 2, 3):
        assert found(merge_candidates(*tables, k)) == all_pairs(cast + crew, k)
    assert found(merge_candidates(*tables, 2)) == {(1, 2): 3}
    assert found(merge_candidates(*(table.limit(0) for table in tables))) == {}


def test_candidates_over_both_credit_feeds(spark, odd_dir):
    feed = credit_feed(spark, odd_dir)
    feed = feed.unionByName(read_parquet_table(spark, odd_dir, "archive_credit_feed"))
    credits = [tuple(row) for table in ("cast", "crew") for row in build_table(table, None, feed).select("movie_id", F.col("id"), "name").collect()]
    expected = all_pairs(credits, 2)
    assert expected and found(person_merge_candidates(spark, odd_dir)) == expected
