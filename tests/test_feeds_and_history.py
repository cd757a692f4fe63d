"""Feed reports, change history and queries across the feeds, on records made up for the test."""

import datetime as dt

import pytest

from reelflow.plans import history, linking, quality
from reelflow.plans.analytics import person_filmography_of
from reelflow.sources import feeds
from reelflow.specs import SCHEMAS

GOOD = {
    "budget": "1e6", "revenue": "5", "popularity": " 1.5 ", "vote_average": "7", "runtime": "90.0", "vote_count": "3", "release_date": "2020-02-29",
    "genres": "[{'id': 1, 'name': 'a'}]", "keywords": "[]", "production_companies": "[]", "production_countries": "[]", "spoken_languages": "[]",
}


def records(schema, rows, usual=()):
    """Rows of a feed from the cells that matter; each is a line of its own, later lines land later."""
    def filled(n, row):
        cells = dict.fromkeys(schema.names) | dict(usual) | {"source_file": f"f{n}", "line_no": n, "landed_at": dt.datetime(2026, 1, 1, 0, n)} | row
        return tuple(cells[name] for name in schema.names)

    return [filled(n, row) for n, row in enumerate(rows)]


@pytest.fixture(scope="module")
def schemas(spark, small_dir):
    return {"movies": feeds.movie_feed(spark, small_dir).schema, "credits": feeds.credit_feed(spark, small_dir).schema}


def table(spark, name, rows):
    names = SCHEMAS[name].names
    return spark.createDataFrame([tuple(row.get(c) for c in names) for row in rows], SCHEMAS[name])


def rows_of(df):
    rows = [tuple(row) for row in df.collect()]
    assert len(set(rows)) == len(rows)
    return set(rows)


def test_movie_cells_that_cannot_be_read(spark, schemas):
    rows = [
        {"id": "1", "batch_id": 1},
        {"id": " ", "batch_id": 1, "budget": "n/a", "release_date": "2019-02-30", "genres": '[{"id": 1'},
        {"id": "x2", "batch_id": 1, "runtime": "3000000000", "keywords": None, "release_date": "2019"},
        {"id": "2", "batch_id": 2, "vote_count": "", "genres": '[{"id":1}]} junk', "release_date": "15/01/2021"},
    ]
    found = quality.validate_movie_feed_of(spark.createDataFrame(records(schemas["movies"], rows, GOOD), schemas["movies"]))
    assert rows_of(found) == {
        (1, "*", "rows", 3), (1, "id", "missing", 1), (1, "id", "unreadable", 1), (1, "budget", "unreadable", 1), (1, "release_date", "unreadable", 1),
        (1, "genres", "unreadable", 1), (1, "runtime", "unreadable", 1), (1, "keywords", "missing", 1),
        (2, "*", "rows", 1), (2, "vote_count", "missing", 1), (2, "genres", "unreadable", 1), (2, "release_date", "unreadable", 1),
    }


def test_credit_cells_and_elements_without_ids(spark, schemas):
    rows = [
        {"movie_id": "", "batch_id": 1, "cast": '[{"id": 1, "credit_id": "c"}, {"id": "2", "credit_id": null}, {"credit_id": "d"}]', "crew": "[]"},
        {"movie_id": "7", "batch_id": 1, "cast": None, "crew": "[{'id': 5"},
    ]
    found = quality.validate_credit_feed_of(spark.createDataFrame(records(schemas["credits"], rows), schemas["credits"]))
    assert rows_of(found) == {
        (1, "*", "rows", 2), (1, "movie_id", "missing", 1), (1, "cast", "no_credit_id", 1), (1, "cast", "no_person_id", 2),
        (1, "crew", "empty", 1), (1, "cast", "missing", 1), (1, "crew", "unreadable", 1),
    }


def test_malformed_cells_are_listed_once(spark, schemas):
    rows = records(schemas["movies"], [{"id": "1", "batch_id": 4, "genres": "{}", "keywords": "[1"}, {"id": "2", "batch_id": 4}], GOOD)
    found = quality.malformed_json_cells(spark.createDataFrame([*rows, rows[0]], schemas["movies"]))
    assert rows_of(found) == {("f0", 0, "genres", 4, "1", "{}"), ("f0", 0, "keywords", 4, "1", "[1")}


def test_history_has_a_version_for_every_change(spark, schemas):
    rows = [
        {"id": "1", "batch_id": 1, "title": "old"}, {"id": "1", "batch_id": 1, "title": "a"}, {"id": "1", "batch_id": 3, "title": "a", "budget": "1000000"},
        {"id": "1", "batch_id": 5, "title": None}, {"id": "1", "batch_id": 6, "title": None}, {"id": "1", "batch_id": 9, "title": "a"},
        {"id": "2", "batch_id": 3, "title": "b"}, {"id": None, "batch_id": 3, "title": "c"},
    ]
    feed = spark.createDataFrame(records(schemas["movies"], rows, GOOD), schemas["movies"])
    versions = history.change_history(feed).select("movie_id", "version", "valid_from_batch", "valid_to_batch", "is_current", "title")
    assert rows_of(versions) == {("1", 1, 1, 4, False, "a"), ("1", 2, 5, 8, False, None), ("1", 3, 9, None, True, "a"), ("2", 1, 3, None, True, "b")}
    assert rows_of(history.batch_changes(feed)) == {(1, "new", 1), (3, "unchanged", 1), (3, "new", 1), (5, "changed", 1), (6, "unchanged", 1), (9, "changed", 1)}


def test_titles_across_feeds_and_within_one(spark, schemas):
    day = dt.date(2020, 1, 1)
    movies = [{"movie_id": str(n), "title": title, "release_date": date} for n, (title, date) in enumerate([("The  Film", day), ("the film ", day), ("The Film", dt.date(2021, 1, 1)), ("Other", None), (None, day)])]
    movies = table(spark, "movies", movies)
    assert rows_of(linking.duplicate_titles_of(movies).selectExpr("norm_title", "year", "n_movies", "concat_ws(',', movie_ids)")) == {("the film", 2020, 2, "0,1")}
    credits = [{"movie_id": "0", "batch_id": 1, "title": "Wrong"}, {"movie_id": "0", "batch_id": 2, "title": "the film"}, {"movie_id": "1", "batch_id": 1, "title": "Else"}, {"movie_id": "2", "batch_id": 1, "title": "The Film"}]
    credits = spark.createDataFrame(records(schemas["credits"], credits), schemas["credits"])
    assert rows_of(linking.title_mismatch_of(movies, credits)) == {("0", "The  Film", "the film", "cosmetic"), ("1", "the film ", "Else", "different")}


def test_spellings_of_a_person_count_every_delivery(spark, schemas):
    rows = [{"movie_id": "1", "batch_id": 1, "cast": '[{"id": 1, "name": "A Roe"}, {"id": 2, "name": "B"}]'}, {"movie_id": "1", "batch_id": 2, "crew": '[{"id": 1, "name": "a  roe"}, {"id": 1, "name": "A. Roe"}, {"id": 2, "name": null}]'}]
    found = linking.person_name_variants_of(spark.createDataFrame(records(schemas["credits"], rows), schemas["credits"]))
    assert [(r.person_id, r.spellings, r.n_spellings, r.n_normalized) for r in found.collect()] == [(1, ["A Roe", "A. Roe", "a  roe"], 3, 2)]


def test_views_of_movies_and_people(spark):
    movies = table(spark, "movies", [{"movie_id": "1", "title": "A", "revenue": 5.0}, {"movie_id": "2", "title": "B"}])
    genres = table(spark, "genres", [{"movie_id": "1", "id": 2, "name": "y"}, {"movie_id": "1", "id": 1, "name": "x"}, {"movie_id": "2", "id": -9999}])
    cast = table(spark, "cast", [{"movie_id": "1", "id": 7, "name": "P", "credit_id": "c1", "character": "Hero", "gender": 1}, {"movie_id": "2", "credit_id": "0000000000"}])
    crew = table(spark, "crew", [{"movie_id": m, "id": 7, "name": "P", "credit_id": c, "job": "Director", "department": "Directing", "gender": 1} for m, c in (("1", "c2"), ("3", "c3"))])
    detail = linking.movie_detail_of(movies, genres, cast, crew).drop("release_date")
    assert sorted(tuple(r) for r in detail.collect()) == [("1", "A", 5.0, ["x", "y"], ["P"], 1, 1), ("2", "B", None, [], [], 0, 0)]
    assert rows_of(linking.person_directory_of(cast, crew)) == {(7, "P", 1, 1, 2, 2)}
    roles = person_filmography_of(cast, crew, movies, 7).select("movie_id", "credit_id", "role_kind", "role", "department", "title")
    assert rows_of(roles) == {("1", "c1", "cast", "Hero", "Acting", "A"), ("1", "c2", "crew", "Director", "Directing", "A"), ("3", "c3", "crew", "Director", "Directing", None)}
