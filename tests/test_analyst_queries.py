"""Analyst queries on a small catalogue made up for the test, with ties, nulls, placeholders and double roles."""

import datetime as dt

import pytest

from reelflow.plans import analytics as a
from reelflow.plans import quality


@pytest.fixture(scope="module")
def t(spark):
    day = dt.date
    tables = {
        "movies": ("movie_id string, title string, budget double, revenue double, vote_average double, vote_count int, release_date date", [
            ("1", "A", 10.0, 100.0, 8.0, 10, day(2000, 1, 1)), ("2", "B", 10.0, 300.0, 6.0, 30, day(2001, 5, 5)),
            ("3", "C", 0.0, 300.0, None, None, day(2001, 6, 6)), ("4", "D", None, None, 5.0, None, None)]),
        "genres": ("movie_id string, id int, name string", [
            ("1", 7, "Drama"), ("1", 7, "Drama"), ("2", 7, "Drama"), ("2", 8, "Comedy"), ("3", 8, "Comedy"), ("3", 7, "Drama"), ("4", -9999, None)]),
        "keywords": ("movie_id string, id int, name string", [("1", 9, "sea"), ("2", 9, "sea"), ("3", 10, "moon"), ("4", -9999, None)]),
        "companies": ("movie_id string, id int, name string", [
            ("1", 5, "P"), ("2", 5, "P"), ("3", 6, "Q"), ("4", 6, "Q"), ("4", -9999, None), ("1", 7, "R")]),
        "countries": ("movie_id string, iso_3166_1 string, name string", [
            ("1", "US", "United States"), ("2", "US", "USA"), ("3", "US", "United States"), ("2", "FR", "France"), ("3", "XX", None)]),
        "cast": ("movie_id string, id int, name string, gender int", [
            ("1", 50, "Ann Li", 1), ("2", 50, " ann  LI", 1), ("3", 50, "Ann Li", 1), ("1", 51, "Bo", 2), ("2", 51, "Bo", 2), ("3", 51, "Bo", 0), ("3", None, "Cy", None)]),
        "crew": ("movie_id string, id int, name string, gender int, department string, job string, credit_id string", [
            *[(m, 60, "Di Rex", 1, "Directing", "Director", f"d{m}") for m in "123"], ("4", 62, "Solo", 0, "Directing", "Director", "s"),
            ("1", 61, "Ed", 2, "Editing", "Editor", "e1"), ("2", 61, "Ed", 2, "Editing", "Editor", "e2"), ("2", 61, "Ed", 2, "Editing", "Colorist", "e3")]),
    }
    return {name: spark.createDataFrame(rows, schema) for name, (schema, rows) in tables.items()}


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_money(t):
    assert rows(a.revenue_by_genre_of(t["movies"], t["genres"])) == [("Comedy", 2, 600.0, 300.0, 300.0), ("Drama", 3, 700.0, 700 / 3, 300.0)]
    assert rows(a.budget_return_by_genre_of(t["movies"], t["genres"])) == [("Comedy", 1, 30.0, 290.0), ("Drama", 2, 20.0, 380.0)]
    assert rows(a.yearly_genre_revenue_growth_of(t["movies"], t["genres"])) == [
        ("Comedy", 2001, 2, 600.0, None, None), ("Drama", 2000, 1, 100.0, None, None), ("Drama", 2001, 2, 600.0, 100.0, 5.0)]
    assert rows(a.revenue_by_country_of(t["movies"], t["countries"])) == [("FR", "France", 1, 300.0, 300.0), ("US", "United States", 3, 700.0, 700 / 3)]
    assert rows(a.top_companies_by_revenue_of(t["movies"], t["companies"], k=2)) == [(1, 5, "P", 2, 400.0), (2, 6, "Q", 2, 300.0)]
    assert [r.movie_id for r in a.top_grossing_by_actor_of(t["movies"], t["cast"], "ANN LI", k=2).collect()] == ["2", "3"]


def test_people(t):
    assert rows(a.director_crew_overlap_of(t["crew"])) == [(60, 61, 2, 3, 2 / 3)]
    assert [(r.movie_id, r.job) for r in a.crew_career_of(t["crew"], t["movies"], "ed").collect()] == [("1", "Editor"), ("2", "Colorist"), ("2", "Editor")]
    assert rows(a.director_average_rating_of(t["crew"], t["movies"])) == [(60, 3, 40, 6.5, 700.0)]
    assert rows(a.gender_share_by_department_of(t["cast"], t["crew"])) == [
        ("Acting", 0, 1, 0.5), ("Acting", 1, 1, 0.5), ("Acting", 2, 1, 0.5), ("Directing", 0, 1, 0.5), ("Directing", 1, 1, 0.5), ("Editing", 2, 1, 1.0)]
    assert rows(a.most_prolific_people_by_department_of(t["cast"], t["crew"], k=1)) == [
        ("Acting", 1, 50, 3), ("Acting", 1, 51, 3), ("Directing", 1, 60, 3), ("Editing", 1, 61, 2)]
    assert rows(a.costar_pairs_of(t["cast"])) == [(50, 51, 3)]
    assert rows(a.career_span_by_person_of(t["cast"], t["crew"], t["movies"]))[0] == (50, "Ann Li", 3, 3, 0, 2000, 2001, 1)


def test_crew_by_first_name(t):
    found = (60, ["Di Rex"], ["Director"], 3, dt.date(2000, 1, 1), dt.date(2001, 6, 6))
    assert rows(a.find_crew_by_first_name_of(t["crew"], t["movies"], " DI ")) == [found]
    assert [rows(a.find_crew_by_first_name_of(t["crew"], t["movies"], x)) for x in ("d", " ")] == [[], []]


def test_load_lag_counts_calendar_days(spark):
    at = dt.datetime
    landed = spark.createDataFrame([(1, at(2026, 1, 1, 23)), (2, at(2026, 1, 2, 5)), (2, at(2026, 1, 5, 1))], "batch_id long, landed_at timestamp_ntz")
    assert rows(quality.load_lag_of(landed.limit(1), landed)) == [
        (1, dt.date(2026, 1, 1), at(2026, 1, 1, 23), 0), (2, dt.date(2026, 1, 2), at(2026, 1, 5, 1), 3)]
