"""How jobs spread over tasks: plans, steps and intermediate rows that must stay small."""

import pytest

from reelflow.operators.children import explode_child
from reelflow.plans import analytics, linking
from reelflow.specs import CAST

CREDITS = "cast_id int, character string, credit_id string, gender int, id int, name string, movie_id string, title string"


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_repeated_elements_collapse_without_grouping_rows(spark):
    cell = '[{"id": 1, "name": "A", "gender": 2}, {"id": 2, "name": "B"}, {"id": 1, "name": "A", "gender": 1}]'
    rows = explode_child(spark.createDataFrame([("7", "T", cell)], "movie_id string, title string, cast string"), CAST, ["movie_id", "title"])
    assert sorted((r.id, r.name, r.gender) for r in rows.collect()) == [(1, "A", 2), (2, "B", None)]
    assert "Aggregate" not in plan_of(rows) and "Exchange" not in plan_of(rows)


@pytest.mark.parametrize("query", ["career", "directory"])
def test_credits_are_parsed_once_for_all_figures_of_a_person(spark, query):
    cast = spark.createDataFrame([(1, "c", "x", 1, 5, "A", "7", "T")], CREDITS)
    crew = spark.createDataFrame([("y", 1, 5, "A", "7")], "credit_id string, gender int, id int, name string, movie_id string")
    movies = spark.sql("select '7' movie_id, date'2001-02-03' release_date")
    found = analytics.career_span_by_person_of(cast, crew, movies) if query == "career" else linking.person_directory_of(cast, crew)
    assert found.count() == 1
    assert all("person-credits" in file for file in found.inputFiles())
