"""The eight builders against plain-Python versions, on the odd-rows folder."""

import math

import pandas as pd
import pytest

from reelflow.plans.tables import build_table
from reelflow.sources.feeds import credit_feed, movie_feed
from tests import brute_force as bf


def _rows(df):
    out = set()
    for r in df.collect():
        out.add(tuple(None if isinstance(v, float) and math.isnan(v) else v for v in r))
    return out


@pytest.fixture(scope="module")
def feeds(spark, odd_dir):
    return movie_feed(spark, odd_dir), credit_feed(spark, odd_dir)


@pytest.fixture(scope="module")
def pandas_feeds(odd_dir):
    return (pd.read_parquet(f"{odd_dir}/movie_feed.parquet"), pd.read_parquet(f"{odd_dir}/credit_feed.parquet"))


def test_movies(feeds, pandas_feeds):
    got = _rows(build_table("movies", *feeds))
    assert got == bf.movies(pandas_feeds[0])


@pytest.mark.parametrize("name", ["genres", "keywords", "production_companies"])
def test_id_name_children(feeds, pandas_feeds, name):
    assert _rows(build_table(name, *feeds)) == bf.id_name_child(pandas_feeds[0], name)


@pytest.mark.parametrize("name,code", [("production_countries", "iso_3166_1"), ("spoken_languages", "iso_639_1")])
def test_code_children(feeds, pandas_feeds, name, code):
    assert _rows(build_table(name, *feeds)) == bf.code_child(pandas_feeds[0], name, code)


def test_cast(feeds, pandas_feeds):
    assert _rows(build_table("cast", *feeds)) == bf.cast(pandas_feeds[1])


def test_crew(feeds, pandas_feeds):
    assert _rows(build_table("crew", *feeds)) == bf.crew(pandas_feeds[1])


def test_keys_unique(feeds):
    from reelflow.specs import CHILDREN

    for name in ["genres", "production_countries", "spoken_languages", "cast", "crew"]:
        spec = CHILDREN[name]
        key = ["movie_id", *(["title"] if spec.carries_title else []), *spec.distinct_on]
        df = build_table(name, *feeds)
        assert df.count() == df.select(*key).distinct().count(), name


def test_every_movie_has_child_rows(feeds):
    movies = build_table("movies", *feeds).select("movie_id")
    for name in ["genres", "keywords", "production_companies", "production_countries", "spoken_languages"]:
        child = build_table(name, *feeds).select("movie_id").distinct()
        assert movies.subtract(child).count() == 0, name


def test_plan_prunes_scan_and_parses_once(feeds):
    plan = build_table("genres", *feeds)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<id:string,genres:string,batch_id:bigint" in plan
    assert plan.count("from_json") == 1
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
