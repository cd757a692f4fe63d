"""The written silver tables as readers see them: schemas, SQL views and null shares."""

import pytest

from reelflow.plans.silver import create_silver_tables, describe_tables, null_profile, refreshed_warehouse
from reelflow.plans.tables import build_table
from reelflow.sources.feeds import credit_feed, movie_feed
from reelflow.specs import ALL_TABLES, SCHEMAS


@pytest.fixture(scope="module")
def warehouse(spark, small_dir):
    return refreshed_warehouse(spark, small_dir)


def test_refreshed_credit_tables_equal_a_build(spark, small_dir, warehouse):
    feeds = movie_feed(spark, small_dir), credit_feed(spark, small_dir)
    for table in ("cast", "crew"):
        built, written = (sorted(map(repr, df.collect())) for df in (build_table(table, *feeds), warehouse.read(table)))
        assert written == built and built


def test_schemas_are_read_back_as_declared(spark, warehouse):
    found = [tuple(row) for row in describe_tables(spark, warehouse).collect()]
    assert found == [(t, n, f.name, f.dataType.simpleString(), True) for t in ALL_TABLES for n, f in enumerate(SCHEMAS[t], 1)]


def test_views_answer_sql(spark, warehouse):
    warehouse.register_views(ALL_TABLES)
    joined = spark.sql("SELECT COUNT(DISTINCT m.movie_id) FROM movies m JOIN genres g USING (movie_id)").first()[0]
    assert joined == warehouse.read("movies").count() > 0


def test_null_profile_counts_nulls(spark):
    df = spark.createDataFrame([(1, None), (None, None), (3, "x")], "a int, b string")
    assert [tuple(r) for r in null_profile({"t": df}).collect()] == [("t", "a", 3, 1, 1 / 3), ("t", "b", 3, 2, 2 / 3)]
    assert [r.null_share for r in null_profile({"t": df.limit(0)}).collect()] == [None, None]


def test_tables_can_be_emptied(spark, small_dir, warehouse):
    assert create_silver_tables(spark, small_dir, warehouse).count() == sum(len(SCHEMAS[t]) for t in ALL_TABLES)
    assert all(warehouse.read(t).isEmpty() for t in ALL_TABLES)
