"""Upkeep of written tables: late files, stale rows and films listed twice, against full builds."""

import datetime as dt
import uuid
from collections import Counter

import pytest
from pyspark.sql import functions as F

from reelflow.operators.differences import added_and_removed
from reelflow.plans.batches import prepared_warehouse
from reelflow.plans.tables import build_table
from reelflow.plans.upkeep import FEED_TABLES, landing_warehouse, load_new_landings, merge_films, remove_stale_rows, take_in
from reelflow.session import checkpoint_root
from reelflow.sources import feeds
from reelflow.sources.warehouse import Warehouse
from reelflow.specs import ALL_TABLES, CHILDREN, SCHEMAS


def rows_of(df):
    return Counter(map(tuple, df.collect()))


def new_root(spark):
    return f"{checkpoint_root(spark)}/upkeep-{uuid.uuid4().hex[:8]}"


@pytest.fixture(scope="module")
def odd_feeds(spark, odd_dir):
    """Rows with late files, repeats, null ids and movies that lose elements, small enough to build often."""
    few = F.col("batch_id") <= 12
    return {"movies": feeds.movie_feed(spark, odd_dir).where(few).cache(), "credits": feeds.credit_feed(spark, odd_dir).where(few).cache()}


def test_differences_count_whole_rows_with_nulls_equal(spark):
    schema = "a string, b double"
    before = spark.createDataFrame([("x", None), ("x", None), ("y", 1.0), (None, 2.0)], schema)
    after = spark.createDataFrame([("x", None), ("y", 2.0), (None, 2.0)], schema)
    assert tuple(added_and_removed(before, after).first()) == (1, 2)
    assert tuple(added_and_removed(before.limit(0), after.limit(0)).first()) == (0, 0)


def test_landings_in_portions_equal_a_full_build(spark, odd_feeds):
    """However the time span is split, tables end as built from all rows; a repeat writes nothing."""
    warehouse = landing_warehouse(spark, new_root(spark), *odd_feeds.values())
    for name, feed in odd_feeds.items():
        times = sorted(row[0] for row in feed.select("landed_at").distinct().collect())
        cuts = [times[len(times) // 2], times[-1]]
        start = dt.datetime(1970, 1, 1)
        for end in cuts:
            before = {table: rows_of(warehouse.read(table)) for table in FEED_TABLES[name]}
            portion = feed.where((F.col("landed_at") > F.lit(start)) & (F.col("landed_at") <= F.lit(end)))
            found = take_in(warehouse, name, portion)
            all_so_far, start = feed.where(F.col("landed_at") <= F.lit(end)), end
            for table, rows, added, removed in found:
                after = rows_of(build_table(table, all_so_far, all_so_far))
                assert rows_of(warehouse.read(table)) == after, (table, end)
                assert (rows, added, removed) == (after.total(), (after - before[table]).total(), (before[table] - after).total())
        versions = [warehouse.current(table) for table in FEED_TABLES[name]]
        assert all(row[2:] == (0, 0) for row in take_in(warehouse, name, portion))
        assert versions == [warehouse.current(table) for table in FEED_TABLES[name]]


def test_late_file_of_an_older_batch_changes_nothing_and_dropped_genres_go(spark, odd_feeds):
    columns = odd_feeds["movies"].columns
    schema = odd_feeds["movies"].schema

    def record(batch, day, genres):
        values = dict.fromkeys(columns) | {"id": "5", "genres": genres, "batch_id": batch, "source_file": f"f{batch}", "line_no": 1, "landed_at": dt.datetime(2026, 1, day)}
        return spark.createDataFrame([tuple(values[c] for c in columns)], schema)

    warehouse = landing_warehouse(spark, new_root(spark), *odd_feeds.values())
    take_in(warehouse, "movies", record(2, 2, '[{"id":1,"name":"a"},{"id":2,"name":"b"}]'))
    late = {row[0]: row[1:] for row in take_in(warehouse, "movies", record(1, 3, '[{"id":3,"name":"c"}]'))}
    assert late["genres"] == (2, 0, 0)
    newer = {row[0]: row[1:] for row in take_in(warehouse, "movies", record(3, 4, '[{"id":2,"name":"b"}]'))}
    assert newer["genres"] == (1, 0, 1) and newer["movies"] == (1, 0, 0)


def test_load_new_landings_reports_all_tables(spark, small_dir):
    found = {row.table_name: row for row in load_new_landings(spark, small_dir).collect()}
    assert set(found) == set(ALL_TABLES)
    both = feeds.movie_feed(spark, small_dir), feeds.credit_feed(spark, small_dir)
    assert all(found[table].rows == build_table(table, *both).count() for table in ("movies", "genres", "crew"))


def test_stale_rows_go_and_nothing_else(spark, odd_feeds):
    movie_feed, credit_feed = odd_feeds.values()
    warehouse = prepared_warehouse(spark, movie_feed, credit_feed, 12, "stale-test")
    before = {table: rows_of(warehouse.read(table)) for table in ALL_TABLES}
    removed = {(row.table_name, row.movie_id): row.removed_rows for row in remove_stale_rows(warehouse, movie_feed, credit_feed).collect()}
    expected = Counter()
    for table in ALL_TABLES:
        built = rows_of(build_table(table, movie_feed, credit_feed))
        assert rows_of(warehouse.read(table)) == built, table
        for row, n in (before[table] - built).items():
            expected[table, row[0]] += n
    assert removed == expected and removed
    versions = [warehouse.current(table) for table in ALL_TABLES]
    assert remove_stale_rows(warehouse, movie_feed, credit_feed).count() == 0
    assert versions == [warehouse.current(table) for table in ALL_TABLES]


def test_films_listed_twice_become_one(spark):
    """Films made up for the test: 10, 2 and 3 are one film; 4 has a blank overview, 5 another date."""
    warehouse = Warehouse(spark, new_root(spark))
    day = dt.date(2020, 1, 1)

    def film(movie_id, title, date, overview):
        values = {"movie_id": movie_id, "title": title, "release_date": date, "overview": overview}
        return tuple(values.get(name) for name in SCHEMAS["movies"].names)

    films = [film("10", "A", day, "o"), film("2", "A", day, "o"), film("3", "A", day, "o"), film("4", "A", day, " "), film("5", "A", dt.date(2020, 1, 2), "o"), film("6", "A", day, " "), film("7", None, day, "o")]
    warehouse.write("movies", spark.createDataFrame(films, SCHEMAS["movies"]))
    for table in CHILDREN:
        warehouse.write(table, spark.createDataFrame([], SCHEMAS[table]))
    genres = [("10", 1, "x"), ("2", 1, "x"), ("3", -9999, None), ("4", 2, "y"), ("4", -9999, None), ("5", 1, "x")]
    warehouse.write("genres", spark.createDataFrame(genres, SCHEMAS["genres"]))
    countries = [("10", "XX", None), ("2", "XX", None)]
    warehouse.write("production_countries", spark.createDataFrame(countries, SCHEMAS["production_countries"]))
    assert rows_of(merge_films(warehouse)) == Counter([("2", "10"), ("3", "10")])
    assert sorted(row.movie_id for row in warehouse.read("movies").collect()) == ["10", "4", "5", "6", "7"]
    assert rows_of(warehouse.read("genres")) == Counter([("10", 1, "x"), ("4", 2, "y"), ("4", -9999, None), ("5", 1, "x")])
    assert rows_of(warehouse.read("production_countries")) == Counter([("10", "XX", None)])
    assert merge_films(warehouse).count() == 0
