"""Landing, restarts and loads under the conditions that once lost or kept wrong rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from reelflow.functions.parse import json_elements
from reelflow.plans.batches import prepared_warehouse
from reelflow.plans.loads import load_batch, refresh
from reelflow.plans.silver import create_silver_tables
from reelflow.session import fresh_folder
from reelflow.sources.csv_files import land_csv_files
from reelflow.sources.feeds import movie_feed
from reelflow.sources.warehouse import Warehouse
from reelflow.specs import GENRES, SCHEMAS
from reelflow.streaming import feed_stream

COLUMNS = ["id", "title"]


def _files(spark, *contents):
    rows = [(f"f{n}.csv", 1, dt.datetime(2026, 1, 1), text) for n, text in enumerate(contents)]
    return spark.createDataFrame(rows, "file_name string, batch_id long, landed_at timestamp_ntz, content string")


def test_lands_a_cell_with_very_many_doubled_quotes(spark):
    cell = '""' * 100_000  # made up for the test: far more quotes than a cast list has
    root = fresh_folder(spark, "quotes")
    landed, _ = land_csv_files(spark, _files(spark, f'id,title\n1,"{cell}"\n2,b\n'), COLUMNS, f"{root}/a", f"{root}/b")
    assert sorted((r.id, len(r.title)) for r in landed.collect()) == [("1", 100_000), ("2", 1)]


def test_landing_a_file_again_replaces_all_it_held(spark):
    root = fresh_folder(spark, "again")
    paths = f"{root}/a", f"{root}/b"
    land_csv_files(spark, _files(spark, "id,title\n1,a\n2\n", "id,title\n9,z\n"), COLUMNS, *paths)
    landed, short = land_csv_files(spark, _files(spark, "id,title\n3\n"), COLUMNS, *paths)
    assert landed.count() == 0 and [r.raw_record for r in short.collect()] == ["3"]
    landed, short = land_csv_files(spark, _files(spark, "id,title\n4,d\n"), COLUMNS, *paths)
    assert [r.id for r in landed.collect()] == ["4"] and short.count() == 0


@pytest.mark.parametrize("cell, ids", [('[{"id":1}] junk', None), ('[{"id":1}]} junk', None), ('[{"id":1}]] junk', None), ('[{"id":1}], "x": 1', None), ('[{"id":1}], [{"id":2}]', None), ('[{"id":1}, null]', None), ('[{"id":1}]', [1]), ("[]", []), ('{"id":1}', None)])
def test_json_cells_follow_one_rule(spark, cell, ids):
    found = spark.createDataFrame([(cell,)], "c string").select(json_elements("c", GENRES.element).alias("e")).first().e
    assert (None if found is None else [x.id for x in found]) == ids


def test_first_batch_loads_into_empty_tables_and_refresh_refuses_older_batches(spark, small_dir):
    feed = movie_feed(spark, small_dir)
    first, last = feed.agg(F.min("batch_id"), F.max("batch_id")).first()
    empty = prepared_warehouse(spark, feed.where(F.col("batch_id") < first), None, first - 1, "first")
    rows = feed.where(F.col("batch_id") == first)
    assert load_batch(spark, empty, rows, None, first, ["movies"]).first().rows == rows.where("id IS NOT NULL").select("id").distinct().count()
    full = Warehouse(spark, fresh_folder(spark, "full"))
    refresh(spark, full, movie_feed=feed, tables=["movies"])
    assert full.loaded_batch("movies") == last
    with pytest.raises(ValueError):
        load_batch(spark, full, rows, None, first, ["movies"])


@pytest.mark.parametrize("stopped_before", ["movies", feed_stream.LATEST])
def test_stream_stopped_between_writes_loses_nothing(spark, small_dir, monkeypatch, stopped_before):
    feed = movie_feed(spark, small_dir)
    root = fresh_folder(spark, "stream")
    feed.coalesce(1).write.parquet(f"{root}/in")
    tables = Warehouse(spark, f"{root}/tables")
    write = Warehouse.write

    def stop(self, table, *args, **named):
        if table == stopped_before:
            raise RuntimeError("stopped by the test")
        return write(self, table, *args, **named)

    monkeypatch.setattr(Warehouse, "write", stop)
    with pytest.raises(Exception, match="stopped by the test"):
        feed_stream.stream_movies(feed_stream.feed_stream(spark, f"{root}/in", feed.schema), tables, f"{root}/checkpoint")
    monkeypatch.setattr(Warehouse, "write", write)
    feed_stream.stream_movies(feed_stream.feed_stream(spark, f"{root}/in", feed.schema), tables, f"{root}/checkpoint")
    assert tables.read("movies").count() == feed.where("id IS NOT NULL").select("id").distinct().count()


def test_created_tables_have_the_declared_columns(spark, small_dir):
    found = [(r.table_name, r.ordinal, r.column_name) for r in create_silver_tables(spark, small_dir).collect()]
    assert sorted(found) == sorted((t, n, c) for t in SCHEMAS for n, c in enumerate(SCHEMAS[t].fieldNames(), start=1))
