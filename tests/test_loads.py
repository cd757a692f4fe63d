"""Keyed upserts, catch-up loads, resume and CSV landing."""

import os
import uuid

import pytest
from pyspark.sql import functions as F

from reelflow.operators.upsert import key_changes, upsert
from reelflow.plans.loads import backfill, load_batch, resume_load
from reelflow.session import checkpoint_root
from reelflow.sources import feeds
from reelflow.sources.csv_files import land_csv_files, parse_csv_files, read_landed
from reelflow.sources.warehouse import Warehouse
from reelflow.specs import ALL_TABLES, CREDIT_FEED_COLUMNS

SCHEMA = "movie_id string, id int, name string"


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def _new_warehouse(spark):
    return Warehouse(spark, f"{checkpoint_root(spark)}/test-{uuid.uuid4().hex[:8]}")


def test_upsert_cases(spark):
    target = spark.createDataFrame(
        [("1", 10, "old"), ("1", 11, "x"), ("3", -9999, None), ("5", -9999, "a")], SCHEMA
    )
    source = spark.createDataFrame(
        [("1", 10, "new"), ("1", 11, None), ("2", 10, "a"), ("3", 10, "a"), ("5", -9999, "a"), ("5", -9999, "b")], SCHEMA
    )
    out = upsert(target, source, ["movie_id", "id"])
    assert _rows(out) == sorted([
        ("1", 10, "new"), ("1", 11, None), ("2", 10, "a"), ("3", -9999, None), ("3", 10, "a"),
        ("5", -9999, "a"), ("5", -9999, "b"),
    ], key=repr)
    stats = key_changes(target, source, ["movie_id", "id"]).first()
    assert (stats.new_keys, stats.replaced_keys) == (2, 3)


def test_update_only_and_insert_only(spark):
    target = spark.createDataFrame([("1", 10, "old")], SCHEMA)
    source = spark.createDataFrame([("1", 10, "new"), ("2", 10, "a")], SCHEMA)
    assert _rows(upsert(target, source, ["movie_id", "id"], insert=False)) == [("1", 10, "new")]
    assert _rows(upsert(target, source, ["movie_id", "id"], update=False)) == [("1", 10, "old"), ("2", 10, "a")]


def test_warehouse_hides_unfinished_versions(spark):
    wh = _new_warehouse(spark)
    wh.write("genres", spark.createDataFrame([("1", 1, "a")], SCHEMA), batch=3)
    # A writer that stopped before committing leaves a folder without _SUCCESS.
    spark.createDataFrame([("9", 9, "z")], SCHEMA).write.parquet(f"{wh.root}/genres/v000002-b4/_temporary/x")
    assert _rows(wh.read("genres")) == [("1", 1, "a")]
    assert wh.loaded_batch("genres") == 3
    wh.write("genres", spark.createDataFrame([("2", 2, "b")], SCHEMA), batch=5)
    assert wh.current("genres").seq == 3 and _rows(wh.read("genres")) == [("2", 2, "b")]


def test_warehouse_versions_may_have_any_length(spark):
    wh = _new_warehouse(spark)
    spark.createDataFrame([("1", 1, "old")], SCHEMA).write.parquet(f"{wh.root}/genres/v999999-b1")
    assert wh.write("genres", spark.createDataFrame([("2", 2, "new")], SCHEMA), batch=2).seq == 1_000_000
    assert _rows(wh.read("genres")) == [("2", 2, "new")]
    wh.write("genres", spark.createDataFrame([("3", 3, "newer")], SCHEMA), batch=3)
    assert _rows(wh.read("genres")) == [("3", 3, "newer")]


@pytest.fixture(scope="module")
def small_feeds(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    return feeds.movie_feed(spark, folder), feeds.credit_feed(spark, folder)


def test_backfill_equals_one_batch_at_a_time(spark, small_feeds):
    mf, cf = small_feeds
    lo, hi = 40, 46
    mf_r, cf_r = mf.where(F.col("batch_id") <= hi), cf.where(F.col("batch_id") <= hi)

    seq = _new_warehouse(spark)
    backfill(spark, seq, mf_r.where(F.col("batch_id") < lo), cf_r.where(F.col("batch_id") < lo), 1, lo - 1).collect()
    counts_seq = {}
    for b in range(lo, hi + 1):
        m_b, c_b = mf_r.where(F.col("batch_id") == b), cf_r.where(F.col("batch_id") == b)
        has_m, has_c = not m_b.isEmpty(), not c_b.isEmpty()
        if not (has_m or has_c):
            continue
        for r in load_batch(spark, seq, m_b if has_m else None, c_b if has_c else None, b).collect():
            counts_seq[(r.table_name, b)] = r.rows

    one = _new_warehouse(spark)
    backfill(spark, one, mf_r.where(F.col("batch_id") < lo), cf_r.where(F.col("batch_id") < lo), 1, lo - 1).collect()
    counts_one = {(r.table_name, r.batch_id): r.rows for r in backfill(spark, one, mf_r, cf_r, lo, hi).collect()}

    assert counts_one == counts_seq
    for t in ALL_TABLES:
        assert _rows(one.read(t)) == _rows(seq.read(t)), t


def test_reloading_a_batch_changes_nothing(spark, small_feeds):
    mf, _ = small_feeds
    wh = _new_warehouse(spark)
    b = 30
    backfill(spark, wh, mf.where(F.col("batch_id") < b), None, 1, b - 1).collect()
    m_b = mf.where(F.col("batch_id") == b)
    first = {r.table_name: r.rows for r in load_batch(spark, wh, m_b, None, b).collect()}
    snapshot = {t: _rows(wh.read(t)) for t in first}
    again = load_batch(spark, wh, m_b, None, b).collect()
    assert {r.table_name: r.rows for r in again} == first
    assert all(r.new_keys == 0 for r in again)
    assert {t: _rows(wh.read(t)) for t in first} == snapshot
    with pytest.raises(ValueError):
        load_batch(spark, wh, mf.where(F.col("batch_id") == b - 1), None, b - 1).collect()


def test_resume_finishes_only_missing_tables(spark, small_feeds):
    mf, cf = small_feeds
    b = 50
    before_m, before_c = mf.where(F.col("batch_id") < b), cf.where(F.col("batch_id") < b)
    m_b, c_b = mf.where(F.col("batch_id") == b), cf.where(F.col("batch_id") == b)

    whole = _new_warehouse(spark)
    backfill(spark, whole, before_m, before_c, 1, b - 1).collect()
    load_batch(spark, whole, m_b, c_b, b).collect()

    stopped = _new_warehouse(spark)
    backfill(spark, stopped, before_m, before_c, 1, b - 1).collect()
    load_batch(spark, stopped, m_b, c_b, b, tables=["movies", "cast"]).collect()
    out = {r.table_name: r for r in resume_load(spark, stopped, m_b, c_b, b).collect()}
    assert all(r.loaded_batch == b for r in out.values())
    for t in ALL_TABLES:
        assert _rows(stopped.read(t)) == _rows(whole.read(t)), t
        assert out[t].rows == whole.read(t).count()


# Made-up CSV files for the test: quoting, line breaks, a byte-order mark, a short record.
CSV_FILE = (
    "﻿movie_id,title,cast,crew\r\n"
    '1,"Say ""hi"", then\nleave",[],""\n'
    "2,,\"[{'id': 5}]\",\n"
    "3,short\n"
    "4,Last,[],[]"
)


def test_csv_records_cells_and_quarantine(spark):
    files = spark.createDataFrame(
        [("a.csv", 91, CSV_FILE)], "file_name string, batch_id bigint, content string"
    ).withColumn("landed_at", F.lit("2026-04-01 00:00:00").cast("timestamp_ntz"))
    landed, quarantined = parse_csv_files(files, CREDIT_FEED_COLUMNS)
    rows = sorted((r.line_no, r.movie_id, r.title, r.cast, r.crew) for r in landed.collect())
    assert rows == [
        (1, "1", 'Say "hi", then\nleave', "[]", ""),
        (2, "2", None, "[{'id': 5}]", None),
        (4, "4", "Last", "[]", "[]"),
    ]
    q = quarantined.collect()
    assert [(r.source_file, r.line_no, r.raw_record) for r in q] == [("a.csv", 3, "3,short")]


def test_landing_again_replaces_the_file(spark):
    root = f"{checkpoint_root(spark)}/land-{uuid.uuid4().hex[:8]}"
    files = spark.createDataFrame(
        [("a.csv", 91, CSV_FILE), ("b.csv", 92, "movie_id,title,cast,crew\n9,x,[],[]\n")],
        "file_name string, batch_id bigint, content string",
    ).withColumn("landed_at", F.lit("2026-04-01 00:00:00").cast("timestamp_ntz"))
    land_csv_files(spark, files, CREDIT_FEED_COLUMNS, f"{root}/rows", f"{root}/q")
    fixed = files.where("file_name = 'a.csv'").withColumn("content", F.lit("movie_id,title,cast,crew\n7,y,[],[]\n"))
    landed, _ = land_csv_files(spark, fixed, CREDIT_FEED_COLUMNS, f"{root}/rows", f"{root}/q")
    assert [(r.source_file, r.movie_id) for r in landed.collect()] == [("a.csv", "7")]
    everything = read_landed(spark, f"{root}/rows", CREDIT_FEED_COLUMNS)
    assert sorted((r.source_file, r.movie_id) for r in everything.select("source_file", "movie_id").collect()) == [
        ("a.csv", "7"), ("b.csv", "9"),
    ]
