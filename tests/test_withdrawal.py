"""Withdrawn batches, against tables built from all other batches."""

from collections import Counter

from pyspark.sql import functions as F

from reelflow.plans.loads import refresh
from reelflow.plans.tables import build_table
from reelflow.plans.withdrawal import landed_store, withdraw, withdraw_batch
from reelflow.session import fresh_folder
from reelflow.sources import feeds
from reelflow.sources.warehouse import Warehouse
from reelflow.specs import ALL_TABLES


def rows_of(df):
    return Counter(map(tuple, df.collect()))


def test_tables_equal_a_build_without_the_batches(spark, odd_dir):
    few = F.col("batch_id") <= 9
    rows = {"movies": feeds.movie_feed(spark, odd_dir).where(few).cache(), "credits": feeds.credit_feed(spark, odd_dir).where(few).cache()}
    warehouse, landed = Warehouse(spark, fresh_folder(spark, "tables")), landed_store(spark, fresh_folder(spark, "landed"), rows)
    refresh(spark, warehouse, *rows.values())
    gone = []
    for batch in (9, 4):
        gone.append(batch)
        before = {table: rows_of(warehouse.read(table)) for table in ALL_TABLES}
        found = {(r.table_name, r.movie_id): (r.removed, r.restored) for r in withdraw(warehouse, landed, batch).collect()}
        left = [feed.where(~F.col("batch_id").isin(gone)) for feed in rows.values()]
        expected = {}
        for table in ALL_TABLES:
            after = rows_of(build_table(table, *left))
            assert rows_of(warehouse.read(table)) == after, (table, batch)
            for n, difference in enumerate((before[table] - after, after - before[table])):
                for row, times in difference.items():
                    expected.setdefault((table, row[0]), [0, 0])[n] += times
        assert found == {key: tuple(counts) for key, counts in expected.items()} and found
    for name, feed in rows.items():
        assert rows_of(landed.read(name)) == rows_of(feed.where(~F.col("batch_id").isin(gone)))
        assert rows_of(landed.read(f"{name}_withdrawn")) == rows_of(feed.where(F.col("batch_id").isin(gone)))
    assert warehouse.loaded_batch("genres") == 8
    versions = [warehouse.current(table) for table in ALL_TABLES]
    assert withdraw(warehouse, landed, 4).count() == 0 and withdraw(warehouse, landed, 1000).count() == 0
    assert versions == [warehouse.current(table) for table in ALL_TABLES]


def test_the_last_batch_goes_by_default(spark, small_dir):
    found = withdraw_batch(spark, small_dir)
    assert found.columns == ["table_name", "movie_id", "removed", "restored"]
    assert found.count() == found.select("table_name", "movie_id").distinct().count() > 0
