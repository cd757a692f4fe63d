"""Loads look movies up in large tables without shuffling them."""

from reelflow.plans.loads import backfill
from reelflow.session import fresh_folder
from reelflow.sources.feeds import movie_feed
from reelflow.sources.warehouse import Warehouse
from reelflow.streaming.feed_stream import changed_movies


def test_a_later_batch_does_not_shuffle_the_rows_it_leaves(spark, small_dir, monkeypatch):
    feed, plans = movie_feed(spark, small_dir), []
    warehouse, write = Warehouse(spark, fresh_folder(spark, "loads")), Warehouse.write
    last = feed.agg({"batch_id": "max"}).first()[0]
    backfill(spark, warehouse, feed, None, 1, last - 1, report=False)

    def noted(self, table, df, **options):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return write(self, table, df, **options)

    monkeypatch.setattr(Warehouse, "write", noted)
    backfill(spark, warehouse, feed, None, last, last, report=False)
    assert len(plans) == 6 and all("LeftAnti, BuildRight" in plan for plan in plans)


def test_changed_movies_of_a_micro_batch_are_a_file(spark):
    warehouse = Warehouse(spark, fresh_folder(spark, "changed"))
    changed = changed_movies(warehouse, spark.createDataFrame([("7", "x")], "id string, cast string"), "id", 3)
    assert [tuple(r) for r in changed.collect()] == [("7",)] and changed.inputFiles()
