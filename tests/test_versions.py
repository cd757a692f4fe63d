"""Removing superseded table versions."""

import uuid

from reelflow.plans.tables import build_table
from reelflow.plans.upkeep import compact_table_versions, load_keeping_versions
from reelflow.session import checkpoint_root
from reelflow.sources import feeds
from reelflow.sources.warehouse import Warehouse
from reelflow.specs import ALL_TABLES, SCHEMAS


def test_only_own_superseded_versions_go(spark):
    root = f"{checkpoint_root(spark)}/versions-{uuid.uuid4().hex[:8]}"
    rows = spark.createDataFrame([("1", 2, "a")], SCHEMAS["genres"])
    earlier = Warehouse(spark, root).write("genres", rows, batch=1)
    warehouse = Warehouse(spark, root)
    written = [warehouse.write("genres", rows, batch=batch) for batch in (2, 3, 4)]
    held = warehouse.read("genres")
    assert warehouse.remove_versions("genres", 3) == written[:1]
    assert warehouse.versions("genres") == [earlier, *written[1:]]
    assert warehouse.remove_versions("genres", 3) == []
    assert warehouse.remove_versions("genres", 99) == written[1:2] and held.count() == 1
    assert warehouse.current("genres") == written[2] and warehouse.remove_versions("movies", 99) == []
    assert warehouse.write("genres", rows, batch=5).seq == 5


def test_versions_within_the_window_stay_readable(spark, small_dir):
    rows = compact_table_versions(spark, small_dir, 80, 90, 4).collect()
    movie_feed, credit_feed = feeds.movie_feed(spark, small_dir), feeds.credit_feed(spark, small_dir)
    delivered = {name: {r[0] for r in feed.where("batch_id BETWEEN 80 AND 90").select("batch_id").distinct().collect()} for name, feed in (("movies", movie_feed), ("credits", credit_feed))}
    for table in ALL_TABLES:
        versions = {r.batch_id: r for r in rows if r.table_name == table}
        batches = delivered["credits" if table in ("cast", "crew") else "movies"]
        assert set(versions) == batches
        for batch, version in versions.items():
            assert version.is_current == (batch == max(batches))
            assert version.removed == (batch < 86 and not version.is_current)
            assert (version.rows is None) == version.removed
    # Movies have one row each, so every kept version holds all movies delivered so far.
    for r in rows:
        if r.table_name == "movies" and not r.removed:
            assert r.rows == build_table("movies", movie_feed.where(f"batch_id <= {r.batch_id}"), None).count()


def test_a_span_without_batches_leaves_no_version(spark, small_dir):
    warehouse = Warehouse(spark, f"{checkpoint_root(spark)}/versions-{uuid.uuid4().hex[:8]}")
    both = feeds.movie_feed(spark, small_dir), feeds.credit_feed(spark, small_dir)
    assert load_keeping_versions(warehouse, *both, 1000, 1001) == {"movies": [], "credits": []}
    assert warehouse.current("movies") is None
