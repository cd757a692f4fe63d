"""Landed records packed into bounded files: the same rows as before, in few files."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from reelflow.plans import bronze
from reelflow.session import fresh_folder
from reelflow.sources.feeds import movie_feed


@pytest.mark.parametrize("files_per_task", [100, 1], ids=["a task a batch", "a batch over several tasks"])
def test_compacting_changes_no_row(spark, odd_dir, files_per_task, monkeypatch):
    monkeypatch.setattr(bronze, "FILES_PER_TASK", files_per_task)
    rows = movie_feed(spark, odd_dir).repartition(12)
    store = bronze.bronze_store(spark, fresh_folder(spark, "bronze-test"), {"movies": rows.schema})
    store.write("movies", rows)
    before, old = Counter(map(tuple, rows.collect())), store.read("movies")
    found = {r.batch_id: r for r in bronze.compact(store, "movies", 5).collect()}
    assert Counter(map(tuple, store.read("movies").select(*rows.columns).collect())) == before
    assert old.count() == before.total()  # the old files stay readable
    for batch, n in rows.groupBy("batch_id").agg(F.count(F.lit(1))).collect():
        assert found[batch].rows == n and found[batch].largest_file <= 5
        assert -(-n // 5) <= found[batch].files <= 2 * -(-n // 5)
