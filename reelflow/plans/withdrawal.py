"""Taking a faulty batch back out of the landed records and the tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelflow.operators.differences import row_counts
from reelflow.plans.bronze import bronze_store
from reelflow.plans.silver import refreshed_warehouse
from reelflow.plans.tables import latest_records, table_of
from reelflow.plans.upkeep import FEED_TABLES
from reelflow.session import fresh_folder
from reelflow.sources import feeds
from reelflow.sources.warehouse import Warehouse
from reelflow.specs import FEED_KEYS

CHANGES = "table_name string, movie_id string, removed bigint, restored bigint"


def landed_store(spark: SparkSession, root: str, rows: dict[str, DataFrame]) -> Warehouse:
    """Landed records of each feed, with a place for withdrawn ones beside them."""
    store = bronze_store(spark, root, {f"{name}{kind}": feed.schema for name, feed in rows.items() for kind in ("", "_withdrawn")})
    for name, feed in rows.items():
        store.write(name, feed)
    return store


def withdraw(warehouse: Warehouse, landed: Warehouse, batch: int) -> DataFrame:
    """Leave the tables as though ``batch`` had never been delivered.

    Movies that the batch has a record of get the rows of their latest other record, or
    none if there is no other; nothing else is rebuilt.  The batch's landed records are set
    aside, so that a later rebuild does not bring them back.  They leave the landed ones
    last: a run that stopped part-way is repeated in full, and one after that finds
    nothing to do.  A mended delivery of the batch can be loaded afterwards if it was the
    last one.  Returns ``(table_name, movie_id, removed, restored)`` for movies whose rows changed.
    """
    changes = warehouse.spark.createDataFrame([], CHANGES)
    of_batch = F.col("batch_id").eqNullSafe(F.lit(batch))
    for name, tables in FEED_TABLES.items():
        rows, key = landed.read(name), FEED_KEYS[name]
        faulty = rows.where(of_batch)
        if faulty.isEmpty():
            continue
        aside = landed.read(f"{name}_withdrawn")
        landed.write(f"{name}_withdrawn", aside.exceptAll(faulty).unionByName(faulty))

        touched = warehouse.stage(f"touched-{name}", faulty.where(F.col(key).isNotNull()).select(F.col(key).alias("movie_id")).distinct())
        others = rows.where(~of_batch).join(touched.withColumnRenamed("movie_id", key), key, "left_semi")
        latest = warehouse.stage(f"latest-without-{batch}-{name}", latest_records(others, name))
        for table in tables:
            current, restored = warehouse.read(table), table_of(table, latest)
            change = F.col("n_after") - F.col("n_before")
            changed = row_counts(current.join(touched, "movie_id", "left_semi"), restored).where(change != 0).groupBy("movie_id")
            changed = changed.agg(F.sum(F.greatest(-change, F.lit(0))).alias("removed"), F.sum(F.greatest(change, F.lit(0))).alias("restored"))
            changed = warehouse.stage(f"withdrawn-{table}", changed.select(F.lit(table).alias("table_name"), "*"))
            loaded = warehouse.loaded_batch(table)
            if loaded == batch or not changed.isEmpty():
                holds = batch - 1 if loaded == batch else loaded
                warehouse.write(table, current.join(touched, "movie_id", "left_anti").unionByName(restored), batch=holds)
            changes = changes.unionByName(changed)
        landed.write(name, rows.where(~of_batch))
    return changes


def withdraw_batch(spark, folder, batch_id: int | None = None):
    """Take a batch, by default the last one, back out of all eight tables."""
    rows = {"movies": feeds.movie_feed(spark, folder), "credits": feeds.credit_feed(spark, folder)}
    if batch_id is None:
        batch_id = rows["movies"].select("batch_id").union(rows["credits"].select("batch_id")).agg(F.max("batch_id")).first()[0] or 0
    return withdraw(refreshed_warehouse(spark, folder), landed_store(spark, fresh_folder(spark, "landed"), rows), batch_id)
