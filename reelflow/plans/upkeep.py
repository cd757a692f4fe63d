"""Upkeep of the written tables: late files, stale rows, films listed twice, and old versions.

Batch loads go by batch and delete nothing.  These jobs repair what that leaves: they
follow landing times, and they remove rows.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelflow.functions.parse import trimmed
from reelflow.operators.differences import added_and_removed, row_counts
from reelflow.operators.survivors import latest_per_key, newer_than
from reelflow.plans.batches import prepared_warehouse
from reelflow.plans.loads import backfill
from reelflow.plans.silver import refreshed_warehouse
from reelflow.plans.tables import build_table, table_of
from reelflow.session import fresh_folder
from reelflow.sources import feeds
from reelflow.sources.warehouse import Warehouse
from reelflow.specs import ALL_TABLES, CHILDREN, CREDIT_TABLES, DELIVERY_ORDER, FEED_KEYS, MOVIE_TABLES, SCHEMAS

FEED_TABLES = {"movies": MOVIE_TABLES, "credits": CREDIT_TABLES}
#: For each feed, the deliveries that the tables' current rows come from, a row per movie.
LEDGERS = {"movies": "movie_deliveries", "credits": "credit_deliveries"}


# -- landings --------------------------------------------------------------------------
def landing_warehouse(spark: SparkSession, root: str, movie_feed: DataFrame, credit_feed: DataFrame) -> Warehouse:
    """Tables kept by landing time, with a ledger of deliveries for each feed."""
    ledgers = {
        LEDGERS[name]: T.StructType([feed.schema[c] for c in (FEED_KEYS[name], *DELIVERY_ORDER)])
        for name, feed in (("movies", movie_feed), ("credits", credit_feed))
    }
    return Warehouse(spark, root, {**SCHEMAS, **ledgers})


def take_in(warehouse: Warehouse, name: str, landed: DataFrame) -> list[tuple[str, int, int, int]]:
    """Bring a feed's tables up to date with rows that landed since the last run.

    ``landed`` holds only those rows, of whatever batches, and nothing else is read of the
    feed: the ledger tells whether a record is later than the one that a movie's rows come
    from.  Movies with a later record get their rows anew in every table, so rows that the
    record no longer gives are gone; all other rows stay.  Afterwards each table equals a
    build from all rows taken in so far, in whatever portions they came.

    The ledger is written last.  A run that stopped part-way can therefore be repeated
    with the same rows, and a run that brings nothing later writes nothing.  Returns
    ``(table, rows, added, removed)``, with changed rows counted in both.
    """
    key, ledger = FEED_KEYS[name], LEDGERS[name]
    later = newer_than(latest_per_key(landed, [key]), warehouse.read(ledger), key)
    later = warehouse.stage(f"later-{name}", later)
    nothing = later.isEmpty()
    movies = later.select(F.col(key).alias("movie_id"))
    result = []
    for table in FEED_TABLES[name]:
        current = warehouse.read(table)
        added = removed = 0
        if not nothing:
            rows = warehouse.stage(f"rows-{table}", table_of(table, later))
            added, removed = added_and_removed(current.join(movies, "movie_id", "left_semi"), rows).first()
            if added or removed:
                warehouse.write(table, current.join(movies, "movie_id", "left_anti").unionByName(rows))
        result.append((table, warehouse.read(table).count(), added, removed))
    if not nothing:
        known = warehouse.read(ledger)
        warehouse.write(ledger, known.join(later.select(key), key, "left_anti").unionByName(later.select(*known.columns)))
    return result


def load_new_landings(spark, folder, since: datetime | None = None, until: datetime | None = None):
    """Take in the files that landed after ``since`` and up to ``until``, late ones included.

    The tables start as built from all rows landed up to ``since``.  By default the run
    takes in the last week of landings.  Returns ``(table_name, rows, added, removed)``.
    """
    rows = {"movies": feeds.movie_feed(spark, folder), "credits": feeds.credit_feed(spark, folder)}
    if until is None:
        last = [feed.agg(F.max("landed_at")).first()[0] for feed in rows.values()]
        until = max((t for t in last if t is not None), default=datetime(1970, 1, 1))
    since = until - timedelta(days=7) if since is None else since
    warehouse = landing_warehouse(spark, fresh_folder(spark, "landings"), *rows.values())
    at = F.col("landed_at")
    for name, feed in rows.items():
        take_in(warehouse, name, feed.where(at <= F.lit(since)))
    result = [row for name, feed in rows.items() for row in take_in(warehouse, name, feed.where((at > F.lit(since)) & (at <= F.lit(until))))]
    return spark.createDataFrame(result, "table_name string, rows bigint, added bigint, removed bigint")


# -- stale rows ------------------------------------------------------------------------
def remove_stale_rows(warehouse: Warehouse, movie_feed: DataFrame, credit_feed: DataFrame) -> DataFrame:
    """Remove the rows that no movie's latest record gives, and nothing else.

    A row is stale if a build from the feeds has none that equals it in all columns.  A
    table without stale rows is not written.  Returns ``(table_name, movie_id,
    removed_rows)`` for every movie that had some.
    """
    removed = None
    for table in ALL_TABLES:
        current = warehouse.read(table)
        counts = warehouse.stage(f"compared-{table}", row_counts(current, build_table(table, movie_feed, credit_feed)).where("n_before > 0"))
        stale = counts.where("n_after = 0").groupBy("movie_id").agg(F.sum("n_before").alias("removed_rows"))
        stale = stale.select(F.lit(table).alias("table_name"), "movie_id", "removed_rows")
        removed = stale if removed is None else removed.unionByName(stale)
        if not counts.where("n_after = 0").isEmpty():
            times = F.explode(F.array_repeat(F.lit(0), F.col("n_before").cast("int")))
            warehouse.write(table, counts.where("n_after > 0").withColumn("_copy", times).select(*current.columns))
    return removed


def repair_stale_rows(spark, folder):
    """Remove what loading every batch in order has left behind in the eight tables."""
    movie_feed, credit_feed = feeds.movie_feed(spark, folder), feeds.credit_feed(spark, folder)
    last = movie_feed.select("batch_id").union(credit_feed.select("batch_id")).agg(F.max("batch_id")).first()[0]
    warehouse = prepared_warehouse(spark, movie_feed, credit_feed, last or 0, "stale")
    return remove_stale_rows(warehouse, movie_feed, credit_feed)


# -- films listed twice ----------------------------------------------------------------
def same_films(movies: DataFrame) -> DataFrame:
    """``(movie_id, kept_id)`` for every id that stands for a film listed under a lesser id too.

    Films are the same if title, release date and overview are equal, and none of them is
    null or blank.  The kept id is the least one as text.
    """
    same = ["title", "release_date", "overview"]
    told = movies.where((trimmed("title") != "") & (trimmed("overview") != "") & F.col("release_date").isNotNull())
    kept = told.groupBy(*same).agg(F.min("movie_id").alias("kept_id"), F.count(F.lit(1)).alias("ids")).where("ids > 1")
    return told.join(kept, same).where("movie_id <> kept_id").select("movie_id", "kept_id")


def _is_placeholder(table: str):
    """Whether a row is the one that a movie without elements gets."""
    spec = CHILDREN[table]
    tests = [F.col(c).eqNullSafe(F.lit(spec.fills.get(c))) for c in spec.columns]
    result = tests[0]
    for test in tests[1:]:
        result = result & test
    return result


def merge_ids(rows: DataFrame, table: str, ids: DataFrame) -> DataFrame:
    """A child table's rows with replaced ids turned into kept ones.

    Rows of a merged film that became equal are one row, and its placeholders go if it has
    other rows.  Films that nothing is merged into are not touched.
    """
    every = ids.union(ids.select("kept_id", "kept_id").distinct())
    merged = rows.join(every, "movie_id").withColumn("movie_id", F.col("kept_id")).select(*rows.columns).distinct()
    real = F.max(~_is_placeholder(table)).over(Window.partitionBy("movie_id"))
    merged = merged.withColumn("_real", real).where(~_is_placeholder(table) | ~F.col("_real")).drop("_real")
    return rows.join(every, "movie_id", "left_anti").unionByName(merged)


def merge_films(warehouse: Warehouse) -> DataFrame:
    """Give films that are listed under several ids one id in all eight tables.

    Returns ``(movie_id, kept_id)`` for every replaced id.  The movies table, which tells
    what has to be merged, is written last, so that a run that stopped can be repeated.
    """
    ids = warehouse.stage("same-films", same_films(warehouse.read("movies")))
    if not ids.isEmpty():
        for table in CHILDREN:
            warehouse.write(table, merge_ids(warehouse.read(table), table, ids))
        warehouse.write("movies", warehouse.read("movies").join(ids, "movie_id", "left_anti"))
    return ids


def merge_duplicate_movies(spark, folder):
    """Merge films listed twice in all eight tables, as built from the feeds."""
    return merge_films(refreshed_warehouse(spark, folder))


# -- old versions ----------------------------------------------------------------------
def load_keeping_versions(warehouse: Warehouse, movie_feed: DataFrame, credit_feed: DataFrame, first_batch: int, last_batch: int) -> dict[str, list[int]]:
    """Load batches one at a time, so that each leaves a version of the tables it has rows for.

    Returns the loaded batches by feed.
    """
    within = F.col("batch_id").between(first_batch, last_batch)
    rows = {"movies": movie_feed, "credits": credit_feed}
    loaded = {name: [row[0] for row in feed.where(within).select("batch_id").distinct().orderBy("batch_id").collect()] for name, feed in rows.items()}
    for batch in sorted({batch for batches in loaded.values() for batch in batches}):
        delivered = [feed if batch in loaded[name] else None for name, feed in rows.items()]
        backfill(warehouse.spark, warehouse, *delivered, batch, batch, report=False)
    return loaded


def compact_table_versions(spark, folder, first_batch: int | None = None, last_batch: int | None = None, days: int = 7):
    """Load batch by batch, then remove the table versions that are over ``days`` older than the last batch.

    By default the loads cover the last two weeks of batches, on top of all earlier ones.
    Returns ``(table_name, batch_id, is_current, removed, rows)`` for the version that each
    load left, with the rows that can still be read.
    """
    movie_feed, credit_feed = feeds.movie_feed(spark, folder), feeds.credit_feed(spark, folder)
    if last_batch is None:
        last_batch = movie_feed.select("batch_id").union(credit_feed.select("batch_id")).agg(F.max("batch_id")).first()[0] or 0
    first_batch = last_batch - 13 if first_batch is None else first_batch
    warehouse = prepared_warehouse(spark, movie_feed, credit_feed, first_batch - 1, "versions")
    loaded = load_keeping_versions(warehouse, movie_feed, credit_feed, first_batch, last_batch)
    result = []
    for name, tables in FEED_TABLES.items():
        for table in tables:
            warehouse.remove_versions(table, last_batch - days)
            kept = {version.batch: version for version in warehouse.versions(table)}
            rows = {batch: spark.read.parquet(version.path).count() for batch, version in kept.items()}
            current = warehouse.loaded_batch(table)
            result += [(table, batch, batch == current, batch not in kept, rows.get(batch)) for batch in loaded[name]]
    return spark.createDataFrame(result, "table_name string, batch_id bigint, is_current boolean, removed boolean, rows bigint")
