"""Loads of the silver tables: full refresh, one keyed batch, and a catch-up range.

All loads write through :class:`~reelflow.sources.warehouse.Warehouse`, so readers
never see a half-written table, and each table version records the last batch it holds.
The movie tables and the credit tables load independently of each other.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelflow.operators.upsert import key_changes, upsert
from reelflow.plans.tables import latest_records, state_after_batches, table_of
from reelflow.sources.warehouse import Warehouse
from reelflow.specs import CREDIT_TABLES, FEED_KEYS, MERGE_KEYS, MOVIE_TABLES, feed_of

LOAD_STATS_SCHEMA = "table_name string, rows bigint, new_keys bigint, replaced_keys bigint"


class _Latest:
    """Each feed's latest record per movie, found and written once for all of its tables."""

    def __init__(self, warehouse: Warehouse, movie_feed: DataFrame | None, credit_feed: DataFrame | None, label: str, per_batch: bool = False):
        self.warehouse, self.label, self.per_batch = warehouse, label, per_batch
        self.feeds = {"movies": movie_feed, "credits": credit_feed}
        self.staged: dict[str, DataFrame] = {}
        self.ids: dict[str, DataFrame] = {}

    def feed(self, table: str) -> DataFrame:
        feed = self.feeds[feed_of(table)]
        if feed is None:
            raise ValueError(f"{table} needs the feed of {feed_of(table)}")
        return feed

    def table(self, table: str) -> DataFrame:
        name = feed_of(table)
        if name not in self.staged:
            records = latest_records(self.feed(table), name, self.per_batch)
            self.staged[name] = self.warehouse.stage(f"latest-{name}-{self.label}", records)
        return table_of(table, self.staged[name], self.per_batch)

    def movies(self, table: str) -> DataFrame:
        """The ids of all movies with records.  As a file of their own they are small enough
        to be sent to every task, which spares shuffling the tables that they are looked up in."""
        name = feed_of(table)
        if name not in self.ids:
            self.table(table)
            ids = self.staged[name].select(F.col(FEED_KEYS[name]).alias("movie_id")).distinct()
            self.ids[name] = self.warehouse.stage(f"movies-{name}-{self.label}", ids)
        return self.ids[name]


def tables_of(movie_feed: DataFrame | None, credit_feed: DataFrame | None) -> tuple[str, ...]:
    return (MOVIE_TABLES if movie_feed is not None else ()) + (
        CREDIT_TABLES if credit_feed is not None else ()
    )


def refresh(spark: SparkSession, warehouse: Warehouse, movie_feed: DataFrame | None = None,
            credit_feed: DataFrame | None = None, tables: Iterable[str] | None = None) -> DataFrame:
    """Rebuild tables from all landed rows, replacing their contents atomically.

    The tables then hold the feed's highest batch, so older ones can no longer be loaded.
    Returns ``(table_name, rows)`` with each table's row count after the run.  A rerun
    writes a new version with the same rows.
    """
    out = []
    latest = _Latest(warehouse, movie_feed, credit_feed, "refresh")
    newest: dict[str, int | None] = {}
    for t in tables or tables_of(movie_feed, credit_feed):
        if feed_of(t) not in newest:
            newest[feed_of(t)] = latest.feed(t).agg(F.max("batch_id")).first()[0]
        v = warehouse.write(t, latest.table(t), batch=newest[feed_of(t)])
        out.append((t, spark.read.parquet(v.path).count()))
    return spark.createDataFrame(out, "table_name string, rows bigint")


def load_batch(spark: SparkSession, warehouse: Warehouse, batch_rows_movies: DataFrame | None,
               batch_rows_credits: DataFrame | None, batch_id: int,
               tables: Iterable[str] | None = None) -> DataFrame:
    """Upsert one batch into the tables by merge key; a repeat of the batch changes nothing.

    ``batch_rows_*`` are the feed rows of the batch (either may be None to load only the
    other dataset).  Each table's batch table is built once and staged to files, then
    used for both the key statistics and the upsert.  A table whose current version
    already holds this batch is left alone; one holding a later batch is refused, since
    batches must be applied in ascending order.  Returns
    ``(table_name, rows, new_keys, replaced_keys)``.
    """
    out = []
    latest = _Latest(warehouse, batch_rows_movies, batch_rows_credits, f"b{batch_id}")
    for t in tables or tables_of(batch_rows_movies, batch_rows_credits):
        loaded = warehouse.loaded_batch(t)
        if loaded is not None and loaded > batch_id:
            raise ValueError(f"{t} already holds batch {loaded}; cannot load older batch {batch_id}")
        source = warehouse.stage(f"{t}-b{batch_id}", latest.table(t))
        target = warehouse.read(t)
        keys = MERGE_KEYS[t]
        stats = key_changes(target, source, keys).first()
        if loaded != batch_id:
            warehouse.write(t, upsert(target, source, keys), batch=batch_id)
        rows = warehouse.read(t).count()
        out.append((t, rows, stats["new_keys"], stats["replaced_keys"]))
    return spark.createDataFrame(out, LOAD_STATS_SCHEMA)


def resume_load(spark: SparkSession, warehouse: Warehouse, batch_rows_movies: DataFrame | None,
                batch_rows_credits: DataFrame | None, batch_id: int) -> DataFrame:
    """Finish a load of ``batch_id`` that may have stopped part-way.

    Tables whose current version already holds the batch are skipped; the others are
    loaded.  Half-written versions left by the stopped run have no ``_SUCCESS`` and are
    ignored.  Returns ``(table_name, rows, loaded_batch)``.
    """
    tables = tables_of(batch_rows_movies, batch_rows_credits)
    pending = [t for t in tables if warehouse.loaded_batch(t) != batch_id]
    if pending:
        load_batch(spark, warehouse, batch_rows_movies, batch_rows_credits, batch_id, pending).collect()
    out = [(t, warehouse.read(t).count(), warehouse.loaded_batch(t)) for t in tables]
    return spark.createDataFrame(out, "table_name string, rows bigint, loaded_batch bigint")


def backfill(spark: SparkSession, warehouse: Warehouse, movie_feed: DataFrame | None,
             credit_feed: DataFrame | None, first_batch: int, last_batch: int,
             report: bool = True) -> DataFrame | None:
    """Load batches ``first_batch..last_batch`` in ascending order, in one pass per table.

    The result equals loading each batch that has rows one at a time with
    :func:`load_batch`: every merge key ends with the rows of the last batch that
    delivered it (the current version counting as the oldest), and a later batch wins
    even when its file landed first.  Instead of one table rewrite per batch, the
    per-batch tables of the whole range are built together (latest record per movie and
    batch), each table is written once, and the row count after every batch is derived
    from a running sum of per-key changes.  Returns ``(table_name, batch_id, rows)``, or
    None with ``report=False``, which skips the counts and writes each table straight from
    the feed.
    """
    out: list[DataFrame] = []
    in_range = F.col("batch_id").between(first_batch, last_batch)
    chosen = [None if feed is None else feed.where(in_range) for feed in (movie_feed, credit_feed)]
    latest = _Latest(warehouse, *chosen, f"b{first_batch}-{last_batch}", per_batch=True)
    for t in tables_of(movie_feed, credit_feed):
        loaded = warehouse.loaded_batch(t)
        if loaded == last_batch:  # finished by a run that stopped before the other tables
            continue
        if loaded is not None and loaded >= first_batch:
            raise ValueError(f"{t} already holds batch {loaded}; backfill must start after it")
        keys = list(MERGE_KEYS[t])
        per_batch = latest.table(t)
        current = warehouse.read(t).withColumn("batch_id", F.lit(first_batch - 1).cast("bigint"))
        if not report:
            if loaded is None:
                state = state_after_batches(per_batch, t)
            else:  # rows of movies without a new record stay as they are
                movies = latest.movies(t)
                touched = current.join(movies, "movie_id", "left_semi")
                kept = current.join(movies, "movie_id", "left_anti").drop("batch_id")
                state = kept.unionByName(state_after_batches(touched.unionByName(per_batch), t))
            warehouse.write(t, state, batch=last_batch)
            continue
        combined = warehouse.stage(f"{t}-b{first_batch}-{last_batch}", current.unionByName(per_batch))
        warehouse.write(t, state_after_batches(combined, t), batch=last_batch)

        # Row count after each batch: a key's r rows count from its batch until the next
        # batch that delivers the key.
        per_key = combined.groupBy(*keys, "batch_id").agg(F.count(F.lit(1)).alias("r"))
        nxt = F.lead("batch_id").over(Window.partitionBy(*keys).orderBy("batch_id"))
        per_key = per_key.withColumn("next_batch", nxt)
        deltas = per_key.select("batch_id", "r").unionByName(
            per_key.where(F.col("next_batch").isNotNull()).select(
                F.col("next_batch").alias("batch_id"), (-F.col("r")).alias("r")
            )
        )
        by_batch = deltas.groupBy("batch_id").agg(F.sum("r").alias("delta"))
        loaded_batches = latest.feed(t).select("batch_id").distinct()
        running = F.sum("delta").over(Window.orderBy("batch_id").rowsBetween(Window.unboundedPreceding, 0))
        counts = (
            by_batch.join(loaded_batches, "batch_id", "full")
            .fillna(0, ["delta"])
            .withColumn("rows", running.cast("bigint"))
            .join(loaded_batches, "batch_id", "left_semi")
            .select(F.lit(t).alias("table_name"), "batch_id", "rows")
        )
        out.append(counts)
    if not report:
        return None
    if not out:
        return spark.createDataFrame([], "table_name string, batch_id bigint, rows bigint")
    result = out[0]
    for df in out[1:]:
        result = result.unionByName(df)
    return result
