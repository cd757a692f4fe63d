"""Keep tables current from a stream of landed feed files.

The stream's state is a table of each movie's latest delivery (batch, landing time, file,
line).  Each micro-batch is reduced to its own latest
record per movie, and a record replaces the stored one only when it is later in
delivery order, so a late file of an older batch never overwrites a newer record and a
replayed file changes nothing.  Derived tables are then replaced only for the movies
whose record changed, and each table version is tagged with the micro-batch id: after
a restart, a micro-batch that was already applied to a table is skipped for it.  The state
is written last, so a restarted micro-batch finds the same records for tables it missed.

Structured Streaming's checkpoint records the files read; ``foreachBatch`` applies each
micro-batch exactly once per table given the version tags.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelflow.operators.survivors import latest_per_key, newer_than
from reelflow.operators.upsert import upsert
from reelflow.plans.analytics import revenue_by_genre_of
from reelflow.plans.tables import table_of
from reelflow.sources.warehouse import Warehouse
from reelflow.specs import CAST, CREW, DELIVERY_ORDER

LATEST = "_latest_records"


def newer_records(warehouse: Warehouse, batch: DataFrame, key: str, epoch: int) -> DataFrame | None:
    """The micro-batch's records that are later than their movies' latest deliveries.

    Returns None when the state already holds this micro-batch, and so do all tables.
    """
    loaded = warehouse.loaded_batch(LATEST)
    if loaded is not None and loaded >= epoch:
        return None
    winners = newer_than(latest_per_key(batch, [key]), warehouse.read(LATEST), key)
    return warehouse.stage(f"winners-{epoch}", winners)


def changed_movies(warehouse: Warehouse, winners: DataFrame, key: str, epoch: int) -> DataFrame:
    """The ids of the movies with a newer record, as a small file of their own.

    Spark sends it to every task instead of shuffling the tables that it is looked up in.
    """
    return warehouse.stage(f"changed-{epoch}", winners.select(F.col(key).alias("movie_id")))


def remember(warehouse: Warehouse, winners: DataFrame, key: str, epoch: int) -> None:
    """Record the deliveries that a micro-batch brought, once every table has them."""
    current = warehouse.read(LATEST)
    warehouse.write(LATEST, upsert(current, winners.select(*current.columns), [key]), batch=epoch)


def _state_schema(stream: DataFrame, key: str) -> T.StructType:
    return T.StructType([stream.schema[name] for name in (key, *DELIVERY_ORDER)])


def _replace_movies(warehouse: Warehouse, table: str, rows: DataFrame, changed_ids: DataFrame, epoch: int) -> None:
    """Replace all rows of the changed movies in ``table`` with ``rows``."""
    loaded = warehouse.loaded_batch(table)
    if loaded is not None and loaded >= epoch:
        return
    current = warehouse.read(table)
    kept = current.join(changed_ids, "movie_id", "left_anti")
    warehouse.write(table, kept.unionByName(rows.select(*current.columns)), batch=epoch)


def _run(stream: DataFrame, checkpoint: str, handle: Callable[[DataFrame, int], None]) -> None:
    query = (
        stream.writeStream.foreachBatch(handle)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def stream_movies(stream: DataFrame, warehouse: Warehouse, checkpoint: str) -> None:
    """Keep ``movies`` current from a stream of movie_feed rows."""
    warehouse.schemas[LATEST] = _state_schema(stream, "id")

    def handle(batch: DataFrame, epoch: int) -> None:
        winners = newer_records(warehouse, batch, "id", epoch)
        if winners is None:
            return
        changed = changed_movies(warehouse, winners, "id", epoch)
        _replace_movies(warehouse, "movies", table_of("movies", winners), changed, epoch)
        remember(warehouse, winners, "id", epoch)

    _run(stream, checkpoint, handle)


def stream_credits(stream: DataFrame, warehouse: Warehouse, checkpoint: str) -> None:
    """Keep ``cast`` and ``crew`` current from a stream of credit_feed rows."""
    warehouse.schemas[LATEST] = _state_schema(stream, "movie_id")

    def handle(batch: DataFrame, epoch: int) -> None:
        winners = newer_records(warehouse, batch, "movie_id", epoch)
        if winners is None:
            return
        changed = changed_movies(warehouse, winners, "movie_id", epoch)
        for spec in (CAST, CREW):
            _replace_movies(warehouse, spec.name, table_of(spec.name, winners), changed, epoch)
        remember(warehouse, winners, "movie_id", epoch)

    _run(stream, checkpoint, handle)


FIGURES_SCHEMA = T.StructType([
    T.StructField("genre", T.StringType()), T.StructField("n_movies", T.LongType()),
    T.StructField("total_revenue", T.DoubleType()), T.StructField("avg_revenue", T.DoubleType()),
    T.StructField("median_revenue", T.DoubleType()),
])


def stream_genre_revenue(stream: DataFrame, warehouse: Warehouse, checkpoint: str) -> None:
    """Keep ``movies`` and ``genres`` current and publish revenue-by-genre figures after
    every micro-batch (table ``genre_revenue``)."""
    warehouse.schemas[LATEST] = _state_schema(stream, "id")
    warehouse.schemas["genre_revenue"] = FIGURES_SCHEMA

    def handle(batch: DataFrame, epoch: int) -> None:
        winners = newer_records(warehouse, batch, "id", epoch)
        if winners is None:
            return
        changed = changed_movies(warehouse, winners, "id", epoch)
        _replace_movies(warehouse, "movies", table_of("movies", winners), changed, epoch)
        _replace_movies(warehouse, "genres", table_of("genres", winners), changed, epoch)
        loaded = warehouse.loaded_batch("genre_revenue")
        if loaded is None or loaded < epoch:
            figures = revenue_by_genre_of(warehouse.read("movies"), warehouse.read("genres"))
            warehouse.write("genre_revenue", figures, batch=epoch)
        remember(warehouse, winners, "id", epoch)

    _run(stream, checkpoint, handle)


def feed_stream(spark: SparkSession, source_dir: str, schema: T.StructType, files_per_trigger: int = 1) -> DataFrame:
    """A stream of landed feed files in arrival order, ``files_per_trigger`` at a time."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_trigger)
        .option("latestFirst", "false")
        .parquet(source_dir)
    )


