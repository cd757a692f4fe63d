"""Batch jobs: land raw CSV files, read chosen batches, and load batches by key.

A job that loads batch ``b`` starts from the tables as they stand after every earlier
batch.  That starting state is produced by :func:`~reelflow.plans.loads.backfill`,
which computes it in one pass per table and equals loading the earlier batches one by
one; the batch itself is then applied with the ordinary keyed upsert.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelflow.plans.loads import backfill, load_batch
from reelflow.session import fresh_folder
from reelflow.sources import feeds
from reelflow.sources.csv_files import land_csv_files
from reelflow.sources.warehouse import Warehouse
from reelflow.specs import CREDIT_FEED_COLUMNS, MOVIE_FEED_COLUMNS


def _last_batch(df: DataFrame) -> int:
    return int(df.agg(F.max("batch_id")).first()[0])


def _first_batch(df: DataFrame) -> int | None:
    """The lowest batch id, or None where there are no rows."""
    return df.agg(F.min("batch_id")).first()[0]


# -- bronze ----------------------------------------------------------------------------
def scan_bronze_batches(spark, folder, batch_ids: Iterable[int] | None = None):
    """The landed movie rows of the chosen batches exactly as delivered.

    By default, every batch present in the feed is chosen.
    """
    mf = feeds.movie_feed(spark, folder)
    return mf if batch_ids is None else feeds.batches(mf, batch_ids)


def _land(spark, files: DataFrame, columns, label: str):
    root = fresh_folder(spark, f"bronze-{label}")
    return land_csv_files(spark, files, columns, f"{root}/rows", f"{root}/quarantine")


def land_movie_csv_files(spark, folder):
    """Land every raw movie CSV file as text-only bronze rows (short records quarantined)."""
    landed, _ = _land(spark, feeds.movie_csv_files(spark, folder), MOVIE_FEED_COLUMNS, "movies")
    return landed


def land_credit_csv_files(spark, folder):
    """Land every raw credit CSV file as text-only bronze rows (short records quarantined)."""
    landed, _ = _land(spark, feeds.credit_csv_files(spark, folder), CREDIT_FEED_COLUMNS, "credits")
    return landed


# -- keyed loads -----------------------------------------------------------------------
def prepared_warehouse(spark: SparkSession, movie_rows: DataFrame | None, credit_rows: DataFrame | None,
                       through_batch: int, label: str) -> Warehouse:
    """A new warehouse holding the tables after loading every batch up to ``through_batch``."""
    wh = Warehouse(spark, fresh_folder(spark, label))
    firsts = [_first_batch(df) for df in (movie_rows, credit_rows) if df is not None]
    first = min((b for b in firsts if b is not None), default=None)
    if first is not None and through_batch >= first:
        backfill(spark, wh, movie_rows, credit_rows, first, through_batch, report=False)
    return wh


def _batch(df: DataFrame | None, b: int) -> DataFrame | None:
    return None if df is None else df.where(F.col("batch_id") == b)


def load_movie_batch(spark, folder, batch_id: int | None = None):
    """Upsert one batch of movie_feed into the six movie tables on top of all earlier
    batches; by default the feed's last batch."""
    mf = feeds.movie_feed(spark, folder)
    b = _last_batch(mf) if batch_id is None else batch_id
    wh = prepared_warehouse(spark, mf.where(F.col("batch_id") < b), None, b - 1, "load-movies")
    return load_batch(spark, wh, _batch(mf, b), None, b)


def load_credit_batch(spark, folder, batch_id: int | None = None):
    """Upsert one batch of credit_feed into cast and crew on top of all earlier batches;
    by default the feed's last batch."""
    cf = feeds.credit_feed(spark, folder)
    b = _last_batch(cf) if batch_id is None else batch_id
    wh = prepared_warehouse(spark, None, cf.where(F.col("batch_id") < b), b - 1, "load-credits")
    return load_batch(spark, wh, None, _batch(cf, b), b)


def backfill_batches(spark, folder, first_batch: int | None = None, last_batch: int | None = None):
    """Load a range of batches in ascending order into all eight tables; by default every
    batch of both feeds, starting from empty tables.  ``(table_name, batch_id, rows)``."""
    mf, cf = feeds.movie_feed(spark, folder), feeds.credit_feed(spark, folder)
    b1 = min(_first_batch(mf), _first_batch(cf)) if first_batch is None else first_batch
    b2 = max(_last_batch(mf), _last_batch(cf)) if last_batch is None else last_batch
    wh = Warehouse(spark, fresh_folder(spark, "backfill"))
    if b1 > min(_first_batch(mf), _first_batch(cf)):
        backfill(spark, wh, mf.where(F.col("batch_id") < b1), cf.where(F.col("batch_id") < b1),
                 min(_first_batch(mf), _first_batch(cf)), b1 - 1, report=False)
    return backfill(spark, wh, mf, cf, b1, b2)


def daily_load(spark: SparkSession, warehouse: Warehouse, movie_files: DataFrame, credit_files: DataFrame,
               bronze_root: str, batch_id: int) -> DataFrame:
    """Land the day's CSV files of both datasets and upsert them into all eight tables.

    The two datasets load independently: if one fails, the other's tables are still
    loaded, and the failure is raised afterwards.
    """
    results, errors = [], []
    for files, columns, name in ((movie_files, MOVIE_FEED_COLUMNS, "movies"), (credit_files, CREDIT_FEED_COLUMNS, "credits")):
        try:
            day = files.where(F.col("batch_id") == batch_id)
            landed, _ = land_csv_files(spark, day, columns, f"{bronze_root}/{name}", f"{bronze_root}/{name}_quarantine")
            rows = (landed, None) if name == "movies" else (None, landed)
            results.append(load_batch(spark, warehouse, *rows, batch_id))
        except Exception as exc:  # keep the other dataset's load
            errors.append(exc)
    if errors:
        raise errors[0]
    return results[0].unionByName(results[1])


def daily_batch_load(spark, folder, batch_id: int | None = None):
    """One day's load from raw CSV files, on top of feed batches and earlier CSV days.

    By default the last CSV day.  The starting state lands the CSV files of earlier days
    and catches the tables up through the day before.
    """
    mf, cf = feeds.movie_feed(spark, folder), feeds.credit_feed(spark, folder)
    mfiles, cfiles = feeds.movie_csv_files(spark, folder), feeds.credit_csv_files(spark, folder)
    b = max(_last_batch(mfiles), _last_batch(cfiles)) if batch_id is None else batch_id
    bronze = fresh_folder(spark, "daily-bronze")
    earlier_m, _ = land_csv_files(spark, mfiles.where(F.col("batch_id") < b), MOVIE_FEED_COLUMNS,
                                  f"{bronze}/movies", f"{bronze}/movies_quarantine")
    earlier_c, _ = land_csv_files(spark, cfiles.where(F.col("batch_id") < b), CREDIT_FEED_COLUMNS,
                                  f"{bronze}/credits", f"{bronze}/credits_quarantine")
    movie_rows = mf.unionByName(earlier_m)
    credit_rows = cf.unionByName(earlier_c)
    wh = prepared_warehouse(spark, movie_rows, credit_rows, b - 1, "daily")
    return daily_load(spark, wh, mfiles, cfiles, bronze, b)


