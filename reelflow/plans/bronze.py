"""Keeping landed records in files of a useful size."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelflow.plans.batches import land_credit_csv_files, land_movie_csv_files
from reelflow.session import fresh_folder
from reelflow.sources import feeds
from reelflow.sources.warehouse import Warehouse

#: Full files that one task writes of a batch before the batch is split over more tasks.
FILES_PER_TASK = 100


def bronze_store(spark: SparkSession, root: str, schemas: dict[str, T.StructType]) -> Warehouse:
    """Landed records by dataset; readers see the current version until the next one is complete."""
    return Warehouse(spark, root, schemas)


def compact(store: Warehouse, dataset: str, rows_per_file: int = 500) -> DataFrame:
    """Rewrite a dataset's rows so that every file holds one batch and at most ``rows_per_file`` rows.

    Every row and column stays as it is, repeated rows included.  A batch is dealt out to
    one task, or to several if it fills many files.  As each of them leaves at most one
    file part full, a batch has at most twice the files its rows need.  Returns
    ``(batch_id, rows, files, largest_file)`` as read back.
    """
    rows = store.read(dataset)
    tasks = F.ceil(F.count(F.lit(1)) / (rows_per_file * FILES_PER_TASK))
    sizes = rows.groupBy("batch_id").agg(tasks.alias("_tasks"))
    # The place in the source file spreads a batch evenly, and again alike if a task is repeated.
    share = F.pmod(F.xxhash64("source_file", "line_no"), F.col("_tasks")).alias("_share")
    dealt = rows.join(sizes, "batch_id").select(*rows.columns, share).repartition("batch_id", "_share").drop("_share")
    store.write(dataset, dealt, partition_by=("batch_id",), rows_per_file=rows_per_file)
    files = store.read(dataset).groupBy("batch_id", F.col("_metadata.file_path").alias("file")).agg(F.count(F.lit(1)).alias("rows"))
    return files.groupBy("batch_id").agg(F.sum("rows").alias("rows"), F.count(F.lit(1)).alias("files"), F.max("rows").alias("largest_file"))


def compact_bronze_files(spark, folder, n: int = 500):
    """Pack all landed records, those of the raw CSV files included, into files of at most ``n`` rows.

    Returns ``(dataset, batch_id, rows, files, largest_file)``.
    """
    landed = {
        "movies": feeds.movie_feed(spark, folder).unionByName(land_movie_csv_files(spark, folder)),
        "credits": feeds.credit_feed(spark, folder).unionByName(land_credit_csv_files(spark, folder)),
    }
    store = bronze_store(spark, fresh_folder(spark, "bronze"), {name: rows.schema for name, rows in landed.items()})
    result = None
    for name, rows in landed.items():
        store.write(name, rows)
        found = compact(store, name, n).select(F.lit(name).alias("dataset"), "*")
        result = found if result is None else result.unionByName(found)
    return result
