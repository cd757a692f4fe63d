"""Latest-record selection: for each key, keep the row last in delivery order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelflow.specs import DELIVERY_ORDER


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str] = DELIVERY_ORDER
) -> DataFrame:
    """One row per key: the one greatest in ``order``.

    Written as ``row_number() == 1`` over a window so that Spark inserts a partial
    per-partition top-1 (``WindowGroupLimit``) before the shuffle: a key that holds a
    large share of all rows (a movie re-sent in every file) reaches the exchange as one
    row per input partition, never as one huge group.  Rows with a null key are dropped.
    """
    w = Window.partitionBy(*keys).orderBy(*[F.col(c).desc() for c in order])
    cond = None
    for k in keys:
        c = F.col(k).isNotNull()
        cond = c if cond is None else cond & c
    return (
        df.where(cond)
        .withColumn("_rank_in_key", F.row_number().over(w))
        .where(F.col("_rank_in_key") == 1)
        .drop("_rank_in_key")
    )


def newer_than(records: DataFrame, ledger: DataFrame, key: str) -> DataFrame:
    """The records that were delivered later than what ``ledger`` has for their key, or not yet at all.

    ``records`` holds each key once.  The ledger has the key and the delivery columns of
    the record that each key's current rows come from.
    """
    def delivery():
        return F.struct(*[F.col(c) for c in DELIVERY_ORDER])

    known = ledger.select(F.col(key).alias("_key"), delivery().alias("_known"))
    joined = records.join(known, records[key] == known["_key"], "left")
    return joined.where(F.col("_known").isNull() | (delivery() > F.col("_known"))).select(*records.columns)
