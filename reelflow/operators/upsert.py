"""Keyed upsert of a source table into a target table, as DataFrame joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def upsert(target: DataFrame, source: DataFrame, keys: Sequence[str],
           update: bool = True, insert: bool = True) -> DataFrame:
    """Target rows whose key is not in ``source``, plus the source rows.

    A key present in ``source`` has all its target rows replaced by all its source rows
    (``update``); a source key absent from the target is added (``insert``).  Nothing
    else is deleted.  With ``update=False`` matched keys keep their target rows; with
    ``insert=False`` only source rows whose key already exists are taken.

    Both joins are on the key columns only, so Spark can broadcast the batch's keys when
    adaptive execution measures them small and falls back to a sort-merge join otherwise.
    """
    keys = list(keys)
    source_keys = source.select(*keys).distinct()
    if update and insert:
        return target.join(source_keys, keys, "left_anti").unionByName(source)
    if update:
        target_keys = target.select(*keys).distinct()
        return target.join(source_keys, keys, "left_anti").unionByName(
            source.join(target_keys, keys, "left_semi")
        )
    if insert:
        target_keys = target.select(*keys).distinct()
        return target.unionByName(source.join(target_keys, keys, "left_anti"))
    return target


def key_changes(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row ``(new_keys, replaced_keys)``: distinct source keys absent from and present
    in the target."""
    keys = list(keys)
    sk = source.select(*keys).distinct()
    # Most target rows have other keys; they drop out before the rest is made distinct.
    tk = target.select(*keys).join(sk, keys, "left_semi").distinct().withColumn("_present", F.lit(True))
    joined = sk.join(tk, keys, "left")
    return joined.agg(
        F.count(F.when(F.col("_present").isNull(), 1)).alias("new_keys"),
        F.count(F.col("_present")).alias("replaced_keys"),
    )
