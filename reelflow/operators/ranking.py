"""Ranking the rows of large groups over many tasks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def rank_in_groups(placed: DataFrame, group: str, value: str, name: str = "rank") -> DataFrame:
    """Add each row's rank in its group: 1 plus the number of rows with a higher value.

    ``placed`` comes from :func:`place_by_range` and has been written since, so that every
    row's ``_range`` stays.  Equal values share a range.  Each range is ranked by itself,
    and the rows of the group in the ranges before it are added, which takes one small row
    per range and group.
    """
    sizes = placed.groupBy(group, "_range").agg(F.count(F.lit(1)).alias("_rows"))
    before = F.sum("_rows").over(Window.partitionBy(group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1))
    before = sizes.select(group, "_range", F.coalesce(before, F.lit(0)).alias("_before"))
    within = F.rank().over(Window.partitionBy(group, "_range").orderBy(F.desc(value)))
    ranked = placed.withColumn(name, within).join(before, [group, "_range"])
    return ranked.withColumn(name, (F.col(name) + F.col("_before")).cast("bigint")).drop("_range", "_before")


def place_by_range(df: DataFrame, group: str, value: str) -> DataFrame:
    """Deal rows out by ranges of group and falling value, and number the ranges as ``_range``."""
    return df.repartitionByRange(F.col(group), F.desc(value)).withColumn("_range", F.spark_partition_id())
