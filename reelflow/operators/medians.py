"""Exact medians of groups of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Ranges that a group's values are cut into; only those around the middle are sorted.
RANGES = 64


def group_medians(df: DataFrame, group: str, value: Column, name: str) -> DataFrame:
    """``(group, name)``: the median of the non-null values of each group that has some.

    Of an even number of values it is the mean of the two middle ones.  Equal values are
    counted before anything else.  A group's values are then cut into ranges, whose counts
    tell where the middle lies, and only that range is put in order.  The cuts come from a
    sketch; they decide how even the ranges are, not the result.  No task sees a whole group.
    """
    counted = df.select(F.col(group).alias("_group"), value.cast("double").alias("_value")).where("_value IS NOT NULL")
    counted = counted.groupBy("_group", "_value").agg(F.count(F.lit(1)).alias("_n"))
    cuts = counted.groupBy("_group").agg(F.percentile_approx("_value", [n / RANGES for n in range(1, RANGES)], 1000).alias("_cuts"))
    same = F.col("_group").eqNullSafe(F.col("_cut_group"))
    placed = counted.join(cuts.withColumnRenamed("_group", "_cut_group"), same)
    placed = placed.select("_group", "_value", "_n", F.size(F.filter("_cuts", lambda cut: cut < F.col("_value"))).alias("_range"))

    sizes = placed.groupBy("_group", "_range").agg(F.sum("_n").alias("_size"))
    ranges = Window.partitionBy("_group")
    first = F.sum("_size").over(ranges.orderBy("_range")) - F.col("_size")
    sizes = sizes.select("_group", "_range", "_size", first.alias("_first"), F.sum("_size").over(ranges).alias("_all"))
    # Places from 0 of the two middle values, which are one if the number is odd.
    sizes = sizes.withColumn("_low", F.floor((F.col("_all") - 1) / 2)).withColumn("_high", F.floor(F.col("_all") / 2))
    middle = sizes.where("_first <= _high AND _first + _size > _low").select(F.col("_group").alias("_middle_group"), F.col("_range").alias("_middle_range"), "_first", "_low", "_high")

    near = placed.join(middle, F.col("_group").eqNullSafe(F.col("_middle_group")) & (F.col("_range") == F.col("_middle_range")))
    ends = F.col("_first") + F.sum("_n").over(Window.partitionBy("_group", "_range").orderBy("_value"))
    near = near.withColumn("_end", ends)
    at = [F.max(F.when((F.col(place) < F.col("_end")) & (F.col(place) >= F.col("_end") - F.col("_n")), F.col("_value"))) for place in ("_low", "_high")]
    return near.groupBy(F.col("_group").alias(group)).agg((at[0] / 2 + at[1] / 2).alias(name))
