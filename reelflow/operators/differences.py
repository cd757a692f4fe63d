"""Comparing two states of a table row by row, with whole rows compared and nulls equal."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def row_counts(before: DataFrame, after: DataFrame) -> DataFrame:
    """Every distinct row of either table with ``n_before`` and ``n_after``, how often each has it.

    One aggregation over all columns does it, which combines equal rows before they are
    shuffled.  Grouping treats nulls as equal, as a join on the columns would not.
    """
    one, none = F.lit(1).cast("bigint"), F.lit(0).cast("bigint")
    both = before.select("*", one.alias("n_before"), none.alias("n_after")).unionByName(
        after.select(*before.columns, none.alias("n_before"), one.alias("n_after"))
    )
    return both.groupBy(*before.columns).agg(F.sum("n_before").alias("n_before"), F.sum("n_after").alias("n_after"))


def added_and_removed(before: DataFrame, after: DataFrame) -> DataFrame:
    """One row ``(added, removed)``: rows only after and rows only before; a changed row is one of each."""
    change = F.col("n_after") - F.col("n_before")
    total = row_counts(before, after).agg(F.sum(F.greatest(change, F.lit(0))).alias("added"), F.sum(F.greatest(-change, F.lit(0))).alias("removed"))
    return total.fillna(0)
