"""Explode a JSON-array cell into child rows: parse, fill placeholders, collapse repeats."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelflow.functions.parse import json_elements
from reelflow.specs import ChildSpec


def explode_child(df: DataFrame, spec: ChildSpec, parents: Sequence[str]) -> DataFrame:
    """Child rows of ``spec`` from a frame holding one record per movie.

    ``df`` carries the ``parents`` columns (the movie key first) and the spec's JSON
    column.  Each readable element gives one row; fields listed in ``spec.fills`` are
    filled when null.  A record with no elements (null, [], cut-off or malformed cell)
    gives exactly one placeholder row whose filled fields hold their fill values and whose
    other fields are null.  Rows equal in the parents and ``spec.distinct_on`` collapse
    into the first of them in array order.

    The collapse happens inside each record's array, so no row is grouped or shuffled and a
    task holds one record's elements at a time.
    """
    fields = [f.name for f in spec.element.fields]
    elems = json_elements(spec.json_column, spec.element)
    filled = F.transform(
        elems,
        lambda x: F.struct(
            *[
                (F.coalesce(x[f], F.lit(spec.fills[f])) if f in spec.fills else x[f]).alias(f)
                for f in fields
            ]
        ),
    )
    placeholder = F.array(
        F.struct(
            *[
                (F.lit(spec.fills[f]) if f in spec.fills else F.lit(None))
                .cast(spec.element[f].dataType)
                .alias(f)
                for f in fields
            ]
        )
    )
    # Each column is computed once, since the next step reads it more than once.
    parsed = df.select(*parents, filled.alias("_els"))
    els = F.when(F.coalesce(F.size("_els"), F.lit(0)) > 0, F.col("_els")).otherwise(placeholder)
    complete = parsed.select(*parents, els.alias("_els"))

    def told_apart_by(x):
        return F.struct(*[x[f].alias(f) for f in spec.distinct_on])

    # Few records repeat an element; only theirs are sorted, so that equal ones lie next to
    # each other, the first of the array in front.
    alike = F.size(F.array_distinct(F.transform("_els", lambda x: F.xxhash64(told_apart_by(x))))) < F.size("_els")
    placed = F.transform("_els", lambda x, i: F.struct(told_apart_by(x).alias("key"), i.alias("pos"), x.alias("el")))
    ordered = complete.select(*parents, "_els", F.when(alike, F.sort_array(placed)).alias("_sorted"))
    first = F.filter("_sorted", lambda x, i: (i == 0) | ~x["key"].eqNullSafe(F.get("_sorted", i - 1)["key"]))
    kept = F.when(F.col("_sorted").isNull(), F.col("_els")).otherwise(F.transform(first, lambda x: x["el"]))
    return ordered.select(*parents, F.explode(kept).alias("_el")).select(*parents, *[F.col("_el")[f].alias(f) for f in spec.columns])
