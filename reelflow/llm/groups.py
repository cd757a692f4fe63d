"""Comparing the members of groups in Spark tasks, however large a group is."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelflow.session import checkpoint_root, fresh_folder

#: Members that a task compares with each other at once, or with as many others.
BLOCK_ROWS = 512
#: Pairs held in memory at once.
PAIRS = 1 << 18


def staged(df: DataFrame, label: str) -> DataFrame:
    """Write a table to the shared folder and read it back: later steps do not repeat its work."""
    folder = fresh_folder(df.sparkSession, label)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def in_blocks(members: DataFrame, group: str, member: str, weight: Column | None = None, block_weight: int = 1) -> DataFrame:
    """Lay out groups of two members or more so that every pair meets in exactly one task.

    A group is dealt into blocks of about ``BLOCK_ROWS`` members, or of ``block_weight``
    if their weights add up to more.  Every pair of blocks (``_a`` <= ``_b``) is a task's
    share; a member appears once for each block of its group, with its own as ``_side``.
    """
    sizes = members.groupBy(group).agg(F.count(F.lit(1)).alias("_n"), F.sum(F.lit(0) if weight is None else weight).alias("_weight"))
    blocks = F.greatest(F.ceil(F.col("_n") / BLOCK_ROWS), F.ceil(F.col("_weight") / block_weight)).cast("int")
    sized = members.join(sizes.where("_n > 1").select(group, blocks.alias("_blocks")), group)
    sided = sized.withColumn("_side", F.pmod(F.xxhash64(F.lit("side"), member), "_blocks").cast("int"))
    each = sided.withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)))
    return each.select(*members.columns, "_side", F.least("_side", "_other").alias("_a"), F.greatest("_side", "_other").alias("_b"))


def map_groups(blocks: DataFrame, group: str, run: Callable[[dict[str, pa.Array], np.ndarray], pa.RecordBatch | None], schema: str) -> DataFrame:
    """Call ``run`` with whole shares of groups, many small ones at once.

    It gets the columns and, for each row, the end of its share; shares lie one after the
    other.  Memory holds an Arrow batch and one share.
    """

    def whole_shares(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: pa.Table | None = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            table = table if held is None else pa.concat_tables([held, table])
            starts = share_starts(table)
            if starts[-1]:
                yield from work(table.slice(0, starts[-1]))
            held = table.slice(starts[-1])
        if held is not None and len(held):
            yield from work(held)

    def share_starts(table: pa.Table) -> np.ndarray:
        new = np.zeros(len(table), bool)
        new[:1] = True
        for name in (group, "_a", "_b"):
            values = table[name].to_numpy()
            new[1:] |= values[1:] != values[:-1]
        return np.flatnonzero(new)

    def work(table: pa.Table) -> Iterator[pa.RecordBatch]:
        starts = share_starts(table)
        lengths = np.diff(starts, append=len(table))
        columns = {name: table[name].combine_chunks() for name in table.column_names}
        if (result := run(columns, np.repeat(starts + lengths, lengths))) is not None and result.num_rows:
            yield result

    dealt = blocks.repartition(group, "_a", "_b").sortWithinPartitions(group, "_a", "_b")
    return dealt.mapInArrow(whole_shares, schema)


def pairs(columns: dict[str, pa.Array], share_end: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows i < j of every pair that a task has to compare, some at a time."""
    a, b, side = (columns[name].to_numpy() for name in ("_a", "_b", "_side"))
    rows = np.arange(len(share_end))
    partners = share_end - rows - 1
    reached = np.cumsum(partners)
    start = 0
    while start < len(rows):
        stop = max(start + 1, int(np.searchsorted(reached, (reached[start - 1] if start else 0) + PAIRS, "right")))
        n = partners[start:stop]
        i = np.repeat(rows[start:stop], n)
        j = i + 1 + np.arange(len(i)) - np.repeat(np.cumsum(n) - n, n)
        # Pairs within a block belong to that block's own share.
        here = (a[i] == b[i]) | (side[i] != side[j])
        yield i[here], j[here]
        start = stop


def merge(label: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Give linked rows, and all that have their labels, the smallest row's label."""
    while len(i):
        x, y = label[i], label[j]
        apart = x != y
        i, j, x, y = i[apart], j[apart], x[apart], y[apart]
        np.minimum.at(label, np.maximum(x, y), np.minimum(x, y))
        while (label != label[label]).any():
            label = label[label]
    return label


def components(edges: DataFrame) -> DataFrame:
    """Connected components of ``(a, b)`` edges between 64-bit nodes: ``node, component``.

    Every node that has an edge to another one comes with its component's smallest node.
    Edges turn into stars around the smallest nodes by alternating two steps: nodes hand
    their larger neighbours, then their smaller ones, to the smallest neighbour.  The
    steps are joins and aggregations, and take few rounds even for long chains.
    """
    checkpoint_root(edges.sparkSession)
    down = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    before = None
    while True:
        state = tuple(down.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if state == before:
            return down.select(F.col("a").alias("node"), F.col("b").alias("component")).union(down.select("b", "b").distinct())
        before = state
        both = down.union(down.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("_least")).select("a", F.least("a", "_least").alias("_least"))
        larger = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("_least").alias("b")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("_least"))
        smaller = larger.join(least, "a").where("b <> _least").select(F.col("b").alias("a"), F.col("_least").alias("b"))
        down = smaller.union(least.select("a", "_least")).distinct().checkpoint()


def link_classes(rows: DataFrame, links: DataFrame, key: str, class_name: str) -> DataFrame:
    """``key``, its class, ``n_links`` and ``kept`` for every row.

    ``rows`` has ``key`` and ``node``, which copies share and which is null where a row
    links with nothing.  ``links`` has, for nodes ``a``, numbers of rows linked beside
    copies (``links``) and a linked node each (``b``).  The class is the smallest key that
    links lead to, and the row that holds it is kept.
    """
    copies = rows.where("node IS NOT NULL").groupBy("node").agg(F.count(F.lit(1)).alias("_copies"), F.min(key).alias("_one"))
    totals = links.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("_links"))
    n_links = F.coalesce("_links", F.lit(0)) + F.col("_copies") - 1
    linked = copies.join(totals, "node", "left").join(components(links), "node", "left").withColumn("n_links", n_links).where("n_links > 0")
    linked = staged(linked.select("node", "n_links", F.coalesce("component", "node").alias("component"), "_one"), "linked")
    least = linked.groupBy("component").agg(F.min("_one").alias("_class"))
    joined = rows.join(linked.join(least, "component").select("node", "n_links", "_class"), "node", "left")
    found = F.when(F.col("n_links").isNull(), F.col(key)).otherwise(F.col("_class"))
    return joined.select(key, found.alias(class_name), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.col(key).eqNullSafe(found).alias("kept"))
