"""Near-duplicate embeddings, found by cross-polytope hashing."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelflow.llm.groups import components, in_blocks, link_classes, map_groups, merge, pairs, staged
from reelflow.llm.vectors import is_finite, matrix

THRESHOLD = 0.98
#: Independent tables, and rotations whose hashes together name a bucket of a table.
#: In 64 dimensions two vectors of cosine 0.98 share no bucket with a chance under 0.0001.
TABLES, ROTATIONS = 8, 2
#: Pairs whose vectors are compared at once.
COMPARED = 1 << 15


def hadamard(x: np.ndarray) -> np.ndarray:
    """Fast Walsh-Hadamard transform of each row; row lengths are powers of two."""
    n, size = x.shape
    half = 1
    while half < size:
        x = x.reshape(n, -1, 2, half)
        x = np.stack([x[:, :, 0] + x[:, :, 1], x[:, :, 0] - x[:, :, 1]], axis=2)
        half *= 2
    return x.reshape(n, size)


def corners(x: np.ndarray, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """The nearest and the second nearest corner of a randomly turned cross-polytope.

    Three rounds of random signs and a Hadamard transform act as a random rotation.  A
    corner is a coordinate and its sign.
    """
    size = 1 << max(x.shape[1] - 1, 1).bit_length()
    turned = np.zeros((len(x), size))
    turned[:, : x.shape[1]] = x
    for signs in np.random.default_rng(seed).choice([-1.0, 1.0], (3, size)):
        turned = hadamard(turned * signs) / np.sqrt(size)
    order = np.argpartition(-np.abs(turned), 1, axis=1)[:, :2]
    values = np.take_along_axis(turned, order, axis=1)
    order, swap = 2 * order + (values < 0), np.abs(values[:, 0]) < np.abs(values[:, 1])
    return np.where(swap, order[:, 1], order[:, 0]), np.where(swap, order[:, 0], order[:, 1])


def probes(x: np.ndarray) -> np.ndarray:
    """For each vector its bucket in every table and, as probes, the next best ones.

    A probe takes the second nearest corner for one of the table's rotations.
    """
    found = []
    for table in range(TABLES):
        nearest, second = zip(*(corners(x, table * ROTATIONS + r) for r in range(ROTATIONS)), strict=True)
        for changed in range(-1, ROTATIONS):
            bucket = np.full(len(x), table)
            for r in range(ROTATIONS):
                bucket = bucket * (4 * x.shape[1] + 4) + (second if r == changed else nearest)[r]
            found.append(bucket)
    return np.stack(found, axis=1)


def _buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        vectors = batch.column("vector")
        sizes = vectors.value_lengths().to_numpy()
        for size in np.unique(sizes):
            part = batch.filter(pa.array(sizes == size))
            found = probes(matrix(part.column("vector")))
            buckets = pa.ListArray.from_arrays(np.arange(0, found.size + 1, found.shape[1], np.int32), found.ravel())
            yield pa.RecordBatch.from_arrays([part.column("node"), buckets], names=["node", "buckets"])


def _found_links(columns: dict[str, pa.Array], share_end: np.ndarray) -> pa.RecordBatch:
    """Verify the pairs of a bucket by their cosine; connected vectors become a star.

    Pairs that others already connect need no comparison.
    """
    nodes, label = columns["node"].to_numpy(), np.arange(len(share_end))
    # Rows of one length lie together, so that each share is a matrix.
    values, offsets = columns["vector"].flatten().to_numpy(), np.cumsum([0, *columns["vector"].value_lengths().to_numpy()])
    lengths = np.diff(offsets)
    for i, j in pairs(columns, share_end):
        for start in range(0, len(i), COMPARED):
            a, b = i[start : start + COMPARED], j[start : start + COMPARED]
            apart = label[a] != label[b]
            a, b = a[apart], b[apart]
            for size in np.unique(lengths[a]):
                here = lengths[a] == size
                each = np.arange(size)
                cosine = np.einsum("ij,ij->i", values[offsets[a[here], None] + each], values[offsets[b[here], None] + each])
                label = merge(label, a[here][cosine >= THRESHOLD], b[here][cosine >= THRESHOLD])
    linked = np.flatnonzero(label != np.arange(len(nodes)))
    return pa.RecordBatch.from_arrays([pa.array(nodes[linked]), pa.array(nodes[label[linked]])], names=["a", "b"])


def _count_links(columns: dict[str, pa.Array], share_end: np.ndarray) -> pa.RecordBatch:
    """Per vector, how many of its share it links with, and one of them."""
    nodes, copies = columns["node"].to_numpy(), columns["copies"].to_numpy()
    a, b, side = (columns[name].to_numpy() for name in ("_a", "_b", "_side"))
    links, other = np.zeros(len(nodes), np.int64), np.arange(len(nodes))
    start = 0
    while start < len(nodes):
        stop = share_end[start]
        share = matrix(columns["vector"].slice(start, stop - start))
        alike = share @ share.T >= THRESHOLD
        np.fill_diagonal(alike, False)
        if a[start] != b[start]:
            alike &= side[start:stop, None] != side[start:stop]
        links[start:stop] = alike @ copies[start:stop]
        other[start:stop] = merge(np.arange(stop - start), *np.nonzero(np.triu(alike))) + start
        start = stop
    linked = links > 0
    return pa.RecordBatch.from_arrays([pa.array(x[linked]) for x in (nodes, nodes[other], links)], names=["a", "b", "links"])


def near_duplicate_embeddings(embeddings: DataFrame, key: str = "vec_id", vector: str = "embedding", label: str = "label") -> DataFrame:
    """Link vectors of equal label whose cosine, in double precision, is 0.98 or more.

    Returns for every row ``key``, ``component_id``: the smallest key that links lead to,
    its own included; ``n_links``: the number of other vectors linked directly; and
    ``kept``: whether the row's key is its component's.

    Equal vectors of a label become one node.  Nodes that share a bucket are candidates,
    verified where they meet; then every component counts its links exactly.  Large
    buckets and components are dealt out in blocks, and tasks return counts and stars,
    never all pairs.

    Vectors that are null, empty, zero or hold a null or non-finite component link with
    nothing, nor do rows without a label or vectors of different lengths.  Rows that
    repeat a key are vectors of their own.  Other columns are ignored.
    """
    length = F.sqrt(F.aggregate("_vector", F.lit(0.0), lambda total, x: total + x * x))
    rows = embeddings.select(F.col(key), F.col(label).alias("_label"), F.col(vector).cast("array<double>").alias("_vector"))
    usable = is_finite(F.col("_vector")) & F.col("_label").isNotNull() & (length > 0)
    rows = staged(rows.withColumn("node", F.when(usable, F.xxhash64("_label", "_vector"))), "vectors")
    unit = F.transform("_vector", lambda x: x / F.col("_length"))
    nodes = rows.where("node IS NOT NULL").groupBy("node").agg(F.count(F.lit(1)).alias("copies"), F.first("_label").alias("_label"), F.first("_vector").alias("_vector"))
    nodes = staged(nodes.withColumn("_length", length).select("node", "copies", "_label", unit.alias("vector")), "unit-vectors")

    hashed = nodes.select("node", "vector").mapInArrow(_buckets, "node long, buckets array<long>").join(nodes.select("node", "_label", F.size("vector").alias("_size")), "node")
    buckets = hashed.select("node", F.explode("buckets").alias("_bucket"), "_label", "_size").select("node", F.xxhash64("_label", "_size", "_bucket").alias("bucket")).distinct()
    candidates = in_blocks(buckets, "bucket", "node").join(nodes.select("node", "vector"), "node")
    found = components(map_groups(candidates, "bucket", _found_links, "a long, b long"))
    members = in_blocks(found, "component", "node").join(nodes.select("node", "copies", "vector"), "node")
    links = staged(map_groups(members, "component", _count_links, "a long, b long, links long"), "links")
    return link_classes(rows.select(key, "node"), links, key, "component_id")
