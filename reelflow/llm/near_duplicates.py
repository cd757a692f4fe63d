"""Joining documents whose word n-grams are alike, with Bayesian pruning of candidates."""

from __future__ import annotations

from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelflow.llm.groups import components, in_blocks, link_classes, map_groups, merge, pairs, staged
from reelflow.llm.slices import map_texts

#: Words of a shingle, and least Jaccard similarity of linked documents.
NGRAM, THRESHOLD = 5, 0.8
#: MinHash values come in bands; documents that agree on one whole band are candidates.
#: Two documents of similarity 0.8 share no band with a probability of 0.00003.
BANDS, BAND_VALUES = 20, 4
#: Values compared before each decision, and the chance of reaching the threshold below
#: which a pair is dropped.
STEP, TOLERANCE = 16, 1e-4
#: Shingles of a block of documents that are compared exactly.
BLOCK_SHINGLES = 1_000_000

_MIX = np.uint64(0xBF58476D1CE4E5B9)
_BASE = np.uint64(0x100000001B3)
_IS_WORD = np.array([chr(b).isalnum() or b >= 0x80 for b in range(256)])
_FACTORS = np.random.default_rng(20).integers(1, 2**63, BANDS * BAND_VALUES, np.uint64) * np.uint64(2) + np.uint64(1)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * _MIX
    return x ^ (x >> np.uint64(29))


def shingles(text: str, n: int = NGRAM) -> np.ndarray:
    """Sorted distinct 64-bit hashes of a text's runs of ``n`` words.

    Words are runs of ASCII letters, digits and all characters beyond ASCII, in lower
    case.  A text of fewer than ``n`` words has one shingle of them all, one without
    words has none.
    """
    data = np.frombuffer(text.lower().encode(), np.uint8)
    edges = np.flatnonzero(np.diff(_IS_WORD[data], prepend=False, append=False))
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.zeros(0, np.uint64)
    # A word's hash is the polynomial of its bytes, by Horner's rule for all words at once.
    words = np.zeros(len(starts), np.uint64)
    lengths = ends - starts
    longest = min(int(lengths.max()), 32)
    for k in range(longest):
        more = np.flatnonzero(lengths > k)
        words[more] = words[more] * _BASE + data[starts[more] + k] + np.uint64(1)
    for at in np.flatnonzero(lengths > longest).tolist():
        for k in range(longest, lengths[at], 8):  # long words are rare: eight bytes a step
            part = data[starts[at] + k : min(starts[at] + k + 8, ends[at])].tobytes().ljust(8, b"\0")
            words[at] = _mixed((words[at : at + 1] ^ np.frombuffer(part, "<u8")) * _BASE)[0]
    words = _mixed(words)
    n = min(n, len(words))
    runs = np.zeros(len(words) - n + 1, np.uint64)
    for k in range(n):
        runs = _mixed(runs * _BASE + words[k : k + len(runs)])
    return np.unique(runs)


def minhash(hashes: np.ndarray) -> np.ndarray:
    """The smallest hash of a non-empty set under each of ``BANDS * BAND_VALUES`` permutations."""
    least = np.full(len(_FACTORS), 2**64 - 1, np.uint64)
    for at in range(0, len(hashes), 512):
        least = np.minimum(least, np.multiply.outer(_FACTORS, hashes[at : at + 512]).min(axis=1))
    return _mixed(least)


def fewest_matches(compared: int, threshold: float = THRESHOLD, tolerance: float = TOLERANCE) -> int:
    """Matches among ``compared`` MinHash values below which a pair is dropped.

    With all similarities equally likely beforehand, the similarity after m matches of n
    values has a Beta(m + 1, n - m + 1) distribution.  Its share above the threshold t is
    the chance of at most m successes in n + 1 trials of probability t.
    """
    chance = 0.0
    for matches in range(compared + 1):
        chance += comb(compared + 1, matches) * threshold**matches * (1 - threshold) ** (compared + 1 - matches)
        if chance >= tolerance:
            return matches
    return compared


def _fingerprints(docs: DataFrame, key: str, text: str) -> DataFrame:
    """``key``, the node that stands for the text's shingles, their number, bands and MinHash values."""

    def run(texts: list[str], _: pa.RecordBatch) -> list[pa.Array]:
        nodes, sizes, bands, values = [], [], [], []
        for content in texts:
            hashes = shingles(content)
            sizes.append(len(hashes))
            nodes.append(_node(hashes))
            least = minhash(hashes) if len(hashes) else None
            values.append(None if least is None else least.astype("<u2").tobytes())
            bands.append(None if least is None else _bands(least))
        return [pa.array(nodes, pa.int64()), pa.array(sizes, pa.int32()), pa.array(bands, pa.list_(pa.int64())), pa.array(values, pa.binary())]

    added = T.StructType.fromDDL("node long, n_shingles int, bands array<bigint>, minhash binary")
    return map_texts(docs, text, [key], added, lambda: run)


def _node(hashes: np.ndarray) -> int:
    """A 64-bit digest of a set of shingles, the same for all copies."""
    return int(_mixed(_mixed(hashes * _BASE).sum(keepdims=True)).view(np.int64)[0])


def _bands(least: np.ndarray) -> np.ndarray:
    rows = least.reshape(BANDS, BAND_VALUES)
    keys = np.arange(BANDS, dtype=np.uint64)
    for k in range(BAND_VALUES):
        keys = _mixed(keys * _BASE + rows[:, k])
    return keys.view(np.int64)


def _likely_links(columns: dict[str, pa.Array], share_end: np.ndarray) -> pa.RecordBatch:
    """Compare MinHash values a few at a time and drop pairs that are unlikely to reach the threshold.

    Pairs that others already connect need no comparison.  What stays is given as a star
    around one member of each connected set.
    """
    nodes = columns["node"].to_numpy()
    values = np.frombuffer(b"".join(columns["minhash"].to_pylist()), "<u2").reshape(len(nodes), -1)
    label = np.arange(len(nodes))
    for i, j in pairs(columns, share_end):
        apart = label[i] != label[j]
        i, j = i[apart], j[apart]
        matches = np.zeros(len(i), np.int64)
        for start in range(0, values.shape[1], STEP):
            stop = start + STEP
            matches += (values[i, start:stop] == values[j, start:stop]).sum(axis=1)
            alive = matches >= fewest_matches(stop)
            i, j, matches = i[alive], j[alive], matches[alive]
        label = merge(label, i, j)
    linked = np.flatnonzero(label != np.arange(len(nodes)))
    return pa.RecordBatch.from_arrays([pa.array(nodes[linked]), pa.array(nodes[label[linked]])], names=["a", "b"])


def _exact_links(columns: dict[str, pa.Array], share_end: np.ndarray) -> pa.RecordBatch:
    """Per member, how many documents of its share it links with, and a linked member of its set."""
    nodes, copies = columns["node"].to_numpy(), columns["copies"].to_numpy()
    a, b, side = (columns[name].to_numpy() for name in ("_a", "_b", "_side"))
    links, label = np.zeros(len(nodes), np.int64), np.arange(len(nodes))
    start = 0
    while start < len(nodes):
        stop = share_end[start]
        sets = [np.frombuffer(x.as_py(), "<u8") for x in columns["shingles"][start:stop]]
        alike = similar(sets)
        if a[start] != b[start]:
            alike &= side[start:stop, None] != side[start:stop]
        links[start:stop] = alike @ copies[start:stop]
        i, j = np.nonzero(np.triu(alike))
        label[start:stop] = merge(np.arange(stop - start), i, j) + start
        start = stop
    linked = links > 0
    return pa.RecordBatch.from_arrays([pa.array(x[linked]) for x in (nodes, nodes[label], links)], names=["a", "b", "links"])


def similar(sets: list[np.ndarray], threshold: float = THRESHOLD) -> np.ndarray:
    """Whether each two of some sets have a Jaccard similarity of the threshold or more."""
    sizes = np.array([len(x) for x in sets])
    _, column, uses = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(len(sets)), sizes)
    shared = uses[column] > 1  # others are in no intersection
    column, owner = np.unique(column[shared], return_inverse=True)[1], owner[shared]
    order = np.argsort(column, kind="stable")
    column, owner = column[order], owner[order]
    common = np.zeros((len(sets), len(sets)), np.float64)
    width = 4096
    for first in range(0, column[-1] + 1 if len(column) else 0, width):
        begin, end = np.searchsorted(column, [first, first + width])
        present = np.zeros((len(sets), min(width, column[-1] + 1 - first)), np.float32)
        present[owner[begin:end], column[begin:end] - first] = 1
        common += present @ present.T
    alike = common * (1 + threshold) >= threshold * (sizes[:, None] + sizes) - 1e-6
    np.fill_diagonal(alike, False)
    return alike


def ngram_jaccard_join(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Link documents whose sets of five-word shingles have a Jaccard similarity of 0.8 or more.

    Returns for every row ``key``, ``class_id``: the smallest key that links lead to, its
    own included; ``n_links``: the number of other documents linked directly; and
    ``kept``: whether it is the one document that stands for its class.

    1. Copies, which have equal shingle sets, become one node.
    2. Nodes that agree on a band of MinHash values are candidates.  Their values are
       compared a few at a time, until the posterior probability of reaching the
       threshold falls below the tolerance.
    3. Within the sets that candidates connect, shingles are compared exactly.

    Large buckets and sets are dealt out in blocks, and tasks return counts and stars,
    never all pairs.  A null text, or one without a word, links with nothing.  Rows that
    repeat a key are documents of their own, and all of them share ``kept`` only if their
    texts are in the class they stand for.  For a null key ``class_id`` is null if its
    class has no other key.  Other columns are ignored.
    """
    prints = staged(_fingerprints(docs.select(key, text), key, text), "fingerprints")
    worded = prints.where("n_shingles > 0")
    copies = worded.groupBy("node").agg(F.count(F.lit(1)).alias("copies"), F.min(key).alias("_one"), F.max("n_shingles").alias("n_shingles"))

    buckets = worded.select("node", F.explode("bands").alias("bucket")).distinct()
    blocks = in_blocks(buckets, "bucket", "node")
    values = worded.groupBy("node").agg(F.first("minhash").alias("minhash"))
    candidates = components(map_groups(blocks.join(values, "node"), "bucket", _likely_links, "a long, b long"))

    members = staged(candidates.join(copies, "node"), "candidates")
    source = docs.select(F.col(key).alias("_key"), F.col(text).alias("_text")).join(members.select("_one"), F.col("_key").eqNullSafe(F.col("_one")), "left_semi")

    def hashed(texts: list[str], _: pa.RecordBatch) -> list[pa.Array]:
        sets = [shingles(content) for content in texts]
        return [pa.array([_node(x) for x in sets], pa.int64()), pa.array([x.astype("<u8").tobytes() for x in sets], pa.binary())]

    sets = map_texts(source, "_text", [], T.StructType.fromDDL("node long, shingles binary"), lambda: hashed)
    sets = sets.groupBy("node").agg(F.first("shingles").alias("shingles"))
    exact = in_blocks(members.drop("_one"), "component", "node", F.col("n_shingles"), BLOCK_SHINGLES).join(sets, "node")
    links = staged(map_groups(exact, "component", _exact_links, "a long, b long, links long"), "links")

    rows = prints.select(key, F.when(F.col("n_shingles") > 0, F.col("node")).alias("node"))
    return link_classes(rows, links, key, "class_id")
