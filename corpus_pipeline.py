"""Preparing a corpus for training: toxic texts and near copies go, sources are mixed, pieces sampled."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelflow.llm import queries
from reelflow.llm.groups import staged
from reelflow.llm.mixing import mix
from reelflow.llm.near_duplicates import ngram_jaccard_join
from reelflow.llm.toxicity import fit_chain

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the classifier chain does not find toxic."""
    chain = fit_chain(docs, queries.read(spark, sf_dir, "labels"), queries.CATEGORIES)
    return docs.where(chain.chances(docs["text"])["toxic"] < 0.5)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each class of near copies, and all others.

    A document is known by its id and its text, so that different texts under one id, or
    without one, are told apart.  Rows that repeat both are copies too.
    """
    row = F.struct("doc_id", F.xxhash64("text").alias("text_hash"))
    found = staged(ngram_jaccard_join(docs.select(row.alias("row"), "text"), "row"), "copies")

    def join(left: DataFrame, rows: DataFrame, how: str) -> DataFrame:
        known = rows.select("row.*").distinct()
        return left.join(known, left["doc_id"].eqNullSafe(known["doc_id"]) & (F.xxhash64(left["text"]) == known["text_hash"]), how)

    left = join(docs, found.where("NOT kept"), "left_anti")
    repeated = found.where("kept AND n_links > 0").groupBy("row").count().where("count > 1")
    if repeated.isEmpty():
        return left
    return join(left, repeated, "left_anti").union(join(left, repeated, "left_semi").dropDuplicates(["doc_id", "text"]))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """A sample with evened-out shares of sources, languages and topics."""
    return mix(docs).select(*docs.columns)


def sample_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sampled SentencePiece segmentations of all documents left."""
    return queries.segmented(docs)


STAGES: list[tuple[str, Stage]] = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("mixing", mix_sources),
    ("pieces", sample_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in a folder; each is written before the next one reads it."""
    docs = queries.read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
